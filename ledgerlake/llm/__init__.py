"""Preparation of text for language-model training: cleaning, duplicates, tokens, packing."""
