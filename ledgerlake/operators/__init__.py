"""DataFrame-to-DataFrame operators: cleaning, models, merges, diagnostics, sketches."""
