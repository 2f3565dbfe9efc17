"""Spelling variants: words one edit apart, each led to its most frequent near word.

Each letter is hashed to one of a few symbols, which turns words into reduced words. Every word gives
its reduced word's whole neighbourhood: all sequences one symbol away, and the reduced word itself,
since letters that share a symbol may be exchanged. With few symbols a neighbourhood stays small
whatever the alphabet is. Joined with the reduced vocabulary it leads to all words that can be one
edit away; the words as written decide. An edit seen from its other end is an edit again, so each
word finds all its near words by itself.

An edit changes one letter and leaves all others as they are. So words are cut into parts, and keys
also hold the letters outside the edited part, which keeps apart the many words that share a reduced
word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize, text_slices
from ledgerlake.llm.words import mix, seeds

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols that letters are hashed to. More make larger neighbourhoods and fewer false candidates.
SYMBOLS = 2
#: Parts that words are cut into, each with a key of its own.
PARTS = 4
_BASE = 0xD1342543DE82EF95


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word, n: runs of letters (A-Z as a-z) of all whole texts, with their number of occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            counts: Counter[str] = Counter()
            for text in b.column("text").cast(pa.large_binary()).to_pylist():
                counts.update(LETTERS.findall(text.lower().decode()))  # bytes: only A-Z change
            words = [w for w in counts if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                             names=["word", "n"])
    found = docs.select("text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def edit_keys(letters: np.ndarray, symbols: int, parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each word, one per part, and the keys of all words that can be one edit away.

    letters: code points, a row per word, all of one length. A key stands for the whole reduced word
    and the letters outside one part. Hashes are polynomials, so edited ones follow from sums of
    the stretches before and after the edit."""
    n, length = letters.shape
    exact = mix(letters.astype(np.uint64) + np.uint64(1))
    kinds, marks = seeds(symbols, 6), seeds(parts, 7)
    reduced = kinds[exact % np.uint64(symbols)]
    power, back = (np.array([pow(b, i, 2**64) for i in range(length + 2)], np.uint64)
                   for b in (_BASE, pow(_BASE, -1, 2**64)))

    def sums(values: np.ndarray) -> np.ndarray:
        out = np.zeros((n, length + 1), np.uint64)
        np.cumsum(values * power[:length], axis=1, out=out[:, 1:])
        return out

    before, written = sums(reduced), sums(exact)
    own, rest = before[:, -1:], before[:, -1:] - before

    def keys(edited: np.ndarray, more: int, part: np.ndarray | None = None) -> np.ndarray:
        """Keys of words with `more` letters than these, by place of the edit (or by the given parts)."""
        edges = np.arange(parts + 1) * (length + more) // parts
        if part is None:
            part = np.minimum(np.searchsorted(edges[1:], np.arange(edited.shape[1]), side="right"), parts - 1)
        tail = edges[part + 1] - more
        outside = mix(written[:, edges[part]]) + (written[:, -1:] - written[:, tail]) * back[tail] + marks[part]
        return mix(edited + mix(outside).reshape(n, -1, *[1] * (edited.ndim - 2))).reshape(n, -1)

    same = keys(np.repeat(own, parts, axis=1), 0, np.arange(parts))
    at = kinds * power[:, None]  # each symbol at each place
    near = [same, keys((before + rest * power[1])[:, :, None] + at[:length + 1], 1)]
    if length:
        near += [keys(before[:, :-1] + rest[:, 1:] * back[1], -1),
                 keys((own - reduced * power[:length])[:, :, None] + at[:length], 0)]
    return same, np.concatenate(near, axis=1)


def reduced_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, n, own (the word's keys), near (the keys of its neighbourhood), each key once."""
    def distinct(keys: np.ndarray) -> pa.ListArray:
        keys.sort(axis=1)
        once = np.ones(keys.shape, bool)
        once[:, 1:] = keys[:, 1:] != keys[:, :-1]
        ends = np.cumsum([0, *once.sum(axis=1)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[once].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.array([len(w) for w in b.column("word").to_pylist()], np.int64)
            for length in np.unique(lengths).tolist():
                alike = np.flatnonzero(lengths == length)
                step = max(1, (1 << 17) // ((length + 1) * symbols))
                for k in range(0, len(alike), step):
                    part = b.take(pa.array(alike[k:k + step]))
                    text = "".join(part.column("word").to_pylist()).encode("utf-32-le")
                    own, near = edit_keys(np.frombuffer(text, np.uint32).reshape(len(part), length), symbols)
                    yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), distinct(own), distinct(near)],
                                                     names=["word", "n", "own", "near"])
    return words.select("word", "n").mapInArrow(run, "word string, n bigint, own array<bigint>, near array<bigint>")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """word, other, other_n: all ordered pairs with one inserted, deleted or replaced code point."""
    reduced = reduced_words(words, symbols)
    asked = reduced.select("word", F.explode("near").alias("key"))
    known = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("own").alias("key"))
    # Few bytes of words stand for many keys: judged by file size, they would be broadcast through the driver.
    # Where the edited letter stands beside its like, the place of the edit may fall in two parts.
    return (asked.join(known.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "other", "other_n").distinct())


def spelling_variants(words: DataFrame, ratio: float = 2, symbols: int = SYMBOLS) -> DataFrame:
    """Which frequent word each word is a variant of.

    words: word, n, each word once; rows without either are left out, other columns are ignored. A
    word's form is its near word of largest n (ties: the smallest in code-point order) if that n is
    at least `ratio` times its own (more than 1). Returns per word: word, n, n_near, form, form_n
    (both null if there is none) and root: the word that following forms ends with."""
    if ratio <= 1:
        raise ValueError("forms lead to a root only if each is more frequent than the word before")
    words = materialize(words.select("word", F.col("n").cast("bigint").alias("n")).dropna())
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    other_n = -F.col("best.less")
    leads = other_n >= ratio * F.col("n")
    formed = materialize(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"), F.when(leads, other_n).alias("form_n")))

    # Counts grow by the ratio with each form, which bounds a chain's length. Each join doubles the reach.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest = math.log(max(1, most) / max(1, least), ratio) + 1 if most else 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
