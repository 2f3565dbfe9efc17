"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import text_slices
from ledgerlake.llm.words import shingle_hashes, word_hashes


def simhash(words: np.ndarray) -> int:
    """Signed 64-bit fingerprint of a sequence of word hashes.

    Terms are the distinct pairs of neighbouring words; each votes on every bit with a weight that
    grows with the logarithm of its count. Texts without words have fingerprint 0."""
    terms, counts = np.unique(shingle_hashes(words, 2), return_counts=True)
    votes, weights = np.zeros(64, np.float64), 1 + np.log(counts)
    for k in range(0, len(terms), 4096):
        bits = np.unpackbits(terms[k:k + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += weights[k:k + 4096].astype(np.float32) @ bits.astype(np.float32)
    ones = votes > weights.sum() / 2
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: columns maps each new name to its text column.

    Equal texts have equal fingerprints. Null texts count as empty; other columns stay."""
    kept = [c for c in docs.columns if c not in columns.values()]
    texts = list(dict.fromkeys(columns.values()))
    made = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, texts[0]):
            out = []
            for name in made:
                column = b.column(columns[name])
                hashes, at = word_hashes(column.fill_null(""))
                out.append(pa.array([simhash(hashes[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)], pa.int64()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), *out], names=[*kept, *made])
    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` long" for c in made]
    return docs.select(*kept, *texts).mapInArrow(run, ", ".join(schema))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """How many rows of `index` lie within `radius` bits of each fingerprint of `queries`.

    Both have a column fingerprint; returns fingerprint and n_within, one row per distinct query.
    The bits are cut into `blocks` blocks. Fingerprints that differ in `radius` bits agree on at
    least blocks - radius whole blocks, so one table for each choice of that many blocks finds
    them all. The first table in which two fingerprints meet counts them. Copies count by number
    but are compared once."""
    if radius >= blocks:
        raise ValueError("radius must be less than blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    tables = [signed(sum(c)) for c in combinations(masks, blocks - radius)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in tables))
        return rows.select("*", F.posexplode(keys).alias("table", "key")).withColumnRenamed("fingerprint", name)
    x = keyed(queries.select("fingerprint").distinct(), "x")
    y = keyed(index.groupBy("fingerprint").agg(F.count("*").alias("n")), "y")
    differ = F.col("x").bitwiseXOR(F.col("y"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(tables)))
    near = x.join(y, ["table", "key"]).where((F.bit_count(differ) <= radius) & (first == F.col("table")))
    return near.groupBy(F.col("x").alias("fingerprint")).agg(F.sum("n").alias("n_within"))
