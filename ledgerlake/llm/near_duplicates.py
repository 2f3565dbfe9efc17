"""Near duplicates: b-bit MinHash over word shingles, confirmed on the full shingle sets.

1. Each text gives band keys over the minima of its shingle set under many hash functions. Texts
   with equal sets count as one from here on. Texts that share a band key with another also keep
   their set and a packed signature: the low bits of the minimum in each of 512 parts of the
   hash range.
2. Each band bucket is led by its most typical text, its hub. A pair that is alone with its hub is
   estimated from the signatures, by counting equal low bits corrected for chance, and dropped if
   it seems far from similar. All others are compared with their hub on full sets.
3. Texts near the hub are joined through it. A text away from the hub can only be similar to texts
   that differ from the hub in the same shingles, so only texts that share one of their rarest
   differences are paired, and only if nothing has joined them yet. A large group of copies never
   costs all of its pairs, and no similar pair that shares a bucket stays apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import materialize, text_slices
from ledgerlake.llm.words import mix, seeds, shingle_hashes, word_hashes

#: At a true similarity of 0.8, a pair shares none of the bands three times in a million.
BANDS, ROWS = 24, 4
#: Parts of the hash range, and the low bits kept of the minimum in each. Two bits agree by chance
#: in a quarter of cases.
PARTS, BITS = 512, 2
#: Estimates spread around the truth by 0.02; a pair is dropped only if it seems this far below.
SLACK = 0.12
#: With fewer shingles than this in either set, one collision among the parts can outweigh the slack.
SMALL = 64
#: Texts of a group that are looked at to learn which shingles are common in it.
PROBES = 12


def band_keys(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per text: n_shingles, a 128-bit digest of the shingle set, and the keys of all bands."""
    factors = (seeds(bands * rows, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    terms = (seeds(bands * rows, 3) >> np.uint64(32)).astype(np.uint32)
    weights = seeds(rows, 4) | np.uint64(1)

    def minima(shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(factors), np.uint32(2**32 - 1))
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(short), 512):
            x = short[k:k + 512, None] * factors + terms
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            np.minimum(low, x.min(axis=0), out=low)
        return low

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            words, at = word_hashes(b.column("text"))
            sizes, digests, lows = [], [], []
            for i, j in zip(at[:-1], at[1:], strict=True):
                own = np.unique(shingle_hashes(words[i:j], size))
                sizes.append(len(own))
                digests.append((own.sum(), mix(own).sum()))
                lows.append(minima(own))
            low = np.array(lows, np.uint64).reshape(-1, bands, rows)
            keys = mix((low * weights).sum(axis=2) + seeds(bands, 5))
            first, second = np.array(digests, np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), _lists(keys)],
                names=["doc_id", "n_shingles", "set_1", "set_2", "bands"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per text: the sorted distinct shingle hashes, and the packed signature.

    A signature holds planes of PARTS bits: which parts have a shingle, then each kept low bit."""
    def planes(shingles: np.ndarray) -> np.ndarray:
        parts = (shingles >> np.uint64(64 - PARTS.bit_length() + 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(parts, prepend=-1))  # the set is sorted: each part's minimum
        out = np.zeros((1 + BITS, PARTS), np.uint8)
        out[0, parts[first]] = 1
        for bit in range(BITS):
            out[1 + bit, parts[first]] = (shingles[first] >> np.uint64(bit)) & np.uint64(1)
        return np.packbits(out, bitorder="little").view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            words, at = word_hashes(b.column("text"))
            sets = [np.unique(shingle_hashes(words[i:j], size)) for i, j in zip(at[:-1], at[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                 _lists(np.array([planes(x) for x in sets]))],
                names=["doc_id", "shingles", "signature"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>, signature array<long>")


def _lists(rows: np.ndarray) -> pa.ListArray:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()),
                                    pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64)))


def estimate(x: Column, y: Column) -> Column:
    """Similarity from two signatures, corrected for low bits that agree by chance."""
    either, both, same = F.lit(0), F.lit(0), F.lit(0)
    words = PARTS // 64
    for w in range(words):
        filled = x[w].bitwiseAND(y[w])
        either += F.bit_count(x[w].bitwiseOR(y[w]))
        both += F.bit_count(filled)
        for bit in range(1, BITS + 1):
            at = bit * words + w
            filled = filled.bitwiseAND(F.bitwise_not(x[at].bitwiseXOR(y[at])))
        same += F.bit_count(filled)
    chance = 2.0 ** -BITS
    return (same - both * chance) / (1 - chance) / either


def may_link(x: Column, n_x: Column, y: Column, n_y: Column, percent: int) -> Column:
    """Whether two texts can be similar enough, from their signatures and numbers of shingles."""
    fits = 100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)
    return fits & ((F.least(n_x, n_y) < SMALL) | (estimate(x, y) >= percent / 100 - SLACK))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by `percent` of their union or more."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select(pairs.columns)


def common_shingles(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per hub: shingles that several of PROBES texts of its group hold. It only guides an order."""
    picks = pairs.groupBy("hub").agg(F.array_distinct(F.array(
        *(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(PROBES)))).alias("picks"))
    return (picks.where(F.size("picks") > 2).select("hub", F.explode("picks").alias("doc_id"))
            .join(sets.select("doc_id", F.explode("shingles").alias("shingle")).hint("merge"), "doc_id")
            .groupBy("hub", "shingle").count().where("count > 1")
            .groupBy("hub").agg(F.collect_list("shingle").alias("common")))


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each text with its hub on full sets: whether they link, and where else to look.

    Two sets link when their difference holds at most `few / many` of their summed sizes. Let the
    excess of a text be `many` times its difference from the hub less `few` times its size. Then two
    texts link exactly when the sum of their excesses is at most 2 * many times the differences
    that they share. If one of them is away from the hub, that sum is positive. So they share at
    least some differences, and one of these is among the first few of both in any common order.
    Shingles that are common in the group come last, and those of the hub after those it lacks.

    Returns hub, doc_id, linked, excess, d (number of differences), firsts (those to meet others
    by), and n_short: how many of them can meet texts away from the hub; the rest only meet texts
    near it."""
    few, many = 100 - percent, 100 + percent
    both = (pairs.join(common_shingles(pairs, sets).hint("merge"), "hub", "left")
            .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("h")).hint("merge"), "hub")
            .join(sets.select("doc_id", F.col("shingles").alias("x")).hint("merge"), "doc_id")
            .withColumn("apart", F.concat(F.array_except("x", "h"), F.array_except("h", "x")))
            .select("hub", "doc_id", F.size("apart").alias("d"), F.size("x").alias("n"), F.size("h").alias("n_h"),
                    F.when(F.col("common").isNull(), F.col("apart")).otherwise(
                        F.concat(F.array_except("apart", "common"), F.array_intersect("apart", "common"))).alias("apart")))
    excess = many * F.col("d") - few * F.col("n")
    linked = excess <= few * F.col("n_h")
    # A partner's size and distance from the hub are close to the text's own.
    similar = excess - F.ceil(200 * few / percent * F.col("n"))

    def first(other: Column) -> Column:
        shared = F.ceil((excess + F.greatest(other, similar)) / (2 * many))
        return (F.col("d") - F.greatest(F.lit(1), shared) + 1).cast("int")
    short = first(few * F.col("n_h") + 1)
    # Farther from the hub than this, a text links with no text near the hub.
    reach = few * (F.col("n") + F.col("n_h") + 200 / percent * F.least("n", "n_h"))
    long = F.when(~linked & (many * F.col("d") <= reach), first(-few * F.col("n_h"))).otherwise(short)
    return both.select("hub", "doc_id", "d", excess.alias("excess"), linked.alias("linked"), short.alias("n_short"),
                       F.slice("apart", F.lit(1), F.greatest(short, long)).alias("firsts"))


def meet(compared: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link although nothing joins them: a, b, and their components c_a and c_b."""
    places = (compared.join(joined.toDF("doc_id", "component").hint("merge"), "doc_id", "left")
              .select("hub", "doc_id", "excess", "d", "linked", "n_short", F.posexplode("firsts"),
                      F.coalesce("component", "doc_id").alias("component"))
              .select(F.xxhash64("hub", "col").alias("key"), "doc_id", "component", "excess", "linked",
                      (F.col("pos") < F.col("n_short")).alias("short"), (F.col("d") - F.col("pos")).alias("left")))
    keys = (places.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.every("linked").alias("near")).where("low < high and not near").select("key"))
    places = materialize(places.join(keys.hint("merge"), "key"))
    x, y = places.where("not linked").alias("x"), places.where("short").alias("y")
    return (x.join(y.hint("merge"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                   & (F.col("x.short") | F.col("y.linked"))
                   & (F.col("y.linked") | (F.col("x.doc_id") < F.col("y.doc_id")))
                   & (F.col("x.excess") + F.col("y.excess")
                      <= 2 * (100 + percent) * F.least("x.left", "y.left")))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                    F.col("x.component").alias("c_a"), F.col("y.component").alias("c_b")).distinct())


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their signatures do not rule out."""
    marks = sets.select("doc_id", "signature", F.size("shingles").alias("n"))
    return (pairs.join(marks.toDF("a", "x", "n_x").hint("merge"), "a").join(marks.toDF("b", "y", "n_y").hint("merge"), "b")
            .where(may_link(F.col("x"), F.col("n_x"), F.col("y"), F.col("n_y"), percent)).select(pairs.columns))


def find_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of all similar texts that share a key.

    members: key, doc_id, weight; the text of largest weight becomes the hub of its key."""
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", "doc_id")).getField("doc_id").alias("hub"))
    pairs = materialize(members.join(hubs.hint("merge"), "key").where("doc_id <> hub").select("hub", "doc_id").distinct())
    alone = pairs.groupBy("hub").agg((F.count("*") == 1).alias("alone"))
    pairs = pairs.join(alone.hint("merge"), "hub")
    lone = pairs.where("alone").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    compared = materialize(differences(pairs.where("not alone").drop("alone"), sets, percent))
    links = materialize(confirm(likely(lone, sets, percent), sets, percent)
                        .union(compared.where("linked").select("hub", "doc_id")))
    joined = components(links)
    more = materialize(confirm(likely(meet(compared, joined, percent), sets, percent), sets, percent)
                       .select("c_a", "c_b").distinct())
    if more.isEmpty():
        return joined
    return components(joined.toDF("a", "b").union(more))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    A set holds the distinct runs of `size` words (A-Z as a-z), or the whole sequence when a text
    has fewer words. Two documents are linked when 100 * intersection >= percent * union. Returns
    a row per input row: doc_id, n_shingles, component_id (the smallest doc_id reachable), kept.
    Null and empty texts have no shingles and link with nothing. Repeated rows give repeated
    results; other columns are ignored. doc_id must identify a text; null ids link with nothing."""
    keyed = materialize(band_keys(docs, size, bands, rows))
    digest = ["set_1", "set_2", "n_shingles"]
    known = keyed.where("n_shingles > 0 and doc_id is not null")
    same = known.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    distinct = known.join(same.hint("merge"), digest).where("doc_id = first_id").dropDuplicates(["doc_id"])
    banded = distinct.select("doc_id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(buckets.hint("merge"), "key"))
    # The texts most like the others of a group share the most buckets with them.
    typical = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    members = members.drop("n").join(typical.hint("merge"), "doc_id")
    texts = docs.select("doc_id", "text").join(typical.hint("merge"), "doc_id", "left_semi")
    sets = materialize(shingle_sets(texts, size).dropDuplicates(["doc_id"]))
    joined = find_components(members, sets, percent)

    groups = (same.join(joined.toDF("first_id", "component"), "first_id", "left")
              .select(*digest, F.coalesce("component", "first_id").alias("component_id")))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (keyed.select("doc_id", *digest).join(groups, digest, "left")
            .select("doc_id", "n_shingles",
                    F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One text of each group of near duplicates, with all columns of its rows.

    Rows are told apart by their text alone, so null and repeated doc_ids are no matter. Rows with
    exactly the same text stay or go together; null and empty texts stay."""
    key = F.xxhash64("text")
    texts = docs.select(key.alias("doc_id"), "text")
    gone = near_duplicates(texts, size, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, key == F.col("_gone"), "left_anti").select(docs.columns)
