"""Secrets in texts: known forms, and strings that pass a battery of tests for randomness.

Assigned passwords, access keys and long hexadecimal numbers are found by their form. Any other long
string of key characters is a candidate. Its encoding follows from the characters it uses, and three
tests ask whether its symbols could be drawn at random from that encoding's alphabet: are all equally
frequent (chi-squared), do the lower and upper half alternate as often as they should (runs), and are
neighbours unrelated (serial correlation)?

Ordinary long strings, such as paths and compound words, fail. How small a p-value must be for that is
set by false-discovery control (Benjamini and Hochberg) over all candidates, for strings of about
equal length by themselves, since short ones give the tests less to go by. So of the candidates
dismissed at one length, at most the share `level` are expected to be random after all.

Only built-in expressions are used. Rows hold places and p-values, never texts, once they are shuffled.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize

#: Kinds in order. The first three are forms of known secrets.
KINDS = ("assign", "access", "hex", "random")
_KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The last two start where their run of characters does, which saves trying its other characters.
PATTERNS = (_KEYWORD, "AKIA[A-Z0-9]{14,}", "(?<![0-9a-f])[0-9a-f]{16,}", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Texts without any of these, in lower case, hold no match of the first two kinds.
_HINTS = (("passw", "secret", "token", "apikey", "api_key"), ("akia",))
LEAST_VALUE = 12
RANDOM = KINDS.index("random")

#: Alphabets in the order of their values, with the strings that they are taken for.
ALPHABETS = (("^[0-9a-fA-F]+$", "0123456789abcdef"), ("^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
             ("", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"))
#: P-values are counted in steps of a twentieth of their logarithm, down to e^-40.
STEPS, LAST_STEP = 20, 800


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def _p_value(text: Column, alphabet: str) -> Column:
    """Chance that random symbols of the alphabet look as unlike random ones as these do."""
    size, n = len(alphabet), F.length(text).cast("double")
    count = lambda symbol: n - F.length(F.replace(text, symbol, F.lit("")))
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, s: total + F.pow(count(s), F.lit(2)))
    uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))

    halves = F.translate(text, alphabet, "0" * (size // 2) + "1" * (size // 2))
    ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    both = 2 * ones * (n - ones)
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    runs = F.when(both > n, F.abs(F.regexp_count(halves, F.lit("0+|1+")) - both / n - 1) / spread).otherwise(12.0)

    # A long string is read in pieces, so that few of its symbols are held apart at once.
    step = lambda acc, s: F.struct((F.instr(F.lit(alphabet), s) - (size + 1) / 2).alias("last"),
                                   (acc["sum"] + acc["last"] * (F.instr(F.lit(alphabet), s) - (size + 1) / 2)).alias("sum"))
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"))
    products = F.aggregate(F.regexp_extract_all(text, F.lit(".{1,4096}"), F.lit(0)), start,
                           lambda acc, piece: F.aggregate(F.split(piece, ""), acc, step))["sum"]
    related = F.abs(products) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(related)))


def randomness(text: Column) -> Column:
    """Chance that a random string of the encoding that the text seems to use looks as little random."""
    body = F.translate(F.rtrim(text, F.lit("=")), "-_", "+/")
    (is_hex, hexadecimal), (is_base32, base32), (_, base64) = ALPHABETS
    return (F.when(F.length(body) < 2, 0.0).when(body.rlike(is_hex), _p_value(F.lower(body), hexadecimal))
            .when(body.rlike(is_base32), _p_value(body, base32)).otherwise(_p_value(body, base64)))


MATCHES = "array<struct<i: int, kind: int, gap: int, match: string>>"


def _matches(text: Column, kind: int) -> Column:
    """All matches of a kind in order, each with the number of characters since the one before it."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(
        F.lit(kind).alias("kind"), gap.alias("gap"), match.alias("match")))
    found = F.transform(found, lambda m, i: F.struct(i.alias("i"), m["kind"].alias("kind"), m["gap"].alias("gap"),
                                                     m["match"].alias("match")))
    found = F.filter(found, lambda m: m["match"].isNotNull())
    if kind < len(_HINTS):
        # Bound once, so that each text is lowered once.
        hinted = F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (low.contains(h) for h in _HINTS[kind])))
    else:
        hinted = text.rlike(pattern)
    return F.when(hinted, found).otherwise(F.array().cast(MATCHES))


def _length_class() -> Column:
    return F.floor(2 * F.log2("length")).cast("int").alias("class")


def dismissal_limits(candidates: DataFrame, level: float) -> DataFrame:
    """class, step: from which p-value down strings of a length are taken as ordinary.

    candidates: length, step. The result has two rows for each doubling of the length."""
    counts = candidates.groupBy(_length_class(), "step").agg(F.count("*").alias("n"))
    smallest_first = Window.partitionBy("class").orderBy(F.desc("step"))
    ranked = counts.select("class", "step", F.sum("n").over(smallest_first).alias("rank"),
                           F.sum("n").over(Window.partitionBy("class")).alias("all"))
    # A step holds p-values up to exp(-step / STEPS).
    return (ranked.where(F.exp(-F.col("step") / STEPS) <= level * F.col("rank") / F.col("all"))
            .groupBy("class").agg(F.min("step").alias("limit")))


def find_secrets(docs: DataFrame, level: float = 0.05) -> DataFrame:
    """Secrets of each whole text.

    Returns a row per input row: doc_id and spans, an array of kind, start and end (in characters, end
    exclusive) by start, then by the order of KINDS. Spans of one kind do not overlap. Random strings
    within a span of another kind are left out. Null and empty texts have no spans; null and repeated
    ids are kept as they are, and other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    matches = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
               .select("row", "doc_id", F.explode_outer(F.concat(*(_matches(F.col("text"), k) for k in range(len(KINDS))))).alias("m"))
               .select("row", "doc_id", "m.*"))
    value = F.length(F.regexp_extract("match", _KEYWORD, 1))
    p = F.when(F.col("kind") == RANDOM, randomness(F.col("match")))
    places = Window.partitionBy("row", "kind").orderBy("i")
    # One shuffle, by row, serves the windows and the grouping below.
    found = materialize(
        matches.select("row", "doc_id", "kind", "i", "gap", F.length("match").alias("length"),
                       ((F.col("kind") != 0) | (value >= LEAST_VALUE)).alias("fits"),
                       F.least(F.lit(LAST_STEP), F.floor(-STEPS * F.ln(p))).cast("int").alias("step"))
        .repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(places))
        .select("row", "doc_id", F.when(F.col("fits"), F.col("kind")).alias("kind"), "length",
                (F.col("end") - F.col("length")).alias("start"), "end", "step"))

    limits = dismissal_limits(found.where(F.col("kind") == RANDOM), level)
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    covered = F.max(F.when(F.col("kind") != RANDOM, F.col("end"))).over(in_order)
    keep = F.col("kind").isNotNull() & ((F.col("kind") != RANDOM) | (
        (F.col("step") < F.coalesce("limit", F.lit(LAST_STEP + 1))) & (F.coalesce("covered", F.lit(0)) < F.col("end"))))
    span = F.struct("start", "kind", "end")
    name = F.array(*map(F.lit, KINDS))
    return (found.withColumn("class", _length_class()).join(F.broadcast(limits), "class", "left")
            .withColumn("covered", covered).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(keep, span))).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(
                name[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))
