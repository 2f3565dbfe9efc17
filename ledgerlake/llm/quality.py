"""A quality classifier over document statistics: random Fourier features and ridge regression.

Statistics of the text alone feed cosine features whose inner products approximate a Gaussian
kernel. Each part of the labelled rows sums its normal equations, which are small whatever the
number of rows; the driver adds and solves them. A monotone fit on labelled rows that the ridge
fit has not seen turns the scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize, text_slices
from ledgerlake.llm.words import flat_bytes, shingle_hashes, word_hashes

#: Cosine features, kernel width in standard deviations of all statistics, and ridge penalty per row.
FEATURES, WIDTH, PENALTY = 256, 3.0, 1e-4
#: Parts in which the normal equations are summed before they meet.
PARTS = 32
#: Bins in which the calibration rows are counted.
BINS = 1000

#: Byte classes whose shares are statistics: each sign of its own, then upper case, digits, spaces,
#: line breaks, other ASCII signs and bytes of other letters.
SIGNS = b"!#$%&*|,.-_<>{}()[]/=\"':;"


def _classes() -> np.ndarray:
    kinds = np.full(256, len(SIGNS) + 6, np.uint8)
    kinds[97:123] = 0
    kinds[65:91], kinds[48:58], kinds[32], kinds[[10, 13]], kinds[128:] = range(len(SIGNS) + 1, len(SIGNS) + 6)
    for i, c in enumerate(SIGNS, 1):
        kinds[c] = i
    return kinds


N_CLASSES = len(SIGNS) + 7


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty text gives zeros."""
    data, at = flat_bytes(texts)
    words, word_at = word_hashes(texts)
    kinds = _classes()[data]
    rows = np.zeros((len(texts), N_CLASSES + 8))
    for i in range(len(texts)):
        n, own = at[i + 1] - at[i], words[word_at[i]:word_at[i + 1]]
        if not len(own):
            continue
        part = data[at[i]:at[i + 1]]
        shares = np.bincount(kinds[at[i]:at[i + 1]], minlength=N_CLASSES) / n
        repeats = [len(np.unique(x)) / len(x) for x in (own, shingle_hashes(own, 3))]
        lines = part.tobytes().split(b"\n")
        commonest = np.unique(own, return_counts=True)[1].max() / len(own)
        rows[i] = [*np.sqrt(shares), np.log(n), np.log(len(own)), n / len(own) / 10, *repeats,
                   len(set(lines)) / len(lines), np.log1p(n / len(lines)), commonest]
    return np.nan_to_num(rows)


def document_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            rows = statistics(b.column("text"))
            at = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"),
                 pa.ListArray.from_arrays(at, pa.array(rows.astype(np.float32).reshape(-1)))],
                names=["doc_id", "text_key", "stats"])
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id long, text_key long, stats array<float>"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a row is kept from learning: crc32 of the identifier's text is divisible by 5."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


class QualityModel:
    """Scores from 0 to 1, higher where label 1 is likelier."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray) -> None:
        rng = np.random.default_rng(7)
        self.mean, self.spread = mean, np.where(spread > 1e-6, spread, 1.0)
        self.directions = rng.normal(0, 1 / WIDTH, (len(mean), FEATURES)) / np.sqrt(len(mean) / 10)
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability; a small share of the raw score keeps the order within steps."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, *self.knots) + 0.01 * (raw + 0.5) / 2


def _sums(rows: DataFrame, total, width: int) -> np.ndarray:
    """Sum over all rows of total(stats, label), a short vector: by part, then of the parts."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(width)
        for b in batches:
            for k in range(0, len(b), 4096):
                own = b.slice(k, 4096)
                stats = own.column("stats").flatten().to_numpy().astype(float).reshape(len(own), -1)
                out += total(stats, own.column("label").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["total"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(width)
        for b in batches:
            for x in b.column("total"):
                out += np.frombuffer(x.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["total"])
    parts = rows.select("stats", "label").repartition(PARTS).mapInArrow(part, "total binary")
    return np.frombuffer(parts.repartition(1).mapInArrow(whole, "total binary").first()[0])


def monotone(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame) -> QualityModel | None:
    """Learn from all rows (doc_id, stats, label 0 or 1); None without rows.

    A quarter of the rows is left to calibrate the scores of the others' fit."""
    labelled = materialize(labelled.withColumn("late", F.crc32(F.concat(F.lit("calibrate "), "doc_id")) % 4 == 0))
    width = len(statistics(pa.array(["a"]))[0])
    moments = _sums(labelled, lambda x, _: np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)]), 1 + 2 * width)
    n = moments[0]
    if not n:
        return None
    mean = moments[1:width + 1] / n
    model = QualityModel(mean, np.sqrt(np.maximum(moments[width + 1:] / n - mean ** 2, 0)))

    size = FEATURES + 1
    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).reshape(-1), z.T @ y])
    sums = _sums(labelled.where("not late"), equations, size * size + size)
    left = sums[:size * size].reshape(size, size)
    model.weights = np.linalg.solve(left + (PENALTY * n + 1e-6) * np.eye(size), sums[size * size:])

    def counts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = ((model.raw(x) + 0.5) / 2 * (BINS - 1)).astype(int)
        return np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)])
    rows, ones = _sums(labelled.where("late"), counts, 2 * BINS).reshape(2, BINS)
    if (full := np.flatnonzero(rows)).size:
        model.knots = ((full + 0.5) / (BINS - 1) * 2 - 0.5, monotone(ones[full] / rows[full], rows[full]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality score of every whole text, learnt from `labels` (doc_id, quality 0 or 1).

    Only rows outside the held-out fifth are learnt from. Returns doc_id, held_out, score (0 to 1)
    and predicted (1 where score >= threshold). Null texts count as empty and are scored too;
    repeated documents give repeated rows; labels that are null or conflict count as they come.
    Without any label every score is 0.5. Other columns are ignored."""
    return _scores(docs, labels, threshold).drop("text_key")


def _scores(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    stats = materialize(document_statistics(docs))
    labelled = (stats.join(labels.select("doc_id", F.col("quality").cast("double").alias("label"))
                           .where("label is not null"), "doc_id").where(~held_out()))
    model = fit(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("stats").flatten().to_numpy().astype(float).reshape(len(b), -1)
            scores = model.score(x).clip(0, 1) if model else np.full(len(b), 0.5)
            out = [zlib.crc32(str(i).encode()) % 5 == 0 if i is not None else None for i in b.column("doc_id").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), pa.array(out, pa.bool_()), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "text_key", "held_out", "score", "predicted"])
    return stats.mapInArrow(run, "doc_id long, text_key long, held_out boolean, score double, predicted int")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Documents that the classifier accepts, with all their columns.

    Each row is judged by its own text, so null and repeated doc_ids are no matter."""
    gone = _scores(docs, labels, threshold).where("predicted = 0").select(F.col("text_key").alias("_gone")).distinct()
    return docs.join(gone, F.xxhash64("text") == F.col("_gone"), "left_anti").select(docs.columns)
