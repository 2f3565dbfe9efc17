"""Best-fit packing of token sequences by linear grouping.

Only lengths matter for a plan, and there are at most `capacity` of them. So the driver plans over
the histogram of lengths, whatever the number of documents:

1. Long pieces are sorted by length and cut into groups of equal size; each counts as long as the
   longest of its group. A linear programme over the configurations of these few sizes says how
   often to use each configuration.
2. The configurations' places take actual pieces, longest first; the last place of each sequence
   takes the longest piece that fits, which leaves small gaps.
3. Short pieces, and long ones left by rounding, go where the least room remains.

Spark then numbers the pieces of each length, and each piece looks up its sequence in the plan.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize, text_slices
from ledgerlake.llm.word_bpe import load

#: Groups of long pieces, and the share of a sequence from which a piece counts as long.
GROUPS, LONG = 48, 1 / 8
#: Hash parts in which the pieces of one length are numbered, so that a common length is no bottleneck.
NUMBERED_IN = 256


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of at most `capacity`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for b in text_slices(batches, size=3 << 20):
            ids, at = bpe.encode(b.column("text").to_pylist())
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            counts = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(len(b)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(at)[row] - start)
            first = at[row] + start
            sums = [zlib.crc32(ids[i:i + n]) for i, n in zip(first.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most valuable sequence (unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        gain = np.where(fits, best[np.maximum(room - sizes, 0)] + values, -1)
        k = int(gain.argmax())
        best[room], last[room] = (gain[k], k) if gain[k] > best[room - 1] else (best[room - 1], -1)
    uses, room = np.zeros(len(sizes), np.int64), capacity
    while room >= sizes.min():
        if last[room] < 0:
            room -= 1
        else:
            uses[last[room]] += 1
            room -= sizes[last[room]]
    return uses


def configurations(sizes: np.ndarray, needs: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole uses of each configuration in the linear programme's optimum, rounded down.

    Simplex with columns made on demand: the knapsack finds the configuration that the current
    prices undervalue most."""
    columns = np.diag((capacity // sizes).astype(float))
    amounts = needs / np.diag(columns)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        new = best_configuration(sizes, prices, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, new.astype(float))
        leaving = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        out = int(leaving.argmin())
        amounts = np.maximum(amounts - leaving[out] * change, 0)
        amounts[out] = leaving[out]
        columns[:, out] = new
    return [(int(n + 1e-6), columns[:, k].round().astype(np.int64)) for k, n in enumerate(amounts) if n >= 1 - 1e-6]


class _Plan:
    """Sequences in classes of equal content, and which pieces of each length fill them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.left = counts.copy()
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.used = np.zeros_like(counts)
        self.room: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []

    def put(self, length: int, first: int, number: int, each: int, offset: int) -> None:
        """`each` pieces of a length go into every one of `number` sequences from `first` on."""
        self.rows.append((length, int(self.used[length]), first, each, offset))
        self.used[length] += number * each
        self.left[length] -= number * each

    def open(self, room: int, first: int, number: int) -> None:
        if number and room:
            if room not in self.room:
                self.room[room] = []
                heapq.heappush(self.rooms, room)
            self.room[room].append((first, number))

    def add(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number


def plan_sequences(counts: np.ndarray, groups: int = GROUPS, long: float = LONG) -> tuple[np.ndarray, int]:
    """Places for counts[n] pieces of each length n, in sequences of len(counts) - 1 tokens.

    Returns rows (length, first number, first sequence, pieces in each, offset) sorted by the first
    two, and the number of sequences. Piece i of a length has the last row whose number is <= i."""
    plan = _Plan(counts)
    capacity = plan.capacity
    if counts[capacity]:
        n = int(counts[capacity])
        plan.put(capacity, plan.add(n), n, 1, 0)
    lengths = np.arange(capacity, int(capacity * long), -1)
    lengths = lengths[plan.left[lengths] > 0]
    if len(lengths):
        upto = np.cumsum(plan.left[lengths])
        group = np.minimum((upto - 1) * groups // upto[-1], groups - 1)
        kinds, first = np.unique(group, return_index=True)  # a length is never split between groups
        sizes = lengths[first]
        needs = np.array([plan.left[lengths[group == g]].sum() for g in kinds], float)
        queues = [lengths[group == g].tolist()[::-1] for g in kinds]
        for number, uses in configurations(sizes, needs, capacity):
            _substitute(plan, queues, np.repeat(np.arange(len(sizes)), uses).tolist(), number)
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            _best_fit(plan, length)
    rows = np.array(sorted(plan.rows), np.int64).reshape(-1, 5)
    return rows, plan.sequences


def _substitute(plan: _Plan, queues: list[list[int]], places: list[int], number: int) -> None:
    """Fill a configuration's places with actual pieces, the longest of each group first.

    The last place takes the longest piece that the others leave room for."""
    while number:
        now: dict[int, int] = {}
        for g in places[:-1]:
            while queues[g] and not plan.left[queues[g][-1]]:
                queues[g].pop()
            if queues[g]:
                now[queues[g][-1]] = now.get(queues[g][-1], 0) + 1
        room = plan.capacity - sum(n * k for n, k in now.items())
        fitting = np.flatnonzero(plan.left[1:room + 1]) + 1
        if spare := next((n for n in fitting[::-1].tolist() if plan.left[n] > now.get(n, 0)), 0):
            now[spare] = now.get(spare, 0) + 1
        if not now:
            return
        run = min([number, *(int(plan.left[n]) // k for n, k in now.items())])
        if not run:  # fewer pieces of this length than places: one sequence takes what there is
            run, now = 1, {n: min(k, int(plan.left[n])) for n, k in now.items()}
        first, offset = plan.add(run), 0
        for length, each in now.items():
            plan.put(length, first, run, each, offset)
            offset += length * each
        plan.open(plan.capacity - offset, first, run)
        number -= run


def _best_fit(plan: _Plan, length: int) -> None:
    """Put pieces of one length into the open sequences with the least room that is enough."""
    n = int(plan.left[length])
    room = min((r for r in plan.rooms if r >= length and plan.room[r]), default=0)
    if room:
        first, number = plan.room[room].pop()
    else:
        room = plan.capacity
        number = -(-n // (room // length))
        first = plan.add(number)
    each = min(room // length, n)
    run = min(number, n // each)
    plan.put(length, first, run, each, plan.capacity - room)
    plan.open(room - each * length, first, run)
    plan.open(room, first + run, number - run)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length, ...)."""
    pieces = materialize(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    rows, _ = plan_sequences(counts)
    keys = rows[:, 0] << 44 | rows[:, 1]

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERED_IN)).alias("part")
    parted = pieces.select("*", part)
    before = (parted.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                                         - F.col("count")).alias("before")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (parted.withColumn("number", F.row_number().over(own) - 1).join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")).select(*pieces.columns, "number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, number = (b.column(c).to_numpy() for c in ("length", "number"))
            own = rows[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            within = number - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(own[:, 2] + within // own[:, 3]),
                 pa.array(own[:, 4] + within % own[:, 3] * length)],
                names=[*b.schema.names[:-1], "sequence_id", "offset"])
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return numbered.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    A document is its token ids and an end token (id 0); only longer ones are cut. Returns a row
    per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Null texts count as
    empty and take one token; repeated rows are packed as often as they come; other columns are
    ignored."""
    return pack(token_pieces(docs, vocabulary, capacity), capacity)
