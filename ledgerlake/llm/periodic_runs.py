"""Periodic runs of words: passages that repeat themselves at once, found along diagonals of lags.

Words q apart that are equal lie on the diagonal of lag q. Going through a text, each word looks up
where the words up to it stood before, and the match on the diagonal of that lag grows by one.
A diagonal that ends after enough matches gives a run.

Looking up single words would follow every earlier "the". A run of period q matches 3 * q words in a
row, so a word looks up whole windows: for lags from q to 1.5 * q, the nearest earlier place of the
3 * q words that end with it. Within a run of smallest period q no other lag can be nearer, so each
word extends at most one diagonal per window size, also where one word fills a whole text. Windows
that occur once are dropped from all larger sizes; ordinary text leaves few after the first ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.tables import text_slices

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _repeated(places: np.ndarray, windows: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose window and the window `gap` words on form a pair, equal pairs together and in order.

    Also tells which place has the same pair as the one before it. Only windows that occur again are
    given: their places in order, and equal numbers for equal ones."""
    after = np.searchsorted(places, places + gap)
    after[after == len(places)] = 0
    both = np.flatnonzero(places[after] == places + gap)
    left, right = windows[both], windows[after[both]]
    pairs = left * (right.max(initial=0) + 1) + right
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    return places[both[order]], np.concatenate(([False], pairs[1:] == pairs[:-1]))[:len(pairs)]


def _again(places: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that occur more than once, in order, and their numbers."""
    numbers = np.cumsum(~same)
    more = same | np.append(same[1:], False)[:len(same)]
    places, numbers = places[more], numbers[more]
    order = np.argsort(places)
    return places[order], numbers[order]


def earlier_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word whose window stood before: the word's place, the lag, and the size of the window.

    words: equal numbers for equal words, below the number of words."""
    found = []
    places, windows, size, lag = np.arange(len(words)), words, 1, 1
    while len(places):
        wanted, longest = 3 * lag, 3 * lag // 2
        while 2 * size <= wanted:
            places, windows = _again(*_repeated(places, windows, size))
            size *= 2
        ends, same = _repeated(places, windows, wanted - size)
        lags = np.diff(ends, prepend=0)
        use = same & (lags >= lag) & (lags <= longest)
        found.append((ends[use] + wanted - 1, lags[use], np.full(use.sum(), wanted)))
        lag = longest + 1
    ends, lags, sizes = map(np.concatenate, zip(*found, strict=True)) if found else 3 * (np.empty(0, int),)
    order = np.argsort(ends, kind="stable")
    return ends[order], lags[order], sizes[order]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period.

    A run is a stretch with smallest period q, of at least LEAST_PERIODS * q and LEAST_WORDS words,
    that no neighbouring word extends."""
    runs = []

    def end(lag: int, last: int, matches: int) -> None:
        length = matches + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((last + 1 - length, length, lag))

    active: dict[int, tuple[int, int]] = {}  # lag: last word, matches in a row
    for word, lag, size in zip(*(x.tolist() for x in earlier_places(words)), strict=True):
        last, matches = active.get(lag, (-1, 0))
        if last == word - 1 and matches:
            active[lag] = word, matches + 1
        else:
            if matches:
                end(lag, last, matches)
            active[lag] = word, size
    for lag, (last, matches) in active.items():
        end(lag, last, matches)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each whole text, and the text with each run cut to its first period.

    Returns a row per input row: doc_id, runs (start, length and period in words, by start and
    period), collapsed (the words that stay, joined by one space). Words are separated by spaces and
    tabs to carriage returns, and compared exactly. A word goes if any run holds it after that run's
    first period. Null and empty texts have no runs and an empty collapsed text. Repeated rows give
    repeated results, null ids stay null, and other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            texts = [t.split() for t in b.column("text").cast(pa.large_binary()).to_pylist()]  # bytes: ASCII spaces
            starts = np.cumsum([0, *map(len, texts)])
            numbers: list[int] = []
            for words, start in zip(texts, starts.tolist(), strict=False):
                # Of each text's own, so that texts share no windows.
                numbers += map({}.setdefault, words, range(start, start + len(words)))
            found = find_runs(np.array(numbers, np.int64))
            change = np.zeros(len(numbers) + 1, np.int64)
            for start, length, period in found:
                change[start + period] += 1
                change[start + length] -= 1
            stays = np.cumsum(change) == 0
            owner = np.searchsorted(starts, [r[0] for r in found], side="right") - 1
            runs: list[list[dict]] = [[] for _ in texts]
            for i, (start, length, period) in zip(owner.tolist(), found, strict=True):
                runs[i].append({"start": start - int(starts[i]), "length": length, "period": period})
            collapsed = [b" ".join([w for w, s in zip(words, stays[at:].tolist(), strict=False) if s] if own else words)
                         for words, at, own in zip(texts, starts, runs, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"),
                 pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, f"doc_id bigint, runs {RUNS}, collapsed string")
