"""Runs of words against a direct search over all lags. All texts are made up."""

import random

import numpy as np

from ledgerlake.llm.periodic_runs import find_runs, periodic_runs


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[p:], strict=False)))


def search(words):
    runs = []
    for lag in range(1, len(words)):
        i = lag
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - lag]:
                j += 1
            stretch = words[i - lag:j]
            if j > i and len(stretch) >= max(6, 4 * lag) and smallest_period(stretch) == lag:
                runs.append((i - lag, len(stretch), lag))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng):
    words = [rng.choice("aAbcé"[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 2)):
        at = rng.randint(0, len(words))
        words[at:at] = words[at:at + rng.randint(1, 7)] * rng.randint(1, 6)
    return words


def test_runs_equal_a_direct_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = looping(rng)
        numbers = {}
        assert find_runs(np.array([numbers.setdefault(w, i) for i, w in enumerate(words)], np.int64)) == search(words)


def test_a_text_of_one_word_is_one_run():
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_rows_and_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [looping(rng) for _ in range(200)]
    rows = [(i, "\t ".join(words), "x") for i, words in enumerate(texts)]
    odd = [(None, None, "x"), (300, "", "x"), (300, " \n", "x"), (301, "no break " * 9, "x"), (301, "no break " * 9, "x")]
    got = periodic_runs(spark.createDataFrame(rows + odd, "doc_id long, text string, runs string")).collect()
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got if r.doc_id is not None)
    want = [(i, search(words), collapse(words, search(words))) for i, words in enumerate(texts)]
    want += [(300, [], ""), (300, [], "")] + 2 * [(301, [(0, 9, 1)], "no break")]
    assert found == want
    assert [(r.runs, r.collapsed) for r in got if r.doc_id is None] == [([], "")]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
