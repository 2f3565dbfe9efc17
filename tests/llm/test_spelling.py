"""Spelling variants against comparing all pairs of words. All words are made up."""

import random
import re
from collections import Counter

from ledgerlake.llm.spelling import near_words, spelling_variants, word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts, ratio=2):
    forms, rows = {}, []
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        form = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= ratio * n else None
        rows.append((word, n, len(others)))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return sorted((w, n, k, forms[w], counts.get(forms[w]), root(w)) for w, n, k in rows)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randint(0, 7))) for _ in range(500)}
    words |= {"x" * 400, "x" * 401, "x" * 200 + "y" + "x" * 200}
    counts = {w: 2 ** rng.randint(0, 12) + rng.randint(0, 1) for w in words}
    rows = [(w, n, "z") for w, n in counts.items()] + [(None, 3, "z"), ("abab", None, "z")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, key string"))
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(tuple(r) for r in got.collect()) == variants(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_vocabulary_is_not_broadcast(spark, capsys):
    words = spark.range(100).selectExpr("string(id) as word", "id as n")
    for result in near_words(words), spelling_variants(words):
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_counted_over_all_texts(spark):
    texts = ["Hello hello HELLO wörld WÖRLD wörld,wörld", None, "", "hello2hello short tiny tiny tiny", "straße " * 3]
    rows = [(t, 1) for t in texts]
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.encode().lower().decode()))
    want = sorted((w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3)
    got = word_counts(spark.createDataFrame(rows, "text string, word int"))
    assert sorted(tuple(r) for r in got.collect()) == want
