"""Secrets against direct searches with regular expressions. All secrets here are made up at random."""

import random
import re
import string

from ledgerlake.llm.secret_scan import find_secrets

CLASS = "A-Za-z0-9+/_.=-"
ASSIGN = re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{CLASS}]+)""", re.I | re.A)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def known(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(spans)]


def draw(rng, alphabet, n):
    return "".join(rng.choice(alphabet) for _ in range(n))


def scan(spark, rows):
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, row string, kind int"))
    return [(r.doc_id, [tuple(s) for s in r.spans]) for r in got.collect()]


def test_known_forms_equal_a_direct_search(spark):
    rng = random.Random(2)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", '"', "'", " ", "=", ":", "é😀", "\n", "AKIA", "AKIAKIA",
             "secret=token:", "x" * 11, "-" * 12, "deadbeef", "0123456789abcdef", "ABCDEFGH12345678"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "token=" + "q" * 12, "token=" + "q" * 11, "f" * 50_000, ("0" * 16 + " ") * 3000]
    got = dict(scan(spark, [(i, t, "x", 7) for i, t in enumerate(texts)]))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[0] != "random"] == known(text), text


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(3)
    syllables = ["ter", "mo", "graph", "lin", "sta", "ven", "cor", "al", "ti", "on", "pre", "sen"]
    ordinary = ["/".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(5)) for _ in range(300)]
    ordinary += ["=" * 40, "-" * 25, string.ascii_uppercase, "abab" * 10, "0123456789" * 4]
    base64 = string.ascii_letters + string.digits + "+/"
    secret = [draw(rng, base64, n) for n in (24, 32, 40, 64, 88, 5000)] + [draw(rng, "0123456789ABCDEF", 40)]
    rows = [(i, f"see {t} here", "x", 1) for i, t in enumerate(ordinary + secret)]
    found = {i for i, spans in scan(spark, rows) if any(s[0] == "random" for s in spans)}
    wanted = set(range(len(ordinary), len(rows)))
    assert len(found & wanted) >= len(wanted) - 1
    assert len(found - wanted) <= 3


def test_repeated_rows_missing_ids_and_no_rows(spark):
    row = (5, "token: abcdefghijklmnop", "x", 1)
    assert sorted(scan(spark, [row, row])) == 2 * [(5, [("assign", 0, 23)])]
    assert scan(spark, [(None, "none", "x", 1)]) == [(None, [])]
    assert scan(spark, []) == []
