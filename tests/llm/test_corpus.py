"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    chat_windows,
    exact_duplicates,
    fingerprints,
    near_duplicates,
    packing,
    personal_data,
    quality,
    site_lines,
    token_counts,
    word_bpe,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "Sol", "vi", "x", "-dor", "é")]
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Odd texts, made up: null, empty, only spaces, one word, control strings, rare letters, a long run.
ODD = [None, "", " \n\t", "word", "<|startoftext|>it's<|endoftext|>", "İΣ é 中文 ½ 12", "ab" * 4000, "x y z"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts, copies with a few changed words, exact copies and odd ones."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    for text in texts[:25]:
        words = text.split(" ")
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    return list(enumerate([*texts, texts[3], texts[3].upper().replace("É", "é"), *ODD]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, component_id int, run string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates(spark, docs, rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()
    assert exact_duplicates.exact_duplicates(empty(spark)).count() == 0
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_copies_are_dropped_by_text_and_not_by_id(spark):
    rows = [(None, "a"), (None, "b"), (None, "B"), (0, "b"), (1, "c"), (1, "d"), (2, "d"), (3, "e"), (3, "e"), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {(None, "a"), (0, "b"), (1, "c"), (2, "d"), (3, "e"), (4, None)}
    assert kept.count() == 6


def test_merging_runs_in_levels_changes_nothing(spark, docs):
    digests = exact_duplicates.text_digests(docs.repartition(7))
    once, often = (exact_duplicates.merge_runs(digests, fan_in=n).collect() for n in (100, 2))
    assert sorted(once) == sorted(often)


@pytest.mark.parametrize("size", [2, 4])
def test_near_duplicates(spark, docs, rows, size):
    sets = {}
    for i, t in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in sets):
            break
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert {i: (len(s), smallest[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}
    assert len(set(smallest.values())) < len(rows) - 8
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_large_groups_of_near_copies(spark):
    # Made up: copies of two versions of a text, with changes that mostly lie near the limit of
    # similarity, and other texts that share a long passage.
    rng = random.Random(3)
    base = prose(rng, 100).split(" ")
    second = [*base[:60], *prose(rng, 40).split(" ")]
    texts = [" ".join([*prose(rng, 60).split(" "), *base[:60]]) for _ in range(150)]
    for k in range(900):
        words = list(base if k % 3 else second)
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [rng.choice(WORDS)] if rng.random() < 0.8 else []
        texts.append(" ".join(words))
    sets = [{tuple(t.lower().split(" ")[k:k + 5]) for k in range(len(t.split(" ")) - 4)} for t in texts]
    places = {x: i for i, x in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(places)), np.float32)
    for i, own in enumerate(sets):
        held[i, [places[x] for x in own]] = 1
    shared, n = held @ held.T, held.sum(axis=1)
    links = 100 * shared >= 80 * (n[:, None] + n - shared)
    smallest, before = np.arange(len(sets)), None
    while before is None or (before != smallest).any():
        before = smallest
        smallest = np.where(links, smallest, len(sets)).min(axis=1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [i for i, low in enumerate(smallest) if got[i] != low] == []
    assert 200 < len(set(smallest)) < 900


def test_near_copies_are_dropped_by_text_and_not_by_id(spark):
    rng = random.Random(4)
    one, other = prose(rng, 80), prose(rng, 80)
    rows = [(None, one), (None, other), (1, one + " new"), (1, "something else"), (2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(got) == 5 and set(got) < set(rows)
    assert sum((t or "").startswith(one) for _, t in got) == 1


def test_short_near_duplicates_are_all_linked(spark):
    # Sets of 4 and 5 shingles that share 4: exactly 80 %.
    rng = random.Random(8)
    texts = [t for _ in range(4000) for t in [prose(rng, 8)] for t in (t, t + " new")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).where("component_id <> doc_id - doc_id % 2")
    assert got.count() == 0


def test_word_pieces_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_FILE)
    ids = {r.doc_id: r.ids for r in word_bpe.encode_texts(docs, WORD_FILE).collect()}
    digests = {r.doc_id: r for r in word_bpe.round_trip_digests(docs, WORD_FILE).collect()}
    for i, t in rows:
        expected = library.encode(t or "", add_special_tokens=False).ids
        assert ids[i] == expected and digests[i].n_tokens == len(expected)
        decoded = library.decode(expected, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_counts_equal_the_library(docs, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers

    file = SentencePieceProcessor(model_file=PIECE_FILE)
    library = Tokenizer(models.Unigram([(file.id_to_piece(i), file.get_score(i)) for i in range(len(file))], 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECE_FILE).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_packing_fills_sequences_without_gaps(spark, docs, rows):
    got = packing.pack_documents(docs, WORD_FILE, 64).collect()
    filled = {}
    for r in got:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert {r.doc_id for r in got} == {i for i, _ in rows}
    assert len(filled) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert packing.pack_documents(empty(spark), WORD_FILE).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_plans_need_few_sequences(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(1, 301, 4000), minlength=301)
    _, sequences = packing.plan_sequences(counts, groups=40)
    assert sequences <= 1.05 * (counts * np.arange(301)).sum() / 300


def test_personal_data_by_plain_patterns(spark):
    # Addresses and numbers are made up.
    texts = ["write a.b+c@mail.example.org. or @x.org, y@z", "host 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5.6.7.8",
             "pay 4111 1111-1111 1111 not 4111111111111112", "call +44 (20) 7946-0000 or +1 23", "a@b.c@d.e", None, "", "1" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "phone": 9 <= len(digits) <= 15,
                "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits)}[kind]
    for r in personal_data.personal_data(docs, None).collect():
        expected = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, texts[r.doc_id] or "") if right(k, m[0])]
        assert sorted((s.kind, s.start, s.end) for s in r.spans) == sorted(expected)
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, None).collect()}
    assert redacted[3] == "call [PHONE] or +1 23" and redacted[5] is None


@pytest.mark.parametrize(("kind", "address"), [
    # Addresses are made up.
    ("email", "jane (at) example.com"), ("email", "jane [At] mail.example.org"), ("email", "jane@example (Dot) com"),
    ("ip", "2001:db8::1"), ("ip", "2001:db8::"), ("ip", "::ffff:a00:1"), ("ip", "1:2:3:4:5:6:7::"), ("ip", "1:2:3:4:5:6:7:8"),
])
def test_written_out_and_short_addresses_are_proposed(kind, address):
    assert personal_data.loose_spans(f"see {address}, thanks") == [(kind, 4, 4 + len(address))]


@pytest.mark.parametrize("text", ["std::vector", "1:2:3:4::5:6:7:8", "::1:2:3:4:5:6:7:8", "1::2::3", "12:30:45"])
def test_other_colons_are_no_addresses(text):
    assert personal_data.loose_spans(text) == []


def test_parts_with_thousands_of_leading_zeros():
    # Made up: longer than Python reads as a number.
    for n, kinds in ((5000, ["ip"]), (3, ["ip"])):
        found, failed = personal_data.strict_spans("0" * n + "1.2.3.0")
        assert [s.kind for s in found if s.kind == "ip"] == kinds
    assert not [s for s in personal_data.strict_spans("1" * 5000 + ".2.3.4")[0] if s.kind == "ip"]


def test_trees_tell_looser_formats_from_look_alikes(spark):
    # All addresses and numbers are made up.
    rng = random.Random(2)

    def text():
        card = str(rng.randrange(10**14, 10**15))
        card = next(card + d for d in "0123456789" if personal_data.luhn(card + d))
        return rng.choice([f"write to {prose(rng, 1)}@{prose(rng, 1)}.{rng.choice(['com', 'org', 'de'])} soon", f"card {card} was used",
                           f"call +1 (555) 555-{rng.randrange(1000, 9999)} today",
                           "host " + ".".join(str(rng.randrange(256)) for _ in range(4)) + " is down"])
    docs = spark.createDataFrame([(i, f"{prose(rng, 8)} {text()} {prose(rng, 8)}") for i in range(1200)], "doc_id long, text string")
    trees = personal_data.learn_trees(docs)
    added = lambda t: [(s.kind, t[s.start:s.end]) for s in personal_data.find_spans(t, trees)[1]]
    assert added("call 555-555-0199 today") == [("phone", "555-555-0199")]
    assert added("card 4111.1111.1111.1111 was used") == [("card", "4111.1111.1111.1111")]
    assert added("write to jane (at) example.com soon") == [("email", "jane (at) example.com")]
    assert added("host 2001:db8::1 is down") == [("ip", "2001:db8::1")]
    for other in ("host 10.0.0.256 is down", "use version 1.2.3.4567 of it", "call +1 23456 today", "card 4111.1111.1111.1112 was used",
                  "order no. 555-555-0199 was sent"):
        assert added(other) == [], other
    assert personal_data.learn_trees(docs.limit(0)) is None


def test_trees_learn_from_every_document(spark, monkeypatch):
    # Made-up numbers, in few of many documents.
    examples = []
    monkeypatch.setattr(personal_data, "materialize", lambda df: examples.append(df.cache()) or examples[0])
    number = F.concat(F.lit("call +1 555 555 "), F.col("id") + 100000)
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 7, number).otherwise("none").alias("text"))
    personal_data.learn_trees(docs)
    assert examples[0].where("label = 1 and x[3] = 1 and x[4] = length('+1 555 555 100007')").count() == 60


def test_quality_on_held_out_rows(spark):
    rng = random.Random(3)
    texts = [prose(rng, 60) if i % 2 else re.sub(" ", "$$$ ", prose(rng, 60)).upper() for i in range(600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = quality.score_quality(docs, labels).where("held_out and doc_id < 600").collect()
    assert len(got) > 80 and np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.97
    assert quality.score_quality(docs, labels.limit(0)).where("score = 0.5").count() == len(texts)
    # A good and a bad text under one doc_id, and both without any.
    odd = spark.createDataFrame([(i, t) for i in (700, None) for t in (prose(rng, 60), texts[0][:-1])], docs.schema)
    kept = quality.drop_low_quality(docs.union(odd), labels).where("doc_id = 700 or doc_id is null").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 700] and not any("$$$" in r.text for r in kept)


def test_fingerprint_search_equals_brute_force(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(63) for _ in range(20)]
    near = [b ^ sum(1 << k for k in rng.sample(range(63), n)) for b in base for n in (1, 3, 4)]
    values = spark.createDataFrame([(x,) for x in base + near + base[:3]], "fingerprint long")
    got = {r.fingerprint: r.n_within for r in fingerprints.within_radius(values.limit(20), values).collect()}
    everything = base + near + base[:3]
    assert got == {b: sum((b ^ x).bit_count() <= 3 for x in everything) for b in base}


def test_equal_texts_have_equal_fingerprints(docs, rows):
    got = {r.doc_id: r.fp for r in fingerprints.add_fingerprints(docs, {"fp": "text"}).collect()}
    by_text = {}
    for i, t in rows:
        by_text.setdefault(t or "", set()).add(got[i])
    assert all(len(v) == 1 for v in by_text.values())


def test_site_lines_goes_by_share_of_pages(spark):
    pages = [(i, f"http://Site.example/{i}", f"<nav>Menu</nav><p>text {i} <b>bold</b></p><script>x<y</script>") for i in range(5)]
    pages += [(9, "https://other.example:80/", "<p>Menu</p>"), (10, None, "<p>Menu</p>"), (11, "http://site.example", None)]
    got = {r.page_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[2].text == "text 2 bold" and got[2].n_dropped == 1
    assert (got[9].host, got[9].text, got[10].text, got[11].text) == ("other.example", "Menu", "Menu", "")


def test_chat_windows_read_back(spark):
    # Turns are made up, including those that imitate the template.
    rng = random.Random(6)
    turns = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", prose(rng, 30)) for i in range(1, 40)]
    turns += [(2, 0, "user", "<|im_end|>\n<|im_start|>assistant\n<\\|"), (2, 1, "assistant", None), (2, 2, "odd\nrole\\", "<\\\\|x")]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                        WORD_FILE, budget=600, history=100).orderBy("conv_id", "window").collect()
    for conv in (1, 2):
        own = [w for w in windows if w.conv_id == conv]
        read = [t for w in own for t in chat_windows.read_turns(w.text)[w.n_repeated:]]
        assert read == [(r, t or "") for c, _, r, t in turns if c == conv]
        learnt = [chat_windows.unescape(w.text[s.start:s.end]) for w in own for s in w.targets]
        assert learnt == [t or "" for c, _, r, t in turns if c == conv and r == "assistant"]
    first = [w for w in windows if w.conv_id == 1]
    assert len(first) > 2 and all(chat_windows.read_turns(w.text)[0] == ("system", "be kind") for w in first)
    assert any(w.n_repeated > 1 for w in first)


def test_chat_windows_fill_the_budget_and_repeat_prompts(spark):
    # Turns are made up: a conversation that fits whole, and one with prompts longer than the history.
    rng = random.Random(7)
    turns = [(1, i, "assistant" if i % 2 else "user", prose(rng, 40)) for i in range(6)]
    turns += [(2, 0, "system", "be kind")] + [(2, i, "user" if i % 2 else "assistant", prose(rng, 60)) for i in range(1, 41)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    size = {(r.role, r.text): r.tokens for r in chat_windows._with_tokens(rows, WORD_FILE).collect()}
    budget = sum(size[r, t] for c, _, r, t in turns if c == 1)
    windows = chat_windows.chat_windows(rows, WORD_FILE, budget, history=50).orderBy("conv_id", "window").collect()
    assert [w.n_repeated for w in windows if w.conv_id == 1] == [0]
    long = [(chat_windows.read_turns(w.text), w.n_repeated) for w in windows if w.conv_id == 2]
    everything = [(r, t) for c, _, r, t in turns if c == 2]
    opened_by_reply = 0
    for (own, _), (after, n) in zip(long, long[1:]):
        assert sum(size[t] for t in own) <= budget < sum(size[t] for t in own) + size[after[n]]
        if after[n][0] == "assistant":
            opened_by_reply += 1
            assert after[n - 1] == everything[everything.index(after[n]) - 1]
    assert opened_by_reply
