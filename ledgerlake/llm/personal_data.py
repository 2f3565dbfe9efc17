"""Personal data in texts: strict formats, and looser ones that boosted trees select.

Strict formats are always found: e-mail and IP addresses, card numbers that pass the Luhn check,
and international phone numbers. Generators with high recall propose more spans, which may overlap:
near misses of the strict formats, written-out e-mail addresses, IPv6 addresses, phone numbers
without a country code and cards with other separators. Boosted trees score a proposal by its
format and its surroundings. They learn from three quarters of all documents: from strict finds, from
the same finds written in looser formats, from near misses, and from versions, order numbers and other
look-alikes put in their place. The other documents set a threshold for each kind that keeps the wanted
precision.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize, text_slices

KINDS = ("email", "ip", "card", "phone")
#: Share of right spans among those that the trees may select.
PRECISION = 0.98
#: Thresholds are multiples of 1 / STEPS.
STEPS = 1000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]|\bat\b) ?[\w-]{1,63}"
                    r"(?: ?(?:\.|\(dot\)|\[dot\]|\bdot\b) ?[\w-]{1,63}){1,5}", re.I)
#: What makes an address written out, in lower case.
_SPELT_MARKS = "(at)", "[at]", "(dot)", "[dot]", " dot "
#: All eight groups, or fewer with one `::` for those left out.
_IP6 = re.compile(r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                  r"|(?!:{0,2}(?:[0-9A-Fa-f]{1,4}::?){7}[0-9A-Fa-f])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?"
                  r"::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_PARTED_CARD = re.compile(r"(?<![0-9./_])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9./_])")
_HINTS = re.compile(r"mail|phone|\btel\b|call|card|\bip\b|address|contact", re.I)
#: What such numbers are where they are no personal data.
_OTHER_NUMBERS = "order no. ", "invoice ", "version ", "part no. ", "ref. ", "serial "
_OTHER = re.compile(r"order|invoice|version|release|\bpart\b|\bref\b|serial|\bno\.", re.I)
_AT_OR_DOT = re.compile(r"[(\[](?:at|dot)[)\]]", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in a strict format, and those that have its shape but fail its check."""
    found: list[Span] = []
    failed: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(Span("email", start, last := domain.end()))
        at = text.find("@", last if domain else at + 1)
    for m in _IP.finditer(text):
        right = all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))
        (found if right else failed).append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        (found if 12 <= len(digits) <= 19 and luhn(digits) else failed).append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        (found if 9 <= len(_digits(m[0])) <= 15 else failed).append(Span("phone", *m.span()))
    return sorted(found, key=_place), failed


def _place(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def loose_spans(text: str) -> list[Span]:
    """Spans that may be personal data in a format that the strict rules do not take."""
    low = text.lower()
    spans = [Span("email", *m.span()) for m in _SPELT.finditer(text)] if any(m in low for m in _SPELT_MARKS) else []
    spans += [Span("ip", *m.span()) for m in _IP6.finditer(text)] if "::" in text or text.count(":") >= 7 else []
    spans += [Span("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    return spans + [Span("card", *m.span()) for m in _PARTED_CARD.finditer(text)]


def span_features(text: str, span: Span) -> list[float]:
    """Numbers on the format of a span and on what stands around it."""
    own, before, after = text[span.start:span.end], text[max(0, span.start - 40):span.start], text[span.end:span.end + 40]
    digits = _digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    parts = [int(g[:6]) for g in re.findall(r"[0-9]+", own)] or [0]
    around = before + after
    last_word = re.search(r"[^\W\d_]*$", own)[0]
    return [*(float(span.kind == k) for k in KINDS), len(own), len(digits), len(groups), max(groups), min(groups),
            min(max(parts), 1000), float(len(digits) > 1 and luhn(digits)), float(before[-1:].isalnum()),
            float(after[:1].isalnum()), sum(map(str.isdigit, around)) / (len(around) + 1), float(bool(_HINTS.search(before))),
            float(bool(_OTHER.search(before[-20:]))), float(":" in own), len(_AT_OR_DOT.findall(own)), len(last_word)]


def rewritten(text: str, span: Span) -> Iterator[tuple[str, Span, float]]:
    """A strict find in looser formats (1) and look-alikes (0), each within the text around the find."""
    own, before, after = text[span.start:span.end], text[max(0, span.start - 40):span.start], text[span.end:span.end + 40]
    rng = random.Random(own)
    digits = _digits(own)
    right, wrong, elsewhere = [], [], []
    if span.kind == "email":
        user, domain = own.split("@")
        right = [f"{user} (at) {domain}", f"{user} [at] {domain.replace('.', ' [dot] ')}", f"{user} at {domain.replace('.', ' dot ')}"]
        words = re.findall(r"[^\W\d_]+", before + " " + after) or ["it"]
        wrong = ["{} at {} dot {}".format(*rng.choices(words, k=3)), "{} at {}. {}".format(*rng.choices(words, k=3))]
    elif span.kind == "ip":
        groups = [f"{rng.randrange(2**16):x}" for _ in range(8)]
        right = [":".join(groups), f"2001:{groups[0]}::{groups[1]}"]
        front = ".".join(str(rng.randrange(256)) for _ in range(3))
        wrong = [f"{front}.{rng.randrange(256, 1000)}", "::".join("".join(rng.choices("abcdef", k=4)) for _ in range(2))]
        elsewhere = [f"{rng.randrange(20)}.{rng.randrange(20)}.{rng.randrange(20)}.{rng.randrange(1000, 10000)}"]
    elif span.kind == "card" and len(digits) == 16:
        mark, last = rng.choice("._/"), (int(digits[-1]) + rng.randrange(1, 10)) % 10  # another last digit fails the check
        right, wrong = ([mark.join(d[i:i + 4] for i in range(0, 16, 4))] for d in (digits, f"{digits[:-1]}{last}"))
    elif span.kind == "phone":
        a, b, c = (f"{rng.randrange(10**n):0{n}}" for n in (3, 3, 4))
        right = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"]
        wrong, elsewhere = [f"+{a[0]} {b}{c[:2]}"], right
    for label, forms, lead in ((1.0, right, False), (0.0, wrong, False), (0.0, elsewhere, True)):
        for form in forms:
            start = before + rng.choice(_OTHER_NUMBERS) if lead else before
            yield start + form + after, Span(span.kind, len(start), len(start) + len(form)), label
            if span.kind == "card" and "." in form:  # proposed as an IP address too
                yield start + form + after, Span("ip", len(start), len(start) + len(form)), 0.0


class Trees(NamedTuple):
    """Boosted trees as nested tuples (feature, threshold, left, right), and the score to reach for each kind."""
    weights: list[float]
    roots: list
    thresholds: dict[str, float]

    def score(self, x: list[float]) -> float:
        margin = 0.0
        for weight, node in zip(self.weights, self.roots, strict=True):
            while isinstance(node, tuple):
                node = node[2] if x[node[0]] <= node[1] else node[3]
            margin += weight * node
        return 1 / (1 + math.exp(-2 * margin))


def _nested(node):  # a node of Spark's tree
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def learn_trees(docs: DataFrame, precision: float = PRECISION) -> Trees | None:
    """Boosted trees from the strict finds, their looser forms and their look-alikes in all documents.

    A quarter of the documents, chosen by a hash of the text, sets the thresholds; a kind that never
    reaches the precision there is never added. None where there are no right or no wrong examples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            rows, labels, late = [], [], []
            for text in b.column("text").to_pylist():
                for label, spans in zip((1.0, 0.0), strict_spans(text), strict=True):
                    # single numbers of a few digits resemble nothing; they would only fill the table
                    own = [s for s in spans if label or s.end - s.start >= 7]
                    rows += [span_features(text, s) for s in own]
                    labels += [label] * len(own)
                    for around, s, other in (r for s in own if label for r in rewritten(text, s)):
                        rows.append(span_features(around, s))
                        labels.append(other)
                late += [zlib.crc32(text.encode()) % 4 == 0] * (len(rows) - len(late))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64()),
                                              pa.array(late, pa.bool_())], names=["x", "label", "late"])
    rows = materialize(docs.select("text").mapInArrow(run, "x array<double>, label double, late boolean"))
    rows = rows.select(array_to_vector("x").alias("features"), "x", "label", "late")
    early = rows.where("not late")
    if early.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=7).fit(early)
    trees = Trees(list(model.treeWeights), [_nested(t._call_java("rootNode")) for t in model.trees], {})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("x").to_pylist()
            steps = [math.floor(trees.score(v) * STEPS) for v in x]
            yield pa.RecordBatch.from_arrays([pa.array([v.index(1.0) for v in x], pa.int32()), pa.array(steps, pa.int32()),
                                              b.column("label")], names=["kind", "step", "label"])
    # At most STEPS / 2 rows a kind, however many examples there are.
    scored = (rows.where("late").select("x", "label").mapInArrow(score, "kind int, step int, label double")
              .where(F.col("step") >= STEPS // 2).groupBy("kind", "step").agg(F.sum("label").alias("right"), F.count("*").alias("n")))
    totals = {kind: [0.0, 0] for kind in KINDS}
    for r in sorted(scored.collect(), key=lambda r: -r.step):
        total = totals[KINDS[r.kind]]
        total[0] += r.right
        total[1] += r.n
        if total[0] >= precision * total[1]:
            trees.thresholds[KINDS[r.kind]] = r.step / STEPS
    return trees


def find_spans(text: str, trees: Trees | None) -> tuple[list[Span], list[Span]]:
    """Strict spans, and the spans that the trees add; added ones overlap no other span."""
    found, failed = strict_spans(text)
    added: list[Span] = []
    if trees:
        taken: list[tuple[int, int]] = []  # stretches of text under a span, apart and in order
        for s in found:
            if taken and s.start < taken[-1][1]:
                taken[-1] = taken[-1][0], max(taken[-1][1], s.end)
            else:
                taken.append((s.start, s.end))
        scored = [(trees.score(span_features(text, s)), s) for s in [*loose_spans(text), *failed] if s.end - s.start >= 7]
        for score, s in sorted(scored, reverse=True):
            at = bisect_left(taken, (s.end,))
            if score >= trees.thresholds.get(s.kind, math.inf) and not (at and taken[at - 1][1] > s.start):
                added.append(s)
                taken.insert(at, (s.start, s.end))
    return found, added


def personal_data(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns doc_id and spans, an array of (kind, start, end, strict) by start; positions count
    characters, the end is exclusive. Null texts count as empty; repeated rows give repeated rows;
    other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])
        for b in text_slices(batches):
            out = []
            for text in b.column("text").to_pylist():
                found, added = find_spans(text, trees)
                both = [(*s, True) for s in found] + [(*s, False) for s in added]
                out.append([dict(zip(("kind", "start", "end", "strict"), s, strict=True))
                            for s in sorted(both, key=lambda s: (s[1], KINDS.index(s[0])))])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(out, pa.list_(kind))], names=["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>")


def redact(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as [EMAIL].

    Overlapping spans become one, named for the first. All other columns stay; a column n_chars is
    counted anew; null texts stay null."""
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, last = [], 0
        for kind, start, end in sorted(sum(find_spans(text, trees), []), key=_place):
            if start >= last:
                out += [text[last:start], f"[{kind.upper()}]"]
            last = max(last, end)
        return "".join(out) + text[last:] if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(k, 1000) for whole in batches for k in range(0, len(whole), 1000)):
            at = b.schema.get_field_index("text")
            texts = pa.array([clean(t.as_py()) for t in b.column(at)], b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(b.columns)], schema=b.schema)
    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out
