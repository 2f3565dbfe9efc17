"""Chat training texts in windows of whole turns within a token budget.

A conversation within the budget is one window. A longer one is cut where the next turn no longer
fits. Each further window holds the conversation's system turn, the prompt of a reply that opens
it, some history, and as many turns of its own as the budget then leaves. Only its own assistant
texts are targets, so each is learnt once. The template marks turns with control strings, which are
escaped inside texts and roles and can be read back exactly.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import materialize, text_slices
from ledgerlake.llm.word_bpe import load

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that the template adds to a turn, and turns whose tokens are summed at once.
TURN_TOKENS, BLOCK = 5, 256

_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """No `<|` remains; the backslash added to each `<|`, `<\\|`, ... can be taken away again."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str, bool]]) -> tuple[str, list[dict[str, int]]]:
    """Text of (role, text, is target) turns, and the places of the targets in it."""
    out, size, targets = [], 0, []
    for role, text, target in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if target:
            targets.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(out), targets


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _with_tokens(turns: DataFrame, vocabulary: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            _, at = load(vocabulary).encode(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.diff(at) + TURN_TOKENS)], names=[*b.schema.names, "tokens"])
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text")
    return rows.mapInArrow(run, "conv_id long, turn long, role string, text string, tokens long")


class _Turn(NamedTuple):
    end: int
    tokens: int


def _repeated(prompt: _Turn | None, recent: deque[_Turn], room: int) -> list[_Turn]:
    """The prompt, if any, and the latest turns that fit into `room` tokens with it."""
    out = [prompt] if prompt else []
    spare = room - sum(t.tokens for t in out)
    for turn in reversed(recent):
        if turn != prompt:
            if turn.tokens > spare:
                break
            out.append(turn)
            spare -= turn.tokens
    return out


def _places(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """The windows that hold each turn: conv_id, end, window, repeated.

    turns: conv_id, end (running sum of tokens), tokens, role. One task goes through these numbers
    of a conversation in order and remembers only the latest turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = used = size = 0
        system = prompt = None
        recent: deque[_Turn] = deque()
        for b in batches:
            out = []
            for conv, end, tokens, role in zip(*(c.to_pylist() for c in b.columns), strict=True):
                turn = _Turn(end, tokens)
                if end == tokens:  # the first turn of a conversation
                    window = used = size = 0
                    system, prompt = turn if role == "system" else None, None
                    recent.clear()
                elif used + tokens > budget:
                    window += 1
                    always = [system] if system else []
                    used = sum(t.tokens for t in always)
                    again = always + _repeated(prompt if role == "assistant" else None, recent,
                                               min(history, budget - used - tokens))
                    used = sum(t.tokens for t in again)
                    out += [(conv, t.end, window, True) for t in again]
                out.append((conv, end, window, False))
                used += tokens
                if turn != system:
                    prompt = prompt if role == "assistant" else turn
                    recent.append(turn)
                    size += tokens
                    while size > history:
                        size -= recent.popleft().tokens
            columns = zip(*out, strict=True) if out else [[]] * 4
            types = pa.int64(), pa.int64(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["conv_id", "end", "window", "repeated"])
    return (turns.select("conv_id", "end", "tokens", "role").repartition("conv_id").sortWithinPartitions("conv_id", "end")
            .mapInArrow(run, "conv_id long, end long, window long, repeated boolean"))


def chat_windows(turns: DataFrame, vocabulary: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of every conversation (rows conv_id, turn, role, text).

    Returns conv_id, window, text, targets (start and end of each text to learn, in characters) and
    n_repeated (turns at the head that other windows hold too). Turns are never cut: a window exceeds
    the budget only where the system turn, the prompt and one turn do not fit together. The prompt of
    a reply is the last turn before it that is not the assistant's; it is repeated at any length, other
    turns only up to `history` tokens. Turns are ordered by turn, then role and text; repeated rows are
    turns of their own. Null roles and texts count as empty; other columns are ignored.

    Running sums are made in blocks of turns and then over blocks, so that the texts of a conversation
    with a large share of all rows are spread out; no task gathers the texts of more than one window."""
    order = ["turn", "role", "text"]
    rows = materialize(_with_tokens(turns, vocabulary).withColumn("block", F.floor(F.col("turn") / BLOCK)))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("sum")
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), before.alias("before"))
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = (rows.withColumn("end", F.sum("tokens").over(within))
              .join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
              .withColumn("end", F.col("end") + F.col("before")).drop("c", "b", "before", "block"))
    summed = materialize(summed)

    places = _places(summed, budget, history).withColumnsRenamed({"conv_id": "c", "end": "e"})
    row = F.struct("repeated", F.struct("end", "role", "text").alias("turn"))
    grouped = (summed.join(places, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("end") == F.col("e")))
               .groupBy("conv_id", "window").agg(F.collect_list(row).alias("rows")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for b in batches:
            texts, targets, repeated = [], [], []
            for rows in b.column("rows").to_pylist():
                rows = sorted(rows, key=lambda r: r["turn"]["end"])
                text, places = format_turns([(r["turn"]["role"], r["turn"]["text"],
                                              r["turn"]["role"] == "assistant" and not r["repeated"]) for r in rows])
                texts.append(text)
                targets.append(places)
                repeated.append(sum(r["repeated"] for r in rows))
            yield pa.RecordBatch.from_arrays(
                [b.column("conv_id"), b.column("window"), pa.array(texts, pa.string()),
                 pa.array(targets, pa.list_(place)), pa.array(repeated, pa.int64())],
                names=["conv_id", "window", "text", "targets", "n_repeated"])
    return grouped.mapInArrow(run, "conv_id long, window long, text string, "
                                   "targets array<struct<start: long, end: long>>, n_repeated long")
