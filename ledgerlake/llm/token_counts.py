"""Token counts under a unigram vocabulary, without making the tokens.

Words start at a space. Within a word, an Aho-Corasick automaton lists every vocabulary piece, and
dynamic programming carries the best score and the number of pieces up to each character. Ties and
unknown characters follow the `tokenizers` library: of equal scores the longest last piece wins,
unknown characters cost the lowest score less 10, and a run of them falls back to its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.tables import text_slices

SPACE = "▁"
UNKNOWN = 10.0


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control pieces and single bytes."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class UnigramCounter:
    """Counts the pieces of the best segmentation of each word."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN

    def count(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)  # the longest comes first
        best, counts = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            top, number, single = None, 0, False
            for length, score in ending[end - 1]:
                total = score + best[end - length]
                single |= length == 1
                if top is None or total > top:
                    top, number = total, counts[end - length] + 1
            if not single:
                total = self.unknown + best[end - 1]
                if top is None or total > top:
                    top, number = total, counts[end - 1] + len(word[end - 1].encode())
            best[end], counts[end] = top, number
        return counts[n]


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(vocabulary(path))


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and n_tokens of every whole text; distinct words of a batch are segmented once.

    A text starts with a space unless it has one. Null and empty texts have no tokens; repeated
    rows give repeated rows; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for b in text_slices(batches, size=8 << 20):
            texts = pc.replace_substring(b.column("text"), SPACE, " ")
            full = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
            words = pc.split_pattern(texts, " ")
            coded = words.flatten().dictionary_encode()
            each = np.array([counter.count(SPACE + w) for w in coded.dictionary.to_pylist()], np.int64)
            sums = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(np.where(full, np.diff(sums[ends]), 0), pa.int64())], names=["doc_id", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
