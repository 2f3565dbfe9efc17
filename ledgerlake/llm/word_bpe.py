"""Byte-pair encoding with word ends: many words at once, each with a segment tree of pair ranks.

The vocabulary file is a `tokenizers` JSON whose words are lower-cased, split into letters,
single digits and other signs, mapped byte by byte, and merged up to a `</w>` end mark.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.tables import text_slices

_NONE = np.int64(2**62)
#: Distinct words whose ids a Python process remembers before it starts afresh.
_REMEMBERED = 400_000
_SPACE, _LETTER, _NUMBER, _SIGN, _UNSEEN = range(5)
#: Endings that the split pattern sets apart after a single apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens: list[str] = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = _byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols])
        self._last = np.array([vocab[s + "</w>"] for s in symbols])
        self._width = len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in merges])
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._merged = np.array([vocab[a + b] for a, b in merges])
        library = Tokenizer.from_file(path)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._forget()

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """How the vocabulary's own split pattern treats each character; asked once for each."""
        kinds = self._kinds[codes]
        if (unseen := kinds == _UNSEEN).any():
            for c in np.unique(codes[unseen]).tolist():
                beside = [[span for _, span in self._splitter.pre_tokenize_str(x + chr(c))] for x in "a!"]
                self._kinds[c] = (_SPACE if beside[0] == [(0, 1)] else _LETTER if beside[0] == [(0, 2)]
                                  else _SIGN if beside[1] == [(0, 2)] else _NUMBER)
            kinds = self._kinds[codes]
        return kinds

    # Words of a text

    def _normal(self, text: str) -> str:
        # Below U+0300 nothing composes, and lower-casing is all that the normaliser does.
        return text.lower() if text.isascii() or max(text) < "\u0300" else self._normalizer.normalize_str(text)

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All words as UTF-8, and the n + 1 offsets of the texts in them."""
        normal = [t.lower() for t in texts]
        joined = "\n".join(normal)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if len(codes) and codes.max() >= 0x300:
            normal = [self._normal(t) for t in texts]
            joined = "\n".join(normal)
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        firsts = np.cumsum([0, *(len(t) + 1 for t in normal)])
        if not len(codes):
            return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
        kinds = self._kinds_of(codes)
        solid = kinds != _SPACE
        starts = solid.copy()
        starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        self._split_endings(codes, kinds, starts)
        at = np.flatnonzero(starts)
        size = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        data = np.frombuffer(joined.encode(), np.uint8)[np.repeat(solid, size)]
        lengths = np.add.reduceat(size * solid, at) if len(at) else np.empty(0, np.int64)
        offsets = np.zeros(len(at) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words, np.searchsorted(at, firsts)

    @staticmethod
    def _split_endings(codes: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> None:
        marks = np.flatnonzero((codes == 39) & starts)
        end = len(codes)
        for ending in _ENDINGS:
            hit = marks[marks + len(ending) < end]
            for i, c in enumerate(ending, 1):
                hit = hit[codes[hit + i] == ord(c)]
            starts[hit + 1] = False
            rest = hit[hit + len(ending) + 1 < end] + len(ending) + 1
            starts[rest[kinds[rest] != _SPACE]] = True

    # Merges

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; _NONE for pairs that don't merge."""
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._order[at], _NONE)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge the symbols in each row (-1: none, at the end); dead places become -1.

        Each row has a segment tree over its pairs. A leaf holds rank * width + place, so the root
        is the leftmost pair of the lowest rank. A merge changes three leaves and their ancestors."""
        n, width = ids.shape
        ids = np.concatenate([ids, np.full((n, 1), -1)], axis=1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.maximum(np.arange(-1, width), 0), (n, 1))
        places = np.arange(width)
        tree = np.full((n, 2 * width), _NONE)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks < _NONE, ranks * width + places, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, -1, 2).min(axis=2)
            level //= 2
        ids_, after_, before_, tree_ = (x.reshape(-1) for x in (ids, after, before, tree))
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            flat, trunk = rows * (width + 1), rows * (2 * width)
            rank, i = np.divmod(tree_[trunk + 1], width)
            gone = after_[flat + i]
            then, prior = after_[flat + gone], before_[flat + i]
            new = self._merged[rank]
            ids_[flat + i], ids_[flat + gone] = new, -1
            after_[flat + i] = then
            before_[flat + then] = i
            right = self._ranks(new, ids_[flat + then])
            left = self._ranks(np.where(prior < i, ids_[flat + prior], -1), new)
            tree_[trunk + width + gone] = _NONE
            tree_[trunk + width + i] = np.where(right < _NONE, right * width + i, _NONE)
            has = prior < i
            tree_[(trunk + width + prior)[has]] = np.where(left < _NONE, left * width + prior, _NONE)[has]
            nodes = np.concatenate([gone, i, prior]) + width
            trunk3 = np.concatenate([trunk] * 3)
            while nodes[0] > 1:
                nodes >>= 1
                below = trunk3 + 2 * nodes
                tree_[trunk3 + nodes] = np.minimum(tree_[below], tree_[below + 1])
            rows = rows[tree_[trunk + 1] < _NONE]
        return ids[:, :-1]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        counts = np.zeros(len(words), np.int64)
        parts = []
        width = 1
        while len(sizes) and width < 2 * sizes.max():
            own = np.flatnonzero((sizes <= width) & (sizes > width // 2 if width > 4 else sizes > 0) & (counts == 0))
            step = max(1, (1 << 16) // width)
            for some in (own[k:k + step] for k in range(0, len(own), step)):
                place = np.arange(width)
                inside = place < sizes[some, None]
                letters = data[np.minimum(offsets[some, None] + place, len(data) - 1)]
                ids = np.where(place == sizes[some, None] - 1, self._last[letters], self._inner[letters])
                ids = np.where(inside, ids, -1)
                ids = self._merge(ids) if width > 1 else ids
                live = ids >= 0
                counts[some] = live.sum(axis=1)
                parts.append((some, ids[live]))
            width *= 2
        at = np.zeros(len(words) + 1, np.int64)
        np.cumsum(counts, out=at[1:])
        out = np.empty(at[-1], np.int32)
        for some, ids in parts:
            out[_spread(at[some], counts[some])] = ids
        return out, counts

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._begins, self._counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Place of each distinct word among the remembered ones; new words are encoded first."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        places = pc.fill_null(pc.index_in(words, self._known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new := np.flatnonzero(places < 0)):
            added = words.take(pa.array(new))
            ids, counts = self._encode_words(added)
            places[new] = np.arange(len(self._known), len(self._known) + len(new))
            self._known = pa.concat_arrays([self._known, added])
            self._begins = np.concatenate([self._begins, len(self._ids) + np.cumsum(counts) - counts])
            self._counts = np.concatenate([self._counts, counts])
            self._ids = np.concatenate([self._ids, ids])
        return places

    # Texts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the n + 1 offsets of the texts in them."""
        marked = [i for i, t in enumerate(texts) if "<|" in t and self._special.search(t)]
        if marked:
            return self._encode_marked(texts, set(marked))
        words, firsts = self._words(texts)
        if not len(words):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        coded = words.dictionary_encode()
        which = self._look_up(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self._counts[which]
        ends = np.zeros(len(which) + 1, np.int64)
        np.cumsum(counts, out=ends[1:])
        return self._ids[_spread(self._begins[which], counts)], ends[firsts.clip(0, len(which))]

    def _encode_marked(self, texts: list[str], marked: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Texts that hold special tokens are cut there; the parts count as texts of their own."""
        parts = [self._special.split(t) if i in marked else [t] for i, t in enumerate(texts)]
        ids, at = self.encode(["" if k % 2 else p for own in parts for k, p in enumerate(own)])
        out, sizes, j = [], [], 0
        for own in parts:
            pieces = []
            for k, p in enumerate(own):
                pieces.append(np.array([self.special[p]], np.int32) if k % 2 else ids[at[j]:at[j + 1]])
                j += 1
            out += pieces
            sizes.append(sum(map(len, pieces)))
        return np.concatenate(out), np.cumsum([0, *sizes])

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings, special ones included, joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... up to counts[0] values, then those of begins[1], and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a file, built once in each Python process."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids array<int>. Null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, size=3 << 20):
            ids, at = load(vocabulary).encode(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))],
                names=["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces), decoded_sha256. Null
    texts count as empty; repeated rows give repeated rows; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        numbers = [str(i) for i in range(len(bpe.tokens))]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for b in text_slices(batches, size=3 << 20):
            ids, at = bpe.encode(b.column("text").to_pylist())
            own = [ids[i:j].tolist() for i, j in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(np.diff(at), pa.int64()),
                 pa.array([digest(" ".join([numbers[i] for i in x])) for x in own], pa.string()),
                 pa.array([digest(bpe.decode(x)) for x in own], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
