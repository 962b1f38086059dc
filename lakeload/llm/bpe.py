"""Byte-pair encoding and decoding with the tables of a public tokenizer file."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import slices

#: How byte-level tokenizers cut a text into pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece always starts at a space before a visible character, so texts can be cut there.
#: Chunks that a worker remembers, about 60 MB; the bound does not change results.
CACHED_CHUNKS = 250_000
_CHUNK = re.compile(r" (?=\S)")


def _byte_letters() -> dict[str, str]:
    """The letters that stand for bytes in vocabulary files, each with its Latin-1 character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class BytePairVocabulary:
    """Exact byte-pair merges in linear time by backtracking over longest matches.

    A token is known by its merge rank; bytes come first. The encoder takes the longest
    token that matches, accepts it only if merging could have left it beside the token
    before (``compatible``), and otherwise tries shorter tokens or steps back.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = _byte_letters()

        def raw(token: str) -> str:
            return "".join(letters[c] for c in token)

        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        names = [c for c in letters if c in vocab]
        self.texts = [letters[c] for c in names]
        rank = {t: i for i, t in enumerate(self.texts)}
        self.left, self.right = list(range(len(names))), list(range(len(names)))
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in pairs:
            whole, new = raw(a + b), len(self.texts)
            self.merged[rank[raw(a)], rank[raw(b)]] = rank.setdefault(whole, new)
            if rank[whole] == new:
                names.append(a + b)
                self.texts.append(whole)
                self.left.append(rank[raw(a)])
                self.right.append(rank[raw(b)])
        self.lengths = [len(t) for t in self.texts]
        self.packed = [vocab[name].to_bytes(4, "little") for name in names]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), -1) for t in self.texts]
        self.matcher = ahocorasick.Automaton()
        for t, r in rank.items():
            self.matcher.add_word(t, r)
        self.matcher.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the text of ``a`` and ``b`` together would leave these two tokens."""
        known = self._compatible.get((a, b))
        if known is None:
            if len(self._compatible) > 2_000_000:
                self._compatible.clear()
            known = self._compatible[a, b] = self._stays_apart(a, b)
        return known

    def _stays_apart(self, a: int, b: int) -> bool:
        # Undo merges from the latest on; a pair across the border that merges earlier than
        # the merge just undone would have been taken first.
        undone = len(self.texts)
        while True:
            if self.merged.get((a, b), undone) < undone:
                return False
            if a > b and self.left[a] != a or self.left[b] == b:
                if self.left[a] == a:
                    return True
                undone, a = a, self.right[a]
            else:
                undone, b = b + 1, self.left[b]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as little-endian unsigned 32-bit integers."""
        piece = piece.encode("utf-8").decode("latin-1")
        known, packed = self._compatible, self.packed
        found = [rank for _, rank in self.matcher.iter_long(piece)]
        for pair in zip(found, found[1:]):
            ok = known.get(pair)
            if not (self.compatible(*pair) if ok is None else ok):
                found = self._backtrack(piece)
                break
        return b"".join([packed[rank] for rank in found])

    def _backtrack(self, piece: str) -> list[int]:
        """The one sequence of tokens in which all neighbours are compatible."""
        lengths, longest = self.lengths, [0] * len(piece)
        for end, rank in self.matcher.iter(piece):
            longest[end - lengths[rank] + 1] = rank  # matches come by their end, so the longest is last
        dead, found, at, rank = bytearray(len(piece) + 1), [], 0, longest[0]
        while at < len(piece):
            end = at + lengths[rank]
            if not dead[end] and (not found or self.compatible(found[-1], rank)):
                found.append(rank)
                at = end
                if at < len(piece):
                    rank = longest[at]
            elif self.shorter[rank] >= 0:
                rank = self.shorter[rank]
            else:
                dead[at] = 1
                rank = found.pop()
                at -= lengths[rank]
        return found


class TokenTexts:
    """The bytes of all tokens in a row, with an offset table: all that decoding needs."""

    def __init__(self, spec: str):
        model, letters = json.loads(spec), _byte_letters()
        texts = {i: "".join(letters[c] for c in token).encode("latin-1") for token, i in model["model"]["vocab"].items() if all(c in letters for c in token)}
        texts |= {t["id"]: t["content"].encode() for t in model.get("added_tokens", [])}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in parts])])
        self.letters = np.frombuffer(b"".join(parts), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, gathered from the token bytes by an offset table."""
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.letters[at].tobytes().decode("utf-8", errors="replace")


class _SpaceRun(Exception):
    """A text has white space after a space, so single spaces do not cut it into chunks."""


class ChunkCache(dict):
    """Encodes chunks of text on first use and remembers up to ``limit`` of them.

    A chunk is what follows a single space, up to the next one. The cache is keyed by
    chunks without their space, and words inside chunks are remembered as well.
    """

    def __init__(self, vocabulary: BytePairVocabulary, limit: int):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.pieces: dict[str, bytes] = {}
        self.cut = regex.compile(PIECES).findall

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise _SpaceRun
        if chunk.isalpha():
            ids = self.piece(" " + chunk)
        elif chunk[-1] in ".,!?;:" and chunk[:-1].isalpha():
            ids = self.piece(" " + chunk[:-1]) + self.piece(chunk[-1])
        else:
            ids = self.encode(" " + chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.vocabulary.encode_piece(piece)
            if len(piece) <= 64:
                if len(self.pieces) >= self.limit:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def encode(self, chunk: str) -> bytes:
        return b"".join(map(self.piece, self.cut(chunk)))

    def encode_text(self, text: str) -> bytes:
        """Packed ids of a whole text; special tokens written in it count as such."""
        for content, number in self.vocabulary.special.items():
            if content in text:
                parts = text.split(content)
                return number.to_bytes(4, "little").join(map(self.encode_text, parts))
        first, *others = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, others))
        except _SpaceRun:
            first, *others = _CHUNK.split(text)
            return self.encode(first) + b"".join(map(self.__getitem__, others))


@functools.lru_cache(maxsize=1)
def worker_cache(vocabulary: str, limit: int) -> ChunkCache:
    """The cache of this Python worker; it lives on between tasks."""
    return ChunkCache(BytePairVocabulary(vocabulary), limit)


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", *, cache_chunks: int = CACHED_CHUNKS
) -> DataFrame:
    """Encode every whole text with a byte-level BPE vocabulary.

    ``vocabulary`` is the content of a tokenizer JSON file (a few MB, sent to each worker
    once). Returns ``doc_id`` and ``token_ids``, the ids packed as little-endian unsigned
    32-bit integers: the layout training loaders map into memory. Rows stay where they are;
    nothing is shuffled. Null and empty texts give empty ids; repeated rows are encoded
    each. ``cache_chunks`` bounds a worker's memory, not the result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(sent.value, cache_chunks)
        for batch in batches:
            for part in slices(batch):
                ids = [cache.encode_text(t) if t else b"" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Turn ``token_ids`` back into texts: returns ``doc_id``, ``token_ids`` and ``text``.

    Special tokens are written out. Null ids give a null text and empty ids an empty one;
    ids that the vocabulary lacks raise an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = TokenTexts(sent.value)
        for batch in batches:
            for part in slices(batch):
                texts = [None if x is None else tables.decode(np.frombuffer(x, "<u4")) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"]
                )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(decode, f"doc_id {kind}, token_ids binary, text string")

