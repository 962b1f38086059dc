"""Language-model scores from n-gram counts held in log-frequency Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import by_key, in_file_order, slices, staged

#: Bits that are set for each level of an n-gram.
PROBES = 7
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Stand before the first word and after the last one of a text.
_START, _END = np.uint64(1), np.uint64(2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all tokens, of the tokens before them, and the number of tokens per text."""
    words = [(t or "").encode().lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    end = int(_END)
    tokens = np.fromiter((h for w in words for h in (*map(xxhash.xxh3_64_intdigest, w), end)), np.uint64, sizes.sum())
    before = np.append(_START, tokens[:-1])[: len(tokens)]
    before[np.cumsum(sizes)[:-1]] = _START
    return tokens, before, sizes


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Names of two neighbouring tokens; 48 bits are enough for a model."""
    return _mixed(before * _ODD + tokens) >> np.uint64(16) << np.uint64(16)


def _part(names: np.ndarray, parts: int) -> np.ndarray:
    """The part of the counts that a name belongs to, by its upper bits."""
    return (names >> np.uint64(65 - parts.bit_length())).astype(np.int64)


@dataclass
class CountFilter:
    """Quantised n-gram counts as set membership.

    A count of level q (q - 1 is its binary logarithm, rounded down) is stored as the entries
    (n-gram, 1) to (n-gram, q) and read by asking for one after the other. Each part of the names has
    a segment of its own, with room for its entries. A level is never reported too low, and rarely
    too high.
    """

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def _walk(names: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        first = _mixed(names + np.uint64(level * int(_ODD) % 2**64))
        return first >> np.uint64(1), _mixed(first + _ODD) >> np.uint64(8)

    @classmethod
    def segment(cls, names: np.ndarray, counts: np.ndarray) -> bytes:
        levels = np.frexp(counts.astype(float))[1]
        size = 8 * (int(levels.sum() * PROBES / 0.69) // 8 + 1)
        filled = np.zeros(size, np.uint8)
        for level in range(1, levels.max(initial=0) + 1):
            first, step = cls._walk(names[levels >= level], level)
            for probe in range(PROBES):
                filled[(first + step * np.uint64(probe)) % np.uint64(size)] = 1
        return np.packbits(filled, bitorder="little").tobytes()

    @classmethod
    def joined(cls, segments: dict[int, bytes], parts: int) -> CountFilter:
        """One filter from the segments of some parts; the others are empty."""
        starts, sizes = np.zeros(parts, np.int64), np.full(parts, 8, np.uint64)
        own = np.fromiter(segments, np.int64, len(segments))
        lengths = np.array([len(s) for s in segments.values()], np.int64)
        starts[own], sizes[own] = 8 * (np.cumsum(lengths) - lengths + 1), 8 * lengths
        return cls(np.frombuffer(b"\0" + b"".join(segments.values()), np.uint8), starts, sizes)

    def counts(self, names: np.ndarray) -> np.ndarray:
        """The count of each n-gram, rounded down to a power of two; 0 for one never counted."""
        part = _part(names, len(self.starts))
        starts, sizes = self.starts[part], self.sizes[part]
        found, left = np.zeros(len(names), np.int64), np.arange(len(names))
        for level in range(1, 64):
            first, step = self._walk(names[left], level)
            for probe in range(PROBES):
                at = starts[left] + ((first + step * np.uint64(probe)) % sizes[left]).astype(np.int64)
                hit = self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
                left, first, step = left[hit], first[hit], step[hit]
            if not len(left):
                break
            found[left] = 1 << (level - 1)
        return found


def _planes(numbers: np.ndarray, low: int = 0) -> bytes:
    """Numbers without their ``low`` lowest bytes, byte by byte: the upper ones compress."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, low:].T.tobytes()


def _numbers(data: bytes, low: int = 0) -> np.ndarray:
    out = np.zeros((len(data) // (8 - low), 8), np.uint8)
    out[:, low:] = np.frombuffer(data, np.uint8).reshape(8 - low, -1).T
    return out.view("<u8").ravel()


_ASKED = "part long, chunk long, names binary, counts binary"


def _asked(batches: Iterator[pa.RecordBatch], parts: int, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The words and pairs of each chunk of texts, with their counts in its training texts.

    One row for each part of the names: words have the parts 0, 1, ..., pairs those after them.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def rows(chunk: int) -> pa.RecordBatch:
        out = []
        learn = np.concatenate([h[2] for h in held])
        for order in (0, 1):
            names = np.concatenate([h[order] for h in held])
            own, (seen, n) = np.unique(names), np.unique(names[learn], return_counts=True)
            counts = np.zeros(len(own), np.int64)
            counts[np.searchsorted(own, seen)] = n
            place = _part(own, parts)
            cuts = np.flatnonzero(np.diff(place)) + 1
            for first, a, b in zip(np.append(0, cuts), np.split(own, cuts), np.split(counts, cuts)):
                out.append((order * parts + int(place[first]), chunk, _planes(a, 2 * order), _planes(b)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["part", "chunk", "names", "counts"])

    last = None
    for part in (part for batch in batches for part in slices(batch, 100)):
        chunks = np.asarray(part.column(0))
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
        for start, end in zip(cuts, cuts[1:]):
            if held and (chunks[start] != last or sum(len(h[0]) for h in held) >= most):
                yield rows(last)
            last = int(chunks[start])
            tokens, before, sizes = _tokens(part.column(2).slice(start, end - start).to_pylist())
            learn = np.asarray(part.column(1).slice(start, end - start).to_numpy(zero_copy_only=False), bool)
            held.append((tokens, _pairs(before, tokens), np.repeat(learn, sizes)))
    if held:
        yield rows(last)


_TOLD = "chunk long, part long, names binary, counts binary, tokens long, words long, once long"


def _told(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one part and tell every chunk those that it asked for.

    Words come back with exact counts, pairs as a segment of the chunk's filter. A row without a
    chunk has the sums over all words.
    """
    for rows in by_key(batches, "part"):
        part, low = rows[0]["part"], 2 * (rows[0]["part"] // parts)
        asked = [_numbers(r["names"], low) for r in rows]
        names, at = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.zeros(len(names), np.int64)
        np.add.at(n, at, np.concatenate([_numbers(r["counts"]) for r in rows]).astype(np.int64))
        by_chunk: dict[int, list[np.ndarray]] = {}
        for row, own in zip(rows, np.split(at, np.cumsum([len(a) for a in asked])[:-1])):
            by_chunk.setdefault(row["chunk"], []).append(own[n[own] > 0])
        out = []
        for chunk, places in by_chunk.items():
            own = np.unique(np.concatenate(places))
            told = (None, CountFilter.segment(names[own], n[own])) if low else (_planes(names[own]), _planes(n[own]))
            out.append((chunk, part, *told, None, None, None))
        if not low:
            out.append((None, part, None, None, int(n.sum()), int((n > 0).sum()), int((n == 1).sum())))
        kinds = [pa.binary() if kind == "binary" else pa.int64() for _, kind in (f.split() for f in _TOLD.split(", "))]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [f.split()[0] for f in _TOLD.split(", ")])


@dataclass
class Model:
    """What is needed to score the texts of one chunk."""

    words: np.ndarray
    counts: np.ndarray
    pairs: CountFilter
    n_tokens: int
    n_words: int
    once: int
    share: float

    def count(self, names: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(names), np.int64)
        place = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        return np.where(self.words[place] == names, self.counts[place], 0)

    def scores(self, texts: list[str | None]) -> list[np.ndarray]:
        """Tokens, tokens seen in training, base score and score of each text."""
        tokens, before, sizes = _tokens(texts)
        n, unseen = self.count(tokens), (self.once + 1) / (self.n_tokens + 2)
        # As many texts begin as end.
        first = self.count(np.where(before == _START, _END, before))
        follows = np.minimum(1, self.pairs.counts(_pairs(before, tokens)) / np.maximum(1, first)) * (first > 0)
        alone = np.where(n > 0, (1 - unseen) * n / max(1, self.n_tokens), unseen)
        base = np.log10((n + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        score = np.log10(self.share * follows + (1 - self.share) * alone)
        starts = np.cumsum(sizes) - sizes
        return [sizes, *(np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64), base, score))]


def _scored(batches: Iterator[pa.RecordBatch], parts: int, totals: tuple[int, int, int], share: float) -> Iterator[pa.RecordBatch]:
    """Score texts, each chunk of which follows the counts that it was told."""
    chunk, told, model = None, [], None
    for part in (part for batch in batches for part in slices(batch, 200)):
        chunks, is_text = np.asarray(part.column(0)), np.asarray(part.column(1)) == 2 * parts
        cuts = [0, *(np.flatnonzero((np.diff(chunks) != 0) | (np.diff(is_text))) + 1), part.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            run = part.slice(start, end - start)
            if chunks[start] != chunk:
                chunk, told, model = chunks[start], [], None
            if not is_text[start]:
                told += run.select(["part", "names", "counts"]).to_pylist()
                continue
            if model is None:
                known = [r for r in told if r["part"] < parts]
                words = np.concatenate([np.empty(0, np.uint64), *(_numbers(r["names"]) for r in known)])
                counts = np.concatenate([np.empty(0, np.uint64), *(_numbers(r["counts"]) for r in known)]).astype(np.int64)
                order, told = np.argsort(words), [r for r in told if r["part"] >= parts]
                pairs = CountFilter.joined({r["part"] - parts: r["counts"] for r in told}, parts)
                model, told = Model(words[order], counts[order], pairs, *totals, share), []
            found = model.scores(run.column("text").to_pylist())
            trained = np.full(run.num_rows, model.n_tokens)
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), *map(pa.array, (*found[:2], trained, *found[2:]))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", *,
    share: float = 0.1, chunk_rows: int = 1024, part_bytes: int = 1 << 26,
) -> DataFrame:
    """Score whole texts with a word-pair model learnt from the rows where ``training`` holds.

    Tokens are words in lower case (ASCII letters, ASCII white space) and one end mark per text.
    A token's probability is ``share`` times its share among the successors of the token before, with
    the count of the pair rounded down to a power of two, plus the rest times its own share of all
    tokens. Tokens never seen count as one, with the probability of all those seen once. So the
    probabilities of all tokens that can follow another add up to 1 at most.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with half a count added) and ``score``
    (log10 probability by the model), one row for each input row.

    The counts of a large corpus fit into no worker. They are added up in parts, one for about
    ``part_bytes`` of text, which get packed names from each chunk of ``chunk_rows`` texts and send back
    what it needs: exact word counts, and a Bloom filter of the levels of its pairs. So every
    count is used, and memory does not grow with the corpus. Null texts count as empty; ids may be
    repeated or null. An empty table gives an empty result.
    """
    rows = in_file_order(docs.withColumn("_learn", F.coalesce(training, F.lit(False))), "_at")
    rows = rows.select(F.floor(F.col("_at") / chunk_rows).alias("chunk"), "_learn", F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(6, (size // part_bytes).bit_length())
    told = staged(
        rows.select("chunk", "_learn", "text").mapInArrow(lambda b: _asked(b, parts), _ASKED)
        .repartition("part").sortWithinPartitions("part").mapInArrow(lambda b: _told(b, parts), _TOLD),
        "counts",
    )
    totals = tuple(x or 0 for x in told.agg(F.sum("tokens"), F.sum("words"), F.sum("once")).first())
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.select("chunk", F.lit(2 * parts).cast("long").alias("part"), "doc_id", "text", *(F.lit(None).cast("binary").alias(c) for c in ("names", "counts")))
    counts = told.where("chunk IS NOT NULL").select("chunk", "part", F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("string").alias("text"), "names", "counts")
    return counts.union(texts).repartition("chunk").sortWithinPartitions("chunk", "part").mapInArrow(
        lambda b: _scored(b, parts, totals, share),
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
