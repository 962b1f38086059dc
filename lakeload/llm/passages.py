"""Repeated passages: word-level suffix trees, one for each group of suffixes that share a prefix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import by_key, slices, staged

#: Words of the prefixes that can name a group; a crowded prefix gives way to the next.
PREFIXES = (2, 4, 8, 16)
#: Windows that one prefix stands for, about.
_SHARE = 16
#: Hash slots in which prefixes of a length are counted. Each task reports so many counts at
#: most; on a corpus that fills all slots, groups are named by the longest prefixes.
_SLOTS = 1 << 14
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of two neighbouring runs of words as one."""
    x = (left * _ODD) ^ (right + (left >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _prefixes(words: list[bytes]) -> list[np.ndarray]:
    """For each length in ``PREFIXES``, the fingerprint of the words from each place on.

    Those that reach beyond a document mean nothing; no window contains them.
    """
    run = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found, length = [], 1
    while length < PREFIXES[-1]:
        run = np.append(_joined(run[:-length], run[length:]), run[-length:])
        length *= 2
        if length in PREFIXES:
            found.append(run)
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.append(np.minimum(values[:-step], values[step:]), values[-step:])
        reach += step
    return values


def _chosen(prefixes: list[np.ndarray], window: int, crowded: np.ndarray) -> np.ndarray:
    """For the window at each place, the prefix that names its group.

    Each place inside the window offers its shortest prefix that is not crowded and ends inside
    it; the smallest fingerprint wins. So equal windows choose alike wherever they stand, and
    neighbouring ones mostly choose the same. Crowded prefixes only win where no other is left.
    """
    best = np.full(len(prefixes[0]), np.iinfo(np.uint64).max)
    free = np.ones(len(best), bool)
    for length, names, full in zip(PREFIXES, prefixes, crowded):
        full = full[(names & np.uint64(crowded.shape[1] - 1)).astype(np.int64)]
        offered = free if length == PREFIXES[-1] else free & ~full
        value = np.where(offered, names >> np.uint64(1) | full.astype(np.uint64) << np.uint64(63), np.iinfo(np.uint64).max)
        best = np.minimum(best, _least(value, window - length + 1))
        free = free & full
    return best


def _batches(batches: Iterator[pa.RecordBatch], words: int = 800_000) -> Iterator[pa.Table]:
    """Documents of about ``words`` words together, whole ones only."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, 100):
            held.append(part)
            size += part.column(1).nbytes // 6
            if size >= words:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _packed(places: np.ndarray) -> bytes:
    """Places as differences, byte by byte, so that they compress well."""
    return np.diff(places.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32).astype(np.int64)


_GROUPED = "key long, batch long, texts binary, size long, copies binary, places binary"


def _grouped(batches: Iterator[pa.RecordBatch], window: int, groups: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut documents into stretches whose windows belong to one group, and send them there.

    A stretch holds all words of its windows. Equal ones of a batch are sent once, with the places
    where they start. A negative key marks the row that stays with the batch: its documents in
    ``texts`` and where they start.
    """
    for count, table in enumerate(_batches(batches)):
        found = [(t or "").encode().split() for t in table["text"].to_pylist()]
        sizes = np.array([len(w) for w in found], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        words = [w for ws in found for w in ws]
        del found
        batch = TaskContext.get().partitionId() << 24 | count
        ids = np.asarray(table["doc_id"]).astype("<i8").tobytes()
        rows = [(-1 - batch, batch, ids, len(ids), None, _packed(starts[:-1]))]
        place = np.arange(len(words))
        place = place[place + window <= np.repeat(starts[1:], sizes)]
        if len(place):
            name = _chosen(_prefixes(words), window, crowded)[place]
            new = np.append(True, (name[1:] != name[:-1]) | (place[1:] > place[:-1] + 1))
            begin, end = place[new], place[np.append(new[1:], True)] + window
            at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
            text = b" ".join(words)
            del words
            stretches = pa.array([text[a:b] for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist())], pa.binary()).dictionary_encode()
            kind, group = np.asarray(stretches.indices), (name[new] & np.uint64(groups - 1)).astype(np.int64)
            order = np.lexsort((begin, kind, group))
            kind, group, begin = kind[order], group[order], begin[order]
            for part in np.split(np.arange(len(group)), 1 + np.flatnonzero(np.diff(group))):
                own, copies = np.unique(kind[part], return_counts=True)
                texts = b"\n".join(stretches.dictionary.take(pa.array(own)).to_pylist())
                packed = pa.compress(texts, codec="zstd", asbytes=True)
                rows.append((int(group[part[0]]), batch, packed, len(texts), _packed(copies), _packed(begin[part])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()))],
            ["key", "batch", "texts", "size", "copies", "places"],
        )


def repeated_suffixes(words: np.ndarray, suffixes: np.ndarray, copies: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that run through an internal node of their suffix tree at ``depth`` words or deeper.

    ``words`` are numbers that stand for words, ``suffixes`` the places where suffixes start,
    each at least ``depth`` long, and ``copies`` how often each occurs. The tree grows from the root
    down, all nodes of a depth together: a node splits where its suffixes go on with different
    words, and a node that only one suffix reaches is a leaf and is left.
    """
    node = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        if not len(suffixes):
            break
        word = words[suffixes + level].astype(np.int64)
        same = node[1:] == node[:-1]
        splits = np.zeros(node[-1] + 1, bool)
        splits[node[1:][same & (word[1:] != word[:-1])]] = True
        moved = np.flatnonzero(splits[node])
        order = moved[np.argsort(node[moved] << 32 | word[moved], kind="stable")]
        suffixes[moved], copies[moved], word[moved] = suffixes[order], copies[order], word[order]
        first = np.append(True, ~same | (word[1:] != word[:-1]))
        inner = np.add.reduceat(copies, np.flatnonzero(first)) > 1
        node = np.cumsum(first) - 1
        kept = inner[node]
        suffixes, copies, node = suffixes[kept], copies[kept], (np.cumsum(inner) - 1)[node[kept]]
    return suffixes


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Build the tree of each group and tell the batches which of their words are repeated."""
    for rows in by_key(batches, "key"):
        if rows[0]["key"] < 0:
            found = [(r["batch"], r["texts"], r["places"], None) for r in rows]
        else:
            kinds: dict[bytes, int] = {}
            own = []
            for r in rows:
                texts = pa.decompress(r["texts"], r["size"], codec="zstd", asbytes=True).split(b"\n")
                own.append(np.repeat([kinds.setdefault(t, len(kinds)) for t in texts], _unpacked(r["copies"])))
            kind = np.concatenate(own)
            lists = pc.split_pattern(pa.array(list(kinds), pa.binary()), pattern=b" ")
            sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
            words = np.asarray(pc.list_flatten(lists).dictionary_encode().indices)
            del lists, kinds
            starts = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(sizes)), sizes)
            suffixes = np.flatnonzero(np.arange(len(words)) + window <= (starts + sizes)[owner])
            hits = np.sort(repeated_suffixes(words, suffixes, np.bincount(kind)[owner[suffixes]], window))
            if not len(hits):
                continue
            # Neighbouring suffixes of a stretch are one range, which every copy of it has.
            new = np.append(True, (hits[1:] > hits[:-1] + 1) | (owner[hits[1:]] != owner[hits[:-1]]))
            begin, end = hits[new], hits[np.append(new[1:], True)] + window
            of = owner[begin]
            ranges = np.bincount(of, minlength=len(sizes))
            before = np.cumsum(ranges) - ranges
            begin, end = begin - starts[of], end - starts[of]
            found = []
            for r, kind in zip(rows, own):
                n = ranges[kind]
                if n.any():
                    which = np.arange(n.sum()) + np.repeat(before[kind] - (np.cumsum(n) - n), n)
                    place = np.repeat(_unpacked(r["places"]), n)
                    found.append((r["batch"], None, _packed(place + begin[which]), _packed(place + end[which])))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["batch", "ids", "begin", "end"],
            )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the word ranges that repeated passages cover, overlapping ones as one."""
    for rows in by_key(batches, "batch"):
        own = next(r for r in rows if r["ids"] is not None)
        rows = [r for r in rows if r["ids"] is None]
        if not rows:
            continue
        begin, end = (np.concatenate([_unpacked(r[c]) for r in rows]) for c in ("begin", "end"))
        order = np.argsort(begin)
        begin, end = begin[order], np.maximum.accumulate(end[order])
        ids, starts = np.frombuffer(own["ids"], "<i8"), _unpacked(own["begin"])
        doc = np.searchsorted(starts, begin, side="right") - 1
        first = np.append(True, (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1]))
        doc, begin, end = doc[first], begin[first], end[np.append(first[1:], True)]
        cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        both = np.stack([begin - starts[doc], end - starts[doc]], axis=1).astype(np.int32).ravel()
        offsets = np.append(cuts, len(doc)).astype(np.int32) * 2
        yield pa.RecordBatch.from_arrays([pa.array(ids[doc[cuts]]), pa.ListArray.from_arrays(offsets, both)], ["doc_id", "spans"])


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50, group_words: int = 2_000_000
) -> DataFrame:
    """Find all passages of at least ``window`` words that occur more than once.

    Returns ``doc_id`` and ``spans`` for documents that have such passages: word positions
    ``[from, to, from, to, ...]``, ascending and disjoint, ``to`` excluded. Words are separated by
    ASCII white space; a repetition inside one document counts.

    Suffixes are split into groups of about ``group_words`` words by prefixes of 2 to 16 words, the
    longer the more often the shorter ones occur. A suffix goes where the prefix that
    its first ``window`` words choose sends it; neighbours mostly agree, so their words travel
    together. Each group builds the suffix tree of its words. Suffixes that meet in an
    internal node at depth ``window`` or below start a repeated passage, and passages that overlap
    are one. Words themselves are compared, no fingerprints of them.

    Each batch of documents sends equal stretches of text once, so a passage that very many
    documents share stays small. Ids are unique integers. Rows without an id, null and short
    texts have no spans.
    """
    if window < PREFIXES[-1]:
        raise ValueError(f"a window has at least {PREFIXES[-1]} words")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    words = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    groups = 1 << max(6, (4 * words // group_words).bit_length())

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIXES), _SLOTS), np.int64)
        for table in _batches(batches, 200_000):
            found = [w for t in table["text"].to_pylist() for w in (t or "").encode().split()]
            for level, names in enumerate(_prefixes(found)):
                total[level] += np.bincount((names & np.uint64(_SLOTS - 1)).astype(np.int64), minlength=_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["slot", "n"])

    counts = rows.mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    crowded = np.zeros(len(PREFIXES) * _SLOTS, bool)
    crowded[[r.slot for r in counts.where(F.col("n") * _SHARE > group_words).select("slot").collect()]] = True
    sent = docs.sparkSession.sparkContext.broadcast(crowded.reshape(len(PREFIXES), _SLOTS))

    grouped = rows.mapInArrow(lambda b: _grouped(b, window, groups, sent.value), _GROUPED)
    found = (
        grouped.repartition("key").sortWithinPartitions("key")
        .mapInArrow(lambda b: _repeated(b, window), "batch long, ids binary, begin binary, end binary")
    )
    return found.repartition("batch").sortWithinPartitions("batch").mapInArrow(_spans, "doc_id long, spans array<int>")


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts, n_words, n_removed = [], [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = (text or "").encode().split()
                n_words.append(len(words))
                for start, end in zip((spans or [])[-2::-2], (spans or [])[::-2]):
                    del words[start:end]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def without_passages(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut word ranges out of texts.

    Returns one row per document: ``doc_id``, ``text`` (the words that stay, joined by one
    space), ``n_words`` (before) and ``n_removed``. Null texts come back empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = staged(spans.select("doc_id", "spans"), "spans")
    return rows.join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _removed, "doc_id long, text string, n_words long, n_removed long"
    )
