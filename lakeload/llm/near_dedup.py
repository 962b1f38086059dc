"""Near-duplicate texts: SuperMinHash signatures, banding, full checks and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import connected_components, in_cells, roots, runs, slices, staged

#: Slots of a signature, and rows of a band. 21 bands of 3 find a pair of similarity 0.75
#: with probability 0.99999 and one of 0.8 with 0.9999994.
SLOTS, BAND_ROWS = 64, 3
BANDS = SLOTS // BAND_ROWS
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, ASCII letters in lower case.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    total = np.full(len(found) - length + 1, length, np.uint64)
    for i in range(length):
        total = total * _ODD + hashes[i : len(found) - length + 1 + i]
    return np.unique(_mixed(total))


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SLOTS`` values per set.

    Every element visits all slots once, in an order of its own, and leaves its rank there
    followed by a random fraction; a slot keeps the smallest value. As the ranks of one element
    differ between slots, estimates vary less than with independent hash functions. A set
    stops as soon as all its slots hold a lower rank than the next visit would bring.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    values = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    start, step = _mixed(elements), _mixed(elements + np.uint64(1)) | np.uint64(1)
    for rank in range(SLOTS):
        slot = (start + step * np.uint64(rank)) & np.uint64(SLOTS - 1)
        fraction = _mixed(elements + np.uint64((rank + 2) * int(_ODD) % 2**64)) >> np.uint64(8)
        np.minimum.at(values, owner * SLOTS + slot.astype(np.int64), fraction | np.uint64(rank << 56))
        full = (values.reshape(-1, SLOTS) < np.uint64((rank + 1) << 56)).all(axis=1)
        going = ~full[owner]
        if not going.any():
            break
        owner, elements, start, step = owner[going], elements[going], start[going], step[going]
    return values.reshape(-1, SLOTS)


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One hash per set and band; equal in two sets if all values of the band are."""
    parts = signatures[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(parts), axis=0)
    for i in range(BAND_ROWS):
        total = _mixed(total * _ODD + parts[:, :, i])
    return total.view(np.int64)


def _sketch(signatures: np.ndarray) -> np.ndarray:
    """Two bits of every slot, in two 64-bit integers."""
    bits = (signatures & np.uint64(3)).reshape(-1, 2, SLOTS // 2)
    shifts = np.arange(0, SLOTS, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(bits << shifts, axis=2).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = [shingles(t, words) for t in part.column(1).to_pylist()]
            signatures = super_minhash(sets)
            bands, sketch = _bands(signatures), _sketch(signatures)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.ravel()),
                    pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                ],
                ["doc_id", "n_shingles", "content", "bands", "sketch_a", "sketch_b"],
            )


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    other = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], ["a", "b"])


def _alike_sketches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Connect the sets of a band bucket whose sketches agree in a share ``least`` of slots."""
    odd = np.uint64(0x5555555555555555)
    for run in runs(batches):
        ids = np.asarray(run["doc_id"])
        sketch = np.stack([np.asarray(run[c]) for c in ("sketch_a", "sketch_b")], axis=1).view(np.uint64)

        def linked(i: int, others: np.ndarray, sketch: np.ndarray = sketch) -> np.ndarray:
            differ = sketch[others] ^ sketch[i]
            return np.bitwise_count((differ | differ >> np.uint64(1)) & odd).sum(axis=1) <= SLOTS * (1 - least)

        yield _links(ids, roots(len(ids), linked))


def _alike_texts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Connect texts of a cell whose full shingle sets share ``percent`` of their union."""
    for run in runs(batches):
        sets = [shingles(t.as_py(), words) for t in run["text"]]
        sizes = np.array([len(s) for s in sets])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        names, element = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(names), np.int32)
        kept = {"others": np.arange(len(sets)), "elements": element, "starts": bounds[:-1]}

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            if 2 * len(others) < len(kept["others"]):
                kept["elements"] = np.concatenate([element[bounds[k] : bounds[k + 1]] for k in others])
                kept["starts"] = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
                kept["others"] = others
            own = element[bounds[i] : bounds[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[kept["elements"]], kept["starts"])
            marked[own] = 0
            common = common[np.searchsorted(kept["others"], others)]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        yield _links(np.asarray(run["doc_id"]), roots(len(sets), linked))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    words: int = 5, percent: int = 75, cell_rows: int = 20_000, cell_texts: int = 1_000,
) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Two documents are linked if their distinct runs of ``words`` words share at least
    ``percent`` % of their union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept``.

    1. Equal sets become one representative, however many copies there are.
    2. Representatives that share a band and have alike sketches form candidate groups.
    3. Inside each candidate group the full sets are compared; union-find joins the linked
       ones and skips pairs that are connected already.

    Buckets over ``cell_rows`` and candidate groups over ``cell_texts`` are cut into pairs of
    blocks, so every comparison is made in bounded memory and no pairs are written out.

    Ids are integers. Texts that are null, empty or without words are linked with nothing. A row
    without an id gets the group of its text but never names one. An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = staged(
        rows.mapInArrow(
            lambda batches: _profiles(batches, words),
            "doc_id long, n_shingles long, content binary, bands array<long>, sketch_a long, sketch_b long",
        ),
        "profiles",
    )
    first = F.min(F.struct("doc_id", "bands", "sketch_a", "sketch_b")).alias("first")
    sets = staged(
        profiles.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(first).select("content", "first.*"), "sets"
    )
    banded = sets.select(F.explode("bands").alias("band"), "doc_id", "sketch_a", "sketch_b")
    buckets = staged(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    cells = in_cells(banded, buckets, "band", "doc_id", cell_rows).select("band", "cell", "doc_id", "sketch_a", "sketch_b")
    candidates = staged(connected_components(cells.mapInArrow(lambda b: _alike_sketches(b, 0.6), "a long, b long")), "candidates")

    sizes = staged(candidates.groupBy("component").agg(F.count("*").alias("n")), "sizes")
    # Without the hint small inputs would broadcast the candidates and large ones would not.
    texts = rows.join(candidates.hint("merge"), rows.doc_id == candidates.node).select("component", "doc_id", "text")
    compared = in_cells(texts, sizes, "component", "doc_id", cell_texts).select("component", "cell", "doc_id", "text")
    links = compared.mapInArrow(lambda b: _alike_texts(b, words, percent), "a long, b long")
    components = staged(connected_components(links), "components")

    groups = staged(
        sets.join(components, sets.doc_id == components.node, "left")
        .select("content", F.coalesce("component", "doc_id").alias("component_id")), "groups"
    )
    alone = profiles.where("content IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    shared = profiles.where("content IS NOT NULL").join(groups, "content", "left").select("doc_id", "n_shingles", "component_id")
    return alone.union(shared).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
