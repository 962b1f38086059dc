"""Near-duplicate vectors by an epsilon grid order join on leading principal dimensions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import connected_components, roots, slices, staged

#: Leading dimensions that order the vectors and bound their blocks.
LEADING = 4


def _comparable(vector: str, label: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _directions(vectors: DataFrame) -> np.ndarray:
    """The leading principal directions of the unit vectors, from sums over all of them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part in slices(batch, 4096):
                units = _unit(_matrix(part.column(0)))
                total = total + units.T @ units
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    side = math.isqrt(len(sums))
    _, directions = np.linalg.eigh(sums.sort_values("cell")["value"].to_numpy().reshape(side, side))
    return directions[:, ::-1][:, :LEADING]


def _blocks(batches: Iterator[pa.RecordBatch], directions: np.ndarray, rows: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted vectors into blocks of one label, with their bounds in the leading dimensions."""
    for batch in batches:
        labels = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(labels)) if labels[i] != labels[i - 1]), len(labels)]
        for start in (s for a, b in zip(cuts, cuts[1:]) for s in range(a, b, rows)):
            end = min(start + rows, next(c for c in cuts if c > start))
            part = batch.slice(start, end - start)
            units = _unit(_matrix(part.column(3)))
            leading = units @ directions
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).slice(0, 1), pa.array([int(np.asarray(part.column(1)).min())]),
                    pa.array([leading.min(axis=0).tolist()]), pa.array([leading.max(axis=0).tolist()]),
                    pa.array([np.asarray(part.column(1)).astype("<i8").tobytes()]),
                    pa.array([np.asarray(part.column(2)).astype("<i8").tobytes()]), pa.array([units.astype("<f8").tobytes()]),
                ],
                ["label", "block", "low", "high", "ids", "weights", "units"],
            )


def _near(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether vectors of two sequences can be within ``reach``, by their leading dimensions."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap) <= reach * reach


def _halves(s: slice, leaf: int) -> list[slice]:
    middle = (s.start + s.stop) // 2
    return [s] if s.stop - s.start <= leaf else [slice(s.start, middle), slice(middle, s.stop)]


def _pairs(a: slice, b: slice, leading: np.ndarray, reach: float, leaf: int = 128) -> Iterator[tuple[slice, slice]]:
    """Halve two sequences until they are short, leaving out parts that are too far apart."""
    if not _near(leading[a], leading[b], reach):
        return
    if max(a.stop - a.start, b.stop - b.start) <= leaf:
        yield a, b
        return
    for x in _halves(a, leaf):
        for y in _halves(b, leaf):
            if a != b or x.start <= y.start:
                yield from _pairs(x, y, leading, reach, leaf)


def _joined(batches: Iterator[pa.RecordBatch], directions: np.ndarray, least: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Compare two blocks: links per vector, and enough of the links to connect them."""
    for row in (r for batch in batches for part in slices(batch, 1) for r in part.to_pylist()):
        same = row["ids"] == row["other_ids"]
        sides = ("",) if same else ("", "other_")
        ids, weights = (np.concatenate([np.frombuffer(row[s + c], "<i8") for s in sides]) for c in ("ids", "weights"))
        units = np.concatenate([np.frombuffer(row[s + "units"], "<f8") for s in sides]).reshape(len(ids), -1)
        leading, cut = units @ directions, len(row["ids"]) // 8
        first, second = slice(0, cut), slice(0, cut) if same else slice(cut, len(ids))
        links, joined = np.zeros(len(ids), np.int64), [np.empty((0, 2), np.int64)]
        for a, b in _pairs(first, second, leading, reach):
            hit = units[a] @ units[b].T >= least
            if a == b:
                np.fill_diagonal(hit, False)
            if not hit.any():
                continue
            links[a] += hit @ weights[b]
            if a != b:
                links[b] += hit.T @ weights[a]
                full = np.block([[np.zeros((len(hit),) * 2, bool), hit], [hit.T, np.zeros((hit.shape[1],) * 2, bool)]])
                own = np.concatenate([ids[a], ids[b]])
            else:
                full, own = hit, ids[a]
            some = np.flatnonzero(full.any(axis=0))
            full, own = full[np.ix_(some, some)], own[some]
            root = roots(len(own), lambda i, others, full=full: full[i, others])
            joined.append(np.stack([own, own[root]], axis=1)[root != np.arange(len(own))])
        pairs, linked = np.concatenate(joined), links > 0
        none = np.zeros(len(pairs), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids[linked], pairs[:, 0])), pa.array(np.append(ids[linked], pairs[:, 1])), pa.array(np.append(links[linked], none))],
            ["a", "b", "n"],
        )


def near_duplicate_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
    least: float = 0.93, block_rows: int = 8192,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``.

    Unit vectors are sorted by label and by grid cells on the leading principal dimensions, with
    cells as wide as the largest distance of a link. Blocks of the order are compared only if
    their bounds in these dimensions are near enough; pairs of blocks are halved in the same way
    until a product of two short pieces decides. Equal vectors are compared once.

    A task holds two blocks of up to ``block_rows`` vectors. A vector travels once for each block
    near its own, so longer blocks mean less to shuffle: halve them only if memory is short.

    Vectors of one table have one length. Vectors that are null, empty, all zero or hold nulls, NaN
    or infinities, and those without a label, link with nothing. Ids are unique integers.
    """
    rows = staged(
        table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
        .withColumn("usable", _comparable("vector", "label") & F.col("vec_id").isNotNull()), "vectors",
    )
    alone = rows.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = staged(
        rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "distinct"
    )
    if distinct.isEmpty():
        return alone.withColumn("kept", F.lit(True))
    directions = _directions(distinct.select("vector"))
    reach = math.sqrt(2 - 2 * least) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.floor(_unit(_matrix(batch.column(3))) @ directions / reach).astype(np.int32)
            own = pa.ListArray.from_arrays(np.arange(len(grid) + 1, dtype=np.int32) * grid.shape[1], grid.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, own], ["label", "first", "weight", "vector", "cell"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    order = distinct.select("label", "first", "weight", "vector").mapInArrow(
        cells, f"label {kinds['label']}, first long, weight long, vector {kinds['vector']}, cell array<int>"
    )
    blocks = staged(
        order.repartitionByRange("label", "cell", "first").sortWithinPartitions("label", "cell", "first").drop("cell").mapInArrow(
            lambda b: _blocks(b, directions, block_rows),
            f"label {kinds['label']}, block long, low array<double>, high array<double>, ids binary, weights binary, units binary",
        ), "blocks",
    )
    heads = blocks.select("label", "block", "low", "high")
    others = heads.select("label", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    gaps = F.zip_with(
        F.zip_with("low", "other_high", lambda x, y: x - y), F.zip_with("other_low", "high", lambda x, y: x - y),
        lambda x, y: F.greatest(F.lit(0.0), x, y),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    near = staged(heads.join(others, "label").where((F.col("block") <= F.col("other")) & (apart <= reach * reach)).select("block", "other"), "near")
    data = blocks.select("block", "ids", "weights", "units")
    compared = (
        near.join(data, "block")
        .join(data.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "weights", "units"))), "other")
        .drop("block", "other").repartition(F.xxhash64("ids", "other_ids"))
    )
    found = staged(compared.mapInArrow(lambda b: _joined(b, directions, least, reach), "a long, b long, n long"), "found")
    links = found.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("links"))
    components = connected_components(found.where("n = 0")).withColumnRenamed("node", "first")
    groups = staged(
        distinct.join(links, "first", "left").join(components, "first", "left").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
        ), "groups",
    )
    shared = rows.where("usable").join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return alone.union(shared).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
