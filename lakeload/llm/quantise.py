"""Compress vectors to one byte per part, with codebooks learnt by ball k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import slices, staged

#: Largest component in whole steps; sums of squared distances then fit into 64 bits.
_LARGEST = 2**27


def _finite(vector: str) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _cells(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (row, part, position)."""
    lengths = np.unique(column.value_lengths())
    if len(lengths) > 1 or lengths[0] % parts:
        raise ValueError(f"vectors need one length that {parts} divides, not {lengths.tolist()}")
    return column.flatten().to_numpy().reshape(len(column), parts, -1)


def nearest(cells: np.ndarray, entries: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each cell of one part, and its squared distance; ties go to the lower index.

    ``start`` names the entry whose ball each cell is in. An entry farther from the ball's centre
    than twice the cell's own distance cannot be nearer to the cell. So only entries within twice the
    ball's radius are its neighbours; a cell in the ball's core has none to look at, and one in an
    outer ring only those up to the ring's distance. All numbers are integers, so this is exact.
    """
    code, best = start.copy(), ((cells - entries[start]) ** 2).sum(axis=1)
    order = np.argsort(start, kind="stable")
    balls, first = np.unique(start[order], return_index=True)
    for ball, rows in zip(balls, np.split(order, first[1:])):
        apart = ((entries - entries[ball]) ** 2).sum(axis=1)
        neighbours = np.flatnonzero(apart <= 4 * best[rows].max())
        neighbours = neighbours[np.argsort(apart[neighbours], kind="stable")]
        ring = np.searchsorted(apart[neighbours], 4 * best[rows], "right")
        rows, ring = rows[ring > 1], ring[ring > 1]
        if not len(rows):
            continue
        starts = np.cumsum(ring) - ring
        candidates = neighbours[np.arange(ring.sum()) - np.repeat(starts, ring)]
        distances = ((np.repeat(cells[rows], ring, axis=0) - entries[candidates]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distances, starts)
        tied = np.where(distances == np.repeat(least, ring), candidates, len(entries))
        code[rows], best[rows] = np.minimum.reduceat(tied, starts), least
    return code, best


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace each row's code by the nearest entries, starting from the balls it is in."""
    for part in (part for batch in batches for part in slices(batch, 4096)):
        cells = _cells(part.column(2), len(codebooks))
        start = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(len(cells), -1)
        found = [nearest(cells[:, i], codebooks[i], start[:, i].astype(np.int64)) for i in range(len(codebooks))]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        error = np.sum([distance for _, distance in found], axis=0)
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:3], pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error, pa.int64())],
            ["id", "label", "steps", "code", "error"],
        )


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Count and componentwise sum of the cells at every entry, over the rows of one task."""
    parts, entries, width = shape
    total = np.zeros((parts * entries, width + 1), np.int64)
    for part in (part for batch in batches for part in slices(batch, 4096)):
        cells = _cells(part.column(0), parts).reshape(-1, width)
        codes = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(-1, parts)
        np.add.at(total, (codes + np.arange(parts) * entries).ravel(), np.insert(cells, 0, 1, axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def compress_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
    parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Compress each vector to ``parts`` bytes: for each part the index of the nearest codebook entry.

    Components become whole numbers, ``floor(steps * x)``. The codebook of each part starts as that
    part of the ``entries`` vectors with the smallest ids (at most 256) and moves ``rounds`` times:
    every part goes to its nearest entry, and each entry to the mean of its parts, rounded down; an
    entry without parts stays. Codes are those of the last codebooks.

    Returns a table with ``id``, ``label``, ``code`` (binary) and ``error`` (squared distance in steps,
    summed over the parts), and the codebooks as an array (part, entry, position).

    Each round reads the vectors with their last codes, which name the ball each part starts in (see
    :func:`nearest`). Tasks add up counts and sums, so the driver gets one number per codebook
    component, however many rows there are.

    Vectors that are null, empty or hold nulls, NaN or infinities are left out. The others need one
    length that ``parts`` divides and components of up to 2^27 steps; anything else raises an error.
    Repeated rows and ids stay separate rows; among equal ids the smaller vector comes first.
    An empty table gives empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    step = F.transform("vector", lambda x: F.floor(x.cast("double") * steps))
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.where(_finite("vector")).select(
        "id", "label", F.when(F.forall(step, lambda x: x.between(-_LARGEST, _LARGEST)), step)
        .otherwise(F.raise_error(F.lit("a vector component is too large"))).alias("steps"),
        F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"),
    )
    rows = staged(rows, "vectors")
    chosen = rows.select("id", "steps").orderBy("id", "steps").limit(entries).toArrow()
    if not chosen.num_rows:
        return rows.drop("steps"), np.zeros((parts, 0, 0), np.int64)
    codebooks = _cells(chosen.column("steps").combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        rows = staged(_with_codes(rows, codebooks), "codes")
        moved = rows.select("steps", "code").mapInArrow(
            lambda batches, shape=codebooks.shape: _sums(batches, shape), "cell long, value long"
        )
        total = moved.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()["value"].to_numpy()
        total = total.reshape(*codebooks.shape[:2], -1)
        count = total[:, :, :1]
        codebooks = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)
    return staged(_with_codes(rows, codebooks).drop("steps"), "codes"), codebooks


def _with_codes(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(lambda batches: _assigned(batches, codebooks), kinds)


def restore_vectors(codes: DataFrame, codebooks: np.ndarray, steps: int = 256) -> DataFrame:
    """Approximate vectors from their codes: adds ``vector``, with components half a step up."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 4096)):
            found = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(part.num_rows, -1)
            vectors = (codebooks[np.arange(len(codebooks)), found].reshape(part.num_rows, -1) + 0.5) / steps
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(vectors))], [*part.schema.names, "vector"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in codes.schema)
    return codes.mapInArrow(restore, f"{kinds}, vector array<double>")
