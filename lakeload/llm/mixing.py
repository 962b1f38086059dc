"""Mix sources to target weights by Pfair scheduling of blocks."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import numbered, staged

#: Absorbs rounding errors of floating-point times next to a whole slot.
_CLOSE = 1e-6


def fair_slots(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """The source and number of the block in each slot, by Pfair scheduling with exact weights.

    In an ideal mix all sources advance at once, each in proportion to its weight, and those left
    share the weight of a source that is used up. A block is released in the slot in which the ideal mix
    begins it and due when the ideal mix has finished it. Of the released blocks the one due first
    runs. All deadlines are met, so after any number of slots each source is less than one block
    away from the ideal mix. Only one block of each source is held at a time.
    """
    ends = sorted((n / weights[name], weights[name]) for name, n in blocks.items())
    rates = [*accumulate(w for _, w in reversed(ends))][::-1]
    marks, slots = [0.0, *(end for end, _ in ends)], [0.0]
    for (a, b), rate in zip(pairwise(marks), rates):
        slots.append(slots[-1] + (b - a) * rate)

    def when(name: str, block: int) -> float:
        """The time, in slots, at which the ideal mix begins a block."""
        progress = block / weights[name]
        k = min(bisect_right(marks, progress), len(ends)) - 1
        return slots[k] + (progress - marks[k]) * rates[k]

    waiting = [(0, name, 0) for name in sorted(blocks)]
    ready: list[tuple[int, str, int]] = []
    for slot in range(sum(blocks.values())):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (ceil(when(name, block + 1) - _CLOSE), name, block))
        _, name, block = heapq.heappop(ready)
        yield name, block
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, (floor(when(name, block + 1) + _CLOSE), name, block + 1))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source", *,
    block_rows: int = 64, units: int = 1000, evenness: float = 0.5,
) -> DataFrame:
    """Schedule all documents so that sources are mixed in their target weights throughout.

    The documents of each source form blocks of ``block_rows``. Blocks get slots by Pfair
    scheduling with the exact weights; at any point of the order each source is less than
    one block away from its weight. When a source is used up, the others share its weight.
    Nothing is dropped or repeated.

    ``weights`` maps every source to a positive number; without it a source weighs its number of
    documents to the power 1 - ``evenness``. One task schedules all blocks from the sizes of the
    sources and writes ``units`` slots at a time; it reads no documents.

    Returns ``doc_id``, ``source``, ``block`` (counted within the source), ``slot`` (when the block runs)
    and ``place`` (the row within its block). Order by slot and place to read the mix. A null
    source is a source named ''. Ids need not be unique. An empty table gives an empty result.
    """
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")), "rows")
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        weights = {name: n ** (1 - evenness) for name, n in sizes.items()}
    if missing := sorted(name for name in sizes if weights.get(name, 0) <= 0):
        raise ValueError(f"no weight for {missing[:5]}")
    blocks = {name: -(-n // block_rows) for name, n in sizes.items()}

    def plan(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheduled, slot = fair_slots(blocks, weights), 0
        while part := list(islice(scheduled, units)):
            names, numbers = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(range(slot, slot + len(part)), pa.int64())],
                ["source", "block", "slot"],
            )
            slot += len(part)

    slots = staged(docs.sparkSession.range(0, 1, 1, 1).mapInArrow(plan, "source string, block long, slot long"), "slots")
    ranked = numbered(rows, "source", F.col("doc_id"), "rank").withColumn("block", F.floor(F.col("rank") / block_rows))
    # Without the hint small plans would be broadcast and large ones would not.
    return ranked.join(slots.hint("merge"), ["source", "block"]).select(
        "doc_id", "source", "block", "slot", F.pmod("rank", F.lit(block_rows)).cast("int").alias("place")
    )
