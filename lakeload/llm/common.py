"""Building blocks shared by the corpus operators: staged tables, numbering, components."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import new_run_id, shared_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage, survives lost executors and tells the next join the real size
    of its input. The copy stays until the folder's own retention removes it.
    """
    path = f"{shared_work_dir(df.sparkSession)}/lakeload-corpus/{new_run_id(name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_file_order(table: DataFrame, into: str) -> DataFrame:
    """Number the rows of a Parquet table 0, 1, 2, ... in the order in which they were written.

    Spark reads files in any order and in any number of tasks. A row's place in its file and the
    number in the file's name do not depend on that, so every scan gives a row the same number and
    nothing has to be copied. Tables that are no plain scan of Parquet files are staged first.
    """
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        table = staged(table, "rows")
    path = F.col("_metadata.file_path")
    written = F.regexp_extract("_path", r"part-(\d+)[^/]*$", 1).try_cast("long")
    earlier = Window.orderBy(written, "_path").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    files = staged(table.select(path.alias("_path")).groupBy("_path").agg(F.count("*").alias("_rows")), "files")
    files = files.select("_path", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    rows = table.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(staged(files, "files"), "_path").withColumn(into, F.col("_start") + F.col("_row")).drop("_path", "_row", "_start")


def numbered(rows: DataFrame, group: str, key: Column, into: str) -> DataFrame:
    """Add the column ``into``: 0, 1, 2, ... within each value of ``group``, without gaps.

    The order is that of a hash of ``key``. A group of any size is spread over about
    sqrt(rows) buckets which are numbered on their own, each from where the one before
    ends, so neither a task's rows nor the list of buckets grows with a group.
    ``group`` must not be null. ``rows`` should be a staged or otherwise repeatable table.
    """
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("_order", F.xxhash64(key)).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    inside = Window.partitionBy(group, "_bucket").orderBy("_order", key)
    return (
        rows.join(starts, [group, "_bucket"])
        .withColumn(into, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_order", "_bucket", "_start")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as two long columns, ``a`` and ``b``.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node that
    has a link to another one. Alternates two steps until nothing changes: each node hands
    its larger neighbours, then its smaller ones, to the smallest of them. Only minima are
    aggregated, and every table is staged before it is joined, so that adaptive execution
    can split the rows of a node with very many links. Nulls and self links are ignored.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        smallest = staged(
            links.select(F.col("b").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "a"))
            .union(links.select("a", "b"))
            .groupBy("node").agg(F.min("root").alias("root")),
            "smallest",
        )
        links = staged(
            links.join(smallest, links.b == smallest.node).select("a", F.col("root").alias("b")).distinct(), "larger"
        )
        smallest = staged(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "smallest")
        links = staged(
            links.join(smallest, links.a == smallest.node).where("b <> root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(smallest.select("node", "root")).distinct(),
            "links",
        )


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that only a few texts are Python objects at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def in_cells(rows: DataFrame, sizes: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal rows to cells of bounded size in which every two rows of a key meet.

    ``sizes`` has each ``key`` with its row count ``n``; rows of other keys are dropped. A key
    with up to ``limit`` rows is one cell. A larger one is cut into blocks by a hash of
    ``member``, and each pair of blocks is a cell, so no task ever holds a whole hot key.
    Adds ``cell``; the result is sorted by ``key`` and ``cell`` within its partitions.
    """
    blocks = F.ceil(F.col("n") / F.lit(limit)).cast("long")
    dealt = rows.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(member), "_blocks"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
        lambda other: F.least("_own", other) * F.col("_blocks") + F.greatest("_own", other),
    )
    return (
        dealt.withColumn("cell", F.explode(cells)).drop("n", "_blocks", "_own")
        .repartition(key, "cell").sortWithinPartitions(key, "cell")
    )


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a sorted stream into tables of rows that are equal in the first two columns.

    Runs of one row are left out: they have nothing to be compared with.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [np.asarray(batch.column(i)) for i in (0, 1)]
        cuts = 1 + np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))
        starts, ends = np.append(0, cuts), np.append(cuts, batch.num_rows)
        if held and last != (keys[0][0], keys[1][0]):
            yield from _several(held)
            held = []
        last = (keys[0][-1], keys[1][-1])
        for k in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == batch.num_rows)):
            part = batch.slice(starts[k], ends[k] - starts[k])
            held.append(part)
            if ends[k] < batch.num_rows:
                yield from _several(held)
                held = []
    yield from _several(held)


def _several(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)


def roots(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Union-find over ``n`` members: the first member that each one is connected with.

    ``linked(i, others)`` tells which ``others`` are linked to ``i``. Members that are already
    connected are not compared again.
    """
    root, outside = np.arange(n), np.arange(n)
    while len(outside):
        first, outside = outside[0], outside[1:]
        queue = [first]
        while queue and len(outside):
            hit = linked(queue.pop(), outside)
            root[outside[hit]] = first
            queue.extend(outside[hit])
            outside = outside[~hit]
    return root


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows of a sorted stream that share a key."""
    held: list[dict] = []
    for batch in batches:
        for row in (r for part in slices(batch, 64) for r in part.to_pylist()):
            if held and row[key] != held[0][key]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held
