"""Writers: partition overwrites, appends, exports, archives and quarantine.

Overwrites are safe to repeat, as they replace what they target. Archives and quarantine delete
nothing: each attempt of a run has folders of its own, and the audit names the valid ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import conf_override, dynamic_partition_overwrite, quote_identifier
from lakeload.sources.files import FILE_KEY, OFFSET_COLUMN, RUN_COLUMN, SOURCE_COLUMN


def conform_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Bind ``df``'s columns by position to the table's columns, cast to their types.

    ANSI mode rejects implicit narrowing casts on insert, so the casts are explicit.
    """
    target = spark.table(table).schema.fields
    if len(df.columns) != len(target):
        raise ValueError(f"{len(df.columns)} columns for {len(target)} in {table}")
    return df.select(*[F.col(quote_identifier(c)).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target)])


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _grouped_for_write(spark: SparkSession, df: DataFrame, table: str, rebalance: bool) -> tuple[DataFrame, bool]:
    """Ask adaptive execution to gather each partition's rows into few tasks before a
    partitioned write, so each task writes one file per partition instead of one per
    partition it happens to touch. Skewed partitions are still split across tasks.
    Returns the DataFrame and whether it was regrouped."""
    parts = partition_columns(spark, table) if rebalance else []
    return (df.hint("rebalance", *parts), True) if parts else (df, False)


@contextmanager
def _writer_tasks_by_shuffle_partitions(spark: SparkSession, regrouped: bool):
    """For a regrouped partitioned write, keep ``spark.sql.shuffle.partitions`` writer tasks.

    Coalescing by bytes alone would put a small write with thousands of table
    partitions into one task that creates every file in turn; file count, not bytes,
    is then the cost. Skewed partitions are still split.
    """
    if not regrouped:
        yield
        return
    with conf_override(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def overwrite_partition(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_column: str,
    value: str | None,
    columns: Sequence[str] | None = None,
) -> None:
    """Replace partition ``partition_column = value`` with ``df``'s rows; keep all others.

    The value is bound as a parameter, so it stays text ('007' stays '007'). An empty
    ``df`` leaves the partition empty. ``columns`` (default: the table's non-partition
    columns) are taken from ``df`` by name, in table order.
    """
    fields = [f for f in spark.table(table).schema.fields if f.name != partition_column]
    names = list(columns) if columns is not None else [f.name for f in fields]
    select = ", ".join(
        f"CAST({quote_identifier(n)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for n, f in zip(names, fields)
    )
    spark.sql(
        f"INSERT OVERWRITE TABLE IDENTIFIER(:table) PARTITION ({quote_identifier(partition_column)} = :value) "
        f"SELECT {select} FROM {{src}}",
        args={"table": table, "value": None if value is None else str(value)},
        src=df,
    )


def overwrite_dynamic(spark: SparkSession, df: DataFrame, table: str, rebalance: bool = True) -> None:
    """Write ``df`` by position, replacing only the partitions its rows hold.

    Rows are routed by the partition columns, which come last in table order. An
    unpartitioned table is replaced whole.
    """
    rows, regrouped = _grouped_for_write(spark, conform_to_table(spark, df, table), table, rebalance)
    with dynamic_partition_overwrite(spark), _writer_tasks_by_shuffle_partitions(spark, regrouped):
        rows.write.insertInto(table, overwrite=True)


def rewrite_table(spark: SparkSession, query: DataFrame, table: str) -> None:
    """Fill a partitioned table from a query; each row goes to the partition its last
    column names, replacing that partition's earlier rows."""
    overwrite_dynamic(spark, query, table)


def append_rows(spark: SparkSession, df: DataFrame, table: str, rebalance: bool = True) -> None:
    """Append ``df``'s rows by position; existing rows stay."""
    rows, regrouped = _grouped_for_write(spark, conform_to_table(spark, df, table), table, rebalance)
    with _writer_tasks_by_shuffle_partitions(spark, regrouped):
        rows.write.insertInto(table, overwrite=False)


def export_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    """Write a directory in any format; by default fail if it already exists."""
    df.write.format(fmt).options(**(options or {})).mode(mode).save(path)


def export_repartitioned(df: DataFrame, path: str, partitions: int, shuffle: bool = True, column: str = "value") -> None:
    """Write one text column after changing the partition count.

    With ``shuffle`` rows are redistributed evenly (one file per partition); without it,
    partitions are merged locally into at most ``partitions``.
    """
    reshaped = df.repartition(partitions) if shuffle else df.coalesce(partitions)
    reshaped.select(column).write.mode("errorifexists").text(path)


def file_key(path: Column, attempt: str) -> Column:
    """The folder name of a source file's archive: of one length, however long the path is."""
    return F.concat(F.md5(path), F.lit("-" + attempt))


def _write_by_run_and_file(df: DataFrame, root: str, fmt: str, run_id: str, attempt: str) -> None:
    (
        df.withColumn(RUN_COLUMN, F.lit(run_id))
        .withColumn(FILE_KEY, file_key(F.col(SOURCE_COLUMN), attempt))
        .drop(SOURCE_COLUMN)
        .write.format(fmt)
        .mode("append")
        .partitionBy(RUN_COLUMN, FILE_KEY)
        .save(root)
    )


def archive_valid_rows(valid: DataFrame, root: str, run_id: str, attempt: str, columns: Sequence[str]) -> None:
    """Archive accepted rows (business columns only) as comma-separated text without a
    header, one folder per run and source file. The CSV writer's defaults apply, so values
    lose leading and trailing spaces and are quoted where needed."""
    _write_by_run_and_file(valid.select(*columns, SOURCE_COLUMN), root, "csv", run_id, attempt)


def quarantine_invalid_rows(invalid: DataFrame, root: str, run_id: str, attempt: str, line_column: str) -> None:
    """Set aside rejected lines exactly as delivered, as plain text per run and source file.

    Files without rejected lines write nothing.
    """
    rows = invalid.select(F.col(line_column).alias("value"), SOURCE_COLUMN)
    _write_by_run_and_file(rows, root, "text", run_id, attempt)


def archive_raw_lines(lines: DataFrame, root: str, run_id: str, attempt: str) -> None:
    """Keep each delivery as received, line by line, per run and source file.

    ``lines`` has ``value``, ``source_file`` and ``offset``, as :func:`lakeload.sources.read_text_lines`
    gives them. The landing files stay where they are. A large file is read by several tasks; each
    writes the lines from its offset on into a folder of that name, in their order, so the file's
    first line is the first one under ``offset=0``.
    """
    keys = [RUN_COLUMN, FILE_KEY, OFFSET_COLUMN]
    (
        lines.select(
            "value", F.lit(run_id).alias(RUN_COLUMN), F.coalesce(file_key(F.col(SOURCE_COLUMN), attempt), F.lit("")).alias(FILE_KEY),
            OFFSET_COLUMN, F.monotonically_increasing_id().alias("_order"),
        )
        .sortWithinPartitions(*keys, "_order").drop("_order")
        .write.mode("append").option("maxRecordsPerFile", 0).partitionBy(*keys).text(root)
    )
