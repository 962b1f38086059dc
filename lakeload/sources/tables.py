"""Readers over catalog tables and generated sequences."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_query(spark: SparkSession, statement: str, args: dict[str, Any] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over catalog tables and views.

    Values go in ``args`` and are bound to ``:name`` markers, never spliced into the text.
    DataFrames passed as keywords can be named in the statement as ``{name}``.
    """
    return spark.sql(statement, args=args, **frames)


def scan_partitions(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    column: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Chosen columns of the rows whose ``column`` is one of ``values``.

    ``None`` means every row and an empty list means no row. When ``column`` is a partition
    column only the listed partitions are read. Values are converted to the column's type
    (text stays text, so '007' matches only '007'); a value that does not convert matches
    nothing instead of failing the query.
    """
    df = spark.table(table)
    if values is not None:
        if len(values) == 0:
            df = df.where(F.lit(False))
        else:
            kind = df.schema[column].dataType
            if isinstance(kind, T.StringType):
                wanted = [F.lit(str(v)) for v in values]
            else:
                wanted = [F.lit(str(v)).try_cast(kind) for v in values]
            df = df.where(F.col(column).isin(*wanted))
    return df.select(*columns)


def range_source(spark: SparkSession, count: int, partitions: int, start: int = 0) -> DataFrame:
    """The integers ``start`` .. ``start + count - 1`` as column ``id``, in ``partitions`` parts."""
    return spark.range(start, start + count, numPartitions=partitions)
