"""Databases, managed and external tables, partitions and views.

Tables are always created with an explicit ``USING`` clause: without Hive support a bare
``CREATE TABLE`` is rejected or silently picks a format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.functions.cleansing import PHONE_PUNCTUATION, TAX_ID_PUNCTUATION
from lakeload.session import quote_identifier, sql_string


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{loc}")


def drop_database(spark: SparkSession, name: str, cascade: bool = True) -> None:
    """Drop a database; with ``cascade`` its tables go too."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_identifier(name)}{' CASCADE' if cascade else ''}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType | str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """Create a table if absent; partition columns are moved to the end, as Spark stores them.

    With ``location`` the table is external: dropping it or its partitions leaves the
    files on disk.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    parts = list(partition_by)
    fields = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
    cols = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in fields)
    sql = f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({cols}) USING {fmt}"
    if parts:
        sql += " PARTITIONED BY (" + ", ".join(quote_identifier(p) for p in parts) + ")"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    spark.sql(sql)


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence[str]) -> None:
    """Remove the named partitions; absent ones are ignored. An external table keeps the
    dropped partitions' files at its location."""
    if not values:
        return
    specs = ", ".join(f"PARTITION ({quote_identifier(column)} = {sql_string(str(v))})" for v in values)
    spark.sql(f"ALTER TABLE {quote_identifier(table)} DROP IF EXISTS {specs}")


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """One row per partition, ``column=value`` as stored (empty partitions included)."""
    return spark.sql(f"SHOW PARTITIONS {quote_identifier(table)}")


def staged_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under a session-scoped name (replacing an older one)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _translate(column: str, chars: str) -> str:
    return f"translate({quote_identifier(column)}, {sql_string(chars)}, '')"


def create_cleansed_view(
    spark: SparkSession,
    view: str,
    source_table: str,
    tax_id: str = "cpf",
    phone: str = "telefone",
    keep: Sequence[str] = ("dat_ref",),
) -> DataFrame:
    """A persistent catalog view with raw and punctuation-stripped IDs and phones.

    Being a view, it shows the source's rows as they are when read, new rows included.
    The source must be a catalog table, since persistent views cannot use session views.
    """
    extra = "".join(f", {quote_identifier(k)}" for k in keep)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(view)} AS SELECT "
        f"{quote_identifier(tax_id)}, {_translate(tax_id, TAX_ID_PUNCTUATION)} AS cpf_tratado, "
        f"{quote_identifier(phone)}, {_translate(phone, PHONE_PUNCTUATION)} AS telefone_tratado{extra} "
        f"FROM {quote_identifier(source_table)}"
    )
    return spark.table(view)
