"""Contact-table cleansing: cleaned columns beside the raw ones, across whole tables.

The table jobs rewrite the contact table into a twin partitioned by ``dat_ref`` with one
dynamic overwrite: every partition present in the source is replaced, all in one job. Rows are
shuffled by partition first; pass ``rebalance=False`` for a source that is stored by ``dat_ref``
already, whose scan then feeds the writer directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.catalog import create_table
from lakeload.functions.cleansing import (
    clean_phone_bounded_from_digits,
    clean_phone_from_digits,
    digits_only,
    strip_phone_punctuation,
    strip_tax_id_punctuation,
)
from lakeload.sinks.writes import overwrite_dynamic

CLEANSED_SCHEMA = "cpf string, cpf_tratado string, telefone string, telefone_tratado string, dat_ref string"
PARTITION = "dat_ref"


def cleansed_contacts(contacts: DataFrame, phone_rule: str = "default", keep_partition: bool = True) -> DataFrame:
    """Digits-only tax IDs and phones cleaned by ``phone_rule`` ("default" or "bounded").

    The phone's digits are projected once and both branches of the rule read them.
    """
    rules = {"default": clean_phone_from_digits, "bounded": clean_phone_bounded_from_digits}
    if phone_rule not in rules:
        raise ValueError(f"unknown phone rule {phone_rule!r}")
    extra = [PARTITION] if keep_partition else []
    digits = contacts.select("cpf", "telefone", *extra, digits_only("telefone").alias("_digits"))
    return digits.select(
        "cpf",
        digits_only("cpf").alias("cpf_tratado"),
        "telefone",
        rules[phone_rule](F.col("_digits")).alias("telefone_tratado"),
        *extra,
    )


def stripped_contacts(contacts: DataFrame, keep_partition: bool = True) -> DataFrame:
    """Tax IDs without dashes and dots; phones without dashes, dots, spaces and parentheses."""
    extra = [PARTITION] if keep_partition else []
    return contacts.select(
        "cpf",
        strip_tax_id_punctuation("cpf").alias("cpf_tratado"),
        "telefone",
        strip_phone_punctuation("telefone").alias("telefone_tratado"),
        *extra,
    )


def _rewrite(spark: SparkSession, rows: DataFrame, target: str, rebalance: bool) -> None:
    create_table(spark, target, CLEANSED_SCHEMA, partition_by=[PARTITION])
    overwrite_dynamic(spark, rows, target, rebalance)


def cleanse_contacts_table(
    spark: SparkSession, contacts: DataFrame, target: str, phone_rule: str = "bounded", rebalance: bool = True
) -> None:
    """Rewrite the contacts into ``target`` with digits-only IDs and the bounded phone rule."""
    _rewrite(spark, cleansed_contacts(contacts, phone_rule), target, rebalance)


def strip_contacts_table(spark: SparkSession, contacts: DataFrame, target: str, rebalance: bool = True) -> None:
    """Rewrite the contacts into ``target`` with punctuation stripped and all else kept."""
    _rewrite(spark, stripped_contacts(contacts), target, rebalance)
