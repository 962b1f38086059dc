"""Exact deduplication of texts by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import staged


def normalised(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _crowded(rows: DataFrame, slot: Column) -> DataFrame:
    """The slots that hold more than one row."""
    return rows.groupBy(slot.alias("slot")).count().where("count > 1").select("slot")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, head_chars: int = 128, slots: int = 1 << 20
) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of the equal
    texts), ``group_size`` and ``kept``. Texts are grouped by length, then by a hash of
    their first ``head_chars`` characters; only where both are shared is the SHA-256 of
    the whole text taken and compared.

    Lengths and heads fall into ``slots`` hash slots. The list of shared slots has that many
    rows at most and is broadcast, so texts themselves are never shuffled. On a corpus that
    fills all slots every text is hashed: that costs time, not correctness.

    Null texts equal empty ones. Rows that repeat an id and text count as copies; a null id
    is kept only if its group has no other id. An empty table gives an empty result.
    """
    text = normalised(text_col)
    profile = staged(
        docs.select(text.alias("text")).select(
            F.length("text").alias("n_chars"), F.xxhash64(F.substring("text", 1, head_chars)).alias("head")
        ),
        "profile",
    )
    length_slot = F.pmod(F.xxhash64("n_chars"), F.lit(slots))
    head_slot = F.pmod(F.xxhash64("n_chars", "head"), F.lit(slots))
    same_length = _crowded(profile, length_slot)
    same_head = _crowded(profile.join(F.broadcast(same_length), length_slot == F.col("slot"), "left_semi"), head_slot)

    heads = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.length("text").alias("n_chars"),
        F.xxhash64(F.substring("text", 1, head_chars)).alias("head"),
    )
    hashes = staged(
        heads.join(F.broadcast(same_head), head_slot == F.col("slot"), "left").select(
            "doc_id", F.when(F.col("slot").isNotNull(), F.unhex(F.sha2("text", 256))).alias("content")
        ),
        "content",
    )
    groups = staged(
        hashes.where("content IS NOT NULL").groupBy("content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"),
        "groups",
    )
    alone = hashes.where("content IS NULL").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    shared = hashes.where("content IS NOT NULL").join(groups, "content", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    return alone.union(shared).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
