"""Turn raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage reads the documents that the one before it kept, as Parquet, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` chains them. The order in
which source mixing writes the documents is the column ``position`` of the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.bpe import decode_tokens, encode_texts
from lakeload.llm.common import in_file_order, staged
from lakeload.llm.exact_dedup import exact_duplicates
from lakeload.llm.language import identify_languages, train_text_model
from lakeload.llm.mixing import mix_sources
from lakeload.llm.near_dedup import near_duplicates
from lakeload.llm.reports import read_vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own: ids may be repeated or missing."""
    return in_file_order(docs, "row_key")


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row keys are in ``kept``, joined alike at every size."""
    return keyed.join(staged(kept.select("row_key"), "kept").hint("merge"), "row_key", "left_semi").drop("row_key")


def _one_of_each(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest id, without an id only if none has one."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    ids = keyed.select("row_key", "doc_id").join(staged(groups, "groups").hint("merge"), "row_key")
    return _only(keyed, ids.groupBy("group").agg(first).select("first.row_key"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language which the corpus declares."""
    keyed = _keyed(docs)
    model = train_text_model(keyed, "text", "lang")
    found = identify_languages(keyed, model, "row_key", "text", "lang", "source").withColumnRenamed("id", "row_key")
    return _only(keyed, found.where("language <> 'und'"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = _keyed(docs)
    return _one_of_each(keyed, exact_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")))


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = _keyed(docs)
    return _one_of_each(keyed, near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources in their target weights."""
    keyed = _keyed(docs)
    order = staged(mix_sources(keyed, id_col="row_key").select(F.col("doc_id").alias("row_key"), "slot", "place"), "order")
    return keyed.join(order.hint("merge"), "row_key").orderBy("slot", "place").select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; a text whose tokens do not decode to it would be marked.

    Sort by ``position`` to read the documents in the order of the mix.
    """
    vocabulary = read_vocabulary()
    rows = in_file_order(docs, "position").select(F.struct("position", "doc_id", "lang", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).alias("row"), "text")
    decoded = decode_tokens(encode_texts(rows, vocabulary, "row"), vocabulary)
    return decoded.select(
        "doc_id.position", "doc_id.doc_id", "doc_id.lang", "doc_id.source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.xxhash64("text") == F.col("doc_id.hash")).alias("reversible"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_content),
    ("source mixing", mixed_sources),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
