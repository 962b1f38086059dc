"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.bpe import decode_tokens, encode_texts
from lakeload.llm.chat import format_conversations, read_conversations
from lakeload.llm.divergence import source_divergence
from lakeload.llm.exact_dedup import exact_duplicates, normalised
from lakeload.llm.language import identify_languages, page_text, train_text_model
from lakeload.llm.mixing import mix_sources
from lakeload.llm.near_dedup import near_duplicates
from lakeload.llm.passages import repeated_passages, without_passages
from lakeload.llm.quantise import compress_vectors
from lakeload.llm.scoring import score_texts
from lakeload.llm.sharding import balanced_shards
from lakeload.llm.token_counts import count_tokens
from lakeload.llm.vectors import near_duplicate_vectors


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def read_vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer file of ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as fh:
        return fh.read()


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    docs = _table(spark, tables, "documents")
    texts = docs.select(F.struct("doc_id", _text_bytes().alias("n_bytes")).alias("row"), "text")
    return count_tokens(texts, read_vocabulary(), "row", "text").select(
        "doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one that stays."""
    return near_duplicates(_table(spark, tables, "documents"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; returns counts and digests of both results."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(_table(spark, tables, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the one that stays."""
    docs = _table(spark, tables, "documents")
    digests = docs.select("doc_id", F.sha2(normalised("text"), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Cut every passage of 35 words or more that occurs elsewhere out of the documents."""
    docs = _table(spark, tables, "documents")
    return without_passages(docs, repeated_passages(docs, window=35)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model that has not seen one in five of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(_table(spark, tables, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Put every document into one of 24 shards with even row counts, equal texts together."""
    docs = _table(spark, tables, "documents").select(
        "doc_id", (_text_bytes() + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    return balanced_shards(docs, "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """A reading order of all documents in which small sources weigh more than their size."""
    return mix_sources(_table(spark, tables, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every embedding belongs to, and the one that stays."""
    return near_duplicate_vectors(_table(spark, tables, "embeddings"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every web page, by its text, declared language and host."""
    pages = _table(spark, tables, "pages").select(
        "page_id", page_text("html").alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1).alias("host"),
    )
    model = train_text_model(pages, "text", "declared")
    return identify_languages(pages, model, "page_id", "text", "declared", "host").withColumnRenamed("id", "page_id")


def source_term_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(_table(spark, tables, "documents"))


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as 16 bytes, with its error, that of its label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, tables, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: counts and digests of turns and learnt texts."""
    vocabulary = read_vocabulary()
    back = read_conversations(format_conversations(conversations, vocabulary), vocabulary)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
