"""Language identification that fuses text, markup, address and host evidence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import slices, staged

#: Slots for hashed runs of three letters.
FEATURES = 1 << 14
_SPACE = np.frombuffer(bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256)), np.uint8)


def _features(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case; everything but letters counts as a space."""
    letters = _SPACE[np.frombuffer(b" " + (text or "").lower().encode() + b" ", np.uint8)]
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))].astype(np.uint32)
    if len(letters) < 3:
        return np.empty(0, np.int64)
    mixed = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77) ^ letters[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(18)).astype(np.int64)


@dataclass
class TextModel:
    """Log probabilities of text features, one column per language."""

    languages: list[str]
    log_shares: np.ndarray


def train_text_model(rows: DataFrame, text_col: str, language_col: str) -> TextModel:
    """Learn letter statistics of each language from all rows that declare one.

    The declarations may contain errors; they should mostly be right. Every declared code becomes a
    language; the model takes 128 KB for each. Tasks add up their own rows before anything is shuffled.
    """
    code = _code(language_col)
    known = rows.select(code.alias("language"), F.col(text_col).alias("text")).where("language <> ''")
    languages = [r.language for r in known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = {name: i for i, name in enumerate(languages)}, {}

        def rows() -> Iterator[pa.RecordBatch]:
            for i, counts in held.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(i * FEATURES + used), pa.array(counts[used])], ["cell", "n"])
            held.clear()

        for batch in batches:
            for part in slices(batch):
                for language, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts = held.setdefault(place[language], np.zeros(FEATURES, np.int64))
                    counts += np.bincount(_features(text), minlength=FEATURES)
                if len(held) > 500:
                    yield from rows()
        yield from rows()

    total = np.zeros(len(languages) * FEATURES)
    if languages:
        sums = known.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total[sums["cell"]] = sums["n"]
    total = total.reshape(len(languages), FEATURES) + 0.5
    return TextModel(languages, np.log(total / total.sum(axis=1, keepdims=True)).T.copy())


def _code(column: str) -> Column:
    """The primary part of a language code: ``en`` of ``en-GB``."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(column).cast("string"), F.lit("")), r"^\s*([A-Za-z]{2,3})\b", 1))


def _tallied(counted: DataFrame, *keys: str) -> DataFrame:
    """Rows per language of each group, as the map ``counts``, and their ``total``."""
    sums = counted.groupBy(*keys, "best").agg(F.sum("n").alias("n"))
    return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("counts"), F.sum("n").alias("total"))


def _shares(above: Column, weight: float) -> Column:
    """Language shares of a tallied group, drawn towards those of the group above it."""
    return F.transform(above, lambda a, i: (F.coalesce(F.try_element_at("counts", i), F.lit(0.0)) + weight * a) / (F.col("total") + weight))


def identify_languages(
    rows: DataFrame, model: TextModel, id_col: str, text_col: str, declared_col: str | None = None, host_col: str | None = None, *,
    reliability: float = 0.9, text_weight: float = 0.1, prior_rows: float = 20.0,
) -> DataFrame:
    """The most probable language of every row, by Bayes' rule over several kinds of evidence.

    * The text: letter statistics. Neighbouring letters are not independent, so the log
      likelihood counts ``text_weight`` times.
    * ``declared_col``: a language code from the markup, right with probability ``reliability``.
    * ``host_col``: a host name. Its last label (the address suffix), its domain (the last two
      labels) and the host itself each have a share per language, counted over all rows by text
      alone; each is drawn towards the one above it with the weight of ``prior_rows`` rows.

    Returns one row per input row: ``id``, ``language``, ``probability`` and ``text_language`` (by text
    alone). A row without letters, or with 100 letters or more that are less likely in every
    language than at random, has the language ``und`` and probability 0. Null text, codes and hosts are no evidence.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)
    names = model.languages
    floor = -float(np.log(FEATURES))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, place = sent.value.log_shares, {name: i for i, name in enumerate(sent.value.languages)}
        for batch in batches:
            for part in slices(batch):
                found = [_features(t) for t in part.column(3).to_pylist()]
                sums = [table[f].sum(axis=0).tolist() if len(f) else None for f in found]
                sums = [s if s and (len(f) < 100 or max(s) > floor * len(f)) else None for s, f in zip(sums, found)]
                declared = pa.array([place.get(x) for x in part.column(1).to_pylist()], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), declared, part.column(2), pa.array(sums, pa.list_(pa.float64()))], ["id", "declared", "host", "text"])

    given = rows.select(
        F.col(id_col).alias("id"), (_code(declared_col) if declared_col else F.lit("")).alias("declared"),
        (F.lower(F.coalesce(F.col(host_col).cast("string"), F.lit(""))) if host_col else F.lit("")).alias("host"), F.col(text_col).alias("text"),
    )
    kind = given.schema["id"].dataType.simpleString()
    if not names:
        return given.select("id", F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.lit("und").alias("text_language"))
    weighed = staged(given.mapInArrow(weigh, f"id {kind}, declared int, host string, text array<double>"), "weighed")
    best = (F.array_position("text", F.array_max("text")) - 1).cast("int").alias("best")
    counted = staged(
        weighed.where("text IS NOT NULL").groupBy("host", best).agg(F.count("*").cast("double").alias("n"))
        .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)),
        "hosts",
    )
    rows_of = {r.best: r.n for r in counted.groupBy("best").agg(F.sum("n").alias("n")).collect()}
    everywhere = F.array(*(F.lit((rows_of.get(i, 0.0) + 1 / len(names)) / (sum(rows_of.values()) + 1)) for i in range(len(names))))
    suffixes = _tallied(counted, "suffix").select("suffix", _shares(everywhere, prior_rows).alias("of_suffix"))
    domains = _tallied(counted, "suffix", "domain").join(suffixes, "suffix").select("domain", _shares(F.col("of_suffix"), prior_rows).alias("of_domain"))
    priors = staged(_tallied(counted, "domain", "host").join(domains, "domain").select("host", _shares(F.col("of_domain"), prior_rows).alias("prior")), "priors")

    codes = F.array(*map(F.lit, names))
    right, wrong = float(np.log(reliability)), float(np.log((1 - reliability) / max(1, len(names) - 1)))
    evidence = F.transform(
        F.zip_with("text", "prior", lambda t, p: text_weight * t + F.log(p)),
        lambda e, i: e + F.when(F.col("declared").isNull(), 0.0).when(i == F.col("declared"), right).otherwise(wrong),
    )
    # As an element, the largest value is found once per row and not once per language.
    total = F.transform(F.array(F.array_max("evidence")), lambda top: F.aggregate("evidence", F.lit(0.0), lambda s, e: s + F.exp(e - top)))[0]

    def name(scores: str) -> Column:
        return F.element_at(codes, F.array_position(scores, F.array_max(scores)).cast("int"))

    known = (
        weighed.where("text IS NOT NULL").join(priors, "host").withColumn("evidence", evidence)
        .select("id", name("evidence").alias("language"), (1 / total).alias("probability"), name("text").alias("text_language"))
    )
    unknown = weighed.where("text IS NULL").select("id", F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.lit("und").alias("text_language"))
    return known.union(unknown)


def page_text(html: str) -> Column:
    """The visible text of a page's markup, roughly: without tags, comments, scripts and styles."""
    return F.regexp_replace(F.col(html), r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&[#\w]{1,10};", " ")
