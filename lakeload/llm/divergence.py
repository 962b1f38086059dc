"""How far the sources of a language differ in the words they use, from exact joint tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import slices, staged

#: Shares are whole billionths.
UNIT = 1_000_000_000

#: Bytes of a term: letters A-Z (as a-z) and everything that is not ASCII; all others separate terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

#: Terms that a task holds before it hands their counts on, and columns of one matrix product.
_HELD_TERMS, _COLUMNS = 500_000, 512

#: Sources that one matrix product compares with as many others.
_TILE = 64


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    held = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (terms, docs) in held.items() for term, n in terms.items()]
        held.clear()
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

    for part in (part for batch in batches for part in slices(batch)):
        for lang, source, text in zip(*(column.to_pylist() for column in part.columns)):
            terms, docs = held[lang, source]
            found = Counter(text.encode().translate(_TERM_BYTES).split(b" "))
            del found[b""]
            terms.update(found)
            docs.update(found.keys())
        if sum(len(terms) for terms, _ in held.values()) > _HELD_TERMS:
            yield counted()
    yield counted()


def _share(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(UNIT * (count + 5) / (total + 5 * kept)), in exact decimals."""
    exact = (count + 5).cast("decimal(20, 0)") * F.lit(UNIT).cast("decimal(10, 0)")
    return F.call_function("div", exact, (total + 5 * kept).cast("decimal(20, 0)")) + 1


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum over the rows of ``|left - right|`` for every column of one with every column of the other.

    Each distinct level of a column becomes an indicator column. The product of the transposed
    indicators of one side with those of the other is the joint table of every two columns: how many
    rows have one level here and another there. Pricing a cell with the distance of its levels gives
    the sums. Rows are halved until the indicators are few, so frequent terms, which have many
    levels, are multiplied in small blocks.
    """
    sides = []
    for shares in (left, right):
        levels = [np.unique(column, return_inverse=True) for column in shares.T]
        sides.append((levels, np.cumsum([0, *(len(values) for values, _ in levels)])))
    if len(left) > 1 and max(starts[-1] for _, starts in sides) > _COLUMNS:
        middle = len(left) // 2
        return distances(left[:middle], right[:middle]) + distances(left[middle:], right[middle:])
    (one, a), (other, b) = sides
    indicators = []
    for levels, starts in sides:
        matrix = np.zeros((len(left), starts[-1]), np.float32)
        for (_, level), start in zip(levels, starts):
            matrix[np.arange(len(left)), start + level] = 1
        indicators.append(matrix)
    joint = (indicators[0].T @ indicators[1]).astype(np.int64)
    apart = np.abs(np.concatenate([v for v, _ in one])[:, None] - np.concatenate([v for v, _ in other])[None, :])
    return np.add.reduceat(np.add.reduceat(joint * apart, a[:-1], axis=0), b[:-1], axis=1)


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all pairs of sources over the terms of one task, by language and tile."""
    total: dict[tuple, np.ndarray] = {}

    def summed() -> pa.RecordBatch:
        rows = [(*key, i, j, int(v)) for key, found in total.items() for (i, j), v in np.ndenumerate(found)]
        total.clear()
        columns = zip(*rows) if rows else [[]] * 6
        kinds = [pa.string(), *[pa.int32()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "x", "y", "i", "j", "value"])

    for part in (part for batch in batches for part in slices(batch, 8192)):
        keys = list(zip(*(part.column(i).to_pylist() for i in range(3))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            sides = [part.column(i).slice(start, end - start) for i in (3, 4)]
            found = distances(*(side.flatten().to_numpy().reshape(end - start, -1) for side in sides))
            if keys[start] not in total and len(total) >= 64:
                yield summed()
            total[keys[start]] = total.get(keys[start], 0) + found
    yield summed()


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", *,
    least_docs: int = 30, top_terms: int = 50,
) -> DataFrame:
    """Compare the word shares of each source with those of its language and of the other sources.

    A term is a run of letters A-Z (in lower case) and non-ASCII characters. A language keeps the terms
    that occur in at least ``least_docs`` of its documents. A term's share in a source, or in the
    whole language, is ``1 + floor(10^9 * (count + 5) / (all + 5 * terms))``, where ``all`` are the
    occurrences of kept terms there and ``terms`` is the number of kept terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item):

    * ``pair``: for every other source of the language the sum of the differences of all shares;
    * ``term``: the ``top_terms`` terms that the source uses more than its language does, with the
      difference of the shares.

    Terms are counted within tasks before anything is shuffled. The pair sums come from matrix
    products over blocks of terms (see :func:`distances`), with the terms sorted by frequency, so that
    a block has few levels. Work grows with terms times sources, and the result with the square of a
    language's sources; no language or source is gathered in one task.

    Null texts, languages and sources count as empty. Repeated rows count each. Sources without kept
    terms take part in the pairs; without any kept term in a language all its pairs have value 0.
    """
    rows = docs.select(*(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
        for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
    ))
    # Sources of a language in a fixed order, which is that of the columns in all matrices.
    sources = staged(rows.groupBy("lang").agg(F.sort_array(F.collect_set("source")).alias("sources")), "sources")
    counts = rows.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    terms = staged(
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(
            F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs")
        ).where(F.col("docs") >= least_docs).drop("docs"), "terms",
    )
    each = terms.select("lang", "term", "n", F.explode("counts").alias("source", "own"))
    of_source = each.groupBy("lang", "source").agg(F.sum("own").alias("total"))
    sizes = (
        terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("all"))
        .join(of_source.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "total"))).alias("totals")), "lang")
        .join(sources, "lang")
    )
    sizes = staged(sizes, "sizes")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.withColumn("rank", F.row_number().over(order))

    above = each.join(sizes.select("lang", "kept", "all", "totals"), "lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_share(F.col("own"), F.col("totals")[F.col("source")], F.col("kept")) - _share(F.col("n"), F.col("all"), F.col("kept"))).alias("value"),
    ).where("value > 0")

    share = F.transform("sources", lambda s: _share(
        F.coalesce(F.col("counts")[s], F.lit(0)), F.coalesce(F.col("totals")[s], F.lit(0)), F.col("kept")
    ))
    tiles = F.sequence(F.lit(0), F.floor((F.size("sources") - 1) / _TILE).cast("int"))
    sides = [F.slice("shares", F.col(k) * _TILE + 1, _TILE).alias(k + "_shares") for k in ("x", "y")]
    blocks = (
        terms.join(sizes, "lang").select("lang", "term", "n", share.alias("shares"), tiles.alias("tiles"))
        .withColumn("x", F.explode("tiles")).withColumn("y", F.explode("tiles")).where("x <= y")
        .repartitionByRange("lang", "x", "y", "n", "term").sortWithinPartitions("lang", "x", "y", "n")
        .select("lang", "x", "y", *sides)
    )
    priced = blocks.mapInArrow(_priced, "lang string, x int, y int, i int, j int, value long")
    one, other = F.col("x") * _TILE + F.col("i"), F.col("y") * _TILE + F.col("j")
    sums = priced.select("lang", one.alias("one"), other.alias("other"), "value").where("one < other")
    sums = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    sums = sums.union(sums.select("lang", "other", "one", "value"))
    numbered = sources.select("lang", F.posexplode("sources").alias("one", "source"))
    pairs = numbered.join(numbered.toDF("lang", "other", "item"), "lang").where("one <> other")
    pairs = pairs.join(sums, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    return ranked(pairs).union(ranked(above).where(F.col("rank") <= top_terms))
