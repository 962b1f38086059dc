"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import numbered, staged


def _loads(rows: DataFrame, shard: str, n: Column, shards: int) -> list[int]:
    """The sum of ``n`` for each shard: one number per shard reaches the driver."""
    found = {r[0]: r[1] for r in rows.groupBy(shard).agg(F.sum(n)).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (index + 1).cast("int"))


def _propagated(parts: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Move the documents of each link towards the shard that holds most of them.

    ``parts`` has one row per ``link`` and ``shard`` with the number ``n`` of documents there.
    Linked documents are alike, so numbers move instead of rows: a link has at most one row
    per shard, however many documents it joins. Where more want to enter a shard than its
    quota leaves room for, each part sends its share; the others turn to the next shard.
    """
    for turn in range(rounds):
        room = [quota - n for n in _loads(parts, "shard", F.col("n"), shards)]
        best = (
            parts.where(_pick(room, F.col("shard")) > 0).groupBy("link")
            .agg(F.max(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"))
            .select("link", F.col("best.shard").alias("target"), F.col("best.n").alias("there"))
        )
        moves = F.col("target").isNotNull() & (F.col("shard") != F.col("target")) & (F.col("n") <= F.col("there"))
        wishes = staged(parts.join(best, "link", "left").withColumn("moves", moves), "wishes")
        wanted = _loads(wishes.where("moves"), "target", F.col("n"), shards)
        if not sum(wanted):
            break
        rates = [min(1.0, max(0, r) / w) if w else 0.0 for r, w in zip(room, wanted)]
        chance = F.pmod(F.xxhash64("link", "shard", F.lit(turn)), F.lit(1000)) / 1000
        moved = F.when(F.col("moves"), F.floor(F.col("n") * _pick(rates, F.col("target")) + chance * 0.999)).otherwise(0)
        ways = F.array(
            F.struct("shard", (F.col("n") - F.col("moved")).alias("n")),
            F.struct(F.coalesce("target", "shard").alias("shard"), F.col("moved").alias("n")),
        )
        parts = staged(
            wishes.withColumn("moved", F.least("n", moved)).select("link", F.explode(ways).alias("way"))
            .select("link", "way.*").where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")),
            "parts",
        )
    return parts


def _exchanged(parts: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Let full shards exchange documents, so that links which fit into one shard are not left apart.

    All documents of such a link go to the shard with most of them, full or not. What comes in and
    what leaves nearly cancels out. Then whole links leave the shards that are over their quota for
    those with room, as many as the excess needs, until little is left of it.
    """
    most = F.max(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("most")
    sizes = staged(parts.groupBy("link").agg(F.sum("n").alias("size"), most), "sizes")
    fitting = sizes.where(F.col("size") <= quota).select("link", "most.shard", F.col("size").alias("n"), F.lit(True).alias("whole"))
    larger = parts.join(sizes.where(F.col("size") > quota).select("link"), "link", "left_semi")
    parts = staged(fitting.unionByName(larger.withColumn("whole", F.lit(False))), "parts")
    for turn in range(rounds):
        room = [quota - n for n in _loads(parts, "shard", F.col("n"), shards)]
        free = [max(0, r) for r in room]
        if min(room) >= 0 or not sum(free):
            break
        can_move = F.col("whole") & (F.col("n") <= max(free)) & (_pick(room, F.col("shard")) < 0)
        movable = _loads(parts.where(can_move), "shard", F.col("n"), shards)
        rates = [min(1.0, -r / n) if r < 0 < n else 0.0 for r, n in zip(room, movable)]
        chance, way = (F.pmod(F.xxhash64("link", F.lit(2 * turn + k)), F.lit(1 << 30)) for k in (0, 1))
        ends = [F.struct(F.lit(sum(free[: s + 1])).cast("long").alias("until"), F.lit(s).alias("shard")) for s in range(shards)]
        target = F.element_at(F.filter(F.array(*ends), lambda e: F.pmod(way, F.lit(sum(free))) < e["until"]), 1)["shard"]
        moves = can_move & (chance < _pick(rates, F.col("shard")) * (1 << 30))
        parts = staged(parts.withColumn("shard", F.when(moves, target).otherwise(F.col("shard"))), "parts")
    return parts.select("link", "shard", "n")


def balanced_shards(docs: DataFrame, link: str, id_col: str = "doc_id", *, shards: int = 24, rounds: int = 12) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Rows with an equal, non-null ``link`` should share a shard. They start in shards chosen by a
    hash of the id and move towards the shard where most of their neighbours are, for up to
    ``rounds`` rounds, as far as the quotas allow; then full shards exchange what is still apart. A
    link with more rows than a shard holds fills several. Rows without neighbours fill the gaps. A few
    links stay split where whole ones do not add up to a shard.

    Returns the columns of ``docs`` (read once, so pass no long texts), ``shard`` and ``slot``, which
    counts the rows of a shard from 0. Repeated rows are placed each; an empty table gives an
    empty result. Columns of ``docs`` that are named like those added are replaced.
    """
    docs = docs.drop("shard", "slot", "link_rank", "place", "places", "gap")
    rows = staged(docs, "documents")
    total = rows.count()
    start = F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int")
    spread = rows.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("link"), start.alias("shard")).agg(F.count("*").alias("n"))
    parts = staged(
        spread.withColumn("size", F.sum("n").over(Window.partitionBy("link"))).where("size > 1").drop("size"), "parts"
    )
    parts = _exchanged(_propagated(parts, total // shards, shards, rounds), total // shards, shards, rounds)

    until = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    places = staged(
        parts.withColumn("until", until).groupBy("link").agg(F.array_sort(F.collect_list(F.struct("until", "shard"))).alias("places")),
        "places",
    )
    linked = staged(rows.join(places.select(F.col("link").alias(link)), link), "linked")
    ranked = staged(numbered(linked, link, F.col(id_col), "link_rank"), "ranked")
    own = F.element_at(F.filter("places", lambda p: F.col("link_rank") < p["until"]), 1)["shard"]
    placed = ranked.join(places.withColumnRenamed("link", link), link).withColumn("shard", own).drop("places", "link_rank")
    placed = staged(numbered(staged(placed.select(*docs.columns, "shard"), "placed"), "shard", F.col(id_col), "slot"), "slots")

    held = _loads(placed, "shard", F.lit(1), shards)
    larger = set(sorted(range(shards), key=lambda s: -held[s])[: total % shards])
    sizes = [total // shards + (s in larger) for s in range(shards)]
    fits = F.col("slot") < _pick(sizes, F.col("shard"))
    alone = rows.join(places.select(F.col("link").alias(link)), link, "left_anti")
    free = staged(alone.select(docs.columns).union(placed.where(~fits).select(docs.columns)).withColumn("shard", F.lit(0)), "free")
    gaps, ends = [], 0
    for s in range(shards):
        ends += sizes[s] - min(held[s], sizes[s])
        gaps.append(F.struct(F.lit(ends).cast("long").alias("until"), F.lit(s).alias("shard"), F.lit(sizes[s] - ends).cast("long").alias("shift")))
    gap = F.element_at(F.filter(F.array(*gaps), lambda g: F.col("place") < g["until"]), 1)
    filled = (
        numbered(free, "shard", F.col(id_col), "place").withColumn("gap", gap)
        .select(*docs.columns, F.col("gap.shard").alias("shard"), (F.col("place") + F.col("gap.shift")).alias("slot"))
    )
    return placed.where(fits).select(*docs.columns, "shard", "slot").union(filled)
