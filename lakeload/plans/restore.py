"""Mend a loaded table from the archive of its deliveries: rebuild it, take back one load, or add
lines that were rejected and have been corrected since."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.catalog import drop_partitions
from lakeload.operators.audit import FAILED, LOADED
from lakeload.plans.ingest import LoadSpec, fill_periods, load_priority
from lakeload.session import now_utc, shared_work_dir
from lakeload.sinks.writes import overwrite_dynamic
from lakeload.sources.files import (
    CORRUPT_COLUMN,
    FILE_KEY,
    OFFSET_COLUMN,
    RUN_COLUMN,
    SOURCE_COLUMN,
    file_name_of,
    parse_lines,
    period_of,
    read_archive,
    read_with_options,
    table_read_schema,
)

#: The archive's list of its files. A row without a path withdraws the file of its key.
ARCHIVED_FILES = f"path string, {FILE_KEY} string, archived_at timestamp, {RUN_COLUMN} string"

#: Periods restored by one write; the driver holds no more file keys at a time.
PERIODS_PER_WRITE = 1_000


def _archived_records(spark: SparkSession, spec: LoadSpec, files: str = "*") -> DataFrame:
    """Archived lines as records, with the key of their file; ``files`` is a pattern of such keys."""
    schema = table_read_schema(spark, spec.table, spec.partition_column, spec.load_time_column)
    found = []
    # A delivery's header is the first line under its first offset; other offsets begin with records.
    for offsets, header in (("0", spec.header), ("[1-9]*", False)):
        folders = f"{spec.raw_lines_root}/{RUN_COLUMN}=*/{FILE_KEY}={files}/{OFFSET_COLUMN}={offsets}"
        options = {**spec.reader_options, "header": str(header).lower()} if spec.format == "csv" else spec.reader_options
        try:
            found.append(read_with_options(spark, folders, schema, options, spec.format, with_source=True))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not found:
        raise FileNotFoundError(f"no archived deliveries under {spec.raw_lines_root}")
    key = F.regexp_extract(SOURCE_COLUMN, f"/{FILE_KEY}=([^/]+)/", 1)
    records = reduce(DataFrame.unionAll, found).withColumn(FILE_KEY, key).drop(SOURCE_COLUMN)
    if spec.format != "csv":
        return records
    corrected = _corrections(spark, spec).select(F.col("corrected").alias("value"), FILE_KEY, F.explode(F.sequence(F.lit(1), F.col("times"))))
    return records.unionByName(_parsed(spark, spec, corrected, [FILE_KEY]))


def _parsed(spark: SparkSession, spec: LoadSpec, lines: DataFrame, keep: list[str]) -> DataFrame:
    schema = table_read_schema(spark, spec.table, spec.partition_column, spec.load_time_column)
    options = {k: v for k, v in spec.reader_options.items() if k.lower() not in ("header", "encoding")}
    return parse_lines(lines, schema, {"escape": "\\", **options}, keep=keep)


def _corrections(spark: SparkSession, spec: LoadSpec) -> DataFrame:
    """The corrected lines of each archived file, and how often the file holds the rejected line."""
    schema = f"{FILE_KEY} string, line string, corrected string, times long"
    try:
        return spark.read.schema(schema).parquet(f"{spec.archive_root.rstrip('/')}/corrections")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def rebuild_from_archive(spark: SparkSession, spec: LoadSpec, as_of: datetime | None = None) -> None:
    """Fill ``spec.table`` from the raw lines that loads of ``spec`` archived, and from nothing else.

    Neither landing files nor audit or old table are read, and the archive stays as it is. Of a file
    that several runs archived, the latest run counts. Per period the greatest path with a valid
    record fills the partition, as in a load; repeating the rebuild leaves the same rows. Loads taken
    back by :func:`undo_load` stay out.

    This works for formats with one record per line. Loads with ``latest_wins`` have to be replayed
    from their landing files, because the archive keeps no arrival times.
    """
    if spec.latest_wins:
        raise ValueError("the archive does not know which file of a period came last")
    files = spark.read.schema(ARCHIVED_FILES).parquet(spec.archived_files_root)
    files = files.where("path IS NOT NULL").join(files.where("path IS NULL").select(FILE_KEY), FILE_KEY, "left_anti")
    latest = files.groupBy("path").agg(F.max(F.struct("archived_at", RUN_COLUMN, FILE_KEY)).alias("_latest"))
    latest = latest.select(F.col("path").alias(SOURCE_COLUMN), F.col(f"_latest.{FILE_KEY}").alias(FILE_KEY))
    aside = f"{shared_work_dir(spark)}/rebuild-{uuid.uuid4().hex}"
    records = _archived_records(spark, spec).where(F.col(CORRUPT_COLUMN).isNull()).join(latest, FILE_KEY)
    records.write.parquet(aside)
    valid = spark.read.schema(records.schema).parquet(aside)
    period = period_of(file_name_of(F.col(SOURCE_COLUMN)))
    winners = valid.groupBy(period.alias("_period")).agg(F.max(SOURCE_COLUMN).alias(SOURCE_COLUMN))
    fill_periods(spark, spec, valid, winners, as_of or now_utc())


def _filled_by(spec: LoadSpec) -> Column:
    """The greatest of these among a period's loaded files is the one in the table."""
    return F.struct(load_priority(spec).alias("rank"), "loaded_at", RUN_COLUMN, "path", FILE_KEY)


def _refill(spark: SparkSession, spec: LoadSpec, periods: DataFrame) -> None:
    """Fill each ``period`` from the archived file ``path`` with its old load time; without one, drop it."""
    for group in batched(periods.toLocalIterator(), PERIODS_PER_WRITE):
        drop_partitions(spark, spec.table, spec.partition_column, [row.period for row in group if row.path is None])
        keys = [row[FILE_KEY] for row in group if row.path is not None]
        if keys:
            records = _archived_records(spark, spec, "{" + ",".join(keys) + "}").where(F.col(CORRUPT_COLUMN).isNull())
            # Corrections come for all files; those of other groups would replace whole periods with themselves.
            restored = records.join(periods.where(F.col(FILE_KEY).isin(keys)), FILE_KEY)
            own = {spec.load_time_column: F.col("loaded_at"), spec.partition_column: F.col("period")}
            overwrite_dynamic(spark, restored.select(*[own.get(c, F.col(c)).alias(c) for c in spark.table(spec.table).columns]), spec.table)


def _rewrite_audit(spark: SparkSession, spec: LoadSpec, rows: DataFrame, aside: str) -> None:
    """Replace whole runs of the audit, which cannot be read while it is overwritten."""
    rows.write.parquet(f"{aside}/audit")
    overwrite_dynamic(spark, spark.read.schema(rows.schema).parquet(f"{aside}/audit"), spec.audit_table, rebalance=False)


def undo_load(spark: SparkSession, spec: LoadSpec, run_id: str) -> None:
    """Take back one load: every partition that it filled holds its earlier rows again.

    Those rows come from the archive, with the load time that they had. What filled a period is the
    best file of all loads still standing, so loads made after the undone one keep their partitions;
    periods that no other load filled are dropped (an external table keeps the dropped files). All
    other partitions are left untouched.

    The audit keeps the run's files, with status 1 and the error "undone", so the next directory load
    takes them again unless they have left the landing folder. The audit is written last: an undo that
    broke off can be repeated, and a second one changes nothing.
    """
    audit = spark.table(spec.audit_table)
    undone = F.col(RUN_COLUMN) == run_id
    loaded = audit.where((F.col("status") == LOADED) & F.col("path").isNotNull())
    filled = _filled_by(spec)
    periods = loaded.groupBy("period").agg(F.max(filled).alias("last"), F.max(F.when(~undone, filled)).alias("before"))
    aside = f"{shared_work_dir(spark)}/undo-{uuid.uuid4().hex}"
    periods = periods.where(F.col(f"last.{RUN_COLUMN}") == run_id).select("period", "before.path", f"before.{FILE_KEY}", "before.loaded_at")
    periods.write.parquet(f"{aside}/periods")
    periods = spark.read.schema(periods.schema).parquet(f"{aside}/periods")

    _refill(spark, spec, periods)

    rows = audit.where(undone & (F.col("status") == LOADED))
    withdrawn = rows.select(F.lit(None).cast("string").alias("path"), FILE_KEY, F.lit(now_utc()).cast("timestamp").alias("archived_at"), RUN_COLUMN)
    withdrawn.write.mode("append").partitionBy(RUN_COLUMN).parquet(spec.archived_files_root)
    was_loaded = F.col("status") == LOADED
    marked = audit.where(undone).withColumn("error", F.when(was_loaded, "undone").otherwise(F.col("error")))
    marked = marked.withColumn("status", F.when(was_loaded, FAILED).otherwise(F.col("status")))
    _rewrite_audit(spark, spec, marked, aside)


def _latest_loads(audit: DataFrame) -> DataFrame:
    """Path, run and archive key of the last load of each file."""
    last = F.max(F.struct("loaded_at", RUN_COLUMN, FILE_KEY)).alias("last")
    return audit.where("path IS NOT NULL").groupBy("path").agg(last).select("path", f"last.{RUN_COLUMN}", f"last.{FILE_KEY}")


def open_quarantine(spark: SparkSession, spec: LoadSpec) -> DataFrame:
    """Rejected lines that still wait for a correction: ``value`` with ``run_id`` and ``source_file``,
    from the last load of each file."""
    latest = _latest_loads(spark.table(spec.audit_table))
    done = _corrections(spark, spec).join(latest, FILE_KEY).select(F.col("path").alias(SOURCE_COLUMN), F.col("line").alias("value"))
    return read_archive(spark, spec.error_root, latest).join(done, [SOURCE_COLUMN, "value"], "left_anti")


def apply_corrections(spark: SparkSession, spec: LoadSpec, corrections: DataFrame) -> None:
    """Bring corrected lines from the quarantine into the table, as if the files had held them.

    ``corrections`` has ``source_file``, the rejected ``line`` as quarantined and the ``corrected`` one,
    which stands for every copy of that line in the file. A file that fills its period gets the lines
    beside its other records; one without a valid record until now may take over its period.
    Corrections that are invalid themselves, or match no quarantined line, are ignored; of several for
    one line the first applied counts (in one call, the greatest).

    The quarantine's files stay as written; applied lines are listed in the archive, and
    :func:`open_quarantine` leaves them out. Everything else follows from archive and list, so a call that broke off can be
    repeated and a second one changes no row. Only periods of corrected files are written.
    This works for delimited text with one record per line.
    """
    if spec.format != "csv":
        raise ValueError("only lines of delimited text can be corrected")
    aside = f"{shared_work_dir(spark)}/corrections-{uuid.uuid4().hex}"
    audit = spark.table(spec.audit_table)
    fixes = corrections.groupBy(SOURCE_COLUMN, F.col("line").alias("value")).agg(F.max("corrected").alias("corrected"))
    latest = _latest_loads(audit).join(fixes.select(F.col(SOURCE_COLUMN).alias("path")), "path", "left_semi")
    rejected = read_archive(spark, spec.error_root, latest).groupBy(SOURCE_COLUMN, "value").agg(F.count("*").alias("times"))
    found = rejected.join(fixes, [SOURCE_COLUMN, "value"]).join(latest.withColumnRenamed("path", SOURCE_COLUMN), SOURCE_COLUMN)
    lines = found.select(FILE_KEY, F.col("value").alias("_rejected"), F.col("corrected").alias("value"), F.col("corrected").alias("_corrected"), "times")
    valid = _parsed(spark, spec, lines, [FILE_KEY, "_rejected", "_corrected", "times"]).where(F.col(CORRUPT_COLUMN).isNull())
    new = valid.select(FILE_KEY, F.col("_rejected").alias("line"), F.col("_corrected").alias("corrected"), "times")
    new = new.join(_corrections(spark, spec), [FILE_KEY, "line"], "left_anti").select(FILE_KEY, "line", "corrected", "times")
    new.write.parquet(f"{aside}/new")
    spark.read.schema(new.schema).parquet(f"{aside}/new").write.mode("append").parquet(f"{spec.archive_root.rstrip('/')}/corrections")

    # Counts follow from the list, not from the counts before, so that repeating this is harmless.
    waiting = open_quarantine(spark, spec).groupBy(F.col(SOURCE_COLUMN).alias("path")).agg(F.count("*").alias("_waiting"))
    touched = _corrections(spark, spec).join(latest, FILE_KEY, "left_semi").select(FILE_KEY).distinct().withColumn("_touched", F.lit(True))
    runs = latest.select(RUN_COLUMN).distinct()
    rows = audit.join(runs, RUN_COLUMN, "left_semi").join(touched, FILE_KEY, "left").join(waiting, "path", "left")
    left = F.when(F.col("_touched"), F.coalesce("_waiting", F.lit(0))).otherwise(F.col("invalid_rows"))
    rows = rows.withColumns({
        "invalid_rows": left, "valid_rows": F.col("total_rows") - left,
        "status": F.when(F.col("_touched"), LOADED).otherwise(F.col("status")),
    })
    _rewrite_audit(spark, spec, rows.select(audit.columns), aside)

    loaded = spark.table(spec.audit_table).where((F.col("status") == LOADED) & F.col("path").isNotNull())
    periods = loaded.groupBy("period").agg(F.max(_filled_by(spec)).alias("last")).select("period", "last.path", f"last.{FILE_KEY}", "last.loaded_at")
    periods = periods.join(touched, FILE_KEY, "left_semi")
    periods.write.parquet(f"{aside}/periods")
    _refill(spark, spec, spark.read.schema(periods.schema).parquet(f"{aside}/periods"))
