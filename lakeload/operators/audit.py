"""Per-file and per-run bookkeeping of a load: counts, statuses, pending files, winners.

Status codes: 0 loaded, 1 failed, 2 no data. All of these work on one row per file (or per
audit row), never on the records themselves, except :func:`load_audit`, which counts
records with one partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.cleansing import calendar_day
from lakeload.sources.files import CORRUPT_COLUMN, SOURCE_COLUMN

LOADED = 0
FAILED = 1
NO_DATA = 2


def load_audit(records: DataFrame, files: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Total, valid and invalid record counts per file.

    ``records`` carries ``source_file``; ``files`` has one row per file (``path``). Files
    without records (header-only) get zeros, which is why the files drive a left join.
    """
    counts = records.groupBy(SOURCE_COLUMN).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(marker).alias("invalid_rows")
    )
    audit = files.join(counts, files["path"] == counts[SOURCE_COLUMN], "left").drop(SOURCE_COLUMN)
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    invalid = F.coalesce(F.col("invalid_rows"), F.lit(0)).cast("bigint")
    return audit.withColumn("total_rows", total).withColumn("invalid_rows", invalid).withColumn(
        "valid_rows", (total - invalid).cast("bigint")
    )


def file_status(audit: DataFrame) -> DataFrame:
    """Add ``status``: 1 without a period or on a read error, 2 without a valid record, else 0.

    Expects ``period``, ``valid_rows`` and ``error`` (null when the file was read). A file
    whose period another file won still has status 0: it was loaded and is not retried.
    """
    status = (
        F.when(F.col("error").isNotNull() | F.col("period").isNull(), F.lit(FAILED))
        .when(F.col("valid_rows") == 0, F.lit(NO_DATA))
        .otherwise(F.lit(LOADED))
    )
    return audit.withColumn("status", status.cast("int"))


def run_status(audit: DataFrame, run_column: str = "run_id") -> DataFrame:
    """Fold file statuses into one status per run, with the number of failed files.

    0 if any file loaded; else 1 if any failed; else 2 if any had no data; else 1 (unknown
    codes or no status at all).
    """
    s = F.col("status")
    per_run = audit.groupBy(run_column).agg(
        F.count_if(s == LOADED).alias("_loaded"),
        F.count_if(s == FAILED).alias("failed_files"),
        F.count_if(s == NO_DATA).alias("_no_data"),
    )
    folded = (
        F.when(F.col("_loaded") > 0, F.lit(LOADED))
        .when(F.col("failed_files") > 0, F.lit(FAILED))
        .when(F.col("_no_data") > 0, F.lit(NO_DATA))
        .otherwise(F.lit(FAILED))
    )
    return per_run.select(run_column, folded.cast("int").alias("status"), F.col("failed_files").cast("bigint"))


def pending_files(manifest: DataFrame, audit: DataFrame | None) -> DataFrame:
    """Matching files with no successful audit row of the same path, size and time.

    Failed and no-data rows do not count as loaded, so those files are tried again.
    """
    files = manifest.where(F.col("matched"))
    if audit is None:
        return files
    loaded = audit.where(F.col("status") == LOADED).select("path", "length", "modified")
    return files.join(loaded, ["path", "length", "modified"], "left_anti")


def select_period_winners(audit: DataFrame) -> DataFrame:
    """Per period, the greatest path (binary order) among files with a valid record.

    Only that file's rows fill the period's partition; the others still count as loaded.
    """
    return (
        audit.where(F.col("period").isNotNull() & (F.col("valid_rows") > 0))
        .groupBy("period")
        .agg(F.max("path").alias("path"))
    )


def feed_gaps(audit: DataFrame, feed_column: str = "feed") -> DataFrame:
    """Runs of days for which a feed delivered nothing usable, to request them again.

    ``audit`` has ``period`` and ``valid_rows`` per file, and the feed's name. A day is covered if a
    file of that period has a valid record; periods that are no calendar day, such as months, cover
    nothing. One row per feed and unbroken run of days between the first and the last covered one.
    """
    day = calendar_day("period").alias("day")
    covered = audit.where("valid_rows > 0").select(feed_column, day).where("day IS NOT NULL").distinct()
    following = F.lead("day").over(Window.partitionBy(feed_column).orderBy("day"))
    gaps = covered.select(feed_column, F.date_add("day", 1).alias("gap_from"), F.date_sub(following, 1).alias("gap_to"))
    return gaps.where("gap_to >= gap_from").withColumn("days", (F.datediff("gap_to", "gap_from") + 1).cast("bigint"))


def load_history(audit: DataFrame, run_column: str = "run_id") -> DataFrame:
    """One row per run of an audit table: folded status and file and record counts.

    ``files`` counts audited files; ``loaded_files``, ``failed_files`` and
    ``no_data_files`` split them by status. A run that found no file at all has only its
    marker row without a path, which sets the status but counts as no file. The row
    counts add up the files' records.
    """
    s = F.col("status")
    is_file = F.col("path").isNotNull()
    folded = run_status(audit, run_column).drop("failed_files")
    counts = audit.groupBy(run_column).agg(
        F.count("path").alias("files"),
        F.count_if(is_file & (s == LOADED)).alias("loaded_files"),
        F.count_if(is_file & (s == FAILED)).alias("failed_files"),
        F.count_if(is_file & (s == NO_DATA)).alias("no_data_files"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce(F.sum("invalid_rows"), F.lit(0)).cast("bigint").alias("invalid_rows"),
    )
    return folded.join(counts, run_column).select(
        run_column,
        "status",
        *[F.col(c).cast("bigint") for c in ("files", "loaded_files", "failed_files", "no_data_files")],
        "total_rows",
        "valid_rows",
        "invalid_rows",
    )


def quarantine_summary(quarantined: DataFrame, audit: DataFrame, run_column: str = "run_id") -> DataFrame:
    """Rejected lines per run and source file, beside the file's audited record count.

    ``quarantined`` holds one row per set-aside line with ``run_id`` and ``source_file``
    (as read back by :func:`lakeload.sources.read_archive`); ``audit`` is the audit
    table. Lines are counted with a partial aggregation, so a file with many rejected lines
    is never gathered in one task. ``rejected_share`` is rejected lines over records.
    """
    counts = quarantined.groupBy(run_column, SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("rejected_lines"))
    files = audit.where(F.col("path").isNotNull()).select(
        run_column, F.col("path").alias(SOURCE_COLUMN), "total_rows", "invalid_rows"
    )
    joined = counts.join(files, [run_column, SOURCE_COLUMN], "left")
    return joined.select(
        run_column,
        SOURCE_COLUMN,
        F.col("rejected_lines").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        (F.col("rejected_lines") == F.col("invalid_rows")).alias("matches_audit"),
        (F.col("rejected_lines") / F.col("total_rows")).alias("rejected_share"),
    )
