"""Load landing files into a partitioned table, with quarantine, archive and audit.

One run of :func:`ingest_directory`:

1. lists the landing root (sizes and times only) and keeps matching files that have no
   successful audit row with the same path, size and time;
2. parses the pending files, many in one scan, and stages the parsed records, with their
   source file, as Parquet in the shared work folder; if a scan fails, its file set is split
   in halves until the unreadable files are isolated, and those get status 1;
3. counts total, valid and invalid records per file and gives each file a status;
4. per period, lets the greatest path with a valid record (or, on request, the latest file) fill
   the period's partition, also against winners of earlier runs, and overwrites only those partitions;
5. archives the valid rows and the raw lines of every processed file (one with a period)
   and quarantines rejected lines, each per run and source file;
6. writes the audit rows last, as the run's own partition of the audit table.

A run that stops midway and is started again (with the same or a new run id) ends with the
same table, and a later run over unchanged files loads nothing. The number of Spark jobs grows
with every ``FILES_PER_SCAN`` files, not with every file.
"""

from __future__ import annotations

import argparse
import logging
import sys
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.catalog import create_table
from lakeload.operators.audit import FAILED, NO_DATA, file_status, load_audit, pending_files, run_status
from lakeload.session import new_run_id, now_utc, shared_work_dir
from lakeload.sinks.writes import (
    archive_raw_lines,
    archive_valid_rows,
    file_key,
    overwrite_dynamic,
    quarantine_invalid_rows,
)
from lakeload.sources.files import (
    CORRUPT_COLUMN,
    RUN_COLUMN,
    SOURCE_COLUMN,
    file_manifest,
    file_name_of,
    list_files,
    period_of,
    read_text_lines,
    read_with_options,
    root_path,
    table_read_schema,
)

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("period", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("file_key", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

#: Files that one scan reads; the paths of no more than these are in the driver at a time.
FILES_PER_SCAN = 10_000

#: Formats whose files consist of lines, which the archive keeps as received.
_TEXT_FORMATS = ("csv", "json", "text")


@dataclass(frozen=True)
class LoadSpec:
    """Where a feed lands, what it must match and where its outputs go.

    ``options`` go to the reader of ``format``; ``sep``, ``header``, ``encoding`` and ``quote``
    are those of delimited text ("csv"). Of several files of a period the greatest path fills its
    partition, or with ``latest_wins`` the file with the latest time.
    """

    table: str
    landing_root: str
    file_match: str
    archive_root: str
    error_root: str
    audit_table: str
    work_root: str | None = None
    sep: str = ";"
    header: bool = True
    encoding: str = "UTF-8"
    quote: str = '"'
    partition_column: str = "dt_ing"
    load_time_column: str = "timestamp_ing"
    job_name: str = "load"
    format: str = "csv"
    options: dict[str, str] = field(default_factory=dict)
    latest_wins: bool = False

    @property
    def reader_options(self) -> dict[str, str]:
        if self.format != "csv":
            return self.options
        own = {"sep": self.sep, "header": str(self.header).lower(), "encoding": self.encoding, "quote": self.quote}
        return {**own, **self.options}

    @property
    def valid_rows_root(self) -> str:
        return self.archive_root.rstrip("/") + "/valid_rows"

    @property
    def raw_lines_root(self) -> str:
        return self.archive_root.rstrip("/") + "/raw_lines"

    @property
    def archived_files_root(self) -> str:
        return self.archive_root.rstrip("/") + "/files"


@dataclass
class LoadResult:
    run_id: str
    status: int
    failed_files: int
    audit: DataFrame


def ensure_audit_table(spark: SparkSession, table: str) -> None:
    create_table(spark, table, AUDIT_SCHEMA, partition_by=["run_id"])


def _staging_dir(spark: SparkSession, spec: LoadSpec, run_id: str, attempt: str) -> str:
    """A new folder per attempt, so staging never replaces files it did not make."""
    base = spec.work_root or shared_work_dir(spark) + "/lakeload-staging"
    return f"{base.rstrip('/')}/{spec.job_name}/{run_id}/{attempt}"


def _read_schema(spark: SparkSession, spec: LoadSpec) -> T.StructType:
    return table_read_schema(spark, spec.table, spec.partition_column, spec.load_time_column)


# Error classes that name one unreadable input file; any other failure is not the
# files' fault and is raised.
_FILE_READ_FAILURES = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def _is_file_read_failure(err: Exception) -> bool:
    text = str(err)
    return any(tag in text for tag in _FILE_READ_FAILURES)


def _stage_records(spark: SparkSession, spec: LoadSpec, paths: list[str], target: str) -> dict[str, str]:
    """Parse ``paths`` and write the records under ``target``; returns unreadable files.

    The common case is one scan and one write. Only when it fails because a file cannot
    be read is the set split in halves, recursively, so ``k`` bad files among ``n`` cost
    about ``k log n`` retries. Other failures are raised, and so is one of the storage: a
    file only counts as unreadable if its folder can still be listed.
    """
    schema = _read_schema(spark, spec)
    failures: dict[str, str] = {}

    def attempt(chunk: list[str], tag: str) -> None:
        try:
            read_with_options(
                spark, chunk, schema, spec.reader_options, spec.format, root=spec.landing_root, with_source=True
            ).write.parquet(f"{target}{tag}")
        except Exception as err:
            if not _is_file_read_failure(err):
                raise
            if len(chunk) == 1:
                spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(chunk[0].rpartition("/")[0])
                failures[chunk[0]] = str(err)
                return
            mid = len(chunk) // 2
            attempt(chunk[:mid], tag + "l")
            attempt(chunk[mid:], tag + "r")

    attempt(paths, "c")
    return failures


def _read_staged(spark: SparkSession, spec: LoadSpec, staging: str, readable: bool) -> DataFrame:
    """The staged records; there are none only if not one file was ``readable``."""
    schema = _read_schema(spark, spec)
    full = T.StructType(list(schema.fields) + [T.StructField(SOURCE_COLUMN, T.StringType())])
    if not readable:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(f"{staging}/records")


def load_priority(spec: LoadSpec) -> Column:
    """What decides between the files of a period: the greatest wins."""
    return F.struct("modified", "path") if spec.latest_wins else F.struct("path")


def fill_periods(spark: SparkSession, spec: LoadSpec, valid: DataFrame, winners: DataFrame, as_of: datetime) -> None:
    """Replace the partition of each period in ``winners`` (``source_file``, ``_period``) with its file's records."""
    # One row per period, written first: the join then knows how small it is and does not shuffle
    # the records.
    aside = _staging_dir(spark, spec, "winners", uuid.uuid4().hex[:16])
    winners.write.parquet(aside)
    loaded = valid.join(spark.read.schema(winners.schema).parquet(aside), SOURCE_COLUMN)
    own = {spec.load_time_column: F.lit(as_of).cast("timestamp"), spec.partition_column: F.col("_period")}
    columns = [own.get(c, F.col(c)).alias(c) for c in spark.table(spec.table).columns]
    overwrite_dynamic(spark, loaded.select(*columns), spec.table)


def _previous_winners(spark: SparkSession, spec: LoadSpec, run_id: str) -> DataFrame | None:
    if not spark.catalog.tableExists(spec.audit_table):
        return None
    return (
        spark.table(spec.audit_table)
        .where((F.col("status") == 0) & F.col("path").isNotNull() & (F.col("run_id") != run_id))
        .groupBy("period")
        .agg(F.max(load_priority(spec)).alias("_previous"))
    )


def ingest_files(
    spark: SparkSession,
    spec: LoadSpec,
    files: DataFrame,
    run_id: str,
    as_of: datetime,
    status_without_files: int = NO_DATA,
) -> LoadResult:
    """Load the listed files (``path``, ``file_path``, ``length``, ``modified``) as one run.

    A file without a length is missing; it is accounted for like an empty one.
    """
    ensure_audit_table(spark, spec.audit_table)
    business = [f.name for f in _read_schema(spark, spec).fields if f.name != CORRUPT_COLUMN]
    attempt = uuid.uuid4().hex[:16]
    staging = _staging_dir(spark, spec, run_id, attempt)

    # The listing is fixed here, because the pending set is a query over the audit table that
    # this run writes to at the end.
    listing = files.select("path", "file_path", "length", "modified").withColumn("period", period_of(file_name_of(F.col("path"))))
    listing.write.parquet(f"{staging}/files")
    listed = spark.read.schema(listing.schema).parquet(f"{staging}/files")
    if listed.isEmpty():
        audit = spark.createDataFrame(
            [(None, None, None, None, 0, 0, 0, status_without_files, None, as_of, None, run_id)], AUDIT_SCHEMA
        )
        overwrite_dynamic(spark, audit, spec.audit_table, rebalance=False)
        return LoadResult(run_id, status_without_files, 1 if status_without_files == FAILED else 0, audit)

    failures: dict[str, str] = {}
    n_read = 0
    to_read = listed.where("length > 0").select("file_path", "period").orderBy("file_path")
    for number, group in enumerate(batched(to_read.toLocalIterator(), FILES_PER_SCAN)):
        failed = _stage_records(spark, spec, [r.file_path for r in group], f"{staging}/records/chunk={number}")
        failures |= failed
        n_read += len(group) - len(failed)
        dated = [r.file_path for r in group if r.period is not None and r.file_path not in failed]
        if dated and spec.format in _TEXT_FORMATS:
            lines = read_text_lines(spark, dated, root=spec.landing_root, with_source=True)
            archive_raw_lines(lines, spec.raw_lines_root, run_id, attempt)
    staged = _read_staged(spark, spec, staging, readable=n_read > 0)

    errors = spark.createDataFrame(list(failures.items()), "file_path string, error string")
    per_file = listed.join(errors, "file_path", "left")
    # The archive names its own files, so that it can be read without the audit.
    archived = per_file.where("length > 0 AND period IS NOT NULL AND error IS NULL").select(
        "path", file_key(F.col("path"), attempt).alias("file_key"), F.lit(as_of).cast("timestamp").alias("archived_at"),
        F.lit(run_id).alias(RUN_COLUMN),
    )
    archived.write.mode("append").partitionBy(RUN_COLUMN).parquet(spec.archived_files_root)
    audit = file_status(load_audit(staged, per_file)).cache()

    # Period winners among the files with a valid record, also against earlier runs.
    candidates = audit.where(F.col("status") == 0).groupBy("period").agg(F.max(load_priority(spec)).alias("_best"))
    previous = _previous_winners(spark, spec, run_id)
    if previous is not None:
        candidates = candidates.join(previous, "period", "left").where("_previous IS NULL OR _best >= _previous")
    winners = candidates.select(F.col("_best.path").alias(SOURCE_COLUMN), F.col("period").alias("_period"))
    valid = staged.where(F.col(CORRUPT_COLUMN).isNull())
    fill_periods(spark, spec, valid, winners, as_of)

    processed = period_of(file_name_of(F.col(SOURCE_COLUMN))).isNotNull()
    archive_valid_rows(valid.where(processed), spec.valid_rows_root, run_id, attempt, business)
    rejected = staged.where(F.col(CORRUPT_COLUMN).isNotNull() & processed)
    quarantine_invalid_rows(rejected, spec.error_root, run_id, attempt, CORRUPT_COLUMN)

    audit_rows = audit.select(
        "path", "length", "modified", "period", "total_rows", "valid_rows", "invalid_rows", "status", "error",
        F.lit(as_of).cast("timestamp").alias("loaded_at"), file_key(F.col("path"), attempt).alias("file_key"),
        F.lit(run_id).alias("run_id"),
    )
    overwrite_dynamic(spark, audit_rows, spec.audit_table, rebalance=False)
    folded = run_status(audit_rows).first()
    audit.unpersist()
    result = spark.table(spec.audit_table).where(F.col("run_id") == run_id)
    return LoadResult(run_id, int(folded["status"]), int(folded["failed_files"]), result)


def ingest_directory(
    spark: SparkSession, spec: LoadSpec, run_id: str | None = None, as_of: datetime | None = None
) -> LoadResult:
    """Load every pending matching file under the landing root; see the module notes.

    An empty or missing root gives status 2, a root whose files all fail to match gives 1,
    and a root whose matching files are all loaded already gives 2.
    """
    run_id = run_id or new_run_id(spec.job_name)
    as_of = as_of or now_utc()
    ensure_audit_table(spark, spec.audit_table)
    manifest = file_manifest(spark, spec.landing_root, spec.file_match)
    # Rows of this same run id do not count: repeating a run repeats all of its work.
    earlier = spark.table(spec.audit_table).where(F.col("run_id") != run_id)
    pending = pending_files(manifest, earlier)
    counts = manifest.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("matched")).alias("m")).first()
    empty_status = FAILED if counts["n"] > 0 and counts["m"] == 0 else NO_DATA
    return ingest_files(spark, spec, pending, run_id, as_of, status_without_files=empty_status)


def ingest_file(
    spark: SparkSession, spec: LoadSpec, path: str, run_id: str | None = None, as_of: datetime | None = None
) -> LoadResult:
    """Load one delivery file (a path under the landing root) into its period's partition.

    A path that does not exist gives status 2 (no data).
    """
    files = list_files(spark, path, spec.landing_root)
    return ingest_files(spark, spec, files, run_id or new_run_id(spec.job_name), as_of or now_utc())


def ingest_file_list(
    spark: SparkSession, spec: LoadSpec, paths: DataFrame | Sequence[str],
    run_id: str | None = None, as_of: datetime | None = None,
) -> LoadResult:
    """Load exactly the named files, given relative to the landing root, whether loaded before or not.

    ``paths`` is a list or a table with a column ``path``. Each distinct path gets one audit row;
    missing and empty files have status 2 and do not stop the others.
    """
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame([(p,) for p in paths], "path string")
    wanted = paths.select("path").where(F.col("path").isNotNull()).distinct()
    files = locate_files(spark, spec, wanted)
    return ingest_files(spark, spec, files, run_id or new_run_id(spec.job_name), as_of or now_utc())


def locate_files(spark: SparkSession, spec: LoadSpec, wanted: DataFrame) -> DataFrame:
    """Add place, size and time to paths relative to the landing root; missing files have no size.

    Only the folders of these paths are listed. A time that ``wanted`` brings along is kept.
    """
    folder = F.regexp_extract("path", "^(.*/)?[^/]*$", 1)
    folders = [f"{spec.landing_root.rstrip('/')}/{row[0]}" for row in wanted.select(folder).distinct().collect()]
    found = list_files(spark, folders, spec.landing_root).dropDuplicates(["path"])
    if "modified" in wanted.columns:
        found = found.drop("modified")
    missing = F.concat(F.lit(root_path(spec.landing_root) + "/"), F.col("path"))
    return wanted.join(found, "path", "left").withColumn("file_path", F.coalesce("file_path", missing))


def main(argv: list[str] | None = None) -> int:
    """Command line: load one landing directory and exit with the run's folded status."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--table", required=True)
    parser.add_argument("--landing-root", required=True)
    parser.add_argument("--file-match", required=True)
    parser.add_argument("--archive-root", required=True)
    parser.add_argument("--error-root", required=True)
    parser.add_argument("--audit-table", required=True)
    parser.add_argument("--work-root")
    parser.add_argument("--format", default="csv")
    parser.add_argument("--sep", default=";")
    parser.add_argument("--no-header", dest="header", action="store_false")
    parser.add_argument("--quote", default='"')
    parser.add_argument("--encoding", default="UTF-8")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the reader")
    parser.add_argument("--partition-column", default="dt_ing")
    parser.add_argument("--load-time-column", default="timestamp_ing")
    parser.add_argument("--job-name", default="load")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    spec = LoadSpec(
        table=args.table,
        landing_root=args.landing_root,
        file_match=args.file_match,
        archive_root=args.archive_root,
        error_root=args.error_root,
        audit_table=args.audit_table,
        work_root=args.work_root,
        format=args.format,
        sep=args.sep,
        header=args.header,
        quote=args.quote,
        encoding=args.encoding,
        options=dict(option.split("=", 1) for option in args.option),
        partition_column=args.partition_column,
        load_time_column=args.load_time_column,
        job_name=args.job_name,
    )
    result = ingest_directory(spark, spec)
    log.info("run %s finished with status %s (%s failed files)", result.run_id, result.status, result.failed_files)
    return result.status


if __name__ == "__main__":
    sys.exit(main())
