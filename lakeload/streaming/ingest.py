"""Load deliveries as they arrive: the landing directory read as a file stream.

The stream lists new files only (path, size and time; contents are never read by the
stream itself) and hands each micro-batch's files to the batch loader. The checkpoint
records which files each batch held, so a restart resumes after the last committed batch
and no file is loaded twice. A batch's run id is derived from its batch id, so a batch
replayed after a crash overwrites its own outputs instead of adding a second copy.

A file that could not be read is tried again with every later batch until it loads.

The file stream remembers files by path: a delivery rewritten in place is not seen again.
Run the batch :func:`lakeload.plans.ingest.ingest_directory` for such redeliveries; it
matches files by path, size and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeload.operators.audit import FAILED
from lakeload.plans.ingest import LoadSpec, ensure_audit_table, ingest_files, locate_files
from lakeload.session import conf_override, now_utc
from lakeload.sources.files import relative_to


# The fixed schema of the binary file source; the stream never selects ``content``.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def batch_run_id(spec: LoadSpec, batch_id: int) -> str:
    return f"{spec.job_name}-batch-{batch_id:010d}"


def unreadable_before(spark: SparkSession, spec: LoadSpec, run_id: str) -> DataFrame:
    """Path and time of the files that earlier batches could not read and none has loaded since."""
    audit = spark.table(spec.audit_table).where((F.col("run_id") != run_id) & F.col("path").isNotNull())
    last = F.max_by(F.struct("status", "error", "modified"), F.struct("loaded_at", "run_id")).alias("last")
    failed = (F.col("last.status") == FAILED) & F.col("last.error").isNotNull()
    return audit.groupBy("path").agg(last).where(failed).select("path", "last.modified")


def adaptive_as_in(spark: SparkSession, batch: DataFrame):
    """Scope in which the jobs of a micro-batch are planned adaptively if those of ``spark`` are.

    A stream switches adaptive execution off for its batches. A load needs it: without it one task
    writes each period, however large, and small writes keep every shuffle partition.
    """
    key = "spark.sql.adaptive.enabled"
    return conf_override(batch.sparkSession, key, spark.conf.get(key))


def start_ingest_stream(
    spark: SparkSession,
    spec: LoadSpec,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; by default it processes what has arrived and then stops.

    ``processing_time`` (such as ``"1 minute"``) keeps it running instead.
    """
    ensure_audit_table(spark, spec.audit_table)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(spec.landing_root).select(
        relative_to(F.col("path"), spec.landing_root).alias("path"),
        F.col("path").alias("file_path"),
        "length",
        F.col("modificationTime").alias("modified"),
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session, run_id = batch.sparkSession, batch_run_id(spec, batch_id)
        with adaptive_as_in(spark, batch):
            files = batch.where(F.col("path").contains(spec.file_match))
            again = unreadable_before(session, spec, run_id).select("path")
            if not again.isEmpty():
                again = locate_files(session, spec, again).where("length IS NOT NULL")
                files = files.unionByName(again).dropDuplicates(["path"])
            if not files.isEmpty():
                ingest_files(session, spec, files, run_id, now_utc())

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
