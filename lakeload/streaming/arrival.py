"""Load deliveries in the order they arrived: a stream of arrival notices drives the load.

A notice says that a complete file is there (``path`` relative to the landing root, ``arrived_at``).
The audit keeps each file's arrival as its time, and a period's partition belongs to the file that
arrived last among those with a valid record. That is a maximum over all files seen, so neither
the grouping of notices into batches, nor stops and restarts, nor notices that come out of order
change the table. A batch that is replayed after a crash overwrites its own outputs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeload.plans.ingest import LoadSpec, ensure_audit_table, ingest_files, locate_files
from lakeload.session import now_utc
from lakeload.streaming.ingest import adaptive_as_in, batch_run_id, unreadable_before


def start_arrival_stream(
    spark: SparkSession, spec: LoadSpec, arrivals: DataFrame, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start loading the files that the streaming table ``arrivals`` (``path``, ``arrived_at``) announces.

    By default it works off the notices that are there and stops; ``processing_time`` (such as
    ``"1 minute"``) keeps it running. Every matching file gets an audit row, empty and missing ones
    with status 2; files that could not be read are tried again with later batches.
    """
    spec = replace(spec, latest_wins=True)
    ensure_audit_table(spark, spec.audit_table)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session, run_id = batch.sparkSession, batch_run_id(spec, batch_id)
        with adaptive_as_in(spark, batch):
            arrived = batch.where(F.col("path").contains(spec.file_match)).select("path", F.col("arrived_at").alias("modified"))
            wanted = arrived.union(unreadable_before(session, spec, run_id)).groupBy("path").agg(F.max("modified").alias("modified"))
            if not wanted.isEmpty():
                ingest_files(session, spec, locate_files(session, spec, wanted), run_id, now_utc())

    writer = arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
