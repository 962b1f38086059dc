"""From landing files to the profile: load both feeds, then profile one year."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from lakeload.plans.ingest import LoadResult, LoadSpec, ingest_directory
from lakeload.plans.profile import run_yearly_profile
from lakeload.session import new_run_id, now_utc


def landing_to_profile(
    spark: SparkSession,
    people_spec: LoadSpec,
    playlist_spec: LoadSpec,
    profile_table: str,
    year: str,
    run_id: str | None = None,
    as_of: datetime | None = None,
) -> tuple[LoadResult, LoadResult, int]:
    """Load the person feed, then the playlist feed (each with its audit), then replace the
    year's partition of the profile built from the two loaded tables."""
    run_id = run_id or new_run_id("landing")
    as_of = as_of or now_utc()
    people = ingest_directory(spark, people_spec, run_id=f"{run_id}-people", as_of=as_of)
    playlists = ingest_directory(spark, playlist_spec, run_id=f"{run_id}-playlists", as_of=as_of)
    status = run_yearly_profile(
        spark, spark.table(people_spec.table), spark.table(playlist_spec.table), profile_table, year, as_of
    )
    return people, playlists, status
