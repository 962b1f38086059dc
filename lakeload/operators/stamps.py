"""Columns that stamp rows with load times, date keys and delivery periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sources.files import file_name_of, period_of

# Text date keys: dashed day, compact day, month, and day plus 24-hour time.
DATE_KEY_FORMATS = {
    "day_dash": "yyyy-MM-dd",
    "day": "yyyyMMdd",
    "month": "yyyyMM",
    "stamp": "yyyyMMdd'T'HHmmss",
}


def stamp_load_time(df: DataFrame, column: str = "timestamp_ing", as_of: datetime | None = None) -> DataFrame:
    """Add a load timestamp, the same instant on every row of the write.

    ``as_of`` pins the instant; otherwise the query's current timestamp, which Spark fixes
    once per query.
    """
    value = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.withColumn(column, value)


def stamp_date_keys(
    df: DataFrame,
    column: str = "timestamp_ing",
    formats: dict[str, str] | None = None,
    time_zone: str | None = "UTC",
) -> DataFrame:
    """Add text keys formatted from a timestamp, as wall-clock time in ``time_zone``.

    ``None`` formats in the session time zone. Seconds are truncated, never rounded.
    """
    ts = F.col(column)
    same_zone = time_zone in (None, df.sparkSession.conf.get("spark.sql.session.timeZone"))
    for name, pattern in (formats or DATE_KEY_FORMATS).items():
        if same_zone:
            key = F.date_format(ts, pattern)
        else:
            # The JSON writer formats in a zone of its own. Shifting the timestamp instead would
            # be an hour off around clock changes of the session's zone.
            options = {"timeZone": time_zone, "timestampFormat": pattern}
            key = F.get_json_object(F.to_json(F.struct(ts.cast("timestamp").alias("t")), options), "$.t")
        df = df.withColumn(name, key)
    return df


def partition_from_path(files: DataFrame, path_column: str = "path") -> DataFrame:
    """Tag each file with its name and the period cut from that name."""
    name = file_name_of(F.col(path_column))
    return files.withColumn("file_name", name).withColumn("period", period_of(name))
