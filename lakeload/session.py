"""Session-level helpers: the shared work folder and scoped configuration."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged intermediate tables go there so that every executor can read them and a lost
    executor never loses them. A machine-local folder would not survive on a cluster, so
    there is no fallback: the session must name the folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for work files")
    return value.rstrip("/")


def new_run_id(prefix: str = "run") -> str:
    """A unique, non-numeric run identifier (safe as a partition value)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def now_utc() -> datetime:
    """One instant, taken once per run and written on every row of that run."""
    return datetime.now(timezone.utc)


#: Per session: the overridden settings, each with its open blocks and its value before them.
_OVERRIDES: WeakKeyDictionary[SparkSession, dict[str, list]] = WeakKeyDictionary()
_LOCK = threading.Lock()


@contextmanager
def conf_override(spark: SparkSession, key: str, value: str):
    """Set one session setting for the duration of a block and restore it afterwards.

    Blocks may overlap, as writes from several threads do: the first one sets the value and
    the last one restores what was there before. All blocks of a key use the same value.
    """
    with _LOCK:
        opened = _OVERRIDES.setdefault(spark, {}).setdefault(key, [0, spark.conf.get(key, None)])
        opened[0] += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _LOCK:
            opened[0] -= 1
            if not opened[0]:
                del _OVERRIDES[spark][key]
                if opened[1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, opened[1])


def dynamic_partition_overwrite(spark: SparkSession):
    """Scope in which ``insertInto(overwrite=True)`` replaces only the partitions written.

    On data-source tables the writer option is ignored by ``insertInto`` and a static
    overwrite deletes every other partition, so the session setting is what counts.
    """
    return conf_override(spark, _OVERWRITE_MODE, "dynamic")


def quote_identifier(name: str) -> str:
    """Back-quote a possibly dotted identifier (``db.table`` or a column)."""
    parts = name.split(".")
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def sql_string(value: str) -> str:
    """A SQL string literal for places where parameter markers are not accepted."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
