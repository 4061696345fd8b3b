"""Spark session defaults and helpers for sizing shuffles and broadcasts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

# These settings only affect performance and cleanup; job results do not depend on them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied unless already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when build-side partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Song files are tiny, in 26 folders per level: list them on executors and pack more per task.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "24",
    "spark.sql.files.openCostInBytes": "1m",
}

_SLOT_BYTES = 8


def build_session(
    app_name: str = "playmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session ``settings``. Streams started in the block retain them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. No job is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast join threshold.

    The optimizer's estimate ignores compression and exploded arrays, so it is only used to skip
    measuring inputs that are clearly too large.
    """
    limit = broadcast_limit(df.sparkSession)
    return estimated_bytes(df) <= limit and _measure_bytes(df) <= limit


def _measure_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df``: a slot per row and field, plus variable-length data."""
    row_size = lit(_SLOT_BYTES * (1 + len(df.columns))).cast("long")
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            row_size += coalesce(octet_length(df[name].cast("string")), lit(0))
    return df.agg(F.sum(row_size)).collect()[0][0] or 0
