"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PLANNER_DEFAULTS = {
    # One study can account for a large share of all samples, which skews joins. By default, Spark does not
    # split a skewed partition if doing so would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Manifest text compresses about 10x in Parquet. Without this factor, Spark would underestimate table
    # sizes and broadcast tables with millions of rows.
    "spark.sql.sources.fileCompressionFactor": "10",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for these jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("samplegate")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A job generates several hundred classes, many of them repeatedly. The default codegen cache holds only 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # The jobs add no artifacts, and a per-session class loader slows down every compilation.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_planner_defaults(spark)
    return spark


def apply_planner_defaults(spark: SparkSession) -> None:
    """Set the planner options that guard against join skew and oversized broadcasts, unless already set."""
    for key, value in _PLANNER_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
