"""Create a Spark session tuned for these jobs. Job results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Joins on patient or text keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A lab row takes about six bytes on disk, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Per-test sketches have about a thousand groups, which fit in memory, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs and streaming micro-batches share most of their stages, so cache the generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("glomera").config(
        map={**RECOMMENDED_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
