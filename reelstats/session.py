"""SparkSession builder with the recommended settings for these jobs.

The jobs produce the same results on any session and never modify its configuration.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on hot inventory, film and customer keys rely on adaptive query execution to split
    # skewed partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep a sketch per city or category and month in memory. The default falls back to sort-based
    # aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single job can generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over the recommended ones."""
    builder = SparkSession.builder.appName("reelstats")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
