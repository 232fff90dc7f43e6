"""SparkSession setup for the CLI. The jobs themselves run on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs. Disabling isolation avoids remote class loader lookups during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative training would evict other steps' classes from the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Most tables have few partitions, so a task can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and parallelism via ``conf`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(conf or {})}).getOrCreate()
