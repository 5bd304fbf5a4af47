"""SparkSession factory for running jobs in local mode. On a cluster, supply your own session."""

from pyspark.sql import SparkSession


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local SparkSession tuned for ``cores`` threads. ``settings`` override the default configuration."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Every sort and hash table allocates at least one memory page, which defaults to 64 MB on a large heap.
        "spark.buffer.pageSize": "2m",
        # Capturing the Python call site costs about a dozen JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs share most of their generated code, so enlarge the codegen cache and use a single class loader.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("pitchside")
    spark = builder.config(map=defaults | (settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
