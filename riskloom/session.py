"""SparkSession builders with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parse requests with duplicate keys in the JVM to avoid reparsing them in Python.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Wide tables generate many codegen classes. Keep them cached, and let identical stages reuse the same class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# JVM options tuned for throughput and many generated classes. Transparent huge pages are Linux-only.
_LOCAL_JVM = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=768m",
    "-XX:MetaspaceSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


def build_session(
    name: str = "riskloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and small datasets."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join([*_LOCAL_JVM, f"-Xms{memory}"]),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(options={**local_conf, **(options or {})})
