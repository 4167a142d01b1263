"""Spark session setup for the command line, tests and notebooks."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's default Arrow batch limit suits narrow rows. Lower it for text data, because several
# copies of each batch are held in off-heap memory.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20)}

DEFAULT_SETTINGS = {
    **TEXT_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``spark-submit`` supplies a missing master.

    The operators accept any session, but rely on adaptive query execution (enabled by default in
    Spark) to handle skewed joins.
    """
    builder = SparkSession.builder.appName("steadyk")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_text_settings(spark: SparkSession) -> None:
    """Apply any ``TEXT_SETTINGS`` that are not already set on an externally created session.

    The settings are not reverted, because they must still be in effect when lazy results are
    evaluated. Only top-level jobs call this; operators never do.
    """
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def release_driver_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap and return whether the command succeeded.

    JIT-compiling Spark's planner briefly uses hundreds of megabytes, which the C allocator does
    not return to the OS. Long jobs with many different plans call this between stages.
    """
    jvm = spark._jvm
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J only sees the server's non-exported concrete class, so reflect on its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    )
    try:
        invoke_method.invoke(mbean_server, arguments.toArray())
    except Py4JJavaError:
        return False
    return True


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, defaulting to one per core."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
