"""SparkSession defaults and the session settings that the library depends on."""

import gc
import tempfile
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from cardmill.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_DEFAULTS = {
    # Without this, JSON with duplicate keys uses a slower fallback that gives the same result.
    DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate code for many distinct stages, and streams rerun them on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the library's defaults.

    The library also works with any other SparkSession.
    """
    builder = SparkSession.builder.appName("cardmill")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def release_memory(spark: SparkSession) -> bool:
    """Release driver JVM memory left over from completed jobs back to the operating system.

    Planning many jobs fills the JVM heap with unreferenced broadcasts, and compiling them grows the
    native heap. Neither shrinks automatically. Returns False if the JVM does not support trimming
    the native heap.
    """
    gc.collect()
    jvm = spark._jvm
    jvm.System.gc()
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access methods on the MBean server's concrete class, only on its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return False
    return True
