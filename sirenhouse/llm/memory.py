"""Manage memory that Spark neither tracks nor spills: Arrow batches, Python workers and finished jobs' state."""

from __future__ import annotations

import ctypes
import gc
import sys
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task holds three copies of its batch: as Arrow vectors, serialized, and in Python. The first two grow by doubling,
# so the limit leaves headroom below a power of two for the row that exceeds it.
DEFAULT_BATCH_BYTES = 7 * 2**20

# JMX MBean and operation names for running `jcmd System.trim_native_heap` in-process.
DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
TRIM_COMMAND = "systemTrimNativeHeap"


def get_arrow_batch_limit(spark: SparkSession) -> str:
    """Return the configured Arrow batch size limit, or a default better suited to text than Spark's 64 MB."""
    return spark.conf.get(BATCH_BYTES_CONF_KEY, str(DEFAULT_BATCH_BYTES))


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Apply `get_arrow_batch_limit` to the session. It must stay set, because Spark reads it only at execution time."""
    spark.conf.set(BATCH_BYTES_CONF_KEY, get_arrow_batch_limit(spark))


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Workers are reused, and the two do not share freed memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def release_session_memory(spark: SparkSession) -> None:
    """Release memory retained by finished jobs in this process and the driver JVM. Call between large groups of jobs.

    Planning and compiling a job uses memory regardless of its row count. The JVM heap does not shrink until a full
    GC, which also lets Spark clean up unused broadcasts. The allocator retains freed off-heap memory until it is
    trimmed. If the JVM does not support trimming, it only runs the GC.
    """
    gc.collect()
    release_freed_memory()
    spark._jvm.java.lang.System.gc()
    with suppress(Py4JJavaError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName(DIAGNOSTIC_COMMAND_MBEAN),
        TRIM_COMMAND,
    )
    # Use reflection on the interface, because Py4J cannot call its JDK-internal implementation class.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
