"""Helpers that keep the driver within its container's memory limit across a long chain of jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
TRIM_COMMAND = "systemTrimNativeHeap"


def release_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap to release freed memory to the OS, and return whether it succeeded.

    JIT-compiling Spark's planner allocates off-heap scratch memory, which the C allocator retains after it is freed.
    Over several operators this adds up to hundreds of MB. This is a no-op on JVMs without the trim command.
    """
    jvm = spark._jvm
    # The MBean server's implementation class is inaccessible to reflection, so call it through its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_args = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, invoke_method.getParameterCount()
    )
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(DIAGNOSTIC_COMMAND_MBEAN),
        TRIM_COMMAND,
    )
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError:
        return False
    return True


def after_releasing_memory(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``stage`` to call :func:`release_freed_memory` first. Its first argument must be the SparkSession."""

    @wraps(stage)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        release_freed_memory(spark)
        return stage(spark, *args, **kwargs)

    return wrapper
