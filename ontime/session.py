"""Spark session setup with the recommended configuration for the jobs."""

import gc
import os
from collections.abc import Mapping
from contextlib import suppress
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally created session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None, log_level: str = "ERROR"
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless set in ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(log_level)
    return spark


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to the ``PYTHONPATH`` of local workers, which do not inherit ``sys.path``.

    On a cluster, the package is installed or submitted with the job instead.
    """
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parent.parent)
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Release a multi-step job's unreferenced resources without waiting for Spark's 30-minute periodic GC.

    Spark removes broadcasts, shuffle files and checkpoints only after their handles are garbage collected. Where
    supported, the JVM then trims its native heap so that freed memory does not count against a container's limit.
    """
    gc.collect()
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java
    management = gateway.jvm.javax.management
    java.lang.System.gc()
    with suppress(Py4JError):
        # The MBeanServer implementation class is not exported, so the call must go through its interface.
        methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_args = gateway.new_array(java.lang.Object, 4)
        invoke_args[:2] = [
            management.ObjectName("com.sun.management:type=DiagnosticCommand"),
            "systemTrimNativeHeap",
        ]
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
