"""The shared directory for checkpoints and for the output of runs that specify no location."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import SparkSession

from ontime.errors import MissingSettingError

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR, None)
                or _local_fallback_folder(sc.master)
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _local_fallback_folder(master: str) -> str:
    if not master.startswith("local"):
        raise MissingSettingError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor of {master} can reach."
        )
    return _process_temp_dir().name


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ontime-", ignore_cleanup_errors=True)
