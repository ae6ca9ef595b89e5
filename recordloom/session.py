"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from recordloom.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings affect results, so every source applies them to the session it is given.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Store keyed state on executor disks and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "open_block", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("recordloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder accessible to all executors and return its path.

    It is deleted when the enclosing `passing_scratch` block exits, or else at application exit.
    """
    folder = Folder(spark, f"{_get_shared_root(spark)}/recordloom-{uuid.uuid4().hex}")
    cleanup = folder.create_until_exit()
    if scope := _active_scratch_scope.get():
        scope.callback(cleanup)
    return folder.path


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordloom-"))
    return sc.getCheckpointDir()
