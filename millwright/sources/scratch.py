"""Store intermediate results in shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.folders import ManagedFolder, read_parquet

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
# Reference count of open ``freeing_shuffles`` blocks per session, across all threads.
_open_block_counts: dict[SparkSession, int] = {}
_conf_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
    return sc.getCheckpointDir()


def lasting_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder that is deleted when the application exits."""
    folder = ManagedFolder(
        spark, f"{get_scratch_root(spark)}/millwright-{uuid.uuid4().hex}"
    )
    folder.delete_on_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder, deleted when its ``scratch_scope`` or the application exits."""
    folder = lasting_folder(spark)
    if (scope := _current_scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long runs do not accumulate them."""
    folders: list[ManagedFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.delete()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in the block as soon as the query finishes.

    Otherwise the files remain until the next driver garbage collection and accumulate across
    steps. An explicit session setting is never overridden. Blocks may be nested or concurrent.
    """
    with _conf_lock:
        owns_conf = (
            spark in _open_block_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
            _open_block_counts[spark] = _open_block_counts.get(spark, 0) + 1
    try:
        yield
    finally:
        if owns_conf:
            with _conf_lock:
                if remaining_blocks := _open_block_counts.pop(spark) - 1:
                    _open_block_counts[spark] = remaining_blocks
                else:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses a Parquet table instead of ``checkpoint()`` to allow column pruning, since later passes
    usually need only a few of the columns.
    """
    return write_and_read(rows, create_scratch_folder(rows.sparkSession) / "rows")
