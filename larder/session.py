"""SparkSession configuration, shared scratch storage and job execution helpers."""

import sys
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from math import ceil
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TASK_ROWS_SETTING = "spark.larder.rowsPerTask"

# Sorting this many raw POS rows takes about 200 MB, over twenty times their size in Parquet.
TASK_ROWS = 500_000

# These only take effect if set before the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults, applied only if not already set by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_listing_lock = threading.Lock()

# Per-session reference count of active ``tasks_sized_for`` blocks, and the config overrides they applied.
_sizing_lock = threading.Lock()
_active_sizing_blocks: Counter[SparkSession] = Counter()
_setting_overrides: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


def build_session(
    app_name: str = "larder", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resources are left to ``spark-submit``.

    The jobs also run in any other session that keeps Spark's defaults of ANSI mode and adaptive execution.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core, unless its parallelism is already configured.

    Spark defaults to one task per directory, and starting a task takes longer than the listing itself.
    """
    parallelism = spark.conf.get(LISTING_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with _listing_lock, session_settings(spark, {LISTING_SETTING: parallelism}):
        yield


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{shared_root(spark)}/larder/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory for intermediate results that is deleted on application exit, and return its path."""
    folder = Folder(spark, new_shared_path(spark, purpose))
    folder.create_temporary()
    return folder.path


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so downstream joins broadcast the result only if it is actually small.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits.

    Inside the block, shuffle files are cleaned up as soon as their table is written, so a multi-step job
    only needs shuffle space for its largest step. Use ``materialize`` for results that must outlive the block.
    """
    folder = Folder(spark, new_shared_path(spark, purpose))
    with folder.existing_briefly(), session_settings(
        spark, {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        yield partial(_write_and_read_back, folder.path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """How many tasks it takes to give none more than ``spark.larder.rowsPerTask`` rows, and every core one."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS)
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task))


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to handle ``row_count`` rows.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort or aggregate the rows.
    Settings that are already higher are left unchanged, and small tables still get few tasks. Blocks may overlap
    across threads; the settings are restored when the last one exits.
    """
    num_tasks = compute_task_count(spark, row_count)
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.minPartitionNum": cores,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions(
            spark
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": cores,
    }
    with _sizing_lock:
        keys_to_raise = [
            key
            for key in defaults
            if num_tasks > max(cores, int(spark.conf.get(key, None) or defaults[key]))
        ]
        _setting_overrides[spark].enter_context(
            session_settings(spark, dict.fromkeys(keys_to_raise, str(num_tasks)))
        )
        _active_sizing_blocks[spark] += 1
    try:
        yield
    finally:
        with _sizing_lock:
            _active_sizing_blocks[spark] -= 1
            if not _active_sizing_blocks[spark]:
                del _active_sizing_blocks[spark]
                _setting_overrides.pop(spark).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
