"""Spark session utilities shared by all jobs: scratch storage, checkpointing and concurrent actions."""

import gc
import pickle
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from statistics import median_low

import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.sqltext import quote
from foldwise.sources.filesystem import escape_glob, resolve_hadoop_path

# Maximum number of summary rows (counts per class, member or quantile) that may be collected to the driver.
MAX_SUMMARY_ROWS = 1_000_000

# A worker with more GC-tracked objects than this has just imported its modules.
_GC_FREEZE_THRESHOLD = 20_000

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="foldwise-"))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/foldwise/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss.

    Spark cleans up upstream shuffle files during a later garbage collection, or immediately with ``drop_shuffles``.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if drop_shuffles:
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def delete_checkpoint(checkpointed: DataFrame | RDD) -> None:
    """Delete the checkpoint files of a DataFrame or RDD. It must not be read afterwards."""
    if isinstance(checkpointed, RDD):
        spark = SparkSession.active()
        checkpoint_path = checkpointed.getCheckpointFile()
    else:
        spark = checkpointed.sparkSession
        checkpoint_path = (
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    if checkpoint_path:
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, by: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet partitioned on ``by`` to allow partition pruning, and delete the files on exit."""
    spark = rows.sparkSession
    staging_path = new_scratch_path(rows.sparkSession, "staged")
    try:
        rows.write.partitionBy(by).parquet(staging_path)
        yield spark.read.schema(rows.schema).parquet(escape_glob(staging_path))
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_cache_capacity(spark: SparkSession) -> int:
    """Return the total executor storage memory, in bytes, that is protected from eviction by running tasks."""
    sc = spark.sparkContext
    memory_status = sc._jsc.sc().getExecutorMemoryStatus().values().toList()
    memory_sizes = [
        memory_status.apply(index)._1() for index in range(memory_status.size())
    ]
    # Assume executors are equally sized. The driver is also listed, but only caches data if it is the sole executor.
    total_bytes = median_low(memory_sizes) * max(len(memory_sizes) - 1, 1)
    return int(
        total_bytes * float(sc.getConf().get("spark.memory.storageFraction", "0.5"))
    )


def aggregate(rows: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Compute SQL aggregate expressions grouped by ``keys``, or over all rows if ``keys`` is empty."""
    return rows.groupBy(*map(quote, keys)).agg(*map(F.expr, expressions))


def collect_summary(
    rows: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small result, raising ``ValueError`` above ``limit`` rows to avoid exhausting driver memory."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def broadcast_functions(
    spark: SparkSession, functions: Mapping[str, Callable]
) -> Broadcast:
    """Broadcast named functions so they are pickled once, unpickled once per worker and reused across jobs."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(functions),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def freeze_worker_gc() -> None:
    """Exclude the worker's loaded modules from the garbage collection after each task. Call from within a task."""
    # Traversing them would take longer than a small task. Getting the freeze count also traverses them, so count the
    # unfrozen objects instead.
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 16,
) -> list[R]:
    """Run an independent Spark action per item concurrently to use idle cores. Return results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def run_with_deadline[K, R](
    spark: SparkSession,
    actions: Mapping[K, Callable[[], R]],
    deadline: float,
    at_least_one: bool = False,
) -> dict[K, R]:
    """Run named actions concurrently and return the results completed by ``deadline`` (a ``time.monotonic`` value).

    Spark jobs of unfinished actions are cancelled. With ``at_least_one``, always wait for the first result.
    """
    if not at_least_one and time.monotonic() >= deadline:
        return {}
    sc = spark.sparkContext
    job_tag = f"foldwise-{uuid.uuid4().hex}"

    def run_tagged(action: Callable[[], R]) -> R:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_tagged), fn)
            for name, fn in actions.items()
        }
        if at_least_one:
            wait(futures.values(), return_when=FIRST_COMPLETED)
        done, pending = wait(
            futures.values(), timeout=max(deadline - time.monotonic(), 0)
        )
        # An action may be between two Spark jobs, so keep cancelling until it exits.
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.05).not_done
    return {name: future.result() for name, future in futures.items() if future in done}
