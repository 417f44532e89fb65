"""Session helpers: shared work folders, stored tables and a local session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "cohortmatch") -> SparkSession:
    """A single-machine session with adaptive execution and no web UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset (a
    single-machine run) a folder under the SQL warehouse is used and also
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_cohortmatch_work"
    sc.setCheckpointDir(root)
    got = sc.getCheckpointDir()
    return (got or root).rstrip("/")


_MADE: list[str] = []
#: Folders made by this thread since it began the steps of a table.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder, made by its first writer, under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE.append(path)
    if _STEPS.get() is not None:
        _STEPS.get().append(path)
    return path


def clear_work(spark: SparkSession) -> None:
    """Delete the work folders that this process has made since the last call.

    Results still to be read may lie there, so call it once they are saved.
    """
    while _MADE:
        _delete(spark, _MADE.pop())


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Spark's switch for deleting the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes inside delete their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect garbage, so those of
    all finished steps of a job add up on the executors' disks.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str = "table", compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    What reads it afterwards doesn't compute it again, also when executors are
    lost.  Spark knows the stored size and so broadcasts the table in joins only
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], purpose: str = "table") -> DataFrame:
    """Store the table that ``make`` returns and delete the tables it stored on the way."""
    begun = _STEPS.set([])
    try:
        result, steps = make(), _STEPS.get()
    finally:
        _STEPS.reset(begun)
    result = stored(result, purpose)
    for folder in steps:
        _delete(spark, folder)
    return result
