"""Spark session builders and helpers for checkpointing and staging intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; these settings never affect results.
_DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
_LOCAL_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    # With isolation enabled, each stream gets its own class loader and recompiles all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a local folder on the driver is faster than launching a task to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local renames are already atomic; the default manager spawns several processes per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_LOCAL_JVM_OPTIONS = (
    # Short tasks run fastest when they reuse the memory of a small young generation.
    "-XX:+UseParallelGC -Xmn512m",
    # A long-running session compiles generated code for thousands of query plans.
    "-XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=512m",
    # Without its native library, Hadoop spawns a process for each local file it writes.
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
)

# Maps each thread ID to the folders ``stage`` created in its innermost ``releasing_stages`` block.
# This is a plain dict because it gets pickled with any class that references ``stage``.
_STAGED: dict[int, list[str]] = {}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's default config plus any ``overrides``."""
    conf = {**_DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(
    app_name: str, cores: int, driver_memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode session for testing jobs on small datasets."""
    return build_session(
        app_name,
        {
            **_LOCAL_SPARK_CONF,
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from all executors, that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="addressflow-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/addressflow-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving Spark accurate size statistics.

    A checkpoint from ``materialize`` inherits its plan's size estimate. Iterative self-joins
    square that estimate on every pass until planning stalls, so they should use ``stage`` instead.
    """
    folder = new_scratch_folder(df.sparkSession)
    _STAGED.get(get_ident(), []).append(folder)
    df.write.parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders ``stage`` wrote in this block. Write results before exiting."""
    outer_folders = _STAGED.get(get_ident())
    folders = []
    _STAGED[get_ident()] = folders
    try:
        yield
    finally:
        del _STAGED[get_ident()]
        if outer_folders is not None:
            _STAGED[get_ident()] = outer_folders
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-bound stages, regardless of input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_tasks(df: DataFrame, rows_per_task: int) -> int:
    """Return ``get_parallelism``, raised if needed to fit ``rows_per_task``. Triggers a count."""
    return max(get_parallelism(df.sparkSession), -(-df.count() // rows_per_task))
