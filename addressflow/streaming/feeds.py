"""Helpers for reading Parquet file streams and running them to completion."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from addressflow.operators.incremental import is_small
from addressflow.session import get_parallelism, new_scratch_folder


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay a static table as a stream of ``n_batches`` micro-batches, in arbitrary row order.

    A small table is repartitioned round-robin across the files. A large table is already read by
    many tasks, so each task splits its own rows into files, avoiding a shuffle.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(df.sparkSession)
    n_partitions = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    if is_small(df):
        files_per_batch = math.ceil(n_partitions / n_batches)
        df.repartition(files_per_batch * n_batches).write.parquet(folder)
    else:
        rows_per_file = math.ceil(df.count() / (n_partitions * n_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        written_files = spark.read.schema(df.schema).parquet(folder).inputFiles()
        files_per_batch = math.ceil(len(written_files) / n_batches)
    # Spark never coalesces streaming state partitions, so use only a few for a small table.
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.shuffle.partitions", min(n_partitions, get_parallelism(spark))
    )
    return read_feed(stream_session, folder, df.schema.toDDL(), files_per_batch)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from ``checkpoint``, process all available input, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
