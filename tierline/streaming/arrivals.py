"""Helpers to stream incoming Parquet files and to replay a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.balancing import repartition_if_small
from tierline.sources import storage
from tierline.streaming.outputs import StreamOutputs

StreamJob = Callable[[DataFrame, StreamOutputs], None]

# Approximate micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(input_dir)


def replay(
    df: DataFrame, job: StreamJob, output_dir: str, n_chunks: int = 3
) -> StreamOutputs:
    """Replay all rows of ``df`` unchanged in random chunks, restarting ``job`` from its checkpoints between chunks."""
    spark = df.sparkSession
    staging_dir = storage.create_temp_dir(spark, "replay")
    chunks_dir = f"{staging_dir}/pieces"
    input_dir = f"{staging_dir}/inbox"
    chunked_df = repartition_if_small(df).selectExpr(
        "*", f"int(rand(0) * {n_chunks}) AS piece"
    )
    chunked_df.write.parquet(chunks_dir, partitionBy="piece")
    storage.make_dir(spark, input_dir)
    for chunk_id in range(n_chunks):
        if storage.exists(spark, f"{chunks_dir}/piece={chunk_id}"):
            storage.move(
                spark, f"{chunks_dir}/piece={chunk_id}", f"{input_dir}/{chunk_id}"
            )
        outputs = StreamOutputs(spark, output_dir)
        job(read_parquet_stream(spark, input_dir, df.schema), outputs)
        outputs.wait()
    return outputs
