"""Running a stream over everything that has landed, then stopping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_available(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Append every row the stream has available to ``folder`` and wait until it is done.

    The file sink and the checkpoint together write each input file's rows once, even when a run
    is stopped and started again. Raises the stream's error if it fails.
    """
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(folder)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream into {folder} failed: {error}")


def read_sink(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file sink folder (uncommitted files are never read)."""
    return spark.read.schema(schema).parquet(folder)
