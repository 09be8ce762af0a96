"""Landed CSV files taken up as they arrive: each file bound by its own header, then cleaned.

The watched folder receives whole CSV files. A stream reads each new file once (whole, so quoted
fields may span lines), parses it by its own header names in Arrow-batched tasks, cleans every
record and appends the clean rows to a folder, with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.clean import batch_instant, clean_feed
from tallyfold.sources.csvtext import parse_csv_files
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.streaming.runs import append_available


def landed_file_stream(
    spark: SparkSession, watched: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream with one row per newly landed file: its location (``file``) and text (``content``)."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(watched).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("content")
    )


def clean_file_records(files: DataFrame, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Clean rows of raw CSV file texts: file, record_no and the clean columns.

    Works on batch and streaming frames; a stream stamps each micro-batch with its own instant.
    """
    records = parse_csv_files(files, spec.raw_fields, keep=("file",))
    stamp = batch_instant() if files.isStreaming else None
    return clean_feed(records, spec, carry=("file", "record_no"), stamp=stamp)


def clean_landed_files(
    spark: SparkSession,
    watched: str,
    folder: str,
    checkpoint: str,
    spec: FeedSpec = MORTALITY,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean every raw CSV file landed in ``watched`` since the last run into ``folder``."""
    stream = landed_file_stream(spark, watched, max_files_per_trigger)
    append_available(clean_file_records(stream, spec), folder, checkpoint)
