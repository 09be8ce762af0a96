"""Feed responses taken up as they arrive; a run's records are released once its stop page lands.

Responses arrive in request order, and a run requests its pages in offset order, so once a run's
first empty page has arrived, every page before it has too. A stream classifies each arriving
response (data, stop or error) and appends it to a page store, with a checkpoint. After each
run of the stream, runs whose stop page is in the store, with no error page before it, and whose
records have not been released yet, are decoded from the store and appended to the output folder
in one Spark job. A run that met an error first is never released; pages after the stop are
ignored. The page store and the output folder are the only state: no run's pages are held in
executor memory while it is incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.sources.pages import classify_pages, read_feed_records
from tallyfold.spec import MORTALITY
from tallyfold.streaming.runs import append_available, read_sink

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType([*PAGE_SCHEMA.fields, T.StructField("page_kind", T.StringType())])


def record_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("run_date", T.DateType()),
            T.StructField("seq", T.LongType()),
            *[T.StructField(f, T.StringType()) for f in fields],
        ]
    )


def take_pages(spark: SparkSession, watched: str, store: str, checkpoint: str) -> None:
    """Append every response landed in ``watched`` since the last run to the page store."""
    stream = spark.readStream.schema(PAGE_SCHEMA).parquet(watched)
    append_available(classify_pages(stream), store, checkpoint)


def complete_runs(store: DataFrame) -> DataFrame:
    """Runs whose stop page and all pages before it have arrived, none an error: run_id, stop_offset.

    Reads only the page headers and kinds of the store, no bodies. Pages arrive in any order: a run
    waits until the pages that are there reach from offset 0 to the stop without a gap.
    """
    at = store.groupBy("run_id", "page_offset").agg(
        F.max("page_limit").alias("page_limit"),
        F.bool_or(F.col("page_kind") == "stop").alias("stop"),
        F.bool_or(F.col("page_kind") == "error").alias("error"),
    )
    ends = at.groupBy("run_id").agg(
        F.min(F.when(F.col("stop"), F.col("page_offset"))).alias("stop_offset"),
        F.min(F.when(F.col("error"), F.col("page_offset"))).alias("error_offset"),
    )
    ok = F.col("error_offset").isNull() | (F.col("error_offset") > F.col("stop_offset"))
    before = F.when(F.col("page_offset") < F.col("stop_offset"), F.col("page_limit")).otherwise(0)
    covered = at.join(ends.where(ok), "run_id").groupBy("run_id", "stop_offset").agg(F.sum(before).alias("covered"))
    return covered.where("covered >= stop_offset").select("run_id", "stop_offset")


def release_complete_runs(
    spark: SparkSession, store: str, out: str, fields: Sequence[str] = MORTALITY.raw_fields
) -> list[int]:
    """Append the records of every newly complete run to ``out``; returns the runs released.

    The released runs are those with records in ``out``; the lists of run ids that reach the Spark
    driver are bounded by the number of runs, not pages or records.
    """
    pages = read_sink(spark, store, STORE_SCHEMA)
    done = set()
    try:
        done = {r[0] for r in read_sink(spark, out, record_schema(fields)).select("run_id").distinct().collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    ready = sorted(r[0] for r in complete_runs(pages).collect())
    todo = [r for r in ready if r not in done]
    if not todo:
        return []
    chosen = pages.where(F.col("run_id").isin(todo)).select(*PAGE_SCHEMA.fieldNames())
    records = read_feed_records(chosen, fields)
    records.write.mode("append").parquet(out)
    return todo


def released_records(spark: SparkSession, out: str, fields: Sequence[str] = MORTALITY.raw_fields) -> DataFrame:
    return read_sink(spark, out, record_schema(fields))
