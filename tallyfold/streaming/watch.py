"""Watching a revised feed for counts that fall, although provisional counts should only grow.

Landed raw rows are read as a stream, cleaned, and their counts appended to a store, with a checkpoint.
After each run of the stream, the falls that the stored counts show are compared with those in a log, and
what differs is appended to it: an alert raised, or one taken back because a missing part of an older load
explains it. The alerts that stand are those raised and not taken back, and they depend only on the rows
that have arrived, in whatever parts and order. Each change is logged once, also when a run is stopped
between the two steps and started again.

Counts and log are files; nothing is held in executor memory between runs, however many keys there are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.operators.clean import clean_feed
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.streaming.refresh import CARRY, landed_raw_schema
from tallyfold.streaming.runs import append_available, read_sink

_ALERT = "year int, week int, jurisdiction string, snapshot_date date, landed_at timestamp_ntz, previous_deaths int, deaths int"


def falls(counts: dict[tuple[str, str], int | None]) -> set[tuple[str, str, int, int]]:
    """Each load whose count is below the one before: landed, release, previous count and count.

    The rule for the loads of one key in plain Python, which :func:`find_falls` applies to all keys.
    ``counts`` has the count of each load by (landed, release). Loads without a count are passed over, and
    so are releases older than one already counted.
    """
    found, newest, previous = set(), "", None
    for (landed, release), count in sorted(counts.items()):
        if count is None or release < newest:
            continue
        if previous is not None and count < previous:
            found.add((landed, release, previous, count))
        newest, previous = release, count
    return found


def find_falls(counts: DataFrame, key: tuple[str, ...] = MORTALITY.key) -> DataFrame:
    """Each load whose count for a key is below the one before: key, load, previous count and count.

    A load's count is that of its last row by ``row_seq``. Loads without a count are passed over, and so
    are releases older than one already counted.
    """
    arrival = Window.partitionBy(*key).orderBy("landed_at", "snapshot_date", "row_seq")
    load = F.struct("landed_at", "snapshot_date")
    following = counts.withColumn("_next", F.lead(load).over(arrival))
    last = following.where((F.col("_next").isNull() | (F.col("_next") != load)) & F.col("deaths").isNotNull())
    newest = F.max("snapshot_date").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    counted = last.withColumn("_newest", newest).where("_newest is null or snapshot_date >= _newest")
    compared = counted.withColumn("previous_deaths", F.lag("deaths").over(arrival))
    return compared.where("deaths < previous_deaths").select(*key, "snapshot_date", "landed_at", "previous_deaths", "deaths")


def take_counts(spark: SparkSession, landing: str, log: str, checkpoint: str, spec: FeedSpec = MORTALITY, files_at_once: int | None = None) -> DataFrame:
    """Appends the counts of every raw row landed since the last run to the store; returns all of them."""
    reader = spark.readStream.schema(landed_raw_schema(spec))
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    clean = clean_feed(reader.parquet(landing), spec, carry=CARRY).where("year is not null and week is not null")
    counts = clean.select(*spec.key, *CARRY, F.col("all_cause_deaths").alias("deaths"))
    append_available(counts, f"{log}/counts", checkpoint)
    return read_sink(spark, f"{log}/counts", counts.schema)


def watch_landed(spark: SparkSession, landing: str, log: str, checkpoint: str, spec: FeedSpec = MORTALITY, files_at_once: int | None = None) -> None:
    """Takes up every raw row landed since the last run and appends to ``log`` what it changes."""
    found = find_falls(take_counts(spark, landing, log, checkpoint, spec, files_at_once), spec.key)
    both = found.withColumn("change", F.lit(1)).unionByName(standing_alerts(spark, log).withColumn("change", F.lit(-1)))
    changes = both.groupBy(found.columns).agg(F.sum("change").cast("int").alias("change")).where("change != 0")
    changes.write.mode("append").parquet(f"{log}/changes")


def standing_alerts(spark: SparkSession, log: str) -> DataFrame:
    """The alerts of a log that were raised and not taken back: key, load, previous count and count."""
    schema = T.StructType.fromDDL(_ALERT)
    try:
        changes = spark.read.schema(f"{_ALERT}, change int").parquet(f"{log}/changes")
    except AnalysisException:  # nothing has been watched yet
        return spark.createDataFrame([], schema)
    return changes.groupBy(schema.names).agg(F.sum("change").alias("standing")).where("standing > 0").drop("standing")
