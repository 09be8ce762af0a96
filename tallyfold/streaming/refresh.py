"""Incremental refresh: clean raw rows as they land and fold each new load into the stored table.

Landed raw rows (Parquet files with the raw feed fields plus ``row_seq``, ``snapshot_date`` and
``landed_at``) are read as a stream. Rows sharing ``snapshot_date`` and ``landed_at`` form one
load. A run of :meth:`Refresh.run` does two things:

1. streams every newly landed row through the cleaning chain into the table's clean store, a
   Parquet sink partitioned by load, with a checkpoint (each landed file is cleaned once);
2. folds every clean load of which the table's load record does not hold all rows into the table, in
   ascending (``landed_at``, ``snapshot_date``) order, each load stamped with its own
   ``landed_at``, and publishes the new version together with one record per load.

A load may arrive in parts, in any number of micro-batches and runs. If rows come after their load, or a
later one, was applied, the loads from there on are folded again, starting from the version published
before them. So the table depends only on what has landed, not on how it was grouped.

The stored table and its load record are the only state; nothing is kept in executor memory
between runs and no watermark drops old weeks. A stop before the commit leaves the loads pending and
readers on the previous version; a stop after it leaves nothing to replay. Several pending loads are folded in one aggregate and
one join (see :func:`tallyfold.operators.merge.fold_loads`), which gives the same table as
applying them one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.operators.clean import batch_instant, clean_feed
from tallyfold.operators.constraints import enforce_unique
from tallyfold.operators.merge import change_counts, fold_loads, max_id_after
from tallyfold.sinks.tables import VersionedTable
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.streaming.runs import append_available, read_sink

LOAD = "load_label"
CARRY = ("row_seq", "snapshot_date", "landed_at")


def landed_raw_schema(spec: FeedSpec = MORTALITY) -> T.StructType:
    """Columns of landed raw rows: order, release date, landing time and the feed fields."""
    return T.StructType(
        [
            T.StructField("row_seq", T.LongType()),
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            *[T.StructField(f, T.StringType()) for f in spec.raw_fields],
        ]
    )


def load_label(landed_at: Column | str = "landed_at", snapshot_date: Column | str = "snapshot_date") -> Column:
    """'yyyyMMddHHmmssSSSSSS_yyyyMMdd': one text per load that sorts as (landed_at, snapshot_date)."""
    return F.concat(
        F.date_format(landed_at, "yyyyMMddHHmmssSSSSSS"),
        F.lit("_"),
        F.date_format(snapshot_date, "yyyyMMdd"),
    )


def label_parts(label: Column | str = LOAD) -> tuple[Column, Column]:
    """(landed_at, snapshot_date) read back from a load label."""
    c = F.col(label) if isinstance(label, str) else label
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length)

    landed = F.concat(
        part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "),
        part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2), F.lit("."), part(15, 6),
    ).cast("timestamp_ntz")
    release = F.concat(part(22, 4), F.lit("-"), part(26, 2), F.lit("-"), part(28, 2)).cast("date")
    return landed, release


def clean_store_schema(spec: FeedSpec = MORTALITY) -> T.StructType:
    fields = [
        T.StructField("row_seq", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        *spec.clean_schema.fields,
        T.StructField(LOAD, T.StringType()),
    ]
    return T.StructType(fields)


def clean_landed_stream(
    spark: SparkSession,
    landing: str,
    spec: FeedSpec = MORTALITY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of clean rows from the raw rows landing in ``landing``, each with its load label.

    ``ingested_at`` is the instant of the micro-batch that cleaned the row.
    """
    reader = spark.readStream.schema(landed_raw_schema(spec))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing)
    clean = clean_feed(raw, spec, carry=CARRY, stamp=batch_instant())
    return clean.withColumn(LOAD, load_label())


@dataclass
class Refresh:
    """The incremental refresh of ``table`` from raw rows landing in ``landing``."""

    spark: SparkSession
    landing: str
    table: VersionedTable
    spec: FeedSpec = MORTALITY

    @property
    def state(self) -> str:
        return f"{self.table.location}/_refresh"

    @property
    def clean_folder(self) -> str:
        return f"{self.state}/clean"

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    def take_landed(self, max_files_per_trigger: int | None = None) -> None:
        """Clean every raw row landed since the last run into the clean store (exactly once)."""
        stream = clean_landed_stream(self.spark, self.landing, self.spec, max_files_per_trigger)
        append_available(stream, self.clean_folder, self.checkpoint, partition_by=[LOAD])

    def clean_rows(self) -> DataFrame:
        return read_sink(self.spark, self.clean_folder, clean_store_schema(self.spec))

    def pending_loads(self) -> tuple[list[str], int | None]:
        """Labels of the loads to fold, in the order they apply, and the table version to fold them into.

        A load is pending if the table's record holds none of it, or fewer rows than have landed since.
        If it, or a later one, is part of the table already, the version is the one before that, and
        all loads applied since go with it.
        """
        version = self.table.current_version()
        try:
            landed = self.clean_rows().groupBy(LOAD).agg(F.count(F.lit(1)).alias("landed_rows"))
        except AnalysisException:  # nothing has landed yet
            return [], version
        recorded = self.table.latest_loads().select(F.col("load").alias(LOAD), "batch_rows", "version")
        loads = landed.join(recorded, LOAD, "left")
        is_new = F.coalesce(F.col("landed_rows") != F.col("batch_rows"), F.lit(True))
        labels = lambda which: sorted(r[0] for r in loads.where(which).select(LOAD).collect())
        new = labels(is_new)
        if not new:
            return [], version
        applied = self.table.load_log().where("status = 'applied'").groupBy("version").agg(F.max("load").alias("last"))
        last = {r["version"]: r["last"] for r in applied.collect()}  # one row for each version
        lineage = self.table.lineage()
        kept = max((i + 1 for i, v in enumerate(lineage) if last.get(v, "") >= new[0]), default=0)
        return labels(is_new | F.col("version").isin(lineage[:kept])) if kept else new, lineage[kept]

    def apply_pending(self, publish: bool = True) -> list[dict]:
        """Fold every pending load into the table, then publish and record them in one commit.

        Returns one dict per load: load, status, rows, inserted, updated, untouched, rows_after.
        ``publish=False`` leaves the loads pending, as a run stopped just before that commit would.
        """
        todo, onto = self.pending_loads()
        if not todo:
            return []
        rows = self.clean_rows().where(F.col(LOAD).isin(todo))
        before, max_id = self.table.size_of(onto)
        result = fold_loads(
            self.table.read(onto), rows, self.spec, LOAD, "row_seq", now="landed_at", max_id_before=max_id
        )
        version, written = self.table.current_version(), None
        if result.applied or onto != version:
            version = self.table.write_candidate(result.table)
            written = self.table.read_candidate(version)
            enforce_unique(written, self.spec.key)
        changes = change_counts(result, self.spec, before, written)
        if not publish:
            return changes
        records = [{**c, "version": version, "batch_rows": c["rows"]} for c in changes]
        if written is not None:
            self.table.publish(
                version, changes[-1]["rows_after"], max_id=max_id_after(result, changes), loads=records, onto=onto
            )
        else:
            self.table.log_loads(records)
        return changes

    def run(self, max_files_per_trigger: int | None = None) -> list[dict]:
        """One scheduled run: take up everything landed, then apply the pending loads."""
        self.take_landed(max_files_per_trigger)
        return self.apply_pending()

    def change_log(self) -> DataFrame:
        """One row per applied load in the order applied: release, landing time, counts."""
        log = self.table.latest_loads().where(F.col("status") == "applied")
        landed, release = label_parts("load")
        return log.select(
            release.alias("snapshot_date"),
            landed.alias("landed_at"),
            F.col("batch_rows").alias("clean_rows"),
            "inserted",
            "updated",
            "rows_after",
        )
