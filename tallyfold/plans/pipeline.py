"""One scheduled run of the whole feed: pages to snapshot to clean rows to a gated, published table.

The steps run in order and the first failure stops the run with the published table unchanged:

1. pick the feed run (default: the latest successful one) and decode its records in fetch order;
   a failed run stops here;
2. land the records as the raw snapshot of the run date (a dated CSV snapshot, replacing only that
   date) and read the snapshot back by header name;
3. clean the snapshot, with the fetch order as row order;
4. upsert the clean rows into a candidate version of the stored table as one load (a NULL key
   rejects it);
5. gate the candidate and publish it only if every check passes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.clean import clean_feed, run_instant
from tallyfold.operators.constraints import enforce_unique
from tallyfold.operators.merge import RejectedLoadError, fold_loads
from tallyfold.operators.quality import Check, enforce, gate_report
from tallyfold.plans.inputs import read_table
from tallyfold.plans.loads import stored_table
from tallyfold.sinks.files import SNAPSHOT_LABEL, read_dated_snapshots, write_dated_snapshots
from tallyfold.sinks.tables import VersionedTable
from tallyfold.sources.pages import read_feed_records, run_ends
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.workspace import new_folder


class FeedRunFailed(RuntimeError):
    """The chosen feed run ended in an error response (or never reached its empty page)."""


def choose_run(pages: DataFrame, run_id: int | None = None) -> tuple[int, date]:
    """(run_id, run_date) of ``run_id``, or of the latest successful run (ties: larger run_id).

    Raises :class:`FeedRunFailed` when the chosen run did not succeed.
    """
    outcomes = run_ends(pages)
    if run_id is None:
        best = (
            outcomes.where(F.col("succeeded"))
            .orderBy(F.col("run_date").desc(), F.col("run_id").desc())
            .select("run_id", "run_date", "succeeded")
            .first()
        )
        if best is None:
            raise FeedRunFailed("no feed run succeeded")
    else:
        best = outcomes.where(F.col("run_id") == F.lit(run_id)).select(
            "run_id", "run_date", "succeeded"
        ).first()
        if best is None:
            raise FeedRunFailed(f"there is no feed run {run_id}")
    if not best["succeeded"]:
        raise FeedRunFailed(f"feed run {best['run_id']} ended in an error; nothing was loaded")
    return best["run_id"], best["run_date"]


def land_run(
    pages: DataFrame, run_id: int, run_date: date, landing: str, spec: FeedSpec = MORTALITY
) -> DataFrame:
    """Land a run's records as the dated raw snapshot of ``run_date``; return the landed rows.

    The landed rows are read back from the snapshot: ``seq`` (fetch order), ``snapshot_date`` and
    the feed fields as text.
    """
    records = read_feed_records(pages.where(F.col("run_id") == F.lit(run_id)), spec.raw_fields)
    snapshot = records.select(
        "seq", F.lit(run_date).cast("date").alias("snapshot_date"), *spec.raw_fields
    )
    write_dated_snapshots(snapshot, landing)
    spark = pages.sparkSession
    label = run_date.strftime("%Y%m%d")
    landed = read_dated_snapshots(spark, landing).where(F.col(SNAPSHOT_LABEL) == F.lit(label))
    return landed.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.to_date(F.col(SNAPSHOT_LABEL), "yyyyMMdd").alias("snapshot_date"),
        *[F.col(f) if f in landed.columns else F.lit(None).cast("string").alias(f) for f in spec.raw_fields],
    )


def refresh_once(
    table: VersionedTable,
    pages: DataFrame,
    landing: str,
    run_id: int | None = None,
    now: datetime | None = None,
    as_of: date | None = None,
    checks: list[Check] | None = None,
    spec: FeedSpec = MORTALITY,
) -> list[dict]:
    """Run the five steps above against ``table``; return the gate report of the published version.

    Raises :class:`FeedRunFailed`, :class:`RejectedLoadError` or the gate's error, each leaving
    the published table as it was.
    """
    now = run_instant(now)
    run, run_date = choose_run(pages, run_id)
    landed = land_run(pages, run, run_date, landing, spec)
    clean = clean_feed(landed, spec, now=now, carry=("seq", "snapshot_date"))
    result = fold_loads(table.read(), clean, spec, "snapshot_date", "seq", now)
    if result.rejected:
        bad = result.rejected[0]
        raise RejectedLoadError(
            f"run {run} has {bad.null_key_rows} row(s) with a NULL key column; nothing was applied"
        )
    version = table.write_candidate(result.table)
    candidate = table.spark.read.schema(table.schema).parquet(table.version_path(version))
    enforce_unique(candidate, spec.key)
    report = enforce(gate_report(candidate, checks, as_of=as_of))
    rows = int(report[0]["observed"]) if report and report[0]["check_name"] == "row_count" else candidate.count()
    table.publish(version, rows)
    return report


def weekly_refresh(
    spark: SparkSession,
    root: str,
    run_id: int | None = None,
    now: datetime | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """One scheduled run over the stored feed pages and death_counts; returns the published table."""
    table = stored_table(spark, root)
    pages = read_table(spark, root, "feed_pages")
    refresh_once(table, pages, new_folder(spark, "landing"), run_id, now, as_of)
    return table.read()

