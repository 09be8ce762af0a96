"""Jobs over landed raw feed rows and feed page responses: naming, filtering, typing, cleaning.

Every job is a narrow plan over one scan (no shuffle) unless stated; the clean rows keep the
release's order column (``row_seq`` or ``seq``) so later loads can apply them in feed order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.functions.casts import date_lenient, int_lenient, int_strict, is_absent
from tallyfold.operators.clean import (
    clean_feed,
    drop_missing,
    project,
    rename_fields,
    stamp_ingest_time,
    type_fields,
)
from tallyfold.plans.inputs import read_table
from tallyfold.sources.pages import parse_page_records as decode_page_records
from tallyfold.sinks.files import write_dated_snapshots
from tallyfold.sources.pages import read_feed_records, record_keys, run_ends, run_outcomes
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.workspace import new_folder

INT_FIELDS = (
    "mmwryear",
    "mmwrweek",
    "all_cause",
    "natural_cause",
    "diseases_of_heart_i00_i09",
    "covid_19_u071_multiple_cause_of_death",
    "covid_19_u071_underlying_cause_of_death",
)


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_snapshots")


def renamed_raw_rows(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Raw rows with the feed's analytic column names; values untouched, order kept."""
    return rename_fields(raw_rows(spark, root), spec)


def raw_rows_with_required(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Raw rows whose required fields are all present (not NULL, not empty text); none typed."""
    raw = raw_rows(spark, root)
    required = [spec.raw_name(c) for c in spec.required]
    return drop_missing(raw, required)


def _counts(raw: DataFrame, strict: bool, spec: FeedSpec) -> DataFrame:
    out = [F.col("row_seq")]
    for field in INT_FIELDS:
        name = spec.renames.get(field, field)
        value = int_strict(field, field) if strict else int_lenient(field)
        out.append(value.alias(name))
    return raw.select(*out)


def counts_lenient(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """row_seq and the seven integer fields typed leniently: text that is no number gives NULL."""
    return _counts(raw_rows(spark, root), False, spec)


def counts_strict(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Like :func:`counts_lenient`, but the query fails on the first present unconvertible value."""
    return _counts(raw_rows(spark, root), True, spec)


def week_ending_dates(spark: SparkSession, root: str) -> DataFrame:
    """row_seq and week_ending_date as a date (valid ISO date text, else NULL)."""
    raw = raw_rows(spark, root)
    return raw.select("row_seq", date_lenient("week_ending_date").alias("week_ending_date"))


def ingest_stamps(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """row_seq and one ingestion instant shared by every row of the run."""
    return stamp_ingest_time(raw_rows(spark, root).select("row_seq"), now)


def clean_columns_only(
    spark: SparkSession, root: str, now: datetime | None = None, spec: FeedSpec = MORTALITY
) -> DataFrame:
    """Renamed, typed and stamped raw rows (none dropped) projected to the ten clean columns."""
    typed_rows = type_fields(renamed_raw_rows(spark, root, spec), spec)
    return project(stamp_ingest_time(typed_rows, now, spec.ingested_column), spec.clean_columns)


def cast_failures(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Every (row, field) whose present text does not convert: row_seq, field, raw_value.

    The fields are unpivoted with one ``inline`` per row (no shuffle), then filtered.
    """
    raw = raw_rows(spark, root)
    fields = [*INT_FIELDS[:2], "week_ending_date", *INT_FIELDS[2:]]
    cells = []
    for field in fields:
        converted = date_lenient(field) if field == "week_ending_date" else int_lenient(field)
        cells.append(
            F.struct(
                F.lit(field).alias("field"),
                F.col(field).alias("raw_value"),
                (~is_absent(field) & converted.isNull()).alias("_failed"),
            )
        )
    unpivoted = raw.select("row_seq", F.inline(F.array(*cells)))
    return unpivoted.where(F.col("_failed")).select("row_seq", "field", "raw_value")


def clean_snapshot_rows(
    raw: DataFrame, now: datetime | None = None, spec: FeedSpec = MORTALITY, strict: bool = False
) -> DataFrame:
    """Raw snapshot rows to clean rows, keeping row_seq and snapshot_date (and landed_at if asked)."""
    carry = [c for c in ("row_seq", "snapshot_date") if c in raw.columns]
    return clean_feed(raw, spec, now=now, strict=strict, carry=carry)


def clean_raw_snapshots(
    spark: SparkSession, root: str, now: datetime | None = None, spec: FeedSpec = MORTALITY
) -> DataFrame:
    """Clean every landed raw row, write the clean rows as a typed Parquet table, read it back."""
    clean = clean_snapshot_rows(raw_rows(spark, root), now, spec)
    out = new_folder(spark, "clean_rows")
    clean.write.parquet(out)
    return spark.read.schema(clean.schema).parquet(out)


def feed_records(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Records of every successful feed run in fetch order, with the declared all-string fields."""
    pages = read_table(spark, root, "feed_pages")
    return read_feed_records(pages, spec.raw_fields)


def clean_feed_runs(
    spark: SparkSession, root: str, now: datetime | None = None, spec: FeedSpec = MORTALITY
) -> DataFrame:
    """Clean the records of every successful feed run: run_id, run_date, seq and the clean columns."""
    records = feed_records(spark, root, spec)
    return clean_feed(records, spec, now=now, carry=("run_id", "run_date", "seq"))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every status-200 page decoded into one row per record, columns the union of record keys."""
    return decode_page_records(read_table(spark, root, "feed_pages"))


def feed_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run: run_id, run_date, pages_read, records and succeeded."""
    return run_outcomes(read_table(spark, root, "feed_pages")).select(
        "run_id", "run_date", F.col("pages_read").cast("int").alias("pages_read"), "records", "succeeded"
    )


def land_feed_runs(pages: DataFrame, landing: str) -> None:
    """Land the records of each run date as its raw snapshot, every JSON key a text column.

    Of several successful runs of one date, the one requested last owns the snapshot. ``seq`` orders
    the records as fetched. Snapshots of other dates in ``landing`` stay as they are, and so does
    that of a date whose run has no records.
    """
    latest = F.max_by("run_id", F.struct("first_requested_at", "run_id"))
    owners = run_ends(pages).where("succeeded").groupBy("run_date").agg(latest.alias("run_id"))
    owned = pages.join(owners.select("run_id"), "run_id", "left_semi")
    records = read_feed_records(owned, record_keys(owned))
    write_dated_snapshots(records.drop("run_id"), landing, "run_date")


def extract_feed_runs(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land every run date's snapshot (in a fresh folder unless one is named) and report each run."""
    land_feed_runs(read_table(spark, root, "feed_pages"), landing or new_folder(spark, "snapshots"))
    return feed_run_outcomes(spark, root)


# Reference SQL (DuckDB) for the jobs above, over the stored tables registered as views.
# Integer text rule: trimmed decimal text, truncated toward zero, inside the 32-bit range.
INT_TEXT_SQL = (
    "CASE WHEN regexp_full_match(trim({c}, ' \t\n\r\x0b\x0c'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "AND TRY_CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE) > -2147483649.0 "
    "AND TRY_CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE) < 2147483648.0 "
    "THEN CAST(trunc(TRY_CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE)) AS INTEGER) END"
)
# Date text rule: YYYY-MM-DD, alone or followed by a time of day, and a real calendar day.
DATE_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)


def _int(c: str) -> str:
    return INT_TEXT_SQL.format(c=c)


def _date(c: str) -> str:
    return DATE_TEXT_SQL.format(c=c)


RENAMED_RAW_ROWS_SQL = """
SELECT row_seq, snapshot_date, landed_at, data_as_of,
       jurisdiction_of_occurrence AS jurisdiction, mmwryear AS year, mmwrweek AS week,
       week_ending_date, all_cause AS all_cause_deaths, natural_cause AS natural_cause_deaths,
       diseases_of_heart_i00_i09 AS heart_disease_deaths,
       covid_19_u071_multiple_cause_of_death AS covid_19_multiple_cause_deaths,
       covid_19_u071_underlying_cause_of_death AS covid_19_underlying_cause_deaths,
       footnote
FROM raw_snapshots
"""

RAW_ROWS_WITH_REQUIRED_SQL = """
SELECT * FROM raw_snapshots
WHERE mmwryear IS NOT NULL AND mmwryear <> ''
  AND mmwrweek IS NOT NULL AND mmwrweek <> ''
  AND jurisdiction_of_occurrence IS NOT NULL AND jurisdiction_of_occurrence <> ''
  AND all_cause IS NOT NULL AND all_cause <> ''
"""

COUNTS_LENIENT_SQL = f"""
SELECT row_seq,
       {_int('mmwryear')} AS year,
       {_int('mmwrweek')} AS week,
       {_int('all_cause')} AS all_cause_deaths,
       {_int('natural_cause')} AS natural_cause_deaths,
       {_int('diseases_of_heart_i00_i09')} AS heart_disease_deaths,
       {_int('covid_19_u071_multiple_cause_of_death')} AS covid_19_multiple_cause_deaths,
       {_int('covid_19_u071_underlying_cause_of_death')} AS covid_19_underlying_cause_deaths
FROM raw_snapshots
"""

WEEK_ENDING_DATES_SQL = f"""
SELECT row_seq, {_date('week_ending_date')} AS week_ending_date FROM raw_snapshots
"""

CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT row_seq, '{f}' AS field, {f} AS raw_value FROM raw_snapshots "
    f"WHERE {f} IS NOT NULL AND {f} <> '' AND "
    + (f"{_date(f)} IS NULL" if f == "week_ending_date" else f"{_int(f)} IS NULL")
    for f in ("mmwryear", "mmwrweek", "week_ending_date", *INT_FIELDS[2:])
)

# Clean rows of every release without the ingestion stamp: required fields present, then typed.
CLEAN_ROWS_SQL = f"""
SELECT row_seq, snapshot_date,
       {_int('mmwryear')} AS year,
       {_int('mmwrweek')} AS week,
       {_date('week_ending_date')} AS week_ending_date,
       jurisdiction_of_occurrence AS jurisdiction,
       {_int('all_cause')} AS all_cause_deaths,
       {_int('natural_cause')} AS natural_cause_deaths,
       {_int('diseases_of_heart_i00_i09')} AS heart_disease_deaths,
       {_int('covid_19_u071_multiple_cause_of_death')} AS covid_19_multiple_cause_deaths,
       {_int('covid_19_u071_underlying_cause_of_death')} AS covid_19_underlying_cause_deaths
FROM ({RAW_ROWS_WITH_REQUIRED_SQL}) AS kept
"""

# How each stored response counts for its run: an error status or a body that is no JSON array
# is 'error', an empty array is 'stop', any other array is 'data'.
CLASSIFIED_PAGES_SQL = """
SELECT *,
       CASE WHEN http_status <> 200 THEN 'error'
            WHEN NOT coalesce(json_valid(trim(body)), false) THEN 'error'
            WHEN json_type(trim(body)) <> 'ARRAY' THEN 'error'
            WHEN json_array_length(trim(body)) = 0 THEN 'stop'
            ELSE 'data' END AS page_kind
FROM feed_pages
"""

RUN_ENDS_SQL = f"""
SELECT run_id, arg_max(run_date, requested_at) AS run_date,
       min(page_offset) FILTER (WHERE page_kind = 'stop') AS stop_offset,
       min(page_offset) FILTER (WHERE page_kind = 'error') AS error_offset
FROM ({CLASSIFIED_PAGES_SQL}) AS p
GROUP BY run_id
"""

FEED_RECORDS_SQL = f"""
WITH ends AS ({RUN_ENDS_SQL}),
ok AS (
  SELECT run_id, stop_offset FROM ends
  WHERE stop_offset IS NOT NULL AND (error_offset IS NULL OR error_offset > stop_offset)
),
read AS (
  SELECT p.run_id, p.run_date, p.page_offset,
         from_json(p.body, '[{{{', '.join(f'"{f}": "VARCHAR"' for f in MORTALITY.raw_fields)}}}]') AS recs
  FROM feed_pages p JOIN ok ON p.run_id = ok.run_id
  WHERE p.http_status = 200 AND p.page_offset < ok.stop_offset
),
exploded AS (
  SELECT run_id, run_date, page_offset, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM read
)
SELECT run_id, run_date, CAST(page_offset + i - 1 AS BIGINT) AS seq,
       {', '.join(f'rec.{f} AS {f}' for f in MORTALITY.raw_fields)}
FROM exploded
"""

FEED_RUN_OUTCOMES_SQL = f"""
WITH ends AS ({RUN_ENDS_SQL}),
runs AS (
  SELECT *, least(stop_offset, error_offset) AS end_offset,
         stop_offset IS NOT NULL AND (error_offset IS NULL OR error_offset > stop_offset) AS succeeded
  FROM ends
)
SELECT r.run_id, r.run_date,
       CAST(count(*) FILTER (WHERE r.end_offset IS NULL OR p.page_offset <= r.end_offset) AS INTEGER)
         AS pages_read,
       CAST(CASE WHEN r.succeeded THEN coalesce(sum(
              CASE WHEN p.http_status = 200 AND p.page_offset < r.end_offset
                   THEN json_array_length(p.body) END), 0) ELSE 0 END AS BIGINT)
         AS records,
       r.succeeded
FROM runs r JOIN feed_pages p ON p.run_id = r.run_id
GROUP BY r.run_id, r.run_date, r.succeeded, r.end_offset
"""
