"""Load jobs: fold clean batches, releases or feed runs into the stored table by natural key.

Each job keeps the stored table as a :class:`~tallyfold.sinks.tables.VersionedTable`: the given
``death_counts`` dataset is adopted as version 1 without copying, a load writes a new version, and
only a committed publish row makes it visible. Several loads that run together are folded in one
aggregate and one join (see :mod:`tallyfold.operators.merge`) rather than one pass per load.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.clean import project, run_instant
from tallyfold.operators.constraints import duplicate_key_violations, enforce_unique, null_key_violations
from tallyfold.operators.merge import (
    FoldResult,
    RejectedLoadError,
    change_counts,
    collapse_duplicates,
    fill_defaults,
    fold_loads,
    max_id,
    max_id_after,
    outcomes,
)
from tallyfold.operators.quality import enforce, gate_report
from tallyfold.plans.feed import CLEAN_ROWS_SQL, clean_snapshot_rows, raw_rows
from tallyfold.plans.inputs import read_table
from tallyfold.sinks.tables import VersionedTable, table_at
from tallyfold.spec import MORTALITY, FeedSpec
from tallyfold.workspace import new_folder


def stored_table(
    spark: SparkSession, root: str, location: str | None = None, spec: FeedSpec = MORTALITY
) -> VersionedTable:
    """The stored table at ``location`` (a fresh folder by default), starting from death_counts."""
    table = table_at(spark, location or new_folder(spark, "death_counts"), spec.target_schema)
    table.adopt(f"{root.rstrip('/')}/death_counts.parquet")
    return table


def batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clean_batches")


def smallest_batch(spark: SparkSession, root: str, without_null_keys: bool = False) -> int:
    rows = batches(spark, root)
    if without_null_keys:
        bad = F.col("year").isNull() | F.col("week").isNull() | F.col("jurisdiction").isNull()
        per_batch = rows.groupBy("batch_id").agg(F.count_if(bad).alias("bad"))
        rows = per_batch.where(F.col("bad") == 0)
    value = rows.agg(F.min("batch_id")).first()[0]
    if value is None:
        raise ValueError("there is no batch to load")
    return int(value)


def batch_rows(
    spark: SparkSession, root: str, batch: int | None = None, spec: FeedSpec = MORTALITY
) -> DataFrame:
    """Rows of one clean batch aligned to the target: row_seq, batch_id, the insertable columns."""
    b = smallest_batch(spark, root) if batch is None else batch
    rows = batches(spark, root).where(F.col("batch_id") == F.lit(b))
    return project(rows, ["row_seq", "batch_id", *spec.insertable], "batch")


def align_batches(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """Every batch row bound by name to the insertable target columns; a missing one fails."""
    return project(batches(spark, root), ["row_seq", "batch_id", *spec.insertable], "batch")


def _raise_if_rejected(result: FoldResult) -> None:
    if result.rejected:
        bad = result.rejected[0]
        raise RejectedLoadError(
            f"load {bad.load} has {bad.null_key_rows} row(s) with a NULL key column; "
            "nothing was applied"
        )


def apply_and_publish(table: VersionedTable, result: FoldResult) -> DataFrame:
    """Write the folded table as a new version, publish it and return the published table."""
    table.write_and_publish(result.table, keys=MORTALITY.key)
    return table.read()


def upsert_batch(
    spark: SparkSession, root: str, batch: int | None = None, now: datetime | None = None
) -> DataFrame:
    """Upsert one clean batch into the stored table as one all-or-nothing load; return the table.

    A batch with a NULL key column raises :class:`RejectedLoadError` and publishes nothing.
    """
    table = stored_table(spark, root)
    result = fold_loads(
        table.read(), batch_rows(spark, root, batch), MORTALITY, "batch_id", "row_seq", run_instant(now)
    )
    _raise_if_rejected(result)
    return apply_and_publish(table, result)


def load_audit(
    spark: SparkSession, root: str, batch: int | None = None, now: datetime | None = None
) -> DataFrame:
    """Per key after loading one batch: outcome (inserted, updated, untouched) and audit times."""
    target = read_table(spark, root, "death_counts")
    result = fold_loads(
        target, batch_rows(spark, root, batch), MORTALITY, "batch_id", "row_seq", run_instant(now)
    )
    return outcomes(result, MORTALITY)


def new_key_ids(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Ids for the keys a batch inserts: key, first_seq and an id above every stored id.

    Keys with a NULL part are left out. id = max stored id + 1 + (first_seq - smallest row_seq),
    so ids are unique, grow with first_seq and need no window or sort over the batch.
    """
    keys = list(MORTALITY.key)
    target = read_table(spark, root, "death_counts")
    rows = batch_rows(spark, root, batch).dropna(subset=keys)
    first = rows.groupBy(*keys).agg(F.min("row_seq").alias("first_seq"))
    new = first.join(target.select(*keys), keys, "left_anti")
    before = max_id(target)
    low = rows.agg(F.min("row_seq")).first()[0] or 0
    return new.select(
        *keys,
        "first_seq",
        (F.lit(before + 1) + F.col("first_seq") - F.lit(low)).cast("bigint").alias("id"),
    )


def batch_with_defaults(
    spark: SparkSession, root: str, batch: int | None = None, now: datetime | None = None
) -> DataFrame:
    """Insert one batch's nine columns into an empty table: omitted columns take their defaults."""
    rows = batch_rows(spark, root, batch).drop("batch_id")
    filled = fill_defaults(rows, MORTALITY, now=now, first_id=1, seq="row_seq")
    return filled.select("row_seq", *MORTALITY.target_columns)


def collapsed_batches(spark: SparkSession, root: str, spec: FeedSpec = MORTALITY) -> DataFrame:
    """One row per (batch, key): first row's week_ending_date, last row's measures, seq range."""
    keys = ["batch_id", *spec.key]
    return collapse_duplicates(batches(spark, root), keys, spec.insert_only, spec.measures, "row_seq")


def batch_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and key column: NULL rows and all rows."""
    return null_key_violations(batches(spark, root), list(MORTALITY.key), group="batch_id")


def stored_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys and ids of death_counts held by more than one row."""
    return duplicate_key_violations(read_table(spark, root, "death_counts"), list(MORTALITY.key))


def fold_all_batches(
    spark: SparkSession,
    root: str,
    target: DataFrame,
    now: datetime | None,
    batch_ids=None,
    max_id_before: int | None = None,
) -> FoldResult:
    rows = align_batches(spark, root)
    if batch_ids is not None:
        rows = rows.where(F.col("batch_id").isin(list(batch_ids)))
    return fold_loads(
        target, rows, MORTALITY, "batch_id", "row_seq", run_instant(now), max_id_before=max_id_before
    )


def _change_rows(result: FoldResult, rows_before: int, written: DataFrame | None = None) -> list[dict]:
    out = []
    for c in change_counts(result, MORTALITY, rows_before, written):
        extra = {"max_new_id": c["max_new_id"]} if "max_new_id" in c else {}
        out.append(
            dict(
                load=str(c["load"]),
                batch_id=int(c["load"]),
                status=c["status"],
                batch_rows=c["rows"],
                inserted=c["inserted"],
                updated=c["updated"],
                untouched=c["untouched"],
                rows_after=c["rows_after"],
                **extra,
            )
        )
    return out


def batch_change_counts(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Per batch, in batch order: status, rows, keys inserted, updated, untouched, rows after."""
    target = read_table(spark, root, "death_counts")
    before = target.count()
    result = fold_all_batches(spark, root, target, now)
    rows = _change_rows(result, before)
    cols = ["batch_id", "status", "batch_rows", "inserted", "updated", "untouched", "rows_after"]
    schema = (
        "batch_id bigint, status string, batch_rows bigint, inserted bigint, updated bigint, "
        "untouched bigint, rows_after bigint"
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _load_batches_into(
    table: VersionedTable, spark: SparkSession, root: str, now: datetime | None, batch_ids=None
) -> DataFrame:
    """Fold the chosen batches into ``table``, publish, and log one row per batch."""
    result = fold_all_batches(spark, root, table.read(), now, batch_ids, table.current_max_id())
    before = table.current_rows()
    version, written = table.current_version(), None
    if result.applied:
        version = table.write_candidate(result.table)
        written = table.read_candidate(version)
        enforce_unique(written, MORTALITY.key)
    changes = _change_rows(result, before, written)
    records = [{**c, "version": version} for c in changes]
    if result.applied:
        table.publish(
            version, changes[-1]["rows_after"], max_id=max_id_after(result, changes), loads=records
        )
    else:
        table.log_loads(records)
    return table.read()


def load_clean_batches(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Upsert every waiting batch in batch order; a batch with a NULL key is skipped whole.

    The table is created if absent; the new version is published once every batch is applied and
    the load record holds one row per batch with its counts and the table size after it.
    """
    table = stored_table(spark, root)
    return _load_batches_into(table, spark, root, now)


def rerun_batch(
    spark: SparkSession,
    root: str,
    batch: int | None = None,
    now1: datetime | None = None,
    now2: datetime | None = None,
) -> DataFrame:
    """Load one batch twice (at now1, then now2) and return the table after the second load."""
    b = smallest_batch(spark, root, without_null_keys=True) if batch is None else batch
    now1 = run_instant(now1)
    now2 = run_instant(now2) if now2 is not None else max(run_instant(), now1 + timedelta(seconds=1))
    table = stored_table(spark, root)
    for now in (now1, now2):
        result = fold_loads(
            table.read(), batch_rows(spark, root, b), MORTALITY, "batch_id", "row_seq", now
        )
        _raise_if_rejected(result)
        table.write_and_publish(result.table, keys=MORTALITY.key)
    return table.read()


def load_batches_resumed(
    spark: SparkSession,
    root: str,
    stop_after: int | None = None,
    now1: datetime | None = None,
    now2: datetime | None = None,
) -> DataFrame:
    """A batch load stopped after batch ``stop_after`` and resumed: only unlogged batches apply.

    The first run applies batches up to ``stop_after`` at ``now1`` and logs them; the second run
    reads the load record and applies the rest at ``now2``.
    """
    k = smallest_batch(spark, root) if stop_after is None else stop_after
    now1 = run_instant(now1)
    now2 = run_instant(now2) if now2 is not None else max(run_instant(), now1 + timedelta(seconds=1))
    table = stored_table(spark, root)
    all_ids = sorted(r[0] for r in batches(spark, root).select("batch_id").distinct().collect())
    _load_batches_into(table, spark, root, now1, [b for b in all_ids if b <= k])
    return resume_batches(table, spark, root, now2)


def resume_batches(table: VersionedTable, spark: SparkSession, root: str, now: datetime) -> DataFrame:
    """Apply every batch the table's load record does not hold yet."""
    done = table.logged_loads()
    all_ids = sorted(r[0] for r in batches(spark, root).select("batch_id").distinct().collect())
    todo = [b for b in all_ids if str(b) not in done]
    if not todo:
        return table.read()
    return _load_batches_into(table, spark, root, now, todo)


def publish_if_gate_passes(
    spark: SparkSession,
    root: str,
    now: datetime | None = None,
    as_of=None,
) -> DataFrame:
    """Load all batches into a candidate version, gate it, publish only if every check passes.

    On a failed check the published table stays as it was and :class:`QualityGateError` is raised.
    """
    table = stored_table(spark, root)
    result = fold_all_batches(spark, root, table.read(), now)
    version = table.write_candidate(result.table)
    candidate = spark.read.schema(MORTALITY.target_schema).parquet(table.version_path(version))
    enforce_unique(candidate, MORTALITY.key)
    report = enforce(gate_report(candidate, as_of=as_of))
    rows = int(report[0]["observed"])
    table.publish(version, rows)
    return table.read()


def release_rows(spark: SparkSession, root: str, release=None) -> DataFrame:
    """Raw rows of one release (snapshot_date; default the latest)."""
    raw = raw_rows(spark, root)
    if release is None:
        release = raw.agg(F.max("snapshot_date")).first()[0]
    return raw.where(F.col("snapshot_date") == F.lit(release).cast("date"))


def apply_release(
    spark: SparkSession, root: str, release=None, now: datetime | None = None
) -> DataFrame:
    """Clean one landed release and upsert it into the stored table as one load."""
    now = run_instant(now)
    clean = clean_snapshot_rows(release_rows(spark, root, release), now)
    table = stored_table(spark, root)
    result = fold_loads(table.read(), clean, MORTALITY, "snapshot_date", "row_seq", now)
    _raise_if_rejected(result)
    return apply_and_publish(table, result)


def backfill_releases(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the table from nothing: every release applied in date order, stamped at its midnight.

    One fold over all releases; a release with a NULL key after cleaning is skipped whole.
    """
    clean = clean_snapshot_rows(raw_rows(spark, root)).withColumn(
        "_release_time", F.col("snapshot_date").cast("timestamp_ntz")
    )
    table = table_at(spark, new_folder(spark, "death_counts"), MORTALITY.target_schema)
    table.ensure()
    result = fold_loads(
        table.read(), clean, MORTALITY, "snapshot_date", "row_seq", "_release_time"
    )
    return apply_and_publish(table, result)


def counts_as_of(spark: SparkSession, root: str, through=None) -> DataFrame:
    """Per key, the counts as they stood after release ``through`` (default the latest).

    week_ending_date from the key's first row and the measures from its last row in (release,
    row_seq) order; first and last release and the number of releases holding the key.
    """
    raw = raw_rows(spark, root)
    if through is not None:
        raw = raw.where(F.col("snapshot_date") <= F.lit(through).cast("date"))
    clean = clean_snapshot_rows(raw)
    keys = list(MORTALITY.key)
    per_release = clean.groupBy(*keys, "snapshot_date").agg(
        F.min_by(F.struct("row_seq", "week_ending_date"), F.col("row_seq")).alias("_first"),
        F.max_by(F.struct(*MORTALITY.measures), F.col("row_seq")).alias("_last"),
    )
    release_order = F.col("snapshot_date")
    per_key = per_release.groupBy(*keys).agg(
        F.min_by(F.col("_first.week_ending_date"), release_order).alias("week_ending_date"),
        F.max_by(F.col("_last"), release_order).alias("_last"),
        F.min("snapshot_date").alias("first_release"),
        F.max("snapshot_date").alias("last_release"),
        F.count(F.lit(1)).cast("int").alias("releases"),
    )
    return per_key.select(
        *keys,
        "week_ending_date",
        *[F.col(f"_last.{m}").alias(m) for m in MORTALITY.measures],
        "first_release",
        "last_release",
        "releases",
    )



def contract_type(dt) -> str:
    """A column type in the table's own vocabulary: bigint, int, date, string or timestamp."""
    name = dt.simpleString()
    return {"timestamp_ntz": "timestamp", "integer": "int"}.get(name, name)


def create_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed table at an empty location and at one already holding death_counts.

    Creation runs twice at each location; the second run, and the run at the existing table,
    change nothing. Output, per location: target_state, position, column_name, data_type, n_rows.
    """
    empty = table_at(spark, new_folder(spark, "death_counts"), MORTALITY.target_schema)
    existing = stored_table(spark, root)
    rows = []
    for state, table in (("empty", empty), ("existing", existing)):
        table.ensure()
        table.ensure()
        df = table.read()
        n = table.current_rows()
        rows += [(state, i + 1, f.name, contract_type(f.dataType), n) for i, f in enumerate(df.schema.fields)]
    schema = "target_state string, position int, column_name string, data_type string, n_rows bigint"
    return spark.createDataFrame(rows, schema)


def store_by_year(df: DataFrame, location: str, partition: str = "year") -> None:
    """Write the table laid out by ``partition`` (one folder per year), rows of a year together.

    The rebalance hint clusters rows by ``partition`` but lets adaptive execution split a large
    year over several tasks and merge small ones, so no single task writes a whole year.
    """
    df.hint("rebalance", partition).write.mode("errorifexists").partitionBy(partition).parquet(location)


def upsert_partitions(
    spark: SparkSession,
    location: str,
    batch: DataFrame,
    seq: str,
    now: datetime | None = None,
    spec: FeedSpec = MORTALITY,
    partition: str = "year",
) -> list:
    """Upsert one batch into a table laid out by ``partition``, rewriting only touched partitions.

    ``partition`` must be part of the key, so no row moves between partitions. The touched
    partitions are merged into a staging folder, then swapped in by dynamic partition overwrite;
    every other partition's files stay as they are. New ids start above the whole table's largest
    id. A batch with a NULL key column raises :class:`RejectedLoadError`, and a key or id that would be
    there twice a :class:`~tallyfold.operators.constraints.ConstraintViolation`, before the table changes. Returns the partition values rewritten. Partitions are replaced one folder at a time,
    so a reader may see some touched years new and others old while the swap runs.
    """
    if partition not in spec.key:
        raise ValueError(f"{partition!r} is not part of the key, so rows could move between partitions")
    table = spark.read.schema(spec.target_schema).parquet(location)
    rows = batch.withColumn("_load", F.lit(0))
    result_stats = fold_loads(table.limit(0), rows, spec, "_load", seq, now, max_id_before=0).loads
    if result_stats and result_stats[0].rejected:
        raise RejectedLoadError(
            f"batch has {result_stats[0].null_key_rows} row(s) with a NULL key column; nothing was applied"
        )
    touched = sorted(r[0] for r in batch.select(partition).distinct().collect())
    if not touched:
        return []
    before = max_id(table, spec.id_column)
    part = table.where(F.col(partition).isin(touched))
    result = fold_loads(part, rows, spec, "_load", seq, now, stats=result_stats, max_id_before=before)
    staging = new_folder(spark, "staging")
    result.table.hint("rebalance", partition).write.partitionBy(partition).parquet(staging)
    staged = spark.read.schema(spec.target_schema).parquet(staging)
    enforce_unique(staged, spec.key)  # keys stay in their partition, and new ids are above all others
    (
        staged.select(*spec.target_columns)
        .hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(location)
    )
    return touched


def upsert_touched_years(
    spark: SparkSession, root: str, batch: int | None = None, now: datetime | None = None
) -> DataFrame:
    """death_counts laid out by year, then one batch upserted rewriting only the years it holds."""
    location = new_folder(spark, "death_counts_by_year")
    store_by_year(read_table(spark, root, "death_counts"), location)
    upsert_partitions(spark, location, batch_rows(spark, root, batch), "row_seq", run_instant(now))
    return spark.read.schema(MORTALITY.target_schema).parquet(location).select(*MORTALITY.target_columns)


# Reference SQL (DuckDB) for the jobs above, over the stored tables registered as views.
ALIGN_BATCHES_SQL = """
SELECT row_seq, batch_id, year, week, week_ending_date, jurisdiction, all_cause_deaths,
       natural_cause_deaths, heart_disease_deaths, covid_19_multiple_cause_deaths,
       covid_19_underlying_cause_deaths
FROM clean_batches
"""

COLLAPSED_BATCHES_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY batch_id, year, week, jurisdiction ORDER BY row_seq) AS first_pos,
         row_number() OVER (PARTITION BY batch_id, year, week, jurisdiction ORDER BY row_seq DESC) AS last_pos,
         min(row_seq) OVER (PARTITION BY batch_id, year, week, jurisdiction) AS first_seq,
         max(row_seq) OVER (PARTITION BY batch_id, year, week, jurisdiction) AS last_seq,
         count(*) OVER (PARTITION BY batch_id, year, week, jurisdiction) AS n_rows
  FROM clean_batches
)
SELECT f.batch_id, f.year, f.week, f.jurisdiction, f.week_ending_date,
       l.all_cause_deaths, l.natural_cause_deaths, l.heart_disease_deaths,
       l.covid_19_multiple_cause_deaths, l.covid_19_underlying_cause_deaths,
       f.first_seq, f.last_seq, CAST(f.n_rows AS BIGINT) AS n_rows
FROM ranked f JOIN ranked l
  ON f.batch_id = l.batch_id AND f.year IS NOT DISTINCT FROM l.year
 AND f.week IS NOT DISTINCT FROM l.week AND f.jurisdiction IS NOT DISTINCT FROM l.jurisdiction
WHERE f.first_pos = 1 AND l.last_pos = 1
"""

BATCH_NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT batch_id, '{k}' AS column_name, CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM clean_batches GROUP BY batch_id"
    for k in MORTALITY.key
)

STORED_DUPLICATES_SQL = """
SELECT 'natural_key' AS violation, year, week, jurisdiction, CAST(NULL AS BIGINT) AS id,
       CAST(count(*) AS BIGINT) AS n_rows
FROM death_counts GROUP BY year, week, jurisdiction HAVING count(*) > 1
UNION ALL
SELECT 'id', NULL, NULL, NULL, id, CAST(count(*) AS BIGINT) FROM death_counts GROUP BY id HAVING count(*) > 1
"""

NEW_KEY_IDS_SQL = """
WITH b AS (SELECT * FROM clean_batches WHERE batch_id = (SELECT min(batch_id) FROM clean_batches)),
firsts AS (
  SELECT year, week, jurisdiction, min(row_seq) AS first_seq FROM b
  WHERE year IS NOT NULL AND week IS NOT NULL AND jurisdiction IS NOT NULL
  GROUP BY year, week, jurisdiction
)
SELECT f.year, f.week, f.jurisdiction, f.first_seq,
       CAST((SELECT coalesce(max(id), 0) FROM death_counts) + 1 + f.first_seq
            - (SELECT min(row_seq) FROM b WHERE year IS NOT NULL AND week IS NOT NULL
               AND jurisdiction IS NOT NULL) AS BIGINT) AS id
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM death_counts d WHERE d.year = f.year AND d.week = f.week
                  AND d.jurisdiction = f.jurisdiction)
"""

COUNTS_AS_OF_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY year, week, jurisdiction ORDER BY snapshot_date, row_seq) AS fp,
         row_number() OVER (PARTITION BY year, week, jurisdiction
                            ORDER BY snapshot_date DESC, row_seq DESC) AS lp
  FROM c
),
s AS (
  SELECT year, week, jurisdiction, min(snapshot_date) AS first_release,
         max(snapshot_date) AS last_release, CAST(count(DISTINCT snapshot_date) AS INTEGER) AS releases
  FROM c GROUP BY year, week, jurisdiction
)
SELECT f.year, f.week, f.jurisdiction, f.week_ending_date,
       l.all_cause_deaths, l.natural_cause_deaths, l.heart_disease_deaths,
       l.covid_19_multiple_cause_deaths, l.covid_19_underlying_cause_deaths,
       s.first_release, s.last_release, s.releases
FROM r f
JOIN r l ON f.year IS NOT DISTINCT FROM l.year AND f.week IS NOT DISTINCT FROM l.week
        AND f.jurisdiction = l.jurisdiction AND l.lp = 1
JOIN s ON f.year IS NOT DISTINCT FROM s.year AND f.week IS NOT DISTINCT FROM s.week
      AND f.jurisdiction = s.jurisdiction
WHERE f.fp = 1
"""
