"""Questions to the stored table and the release history: revisions, gaps, estimates, excess, differences.

Every job is a DataFrame plan without a collect. Windows run within one key or one jurisdiction, whose
rows are bounded by the number of releases or of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.names import plain_names
from tallyfold.plans.feed import CLEAN_ROWS_SQL, RUN_ENDS_SQL, clean_snapshot_rows, raw_rows
from tallyfold.plans.inputs import read_table
from tallyfold.plans.loads import COUNTS_AS_OF_SQL, counts_as_of
from tallyfold.sources.pages import pages_read, run_outcomes
from tallyfold.spec import MORTALITY
from tallyfold.workspace import new_folder

KEY, MEASURES = list(MORTALITY.key), list(MORTALITY.measures)
ALL_CAUSE = MEASURES[0]
#: Weeks after which a count no longer changes much.
SETTLED_AGE = 26
#: The first year compared with what was to be expected, and the years that tell it.
EXCESS_FROM = 2020
BASELINE = (2015, 2019)


def stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "death_counts")


def keyed_releases(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of all releases that have a year and a week."""
    return clean_snapshot_rows(raw_rows(spark, root)).where("year is not null and week is not null")


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole``; null if either is, or if the whole is 0."""
    return part.cast("double") / F.when(whole != 0, whole)


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each key's measures, with the releases between which it was valid.

    A release starts a new version if any measure differs from the key's release before. The history is
    written as a typed table and read back.
    """
    given = keyed_releases(spark, root).groupBy(*KEY, "snapshot_date").agg(F.max_by(F.struct(*MEASURES), "row_seq").alias("counts"))
    by_release = Window.partitionBy(*KEY).orderBy("snapshot_date")
    started = ~F.col("counts").eqNullSafe(F.lag("counts").over(by_release))
    versions = given.withColumn("started", started.cast("int")).withColumn("version", F.sum("started").over(by_release).cast("int"))
    spans = versions.groupBy(*KEY, "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).cast("int").alias("releases"), F.first("counts").alias("counts")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    history = spans.select(*KEY, "version", "valid_from", next_from.alias("valid_to"), "releases", "counts.*")
    folder = new_folder(spark, "revision_history")
    history.write.parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def missing_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The longest runs of weeks that each jurisdiction lacks, from its first stored week on.

    The calendar is that of all stored weeks together, so it has a few hundred entries and is numbered in
    one task. A gap is where a jurisdiction's next week is not the calendar's next one.
    """
    weeks = stored(spark, root).select("jurisdiction", "year", "week")
    place, end = F.row_number().over(Window.orderBy("year", "week")), F.count(F.lit(1)).over(Window.partitionBy()) + 1
    calendar = weeks.select("year", "week").distinct().select("year", "week", place.alias("at"), end.cast("int").alias("end"))
    numbered = weeks.join(F.broadcast(calendar), ["year", "week"]).select("jurisdiction", "at", "end").distinct()
    following = F.lead("at").over(Window.partitionBy("jurisdiction").orderBy("at"))
    gaps = numbered.withColumn("next", F.coalesce(following, "end")).where("next > at + 1")
    first = calendar.select(F.col("at").alias("first"), F.col("year").alias("from_year"), F.col("week").alias("from_week"))
    last = calendar.select(F.col("at").alias("last"), F.col("year").alias("to_year"), F.col("week").alias("to_week"))
    named = gaps.join(F.broadcast(first), F.col("first") == F.col("at") + 1).join(F.broadcast(last), F.col("last") == F.col("next") - 1)
    return named.select("jurisdiction", "from_year", "from_week", "to_year", "to_week", (F.col("last") - F.col("first") + 1).alias("n_weeks"))


def estimate_final_counts(spark: SparkSession, root: str, settled_age: int = SETTLED_AGE) -> DataFrame:
    """Where the counts of recent weeks will settle, from how complete those of settled ones were at the same age.

    Age is in whole weeks from the end of the counted week to the release. A key is settled if its latest
    count has at least ``settled_age``.
    """
    dated = F.when(F.col("week_ending_date").isNotNull(), F.struct("snapshot_date", "row_seq", "week_ending_date"))
    given = keyed_releases(spark, root).groupBy(*KEY, "snapshot_date").agg(
        F.max_by(ALL_CAUSE, "row_seq").alias("count"), F.min(dated).alias("dated")
    )
    of_key = Window.partitionBy(*KEY)
    week_end = F.min("dated").over(of_key)["week_ending_date"]
    counts = given.withColumn("week_end", week_end).where("count is not null and snapshot_date >= week_end")
    counts = counts.withColumn("age", F.floor(F.date_diff("snapshot_date", "week_end") / 7).cast("int"))
    latest = F.max(F.struct("snapshot_date", "age", "count")).over(of_key)
    counts = counts.withColumn("latest", latest)
    settled = counts.where(F.col("latest.age") >= settled_age)
    complete = settled.groupBy("age").agg(ratio(F.sum("count"), F.sum("latest.count")).alias("completeness"))
    open_keys = counts.where((F.col("latest.age") < settled_age) & (F.col("snapshot_date") == F.col("latest.snapshot_date")))
    # One row for each age in weeks, so small whatever the number of keys.
    estimated = open_keys.join(F.broadcast(complete), "age", "left")
    return estimated.select(
        *KEY, "age", F.col("count").alias("reported"), "completeness", ratio(F.col("count"), F.col("completeness")).alias("estimated_final")
    )


def map_jurisdiction_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a jurisdiction with the preferred one: the most stored, then the most released.

    Rows are counted by spelling first, so only distinct spellings are normalized.
    """
    counted = lambda rows, name, raw, kept: rows.groupBy(F.col(name).alias("spelling")).agg(
        (F.count(F.lit(1)) * raw).alias("raw_rows"), (F.count(F.lit(1)) * kept).alias("stored_rows")
    )
    both = counted(raw_rows(spark, root), "jurisdiction_of_occurrence", 1, 0).union(counted(stored(spark, root), "jurisdiction", 0, 1))
    spellings = both.where("spelling is not null").groupBy("spelling").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("stored_rows").alias("stored_rows"))
    placed = spellings.withColumn("place", plain_names("spelling")).where("place <> ''")
    best = F.min(F.struct(-F.col("stored_rows"), -F.col("raw_rows"), F.col("spelling").alias("name"))).over(Window.partitionBy("place"))
    return placed.select("spelling", best["name"].alias("preferred_name"), "raw_rows", "stored_rows")


def excess_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Each week's deaths since 2020 against the mean of the same week in 2015 to 2019, with a running total.

    Few years have a week 53; it is compared with week 52.
    """
    of_week = Window.partitionBy("jurisdiction", F.least("week", F.lit(52)))
    in_baseline = F.col("year").between(*BASELINE) & (F.col("week") <= 52)
    expected = F.avg(F.when(in_baseline, F.col(ALL_CAUSE))).over(of_week)
    compared = stored(spark, root).withColumn("expected", expected).where(F.col("year") >= EXCESS_FROM)
    compared = compared.withColumn("excess", F.col(ALL_CAUSE) - F.col("expected"))
    so_far = Window.partitionBy("jurisdiction").orderBy("year", "week").rowsBetween(Window.unboundedPreceding, 0)
    return compared.select(
        *KEY, F.col(ALL_CAUSE).alias("observed"), "expected", "excess", ratio(F.col("excess"), F.col("expected")).alias("excess_rate"),
        F.coalesce(F.sum("excess").over(so_far), F.lit(0.0)).alias("cumulative_excess"),
    )


def reconcile_with_releases(spark: SparkSession, root: str) -> DataFrame:
    """Keys on which the stored table and the latest released counts do not agree, and how."""
    released = counts_as_of(spark, root).where("year is not null and week is not null")
    released = released.select(*KEY, F.struct(*MEASURES).alias("released"), "last_release")
    kept = stored(spark, root).select(*KEY, F.struct(*MEASURES).alias("stored"), "updated_at")
    both = kept.join(released, KEY, "full_outer")
    in_both = F.col("stored").isNotNull() & F.col("released").isNotNull()
    unlike = (F.when(~F.col(f"stored.{m}").eqNullSafe(F.col(f"released.{m}")), F.lit(m)) for m in MEASURES)
    differing = F.when(in_both, F.array_compact(F.array(*unlike))).otherwise(F.array().cast("array<string>"))
    status = F.when(F.col("stored").isNull(), "not_stored").when(F.col("released").isNull(), "not_released").otherwise("differs")
    compared = both.select(*KEY, status.alias("status"), differing.alias("differing"), "last_release", "updated_at")
    return compared.where((F.col("status") != "differs") | (F.size("differing") > 0))


def yearly_cause_report(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by year, jurisdiction and cause, with the share of all deaths and the change from the year before."""
    sums = []
    for m in MEASURES:
        both = F.col(m).isNotNull() & F.col(ALL_CAUSE).isNotNull()
        sums += [
            F.count(m).cast("int").alias(f"{m}_weeks"), F.sum(m).alias(f"{m}_sum"),
            F.sum(F.when(both, F.col(m))).alias(f"{m}_part"), F.sum(F.when(both, F.col(ALL_CAUSE))).alias(f"{m}_whole"),
        ]
    years = stored(spark, root).groupBy("year", "jurisdiction").agg(*sums)
    causes = F.array(*(F.struct(
        F.lit(m.removesuffix("_deaths")).alias("cause"), F.col(f"{m}_weeks").alias("weeks_reported"), F.col(f"{m}_sum").alias("deaths"),
        ratio(F.col(f"{m}_sum"), F.col(f"{m}_weeks")).alias("weekly_mean"), ratio(F.col(f"{m}_part"), F.col(f"{m}_whole")).alias("share_of_all"),
    ) for m in MEASURES))
    report = years.select("year", "jurisdiction", F.inline(causes))
    before = F.lag(F.struct("year", "weekly_mean")).over(Window.partitionBy("jurisdiction", "cause").orderBy("year"))
    last_year = F.when(before["year"] == F.col("year") - 1, before["weekly_mean"])
    return report.withColumn("change", ratio(F.col("weekly_mean"), last_year) - 1)


def implausible_counts(spark: SparkSession, root: str, factor: float = 3) -> DataFrame:
    """Stored counts far from the median of their up to ten neighbours, such as one that has lost a digit.

    Neighbours are the nearest counts of the same cause and jurisdiction, five on either side. A count is
    listed if it is more than ``factor`` times off, and by more than chance explains for small numbers.
    """
    causes = F.array(*(F.struct(F.lit(m.removesuffix("_deaths")).alias("cause"), F.col(m).alias("deaths")) for m in MEASURES))
    counts = stored(spark, root).select("id", *KEY, F.inline(causes)).where("deaths is not null")
    in_order = Window.partitionBy("jurisdiction", "cause").orderBy("year", "week", "id")
    beside = lambda first, last: F.collect_list("deaths").over(in_order.rowsBetween(first, last))
    judged = counts.withColumn("near", F.sort_array(F.concat(beside(-5, -1), beside(1, 5)))).where(F.size("near") >= 5)
    middle = lambda size: F.get("near", F.floor(size / 2).cast("int")).cast("double")
    judged = judged.withColumn("typical", (middle(F.size("near") - 1) + middle(F.size("near"))) / 2)
    typical, off = F.col("typical"), F.abs(F.col("deaths") - F.col("typical"))
    far = (F.col("deaths") > factor * typical) | (F.col("deaths") < typical / factor)
    return judged.where(far & (off > 5 * F.sqrt(F.greatest(typical, F.lit(1.0))))).select(
        "id", *KEY, "cause", "deaths", "typical", ratio(F.col("deaths"), typical).alias("ratio")
    )


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Run by run, which fields the feed sends, and which are new, kept, returned or missing.

    Only successful runs count, in the order of their dates. A field with a null value is absent.
    """
    pages = read_table(spark, root, "feed_pages")
    numbered = F.row_number().over(Window.orderBy("run_date", "run_id"))  # one row for each run
    runs = run_outcomes(pages).where("succeeded").select("run_id", "run_date", "records", numbered.alias("run"))
    record = F.explode(F.from_json("body", "array<map<string,string>>"))
    fields = pages_read(pages).select("run_id", record.alias("record")).select("run_id", F.explode("record").alias("field", "value"))
    sent = fields.where("value is not null").groupBy("run_id", "field").agg(F.count(F.lit(1)).alias("present"))
    sent = sent.join(runs.select("run_id", "run"), "run_id").select("run", "field", "present", F.lit(0).alias("before"))
    again = sent.select((F.col("run") + 1).alias("run"), "field", F.lit(0).alias("present"), F.lit(1).alias("before"))
    both = sent.union(again).groupBy("run", "field").agg(F.sum("present").alias("present"), F.max("before").alias("before"))
    first = F.min("run").over(Window.partitionBy("field"))
    status = F.when(F.col("present") == 0, "missing").when(F.col("before") == 1, "kept").when(F.col("run") == first, "new").otherwise("returned")
    return both.withColumn("status", status).join(runs, "run").select(
        "run_id", "run_date", "field", "records", "present", ratio(F.col("present"), F.col("records")).alias("share"), "status"
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables registered as views.
_MEASURES = ", ".join(MEASURES)

_GIVEN_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL}) AS c WHERE year IS NOT NULL AND week IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, week, jurisdiction, snapshot_date ORDER BY row_seq DESC) = 1
"""

REVISION_HISTORY_SQL = f"""
WITH given AS ({_GIVEN_SQL}),
marked AS (
  SELECT *, coalesce(({_MEASURES}) IS DISTINCT FROM lag(({_MEASURES})) OVER w, true)
            OR row_number() OVER w = 1 AS starts
  FROM given WINDOW w AS (PARTITION BY year, week, jurisdiction ORDER BY snapshot_date)
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (
    PARTITION BY year, week, jurisdiction ORDER BY snapshot_date) AS INTEGER) AS version
  FROM marked
)
SELECT year, week, jurisdiction, version, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY year, week, jurisdiction ORDER BY version) AS valid_to,
       CAST((SELECT count(*) FROM numbered m WHERE m.year = n.year AND m.week = n.week
             AND m.jurisdiction = n.jurisdiction AND m.version = n.version) AS INTEGER) AS releases, {_MEASURES}
FROM numbered n WHERE starts
"""

MISSING_WEEKS_SQL = """
WITH calendar AS (SELECT year, week, row_number() OVER (ORDER BY year, week) AS place FROM (SELECT DISTINCT year, week FROM death_counts)),
firsts AS (SELECT jurisdiction, min(place) AS first FROM death_counts JOIN calendar USING (year, week) GROUP BY jurisdiction),
absent AS (
  SELECT f.jurisdiction, c.* FROM firsts f JOIN calendar c ON c.place > f.first
  WHERE NOT EXISTS (SELECT 1 FROM death_counts d WHERE d.jurisdiction = f.jurisdiction AND d.year = c.year AND d.week = c.week)
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY jurisdiction ORDER BY place) AS run FROM absent)
SELECT jurisdiction, arg_min(year, place) AS from_year, arg_min(week, place) AS from_week, arg_max(year, place) AS to_year,
       arg_max(week, place) AS to_week, CAST(count(*) AS INTEGER) AS n_weeks
FROM runs GROUP BY jurisdiction, run
"""

ESTIMATE_FINAL_COUNTS_SQL = f"""
WITH ends AS (
  SELECT year, week, jurisdiction, arg_min(week_ending_date, (snapshot_date, row_seq)) AS week_end
  FROM ({CLEAN_ROWS_SQL}) AS c WHERE week_ending_date IS NOT NULL GROUP BY year, week, jurisdiction
),
counts AS (
  SELECT g.year, g.week, g.jurisdiction, snapshot_date, all_cause_deaths AS n, (snapshot_date - week_end) // 7 AS age
  FROM ({_GIVEN_SQL}) AS g JOIN ends USING (year, week, jurisdiction)
  WHERE all_cause_deaths IS NOT NULL AND snapshot_date >= week_end
),
latest AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY year, week, jurisdiction ORDER BY snapshot_date DESC) = 1
),
complete AS (
  SELECT c.age, sum(c.n) / nullif(sum(l.n), 0)::DOUBLE AS completeness
  FROM counts c JOIN latest l USING (year, week, jurisdiction) WHERE l.age >= {SETTLED_AGE} GROUP BY c.age
)
SELECT year, week, jurisdiction, CAST(l.age AS INTEGER) AS age, n AS reported, completeness,
       n / nullif(completeness, 0) AS estimated_final
FROM latest l LEFT JOIN complete USING (age) WHERE l.age < {SETTLED_AGE}
"""

MAP_JURISDICTION_NAMES_SQL = """
WITH spellings AS (
  SELECT spelling, CAST(sum(raw) AS BIGINT) AS raw_rows, CAST(sum(stored) AS BIGINT) AS stored_rows
  FROM (SELECT jurisdiction_of_occurrence AS spelling, 1 AS raw, 0 AS stored FROM raw_snapshots
        UNION ALL SELECT jurisdiction, 0, 1 FROM death_counts)
  WHERE trim(spelling, ' \t\n\r') <> '' GROUP BY spelling
)
SELECT spelling, first_value(spelling) OVER (
         PARTITION BY lower(trim(nfc_normalize(spelling), ' \t\n\r')) ORDER BY stored_rows DESC, raw_rows DESC, spelling) AS preferred_name,
       raw_rows, stored_rows
FROM spellings
"""

EXCESS_DEATHS_SQL = f"""
WITH baseline AS (
  SELECT jurisdiction, week, avg(all_cause_deaths) AS expected FROM death_counts
  WHERE year BETWEEN {BASELINE[0]} AND {BASELINE[1]} GROUP BY jurisdiction, week
),
compared AS (
  SELECT d.year, d.week, d.jurisdiction, d.all_cause_deaths AS observed, b.expected, d.all_cause_deaths - b.expected AS excess
  FROM death_counts d LEFT JOIN baseline b
    ON b.jurisdiction = d.jurisdiction AND b.week = CASE d.week WHEN 53 THEN 52 ELSE d.week END
  WHERE d.year >= {EXCESS_FROM}
)
SELECT *, excess / nullif(expected, 0) AS excess_rate,
       coalesce(sum(excess) OVER (PARTITION BY jurisdiction ORDER BY year, week), 0.0) AS cumulative_excess
FROM compared
"""

RECONCILE_WITH_RELEASES_SQL = f"""
WITH r AS (SELECT * FROM ({COUNTS_AS_OF_SQL}) AS a WHERE year IS NOT NULL AND week IS NOT NULL),
both_sides AS (
  SELECT coalesce(d.year, r.year) AS year, coalesce(d.week, r.week) AS week, coalesce(d.jurisdiction, r.jurisdiction) AS jurisdiction,
         CASE WHEN d.id IS NULL THEN 'not_stored' WHEN r.last_release IS NULL THEN 'not_released' ELSE 'differs' END AS status,
         list_filter([{', '.join(f"CASE WHEN d.{m} IS DISTINCT FROM r.{m} THEN '{m}' END" for m in MEASURES)}], lambda m: m IS NOT NULL) AS names,
         r.last_release, d.updated_at
  FROM death_counts d FULL JOIN r ON d.year = r.year AND d.week = r.week AND d.jurisdiction = r.jurisdiction
)
SELECT year, week, jurisdiction, status, CASE status WHEN 'differs' THEN names ELSE [] END AS differing, last_release, updated_at
FROM both_sides WHERE status <> 'differs' OR len(names) > 0
"""

YEARLY_CAUSE_REPORT_SQL = f"""
WITH report AS ({' UNION ALL '.join(f'''
  SELECT year, jurisdiction, '{m.removesuffix("_deaths")}' AS cause, CAST(count({m}) AS INTEGER) AS weeks_reported,
         CAST(sum({m}) AS BIGINT) AS deaths, sum({m}) / nullif(count({m}), 0)::DOUBLE AS weekly_mean,
         sum({m}) FILTER (WHERE all_cause_deaths IS NOT NULL)
           / nullif(sum(all_cause_deaths) FILTER (WHERE {m} IS NOT NULL), 0)::DOUBLE AS share_of_all
  FROM death_counts GROUP BY year, jurisdiction''' for m in MEASURES)})
SELECT r.*, r.weekly_mean / nullif(p.weekly_mean, 0) - 1 AS change
FROM report r LEFT JOIN report p ON p.year = r.year - 1 AND p.jurisdiction = r.jurisdiction AND p.cause = r.cause
"""

IMPLAUSIBLE_COUNTS_SQL = f"""
WITH counts AS ({' UNION ALL '.join(f"SELECT id, year, week, jurisdiction, '{m.removesuffix('_deaths')}' AS cause, {m} AS deaths FROM death_counts WHERE {m} IS NOT NULL" for m in MEASURES)}),
judged AS (
  SELECT *, CAST(median(deaths) OVER near AS DOUBLE) AS typical, count(*) OVER near AS n
  FROM counts
  WINDOW near AS (PARTITION BY jurisdiction, cause ORDER BY year, week, id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT id, year, week, jurisdiction, cause, deaths, typical, deaths / nullif(typical, 0) AS ratio
FROM judged
WHERE n >= 5 AND (deaths > 3 * typical OR deaths < typical / 3) AND abs(deaths - typical) > 5 * sqrt(greatest(typical, 1))
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH runs AS (
  SELECT run_id, run_date, stop_offset, row_number() OVER (ORDER BY run_date, run_id) AS run FROM ({RUN_ENDS_SQL}) AS e
  WHERE stop_offset IS NOT NULL AND (error_offset IS NULL OR error_offset > stop_offset)
),
records AS (
  SELECT run, unnest(CAST(body AS JSON[])) AS record FROM feed_pages p JOIN runs USING (run_id) WHERE p.page_offset < stop_offset
),
sizes AS (SELECT run, count(*) AS records FROM records GROUP BY run),
fields AS (SELECT run, record, unnest(json_keys(record)) AS field FROM records),
sent AS (SELECT run, field, count(*) AS present FROM fields WHERE json_type(record, '$."' || field || '"') <> 'NULL' GROUP BY run, field),
names AS (SELECT field, min(run) AS first FROM sent GROUP BY field)
SELECT r.run_id, r.run_date, n.field, CAST(coalesce(z.records, 0) AS BIGINT) AS records, CAST(coalesce(s.present, 0) AS BIGINT) AS present,
       coalesce(s.present, 0) / z.records::DOUBLE AS share,
       CASE WHEN s.present IS NULL THEN 'missing' WHEN b.present IS NOT NULL THEN 'kept' WHEN r.run = n.first THEN 'new' ELSE 'returned' END AS status
FROM runs r CROSS JOIN names n LEFT JOIN sizes z ON z.run = r.run
LEFT JOIN sent s ON s.run = r.run AND s.field = n.field LEFT JOIN sent b ON b.run = r.run - 1 AND b.field = n.field
WHERE s.present IS NOT NULL OR b.present IS NOT NULL
"""
