from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.operators.constraints import (
    ConstraintViolation,
    duplicate_key_violations,
    enforce_no_null_keys,
    null_key_violations,
)
from tallyfold.operators.merge import RejectedLoadError, change_counts, collapse_duplicates, fold_loads, upsert
from tallyfold.spec import MORTALITY

MEASURES = list(MORTALITY.measures)
TARGET = list(MORTALITY.target_columns)
BATCH_SCHEMA = (
    "load int, seq bigint, year int, week int, week_ending_date date, jurisdiction string, "
    + ", ".join(f"{m} int" for m in MEASURES)
)
T0 = datetime(2024, 1, 1)


def target_frame(spark, rows):
    return spark.createDataFrame(rows, MORTALITY.target_schema)


def sequential_model(target_rows, loads, nows):
    """Apply loads row by row, as a database applies one upsert statement per input row."""
    table = {(r[1], r[2], r[4]): list(r) for r in target_rows}
    for load, now in zip(loads, nows):
        if any(r[0] is None or r[1] is None or r[3] is None for r in load):
            continue
        for year, week, wed, jur, *measures in load:
            key = (year, week, jur)
            if key in table:
                table[key][5:10] = measures
                table[key][11] = now
            else:
                table[key] = [None, year, week, wed, jur, *measures, now, now]
    return table


def rows_without_id(df):
    return {(r["year"], r["week"], r["jurisdiction"]): list(r)[1:] for r in df.collect()}


def batch_frame(spark, loads):
    data = []
    for i, load in enumerate(loads):
        for j, row in enumerate(load):
            data.append((i, 10 * j + 5, *row))
    return spark.createDataFrame(data, BATCH_SCHEMA)


def existing(spark):
    return [
        (7, 2024, 1, date(2024, 1, 6), "A", 10, 9, 1, None, None, T0, T0),
        (9, 2024, 2, None, "A", 11, 10, 2, None, None, T0, T0),
    ]


def test_upsert_insert_update_and_duplicates(spark):
    d = date(2024, 1, 13)
    load = [
        (2024, 2, d, "A", 20, None, 3, 1, 1),
        (2024, 3, d, "A", 30, 29, 4, 0, 0),
        (2024, 3, date(2024, 1, 20), "A", 31, None, 5, 0, 0),
        (2024, 3, d, "a ", 1, 1, 1, 1, 1),
    ]
    now = datetime(2024, 2, 1)
    batch = batch_frame(spark, [load]).withColumnRenamed("load", "batch")
    got = upsert(target_frame(spark, existing(spark)), batch, MORTALITY, "seq", now)
    model = sequential_model(existing(spark), [load], [now])
    assert rows_without_id(got) == {k: v[1:] for k, v in model.items()}
    ids = {(r["year"], r["week"], r["jurisdiction"]): r["id"] for r in got.collect()}
    assert ids[(2024, 1, "A")] == 7 and ids[(2024, 2, "A")] == 9
    new = [ids[(2024, 3, "A")], ids[(2024, 3, "a ")]]
    assert min(new) > 9 and new[0] < new[1]
    updated = got.where("week = 2").first()
    assert updated["week_ending_date"] is None and updated["natural_cause_deaths"] is None
    assert updated["ingested_at"] == T0 and updated["updated_at"] == now


def test_upsert_rejects_null_key(spark):
    load = [(None, 2, None, "A", 1, 1, 1, 1, 1)]
    batch = batch_frame(spark, [load])
    with pytest.raises(RejectedLoadError):
        upsert(target_frame(spark, existing(spark)), batch, MORTALITY, "seq")


def test_replay_changes_only_update_time(spark):
    load = [(2024, 1, None, "A", 50, 49, 2, 0, 0), (2024, 5, None, "B", 5, 5, 5, 5, 5)]
    batch = batch_frame(spark, [load])
    first = upsert(target_frame(spark, existing(spark)), batch, MORTALITY, "seq", datetime(2024, 2, 1))
    first = spark.createDataFrame(first.collect(), MORTALITY.target_schema)
    second = upsert(first, batch, MORTALITY, "seq", datetime(2024, 3, 1))
    a = {r["id"]: r.asDict() for r in first.collect()}
    b = {r["id"]: r.asDict() for r in second.collect()}
    assert a.keys() == b.keys()
    for k in a:
        changed = {c for c in TARGET if a[k][c] != b[k][c]}
        assert changed <= {"updated_at"}


key_strategy = st.tuples(st.sampled_from([2023, 2024]), st.integers(1, 3), st.sampled_from(["A", "B"]))
row_strategy = st.tuples(
    key_strategy,
    st.one_of(st.none(), st.just(date(2024, 1, 6))),
    st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=5, max_size=5),
)
load_strategy = st.lists(row_strategy, min_size=0, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(load_strategy, min_size=1, max_size=3))
def test_fold_equals_sequential_loads(spark, drawn):
    loads = [[(k[0], k[1], d, k[2], *m) for k, d, m in load] for load in drawn]
    loads = [load for load in loads if load]
    if not loads:
        return
    nows = [datetime(2024, 2, 1 + i) for i in range(len(loads))]
    batch = batch_frame(spark, loads).withColumn("_now", F.to_timestamp_ntz(F.lit("2024-02-01")))
    batch = batch.withColumn("_now", F.expr("_now + make_dt_interval(load, 0, 0, 0)"))
    target = target_frame(spark, existing(spark))
    model = sequential_model(existing(spark), loads, nows)
    tables = []
    for limit in (0, 1000):
        result = fold_loads(target, batch, MORTALITY, "load", "seq", now="_now", broadcast_rows=limit)
        assert rows_without_id(result.table) == {k: v[1:] for k, v in model.items()}
        ids = [r["id"] for r in result.table.collect()]
        assert len(ids) == len(set(ids)) and all(i is not None for i in ids)
        tables.append(sorted(tuple(r) for r in result.table.collect()))
    assert tables[0] == tables[1]


def test_collapse_takes_first_insert_values_and_last_measures(spark):
    rows = spark.createDataFrame(
        [(1, "A", date(2024, 1, 6), 5), (2, "A", date(2024, 1, 13), None), (3, "B", None, 7)],
        "seq bigint, k string, d date, m int",
    )
    got = {r["k"]: r for r in collapse_duplicates(rows, ["k"], ["d"], ["m"], "seq").collect()}
    assert got["A"]["d"] == date(2024, 1, 6) and got["A"]["m"] is None and got["A"]["n_rows"] == 2


def test_constraints(spark):
    rows = spark.createDataFrame(
        [(1, 2024, 1, "A"), (1, 2024, 1, "A"), (2, None, 1, "B")], "id bigint, year int, week int, jurisdiction string"
    )
    v = duplicate_key_violations(rows, ["year", "week", "jurisdiction"]).collect()
    assert {r["violation"] for r in v} == {"natural_key", "id"}
    nk = {r["column_name"]: r["null_rows"] for r in null_key_violations(rows, ["year", "week", "jurisdiction"]).collect()}
    assert nk == {"year": 1, "week": 0, "jurisdiction": 0}
    with pytest.raises(ConstraintViolation):
        enforce_no_null_keys(rows, ["year", "week", "jurisdiction"])


def test_fold_plan_has_no_global_window(spark):
    batch = batch_frame(spark, [[(2024, 9, None, "Z", 1, 1, 1, 1, 1)]])
    result = fold_loads(target_frame(spark, existing(spark)), batch, MORTALITY, "load", "seq", now=T0)
    plan = result.table._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_large_loads_use_a_shuffled_join(spark):
    batch = batch_frame(spark, [[(2024, 9, None, "Z", 1, 1, 1, 1, 1)]])
    target = target_frame(spark, existing(spark))
    result = fold_loads(target, batch, MORTALITY, "load", "seq", now=T0, broadcast_rows=0)
    plan = result.table._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" in plan


def test_changes_of_thousands_of_loads_are_counted(spark):
    loads = 3000
    rows = spark.range(3 * loads).select(  # made up: of three rows a load, one has a key of its own and two share one
        (F.col("id") / 3).cast("int").alias("load"), F.col("id").alias("seq"), F.lit(2024).alias("year"), F.lit(1).alias("week"),
        F.lit(date(2024, 1, 6)).alias("week_ending_date"),
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("A").alias("jurisdiction"), *(F.lit(1).alias(m) for m in MEASURES),
    )
    result = fold_loads(target_frame(spark, []), rows, MORTALITY, "load", "seq", T0)
    changes = change_counts(result, MORTALITY, 0, result.table)
    assert [(c["inserted"], c["updated"], c["rows_after"]) for c in changes] == [(2, 0, 2)] + [(1, 1, i + 3) for i in range(loads - 1)]
    assert changes[0]["max_new_id"] == 2 and changes[-1]["max_new_id"] == 3 * loads - 2
