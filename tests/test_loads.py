import glob
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.constraints import ConstraintViolation
from tallyfold.plans import loads
from tallyfold.plans.inputs import read_table
from tallyfold.spec import MORTALITY

NOW = datetime(2026, 12, 31, 12, 0, 0)


def rows(df):
    return sorted(tuple(r) for r in df.select(*MORTALITY.target_columns).collect())


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_year_partitions_match_full_upsert_and_untouched_years_stay(spark, tables, scratch):
    location = f"{scratch}/by_year"
    loads.store_by_year(read_table(spark, tables, "death_counts"), location)
    batch = loads.batch_rows(spark, tables)
    years = {r[0] for r in batch.select("year").distinct().collect()}
    before = {
        p: os.stat(p).st_mtime_ns
        for p in glob.glob(f"{local(location)}/year=*/*.parquet")
        if int(p.split("year=")[1].split("/")[0]) not in years
    }
    touched = loads.upsert_partitions(spark, location, batch, "row_seq", NOW)
    assert set(touched) == years
    after = {p: os.stat(p).st_mtime_ns for p in before if os.path.exists(p)}
    assert after == before
    got = spark.read.schema(MORTALITY.target_schema).parquet(location)
    assert rows(got) == rows(loads.upsert_batch(spark, tables, now=NOW))


def test_create_if_absent(spark, tables):
    got = loads.create_if_absent(spark, tables).collect()
    n = read_table(spark, tables, "death_counts").count()
    by_state = {}
    for r in got:
        by_state.setdefault(r["target_state"], []).append(r)
    assert {r["n_rows"] for r in by_state["empty"]} == {0}
    assert {r["n_rows"] for r in by_state["existing"]} == {n}
    assert [r["data_type"] for r in sorted(by_state["empty"], key=lambda r: r["position"])] == [
        "bigint", "int", "int", "date", "string", "int", "int", "int", "int", "int", "timestamp", "timestamp"
    ]


def test_duplicate_key_stops_the_swap_of_years(spark, tables, scratch):
    stored = read_table(spark, tables, "death_counts")
    batch = loads.batch_rows(spark, tables)
    in_year = stored.join(batch.select("year").distinct(), "year", "left_semi").orderBy("id").limit(1)
    loads.store_by_year(stored.unionByName(in_year), scratch)  # one row twice, made so for the test
    read = lambda: rows(spark.read.schema(MORTALITY.target_schema).parquet(scratch))
    before = read()
    with pytest.raises(ConstraintViolation):
        loads.upsert_partitions(spark, scratch, batch, "row_seq", NOW)
    assert read() == before
