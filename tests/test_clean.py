from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.clean import (
    MissingColumnError,
    clean_feed,
    drop_missing,
    project,
    rename_fields,
)
from tallyfold.spec import MORTALITY

FIELDS = list(MORTALITY.raw_fields)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in ["row_seq", *FIELDS])).withColumn(
        "row_seq", F.col("row_seq").cast("bigint")
    )


def record(seq, **over):
    base = dict(
        data_as_of="2024-01-04T00:00:00.000",
        jurisdiction_of_occurrence="Alpha Province",
        mmwryear="2024",
        mmwrweek="1",
        week_ending_date="2024-01-06",
        all_cause="812",
        natural_cause="771",
        diseases_of_heart_i00_i09="164",
        covid_19_u071_multiple_cause_of_death="0",
        covid_19_u071_underlying_cause_of_death="0",
        footnote=None,
    )
    base.update(over)
    return tuple([str(seq), *[base[f] for f in FIELDS]])


def test_rename_skips_absent_and_case_variants(spark):
    df = spark.createDataFrame([("x", "2024")], "JURISDICTION_OF_OCCURRENCE string, mmwryear string")
    assert rename_fields(df, MORTALITY).columns == ["JURISDICTION_OF_OCCURRENCE", "year"]


def test_drop_missing_treats_empty_text_as_absent_but_keeps_blank(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",), ("NA",)], "x string")
    assert sorted(r[0] for r in drop_missing(df, ["x"]).collect()) == [" ", "NA", "a"]


def test_project_refuses_missing_column(spark):
    df = spark.createDataFrame([(1,)], "year int")
    with pytest.raises(MissingColumnError):
        project(df, ["year", "week"])


def test_clean_feed_rows_and_columns(spark):
    rows = [
        record(1),
        record(2, all_cause=None),
        record(3, mmwrweek=""),
        record(4, natural_cause="NA", week_ending_date="2024-02-30"),
        record(5, all_cause=" 1,234 "),
        record(6, jurisdiction_of_occurrence="alpha province "),
        record(6, jurisdiction_of_occurrence="alpha province "),
    ]
    now = datetime(2024, 1, 5, 12, 0, 0)
    clean = clean_feed(raw_frame(spark, rows), MORTALITY, now=now, carry=["row_seq"])
    assert clean.columns == ["row_seq", *MORTALITY.clean_columns]
    got = {r["row_seq"]: r for r in clean.collect()}
    assert sorted(got) == [1, 4, 5, 6]
    assert clean.count() == 5
    assert got[1]["all_cause_deaths"] == 812 and str(got[1]["week_ending_date"]) == "2024-01-06"
    assert got[4]["natural_cause_deaths"] is None and got[4]["week_ending_date"] is None
    assert got[5]["all_cause_deaths"] is None
    assert got[6]["jurisdiction"] == "alpha province "
    assert {r["ingested_at"] for r in clean.collect()} == {now}


def test_clean_feed_is_one_stage(spark):
    clean = clean_feed(raw_frame(spark, [record(1)]), MORTALITY)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_clean_feed_strict_fails(spark):
    from pyspark.errors import SparkRuntimeException

    clean = clean_feed(raw_frame(spark, [record(1, natural_cause="12d")]), MORTALITY, strict=True)
    with pytest.raises(SparkRuntimeException, match="natural_cause"):
        clean.collect()
