import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyfold.functions.casts import date_lenient, int_lenient, int_strict, timestamp_lenient

# Text as the feed sends it, and the 32-bit integer it stands for (None: not a number).
INTEGER_CASES = [
    ("12", 12),
    (" 12 ", 12),
    ("12.0", 12),
    ("12.7", 12),
    ("-12.7", -12),
    ("+7", 7),
    (".5", 0),
    ("1e3", 1000),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("1,234", None),
    ("12d", None),
    ("<10", None),
    ("NaN", None),
    ("NA", None),
    ("", None),
    (None, None),
    ("2024.0", 2024),
    ("\t53\n", 53),
    ("11.99999999999999999e0", 11),
    ("-1.2999E2", -129),
    ("1999e-3", 1),
    ("9.99e-1", 0),
    ("0.0000000000000000000021e+21", 2),
    ("21474836.47e2", 2147483647),
    ("2147483648e0", None),
    ("-2147483648000e-3", -2147483648),
    ("1e99999999999", None),
    ("0e99999999999", 0),
    ("7e-99999999999", 0),
    (".e3", None),
    ("e3", None),
]


def test_int_lenient(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(INTEGER_CASES)], "i int, t string")
    got = dict(df.select("i", int_lenient("t").alias("v")).collect())
    assert [got[i] for i in range(len(INTEGER_CASES))] == [v for _, v in INTEGER_CASES]


def test_int_strict_fails_on_present_junk(spark):
    df = spark.createDataFrame([("12",), ("NA",)], "t string")
    with pytest.raises(SparkRuntimeException, match="cannot convert value of column 'all_cause': 'NA'"):
        df.select(int_strict("t", "all_cause")).collect()


def test_int_strict_keeps_absent_values(spark):
    df = spark.createDataFrame([("12",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(int_strict("t")).collect()] == [12, None, None]


def test_date_lenient(spark):
    cases = [
        ("2024-01-06", "2024-01-06"),
        ("2024-01-06T00:00:00.000", "2024-01-06"),
        ("2024-02-30", None),
        ("01/06/2024", None),
        ("", None),
        (None, None),
        ("2024-1-6", None),
        ("2024-01-06\n", None),
        ("2024-01-06T99:99", None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = dict(df.select("i", date_lenient("t").cast("string")).collect())
    assert [got[i] for i in range(len(cases))] == [v for _, v in cases]


def test_export_timestamp_to_utc(spark):
    df = spark.createDataFrame(
        [("2025-08-21 16:27:15.890233+00:00",), ("2025-08-21 18:27:15+02:00",), ("junk",)], "t string"
    )
    got = [r[0] for r in df.select(timestamp_lenient("t").cast("string")).collect()]
    assert got == ["2025-08-21 16:27:15.890233", "2025-08-21 16:27:15", None]


def test_casts_are_codegen_expressions(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("t"))
    plan = df.select(int_lenient("t"), date_lenient("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_integers_are_cut_not_rounded(spark):
    cases = {
        "11.99999999999999999": 11, "2147483647.99999999": 2147483647, "-2147483648.5": -2147483648,
        "2147483648": None, "-.5": 0, "+7.": 7, "1.5e3": 1500, "9e99": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.n for r in df.select("t", int_lenient("t").alias("n")).collect()} == cases
