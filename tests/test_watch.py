import random
from datetime import date, datetime, timedelta

from tallyfold.spec import MORTALITY
from tallyfold.streaming.refresh import landed_raw_schema
from tallyfold.streaming.watch import standing_alerts, take_counts, watch_landed

START = datetime(2024, 1, 4, 6)


def raw(seq, release, landed, place, count, year="2024"):
    """A raw row made up for the test; release and landed in weeks."""
    values = dict.fromkeys(MORTALITY.raw_fields) | {
        "jurisdiction_of_occurrence": place, "mmwryear": year, "mmwrweek": "1", "all_cause": count, "week_ending_date": "2024-01-06",
    }
    return (seq, date(2024, 1, 4) + timedelta(weeks=release), START + timedelta(weeks=landed), *values.values())


def alerts(spark, scratch, name, files, runs=1, **options):
    """The alerts after the files have landed in so many runs."""
    landing = f"{scratch}/{name}"
    for i in range(runs):
        for file in files[i::runs]:
            spark.createDataFrame(file, landed_raw_schema()).coalesce(1).write.mode("append").parquet(landing)
        watch_landed(spark, landing, f"{landing}-log", f"{landing}-checkpoint", **options)
    return sorted((r.jurisdiction, r.snapshot_date, r.previous_deaths, r.deaths) for r in standing_alerts(spark, f"{landing}-log").collect())


def test_each_fall_is_raised_once_however_rows_arrive(spark, scratch):
    release = lambda week: date(2024, 1, 4) + timedelta(weeks=week)
    rows = [
        raw(1, 0, 0, "A", "10"), raw(2, 1, 1, "A", "12"), raw(3, 2, 2, "A", "9"), raw(4, 3, 3, "A", "9.7"), raw(5, 4, 4, "A", "3"),
        raw(6, 0, 0, "B", "10"), raw(7, 2, 2, "B", "20"), raw(8, 1, 3, "B", "1"), raw(9, 3, 4, "B", "19"),  # release 1 lands late
        raw(10, 0, 0, "C", "5"), raw(11, 1, 1, "C", "NA"), raw(12, 2, 2, "C", "4"),  # no number: passed over
        raw(13, 0, 0, "D", "5"), raw(14, 1, 1, "D", "4"), raw(15, 1, 1, "D", "6"),  # the load's last row counts
        raw(16, 0, 0, "E", "5"), raw(17, 1, 1, "E", ""), raw(18, 1, 1, "E", "3", year="x"), raw(19, 0, 0, "a", "9"),
    ]
    expected = [("A", release(2), 12, 9), ("A", release(4), 9, 3), ("B", release(3), 20, 19), ("C", release(2), 5, 4)]
    assert alerts(spark, scratch, "whole", [rows]) == expected
    random.Random(1).shuffle(rows)
    assert alerts(spark, scratch, "parts", [rows[i::4] for i in range(4)], runs=2, files_at_once=1) == expected


def test_a_run_stopped_before_its_alerts_are_logged_loses_none(spark, scratch):
    landing, log, checkpoint = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/checkpoint"
    spark.createDataFrame([raw(1, 0, 0, "A", "5"), raw(2, 1, 1, "A", "4")], landed_raw_schema()).write.parquet(landing)
    assert take_counts(spark, landing, log, checkpoint).count() == 2
    assert standing_alerts(spark, log).count() == 0
    for _ in range(2):
        watch_landed(spark, landing, log, checkpoint)
        assert spark.read.parquet(f"{log}/changes").count() == 1
    assert [(r.previous_deaths, r.deaths) for r in standing_alerts(spark, log).collect()] == [(5, 4)]
