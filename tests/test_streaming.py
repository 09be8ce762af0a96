from datetime import date, datetime

from pyspark.sql import functions as F
from tallyfold.spec import MORTALITY
from tallyfold.streaming.pages import PAGE_SCHEMA, release_complete_runs, released_records, take_pages
from tallyfold.streaming.refresh import clean_landed_stream, landed_raw_schema
from tallyfold.streaming.runs import append_available, read_sink

FIELDS = list(MORTALITY.raw_fields)


def raw(seq, release, landed, jur, week, all_cause, year="2024"):
    values = dict.fromkeys(FIELDS)
    values.update(
        jurisdiction_of_occurrence=jur, mmwryear=year, mmwrweek=str(week), all_cause=all_cause,
        week_ending_date="2024-01-06",
    )
    return (seq, release, landed, *[values[f] for f in FIELDS])


# Three releases; the second lands after the third, so arrival order decides its values win.
R1 = date(2024, 1, 4)
R2 = date(2024, 1, 11)
R3 = date(2024, 1, 18)
L1 = datetime(2024, 1, 4, 6)
L2 = datetime(2024, 1, 19, 9)
L3 = datetime(2024, 1, 18, 6)
WAVE1 = [raw(1, R1, L1, "A", 1, "10"), raw(2, R1, L1, "B", 1, "5"), raw(3, R1, L1, "A", 1, "11")]
WAVE2 = [raw(4, R3, L3, "A", 1, "30"), raw(5, R3, L3, "C", 2, "7")]
WAVE3 = [raw(6, R2, L2, "A", 1, "20"), raw(7, R2, L2, "D", 1, "")]
NULL_KEY_LOAD = [raw(8, date(2024, 1, 25), datetime(2024, 1, 25, 6), "E", 1, "1", year="x")]


def land(spark, rows, folder):
    spark.createDataFrame(rows, landed_raw_schema()).write.mode("append").parquet(folder)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def without_ids(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_clean_stream_appends_each_row_once(spark, scratch):
    landing = f"{scratch}/landing"
    for wave in (WAVE1, WAVE2, WAVE3):
        land(spark, wave, landing)
        stream = clean_landed_stream(spark, landing)
        append_available(stream, f"{scratch}/clean", f"{scratch}/checkpoint")
    append_available(clean_landed_stream(spark, landing), f"{scratch}/clean", f"{scratch}/checkpoint")
    rows = read_sink(spark, f"{scratch}/clean", stream.schema)
    assert sorted(r["row_seq"] for r in rows.collect()) == [1, 2, 3, 4, 5, 6]
    assert rows.where(F.col("ingested_at").isNull()).count() == 0


def test_page_stream_holds_runs_until_stop_page(spark, scratch):
    body = '[{"jurisdiction_of_occurrence": "A", "mmwryear": "2024"}]'
    t = datetime(2024, 1, 4, 6)

    def page(pid, run, offset, status, text):
        return (pid, run, date(2024, 1, 4), offset, 1000, t.replace(second=pid), status, text)

    first = [page(1, 1, 0, 200, body), page(2, 2, 0, 200, body)]
    second = [page(3, 1, 1000, 200, "[]"), page(4, 2, 1000, 500, "error"), page(5, 2, 2000, 200, "[]")]
    store, out, ckpt = f"{scratch}/store", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(first, PAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/pages")
    take_pages(spark, f"{scratch}/pages", store, ckpt)
    assert release_complete_runs(spark, store, out) == []
    spark.createDataFrame(second, PAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/pages")
    take_pages(spark, f"{scratch}/pages", store, ckpt)
    assert release_complete_runs(spark, store, out) == [1]
    assert release_complete_runs(spark, store, out) == []
    got = released_records(spark, out).collect()
    assert [(r["run_id"], r["seq"], r["jurisdiction_of_occurrence"]) for r in got] == [(1, 0, "A")]


def test_page_stream_waits_for_pages_that_arrive_after_the_stop(spark, scratch):
    def land_page(pid, offset, text):
        row = (pid, 1, date(2024, 1, 4), offset, 1000, datetime(2024, 1, 4, 6, 0, pid), 200, text)
        spark.createDataFrame([row], PAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/pages")
        take_pages(spark, f"{scratch}/pages", f"{scratch}/store", f"{scratch}/ckpt")
        return release_complete_runs(spark, f"{scratch}/store", f"{scratch}/out")

    assert land_page(1, 0, '[{"mmwryear": "2024"}]') == []
    assert land_page(2, 2000, "[]") == []
    assert land_page(3, 1000, '[{"mmwryear": "2025"}]') == [1]
    got = released_records(spark, f"{scratch}/out").collect()
    assert sorted((r["seq"], r["mmwryear"]) for r in got) == [(0, "2024"), (1000, "2025")]
