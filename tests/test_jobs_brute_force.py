"""Jobs without reference SQL, checked against row-at-a-time Python models on the stored tables."""

import csv
import io
import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from tallyfold.plans import feed, loads
from tallyfold.plans.inputs import read_table
from tallyfold.spec import MORTALITY

NOW = datetime(2026, 12, 31, 12, 0, 0)
MEASURES = list(MORTALITY.measures)


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def apply_rows(table, rows, now):
    """One upsert statement per row, in order, as a database applies a batch."""
    for r in rows:
        key = (r["year"], r["week"], r["jurisdiction"])
        if key in table:
            for m in MEASURES:
                table[key][m] = r[m]
            table[key]["updated_at"] = now
        else:
            table[key] = {
                "week_ending_date": r["week_ending_date"], **{m: r[m] for m in MEASURES},
                "ingested_at": now, "updated_at": now, "id": None,
            }


def stored(spark, name):
    return {
        (r["year"], r["week"], r["jurisdiction"]): r.asDict()
        for r in read_table(spark, folder(name), "death_counts").collect()
    }


def compare(got_df, model, max_before):
    got = {(r["year"], r["week"], r["jurisdiction"]): r.asDict() for r in got_df.collect()}
    assert got.keys() == model.keys()
    for k, want in model.items():
        for c in ["week_ending_date", *MEASURES, "ingested_at", "updated_at"]:
            assert got[k][c] == want[c], (k, c)
        if want["id"] is not None:
            assert got[k]["id"] == want["id"]
        else:
            assert got[k]["id"] > max_before
    ids = [v["id"] for v in got.values()]
    assert len(ids) == len(set(ids))


def has_null_key(rows):
    return any(r["year"] is None or r["week"] is None or r["jurisdiction"] is None for r in rows)


@pytest.mark.parametrize("name", ["sf0.001"])
def test_load_clean_batches_matches_sequential_model(spark, name):
    model = stored(spark, name)
    max_before = max(v["id"] for v in model.values())
    rows = read_table(spark, folder(name), "clean_batches").orderBy("batch_id", "row_seq").collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], []).append(r)
    for b in sorted(by_batch):
        if not has_null_key(by_batch[b]):
            apply_rows(model, by_batch[b], NOW)
    compare(loads.load_clean_batches(spark, folder(name), now=NOW), model, max_before)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backfill_matches_sequential_model(spark, name):
    clean = feed.clean_snapshot_rows(feed.raw_rows(spark, folder(name)))
    rows = clean.orderBy("snapshot_date", "row_seq").collect()
    model = {}
    by_release = {}
    for r in rows:
        by_release.setdefault(r["snapshot_date"], []).append(r)
    for d in sorted(by_release):
        if not has_null_key(by_release[d]):
            apply_rows(model, by_release[d], datetime(d.year, d.month, d.day))
    compare(loads.backfill_releases(spark, folder(name)), model, 0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clean_raw_snapshots_matches_clean_rows_sql(spark, name):
    got = feed.clean_raw_snapshots(spark, folder(name)).drop("ingested_at").collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_snapshots AS SELECT * FROM read_parquet('{folder(name)}/raw_snapshots.parquet')")
    want = con.execute(feed.CLEAN_ROWS_SQL).fetchall()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in want)
