"""Upsert by natural key: collapse repeated keys, join the stored table, assign ids and audit times.

A load inserts keys it does not find, replaces the measures of keys it finds, and never deletes.
Rows apply in input order, so a key repeated within a load takes its insert-only values from its
first row and its measures from its last row, and one result row can mix two input rows.

Several loads applied one after another fold into one pass: per key, over the applied loads in
order, the first row gives the insert-only values and the insert time, the last row gives the
measures and the update time. :func:`fold_loads` computes that in one aggregate and one join:

* the aggregate uses ``min_by`` / ``max_by`` over an explicit ``(load, seq)`` order, which Spark
  combines map-side before the shuffle, so a key holding a third of all rows costs one row per
  task, not one hot task;
* the join is a full outer join on the key between two sides with one row per key;
* new ids are ``max(id) + 1 + offset``, where the offset grows with ``(load, first seq)``; ids are
  unique, larger than all earlier ids, ordered by first appearance, with gaps, and need no global
  window or sort.

A load with a NULL key column is rejected whole and changes nothing; later loads still apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.operators.clean import instant_literal, require_columns
from tallyfold.spec import FeedSpec

ORDINAL = "_load_ordinal"
SHIFT = "_id_shift"
NOW = "_load_now"

# Loads with at most this many rows are broadcast as one row per key (about 150 bytes each).
BROADCAST_ROWS = 250_000


class RejectedLoadError(RuntimeError):
    """A load broke a table rule (such as a NULL key column) and was not applied."""


@dataclass(frozen=True)
class LoadStats:
    """What one load held, as counted before it was applied."""

    load: object
    ordinal: int
    rows: int
    null_key_rows: int
    min_seq: int | None
    max_seq: int | None

    @property
    def rejected(self) -> bool:
        return self.null_key_rows > 0


@dataclass
class FoldResult:
    """The table after a fold, plus what the fold saw."""

    table: DataFrame
    loads: list[LoadStats]
    per_key: DataFrame
    applied_rows: DataFrame | None
    max_id_before: int
    id_ranges: list[tuple[int, int, int]] = field(default_factory=list)

    @property
    def applied(self) -> list[LoadStats]:
        return [s for s in self.loads if not s.rejected]

    @property
    def rejected(self) -> list[LoadStats]:
        return [s for s in self.loads if s.rejected]


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def collapse_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    first_columns: Sequence[str],
    last_columns: Sequence[str],
    seq: str,
) -> DataFrame:
    """One row per key: ``first_columns`` of its first row, ``last_columns`` of its last row.

    "First" and "last" are by ``seq``. Values are taken even when NULL (the row decides, not the
    value), NULL key parts group together, and ``first_seq``, ``last_seq`` and ``n_rows`` describe
    the group. The aggregate is partial: each task combines its rows before the shuffle.
    """
    require_columns(rows, [*keys, *first_columns, *last_columns, seq], "batch")
    order = F.col(seq)
    first = F.min_by(F.struct(*[F.col(c) for c in first_columns]), order).alias("_first")
    last = F.max_by(F.struct(*[F.col(c) for c in last_columns]), order).alias("_last")
    grouped = rows.groupBy(*keys).agg(
        first,
        last,
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return grouped.select(
        *keys,
        *[F.col(f"_first.{c}").alias(c) for c in first_columns],
        *[F.col(f"_last.{c}").alias(c) for c in last_columns],
        "first_seq",
        "last_seq",
        "n_rows",
    )


def load_stats(
    rows: DataFrame, keys: Sequence[str], load: str, seq: str
) -> list[LoadStats]:
    """Count rows, NULL-key rows and the order range of each load, in load order.

    One small aggregate: the result has one row per load, which is all that reaches the driver.
    """
    stats = (
        rows.groupBy(load)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(any_null(keys)).alias("null_key_rows"),
            F.min(seq).alias("min_seq"),
            F.max(seq).alias("max_seq"),
        )
        .orderBy(load)
        .collect()
    )
    return [
        LoadStats(r[load], i, r["rows"], r["null_key_rows"], r["min_seq"], r["max_seq"])
        for i, r in enumerate(stats)
    ]


def max_id(table: DataFrame, id_column: str = "id") -> int:
    """The largest id in ``table``, or 0 when it is empty. Reads only the id column."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0


def fold_loads(
    target: DataFrame,
    rows: DataFrame,
    spec: FeedSpec,
    load: str,
    seq: str,
    now: datetime | str | None = None,
    stats: list[LoadStats] | None = None,
    max_id_before: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> FoldResult:
    """Apply every load in ``rows`` to ``target``, one after another in ascending ``load`` order.

    ``rows`` holds the key, the insertable columns, ``load`` (an orderable load label) and ``seq``
    (input order within a load). ``now`` is one instant for all loads, or the name of a column of
    ``rows`` holding each load's own instant. Loads with a NULL key column are skipped whole.
    ``max_id_before`` is the largest id of the whole stored table when ``target`` holds only part
    of it; by default it is read from ``target``. The returned table has the target's columns;
    nothing is written.

    When the applied loads hold at most ``broadcast_rows`` rows, their one-row-per-key summary is
    broadcast and the stored table is joined where it lies; larger loads use a full outer join
    that shuffles both sides by key.
    """
    spark = rows.sparkSession
    insertable = [c for c in spec.insertable]
    require_columns(rows, [*insertable, load, seq], "batch")
    require_columns(target, list(spec.target_columns), "target table")
    keys = list(spec.key)
    if stats is None:
        stats = load_stats(rows, keys, load, seq)
    applied = [s for s in stats if not s.rejected]
    before = max_id(target, spec.id_column) if max_id_before is None else max_id_before
    target = target.select(*spec.target_columns)

    if not applied:
        empty_keys = target.select(*keys).limit(0)
        return FoldResult(target, stats, empty_keys, None, before)

    # Per applied load: its ordinal and the shift that maps its seq range onto a private id range.
    shifts, id_ranges, base = [], [], 0
    for s in applied:
        shifts.append((s.load, s.ordinal, base - int(s.min_seq)))
        id_ranges.append((s.ordinal, before + 1 + base, before + 1 + base + int(s.max_seq) - int(s.min_seq)))
        base += int(s.max_seq) - int(s.min_seq) + 1
    load_type = rows.schema[load].dataType
    plan = spark.createDataFrame(
        shifts,
        T.StructType(
            [
                T.StructField(load, load_type),
                T.StructField(ORDINAL, T.LongType()),
                T.StructField(SHIFT, T.LongType()),
            ]
        ),
    )
    # The plan has one row per applied load, built here on the driver, so its size is known.
    now_col = F.col(now) if isinstance(now, str) else instant_literal(now)
    applied_rows = rows.join(F.broadcast(plan), on=load, how="inner").withColumn(
        NOW, now_col.cast("timestamp_ntz")
    )

    insert_only = [c for c in insertable if c not in keys and c not in spec.measures]
    order = F.struct(F.col(ORDINAL), F.col(seq))
    first = F.min_by(
        F.struct(
            *[F.col(c) for c in insert_only],
            F.col(NOW).alias("now"),
            (F.col(SHIFT) + F.col(seq)).alias("id_offset"),
            F.col(ORDINAL).alias("ordinal"),
        ),
        order,
    ).alias("_first")
    last = F.max_by(
        F.struct(*[F.col(c) for c in spec.measures], F.col(NOW).alias("now")), order
    ).alias("_last")
    per_key = applied_rows.groupBy(*keys).agg(first, last).withColumn("_in_batch", F.lit(True))

    marked = target.withColumn("_in_target", F.lit(True))
    if sum(s.rows for s in applied) <= broadcast_rows:
        # per_key has at most as many rows as the applied loads, counted above, so it is small
        # enough to broadcast: the stored table is then matched in place, without a shuffle.
        kept = marked.join(F.broadcast(per_key), on=keys, how="left")
        found = marked.select(*keys).join(
            F.broadcast(per_key.select(*keys)), on=keys, how="left_semi"
        )
        fresh = per_key.join(found, on=keys, how="left_anti")
        joined = kept.unionByName(fresh, allowMissingColumns=True)
    else:
        joined = marked.join(per_key, on=keys, how="full_outer")
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for c in spec.target_columns:
        if c in keys:
            out.append(F.col(c))
        elif c == spec.id_column:
            new_id = F.lit(before + 1) + F.col("_first.id_offset")
            out.append(F.when(in_target, F.col(c)).otherwise(new_id).cast("bigint").alias(c))
        elif c in spec.measures:
            out.append(F.when(in_batch, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == spec.ingested_column:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col("_first.now")).alias(c))
        elif c == spec.updated_column:
            out.append(F.when(in_batch, F.col("_last.now")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c))
    outcome = (
        F.when(in_target & in_batch, F.lit("updated"))
        .when(in_batch, F.lit("inserted"))
        .otherwise(F.lit("untouched"))
    )
    table = joined.select(*out, outcome.alias("_outcome"), F.col("_first.ordinal").alias("_first_load"))
    return FoldResult(
        table.select(*spec.target_columns), stats, table, applied_rows, before, id_ranges
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: FeedSpec,
    seq: str,
    now: datetime | None = None,
    reject: str = "raise",
) -> DataFrame:
    """Apply one batch to ``target`` as one load and return the resulting table (not written).

    ``reject='raise'`` raises :class:`RejectedLoadError` for a batch with a NULL key column;
    ``reject='skip'`` returns ``target`` unchanged instead.
    """
    rows = batch.withColumn("_load", F.lit(0))
    result = fold_loads(target, rows, spec, "_load", seq, now)
    if result.rejected and reject == "raise":
        bad = result.rejected[0]
        raise RejectedLoadError(
            f"batch has {bad.null_key_rows} row(s) with a NULL key column; nothing was applied"
        )
    return result.table


def outcomes(result: FoldResult, spec: FeedSpec) -> DataFrame:
    """Per key of the folded table: 'inserted', 'updated' or 'untouched', with its audit times."""
    if "_outcome" in result.per_key.columns:
        outcome = F.col("_outcome")
        source = result.per_key
    else:
        outcome = F.lit("untouched")
        source = result.table
    return source.select(
        *spec.key, outcome.alias("outcome"), spec.ingested_column, spec.updated_column
    )


def max_id_after(result: FoldResult, changes: list[dict]) -> int | None:
    """The largest id after a fold, from the counts of :func:`change_counts` with ``written``."""
    new = [c["max_new_id"] for c in changes if c.get("max_new_id") is not None]
    return max([result.max_id_before, *new])


def _new_ids_per_load(result: FoldResult, spec: FeedSpec, written: DataFrame) -> list[tuple[int, int, int]]:
    """Ordinal, number of new ids and largest new id of each load that has any.

    The ranges of ids follow one another without gaps, so an id's load is found by binary search among
    their starts, however many loads there are.
    """
    before = result.max_id_before
    starts = [float(low - before) for _, low, _ in result.id_ranges]
    find = Bucketizer(splits=[0.0, *starts, float("inf")], inputCol="_offset", outputCol="_range")
    new_ids = written.select(spec.id_column).where(F.col(spec.id_column) > F.lit(before))
    placed = find.transform(new_ids.withColumn("_offset", (F.col(spec.id_column) - F.lit(before)).cast("double")))
    counted = placed.groupBy("_range").agg(F.count(F.lit(1)), F.max(spec.id_column)).collect()
    return [(result.id_ranges[int(place) - 1][0], count, largest) for place, count, largest in counted]


def change_counts(
    result: FoldResult, spec: FeedSpec, rows_before: int, written: DataFrame | None = None
) -> list[dict]:
    """Per load of a fold, in order: rows, status, keys inserted, updated, untouched, rows after.

    Two aggregates with one row per load: distinct keys per load, and new keys per first load.
    When ``written`` (the folded table as stored) is given, new keys are counted from its ids:
    each load's new ids lie in its own range above the old maximum, so only the id column of
    rows with larger ids is read, and the fold itself is not computed again.
    """
    keys = list(spec.key)
    distinct_per_load: dict[int, int] = {}
    inserted_per_load: dict[int, int] = {}
    max_new_id: dict[int, int] = {}
    if result.applied_rows is not None:
        for r in (
            result.applied_rows.groupBy(ORDINAL)
            .agg(F.count_distinct(F.struct(*keys)).alias("n"))
            .collect()
        ):
            distinct_per_load[r[0]] = r[1]
        if written is not None and result.id_ranges:
            counted = _new_ids_per_load(result, spec, written)
        else:
            counted = (
                result.per_key.where(F.col("_outcome") == "inserted")
                .groupBy("_first_load")
                .count()
                .collect()
            )
        for r in counted:
            inserted_per_load[r[0]] = r[1]
            if len(r) > 2:
                max_new_id[r[0]] = r[2]
    out, size = [], rows_before
    for s in result.loads:
        if s.rejected:
            out.append(
                dict(load=s.load, status="rejected", rows=s.rows, inserted=0, updated=0,
                     untouched=size, rows_after=size)
            )
            continue
        ins = inserted_per_load.get(s.ordinal, 0)
        upd = distinct_per_load.get(s.ordinal, 0) - ins
        out.append(
            dict(load=s.load, status="applied", rows=s.rows, inserted=ins, updated=upd,
                 untouched=size - upd, rows_after=size + ins, max_new_id=max_new_id.get(s.ordinal))
        )
        size += ins
    return out


def fill_defaults(
    rows: DataFrame,
    spec: FeedSpec,
    now: datetime | None = None,
    first_id: int = 1,
    seq: str = "row_seq",
) -> DataFrame:
    """Give rows inserted without id and audit columns their defaults; explicit NULLs stay NULL.

    Omitted columns take their defaults: ``ingested_at`` and ``updated_at`` are ``now`` and ``id``
    is ``first_id`` plus the row's offset in ``seq`` order (unique, with gaps). Columns that are
    present are never touched, even when NULL.
    """
    stamp = instant_literal(now)
    low = rows.agg(F.min(seq)).first()[0] or 0
    defaults: dict[str, Column] = {}
    if spec.id_column not in rows.columns:
        defaults[spec.id_column] = (F.lit(first_id) + F.col(seq) - F.lit(low)).cast("bigint")
    for c in (spec.ingested_column, spec.updated_column):
        if c not in rows.columns:
            defaults[c] = stamp
    return rows.withColumns(defaults)
