"""Turn raw feed rows into typed clean rows: rename, drop incomplete rows, type, stamp, project.

Each step is a narrow transformation (no shuffle), so the whole chain runs in one stage on batch
and streaming frames alike, and filters on the renamed columns still reach a Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.casts import is_absent, typed
from tallyfold.spec import FeedSpec


class MissingColumnError(ValueError):
    """A column the step needs is absent from its input."""


def run_instant(now: datetime | None = None) -> datetime:
    """The instant that stamps a run: ``now`` as given, else the current UTC time, taken once.

    The result is a naive datetime holding UTC wall-clock time, matching the stored audit columns.
    """
    if now is None:
        return datetime.now(timezone.utc).replace(tzinfo=None)
    if now.tzinfo is not None:
        return now.astimezone(timezone.utc).replace(tzinfo=None)
    return now


def instant_literal(now: datetime | None = None) -> Column:
    """A timestamp literal for ``now``; every row and every stage of a plan sees the same value.

    The literal is built from text, so neither the Python nor the session time zone shifts it.
    """
    return F.lit(run_instant(now).isoformat(sep=" ")).cast("timestamp_ntz")


def batch_instant() -> Column:
    """The current UTC instant as a zone-less timestamp, fixed per query or streaming micro-batch."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))


def rename_fields(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Give feed fields their analytic names, matching names by exact case.

    A mapped name that is absent is skipped, and so is one that differs only in case, which Spark's
    own resolution would otherwise match. Column order is kept.
    """
    present = set(df.columns)
    mapping = {raw: clean for raw, clean in spec.renames.items() if raw in present}
    if not mapping:
        return df
    return df.select(
        *[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns]
    )


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Raise :class:`MissingColumnError` unless every name in ``columns`` is a column of ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s): {', '.join(missing)}")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all present: not NULL and, for text, not the empty string.

    Blank, 'NA' or junk text counts as present; typing comes later. The predicate is a plain
    conjunction of ``IS NOT NULL`` and comparisons, so it is pushed down to Parquet scans.
    """
    require_columns(df, columns, "row filter")
    text_types = {f.name: f.dataType.typeName() == "string" for f in df.schema.fields}
    keep = F.lit(True)
    for c in columns:
        cond = ~is_absent(c) if text_types.get(c) else F.col(c).isNotNull()
        keep = keep & cond
    return df.where(keep)


def type_fields(df: DataFrame, spec: FeedSpec, strict: bool = False) -> DataFrame:
    """Cast the spec's integer and date columns that are present; other columns pass through.

    Lenient mode gives NULL for text that does not convert; strict mode fails the query on the first
    such present value.
    """
    kinds = {c: "int" for c in spec.int_columns}
    kinds.update({c: "date" for c in spec.date_columns})
    out = []
    for c in df.columns:
        if c in kinds:
            out.append(typed(c, kinds[c], strict=strict, label=spec.raw_name(c)).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def stamp_ingest_time(
    df: DataFrame,
    now: datetime | None = None,
    column: str = "ingested_at",
    stamp: Column | None = None,
) -> DataFrame:
    """Add ``column`` holding one instant for the whole run (``now``, or the time of this call).

    ``stamp``, when given, is the expression to use instead, such as :func:`batch_instant` for a
    stream, where each micro-batch takes its own instant.
    """
    return df.withColumn(column, stamp if stamp is not None else instant_literal(now))


def project(df: DataFrame, columns: Sequence[str], what: str = "clean rows") -> DataFrame:
    """Keep exactly ``columns`` in that order; a missing one is an error, never filled with NULL."""
    require_columns(df, columns, what)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def clean_feed(
    raw: DataFrame,
    spec: FeedSpec,
    now: datetime | None = None,
    strict: bool = False,
    carry: Sequence[str] = (),
    stamp: Column | None = None,
) -> DataFrame:
    """Raw feed rows to typed clean rows.

    Renames, then drops rows lacking a required field (before typing, so a present but unconvertible
    value survives as NULL in lenient mode), types, stamps ``ingested_at`` and projects the clean
    columns, preceded by the ``carry`` columns (such as an order or release column). Repeated rows
    stay. String columns are kept byte for byte.
    """
    renamed = rename_fields(raw, spec)
    kept = drop_missing(renamed, spec.required)
    typed_rows = type_fields(kept, spec, strict=strict)
    stamped = stamp_ingest_time(typed_rows, now, spec.ingested_column, stamp)
    return project(stamped, [*carry, *spec.clean_columns])
