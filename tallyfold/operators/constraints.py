"""Table rules that plain Parquet does not enforce: NOT NULL keys and unique keys and ids.

Each rule is a query that lists its violations, so a loader can refuse a batch before writing and a
reader can audit any stored table. All of them are aggregates with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.clean import require_columns


class ConstraintViolation(RuntimeError):
    """Rows break a table rule; nothing was written."""


def null_key_violations(
    rows: DataFrame, keys: Sequence[str], group: str | None = None
) -> DataFrame:
    """Per group (such as a batch) and key column: rows where that column is NULL, and all rows.

    Output columns: ``group`` (when given), ``column_name``, ``null_rows`` and ``n_rows``. An empty
    string is a value, not NULL. One aggregate, then an unpivot of its few result rows.
    """
    require_columns(rows, [*keys, *([group] if group else [])], "rows")
    by = [group] if group else []
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"_null_{k}") for k in keys],
    )
    stacked = counts.select(
        *by,
        "n_rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        F.lit(k).alias("column_name"),
                        F.col(f"_null_{k}").alias("null_rows"),
                    )
                    for i, k in enumerate(keys)
                ]
            )
        ),
    )
    return stacked.select(*by, "column_name", "null_rows", "n_rows")


def duplicate_key_violations(
    table: DataFrame, keys: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Natural keys and ids held by more than one row, with the number of rows sharing each.

    ``violation`` is 'natural_key' (key columns set, id NULL) or 'id' (key columns NULL). Keys
    compare exactly. A table that keeps its rules gives no rows.
    """
    require_columns(table, [*keys, id_column], "table")
    key_types = {f.name: f.dataType for f in table.schema.fields}
    by_key = (
        table.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit("natural_key").alias("violation"),
            *keys,
            F.lit(None).cast(key_types[id_column]).alias(id_column),
            "n_rows",
        )
    )
    by_id = (
        table.groupBy(id_column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit("id").alias("violation"),
            *[F.lit(None).cast(key_types[k]).alias(k) for k in keys],
            id_column,
            "n_rows",
        )
    )
    return by_key.unionByName(by_id)


def enforce_no_rows(violations: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``violations`` has any row (reads at most one row)."""
    first = violations.limit(1).collect()
    if first:
        raise ConstraintViolation(f"{what}: {first[0].asDict()}")


def enforce_unique(table: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a table in which a key or an id occurs more than once."""
    enforce_no_rows(duplicate_key_violations(table, keys), "key or id occurs more than once")


def enforce_no_null_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Refuse rows with a NULL key column, counting each column once in one pass."""
    counts = rows.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys]).first()
    bad = {k: counts[k] for k in keys if counts[k]}
    if bad:
        raise ConstraintViolation(f"NULL key column(s) in the batch: {bad}")
