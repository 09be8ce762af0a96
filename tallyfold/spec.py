"""Declarative description of a feed: field names, required fields, types, keys and update rules.

A :class:`FeedSpec` is all the operators need to know about a feed. ``MORTALITY`` is the bundled
configuration for the weekly death-count feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """Names and rules of one revised feed and its stored table."""

    raw_fields: tuple[str, ...]
    renames: dict[str, str]
    required: tuple[str, ...]
    int_columns: tuple[str, ...]
    date_columns: tuple[str, ...]
    key: tuple[str, ...]
    insert_only: tuple[str, ...]
    measures: tuple[str, ...]
    clean_columns: tuple[str, ...]
    id_column: str = "id"
    ingested_column: str = "ingested_at"
    updated_column: str = "updated_at"
    string_columns: tuple[str, ...] = field(default=())

    @property
    def insertable(self) -> tuple[str, ...]:
        """Columns a load provides; id and the audit times come from the table."""
        return tuple(c for c in self.clean_columns if c != self.ingested_column)

    @property
    def target_columns(self) -> tuple[str, ...]:
        return (self.id_column, *self.insertable, self.ingested_column, self.updated_column)

    def column_type(self, name: str) -> T.DataType:
        if name == self.id_column:
            return T.LongType()
        if name in self.int_columns:
            return T.IntegerType()
        if name in self.date_columns:
            return T.DateType()
        if name in (self.ingested_column, self.updated_column):
            return T.TimestampNTZType()
        return T.StringType()

    @property
    def clean_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.column_type(c)) for c in self.clean_columns])

    @property
    def target_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.column_type(c)) for c in self.target_columns])

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.raw_fields])

    def raw_name(self, clean_name: str) -> str:
        for raw, clean in self.renames.items():
            if clean == clean_name:
                return raw
        return clean_name


# Field names of the weekly death-count feed, in the order the feed declares them.
MORTALITY_RAW_FIELDS = (
    "data_as_of",
    "jurisdiction_of_occurrence",
    "mmwryear",
    "mmwrweek",
    "week_ending_date",
    "all_cause",
    "natural_cause",
    "diseases_of_heart_i00_i09",
    "covid_19_u071_multiple_cause_of_death",
    "covid_19_u071_underlying_cause_of_death",
    "footnote",
)

# Feed field name -> analytic column name.
MORTALITY_RENAMES = {
    "jurisdiction_of_occurrence": "jurisdiction",
    "mmwryear": "year",
    "mmwrweek": "week",
    "all_cause": "all_cause_deaths",
    "natural_cause": "natural_cause_deaths",
    "diseases_of_heart_i00_i09": "heart_disease_deaths",
    "covid_19_u071_multiple_cause_of_death": "covid_19_multiple_cause_deaths",
    "covid_19_u071_underlying_cause_of_death": "covid_19_underlying_cause_deaths",
}

MORTALITY_MEASURES = (
    "all_cause_deaths",
    "natural_cause_deaths",
    "heart_disease_deaths",
    "covid_19_multiple_cause_deaths",
    "covid_19_underlying_cause_deaths",
)

MORTALITY = FeedSpec(
    raw_fields=MORTALITY_RAW_FIELDS,
    renames=MORTALITY_RENAMES,
    required=("year", "week", "jurisdiction", "all_cause_deaths"),
    int_columns=("year", "week", *MORTALITY_MEASURES),
    date_columns=("week_ending_date",),
    key=("year", "week", "jurisdiction"),
    insert_only=("week_ending_date",),
    measures=MORTALITY_MEASURES,
    clean_columns=(
        "year",
        "week",
        "week_ending_date",
        "jurisdiction",
        *MORTALITY_MEASURES,
        "ingested_at",
    ),
    string_columns=("jurisdiction",),
)
