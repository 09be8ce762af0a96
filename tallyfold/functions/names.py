"""Comparing names that are written in several ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_name(name: str) -> str:
    """What all spellings of a name share: composed characters, no white space around, lower case."""
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """:func:`plain_name` for a column; Spark has no function that composes characters."""
    return names.map(plain_name, na_action="ignore")
