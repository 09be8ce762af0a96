"""tallyfold: keep a periodically revised feed as a clean, keyed, quality-checked table on Spark.

The feed (weekly death counts per jurisdiction in the bundled configuration) arrives as paged JSON
responses, landed CSV files or raw snapshot rows. tallyfold turns them into typed rows, folds them
into a stored table by natural key with stable surrogate ids and audit timestamps, and gates the
result on row count, null rates and freshness before publishing it.

Every step is a DataFrame transformation, so Catalyst plans it and executors run it; only counts,
report rows and table metadata ever reach the Spark driver.
"""

from tallyfold.spec import FeedSpec, MORTALITY

__all__ = ["FeedSpec", "MORTALITY"]
