"""Judging URLs: rules for hosts and paths first, then a list of unwanted URLs.

The list is looked up in two steps. A blocked Bloom filter, one 64-bit word for each block, tells
most URLs that are not listed; only the rest are joined with the list itself, which removes the
filter's false hits. The filter takes about two bytes for each listed URL, so Spark can send it to
all tasks long after the list itself has become too large for that.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text import stored

#: Listed URLs for each block of 64 bits, and bits set for each URL: about 1 in 50 others pass.
PER_BLOCK = 6
BITS = 5


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, capitals, capitals.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host_name: Column, path_name: Column) -> Column:
    """The form in which URLs are listed: host without ``www.`` or ``m.``, path without its last slash or ``.html``."""
    return F.concat(F.regexp_replace(host_name, "^(www|m)\\.", ""), F.regexp_replace(path_name, "(/|\\.html)$", ""))


def fitting_rule(rules: Iterable[tuple[str, str]], host_name: Column, path_name: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule is a verdict with a host and the start of a path, like ``("block", "example.org/es/")``.
    It fits the host and all its subdomains.
    """
    best = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = (host_name == domain) | host_name.endswith(f".{domain}")
        if slash:
            fits &= path_name.startswith(slash + start)
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def _block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a URL's hash and the bits that stand for it there."""
    chosen = F.lit(0).cast("long")
    for i in range(BITS):  # six bits of the hash choose one of 64
        at = F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        chosen = chosen.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), chosen


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row for each block that has bits set: block and bits. ``listed`` has a column url."""
    block, chosen = _block_and_bits(F.xxhash64("url"), blocks)
    return listed.select(block.alias("block"), chosen.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge(
    pages: DataFrame, listed: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url"
) -> DataFrame:
    """``pages`` with host, path, the rule that fits, and verdict, ``allow`` or ``block``.

    A URL to which no rule fits is blocked if its canonical form is in ``listed`` (column url;
    nulls and repeated rows there change nothing). A null URL, or one without ``://``, has an empty
    host and path and is allowed unless the empty string is listed. Other columns stay as they are;
    those that have the name of a new one are replaced.
    """
    made = ("host", "path", "rule", "verdict")
    others = [c for c in pages.columns if c not in made]
    # Stored, so that both joins shuffle their sides for themselves; only then can Spark split a key that
    # very many pages share.
    listed = stored(listed.where(F.col("url").isNotNull()).select("url").distinct(), "listed-urls")
    blocks = max(1, listed.count() // PER_BLOCK)
    known = stored(bloom_filter(listed, blocks), "url-filter")
    split = pages.select(F.struct(*others).alias("row"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    split = split.select("*", fitting_rule(rules, F.col("host"), F.col("path")).alias("fits"))
    keyed = split.withColumn("key", canonical(F.col("host"), F.col("path"))).withColumn("asked", F.col("fits").isNull())
    block, chosen = _block_and_bits(F.xxhash64("key"), blocks)
    # Pages that need no answer keep their key, which spreads them over the tasks, but match nothing.
    asked = keyed.withColumn("block", block).withColumn("chosen", chosen).join(known.withColumn("asked", F.lit(True)), ["block", "asked"], "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(F.col("chosen")) == F.col("chosen"), F.lit(False))
    passed = asked.withColumn("possible", possible)
    exact = listed.select(F.col("url").alias("key"), F.lit(True).alias("possible"), F.lit(True).alias("hit"))
    verdict = F.coalesce(F.col("fits.verdict"), F.when(F.col("hit"), F.lit("block")).otherwise(F.lit("allow")))
    return passed.join(exact, ["key", "possible"], "left").select(
        *(F.col("row")[c].alias(c) for c in others), "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict")
    )
