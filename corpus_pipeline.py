"""From raw documents to token ids for language-model training, in five stages.

Each stage takes the session, what the stage before it kept, and the folder of stored tables. All but
the last return the columns of ``documents``. ``run`` writes what each stage returns as Parquet in the
cluster's shared folder, so no stage is computed twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import benchmarks, lines, near, pieces, quality
from tallyfold.llm.jobs import table
from tallyfold.llm.text import HAS_WORD, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that fail no rule of the current quality policy."""
    judged = quality.ledger(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return judged.where(~quality.fails()).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without runs of lines that earlier ones have, but for those that nothing is left of."""
    left = lines.remove_repeated_runs(docs).where(F.col("text").rlike(HAS_WORD))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, and all others."""
    return near.one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return benchmarks.without_items(docs, table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's piece ids in place of its text, with digests of them and of the text decoded again."""
    return pieces.encode_texts(docs, pieces.read_model(), keep_ids=True).drop("decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """What the last stage returns for the stored table ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
