"""The text jobs over stored tables, each a function ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import alignment, benchmarks, chats, infill, lines, near, passages, pieces, quality, toxicity, webpages


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's count of piece ids, with digests of the ids and of the text decoded again."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return pieces.encode_texts(documents, pieces.read_model())


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality measures, the rules that it fails, and whether it is kept."""
    judged = quality.ledger(table(spark, tables, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(version=1).alias("base_failed"), (~quality.fails()).alias("kept"), "failed_rules",
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document already has."""
    return lines.remove_repeated_runs(table(spark, tables, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many stand in repeated passages, and a digest of the others."""
    return passages.remove_repeated_passages(table(spark, tables, "documents"), keep_text=False)


def documents_with_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return benchmarks.find_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near.near_duplicate_classes(table(spark, tables, "documents"))


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text."""
    return webpages.main_texts(table(spark, tables, "pages"))


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from labels of four fifths of the ids; the rest is held out."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = table(spark, tables, "labels").where(~held_out)
    scored = toxicity.score_texts(documents, toxicity.train(*toxicity.sample_of_label(documents, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their segments."""
    parts, digest = F.col("segments"), lambda text: F.sha2(text.cast("binary"), 256)
    text = F.inline(F.array(F.struct(chats.formatted_text(parts).alias("text"), F.array_join(chats.learned_texts(parts), "").alias("learned"))))
    read = formatted.select("conv_id", "layout", text).withColumn("turns", chats.turns_of(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "layout",
    )


def documents_with_middle_last(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    made = infill.fill_in_middle(table(spark, tables, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(infill.restored("output", "form")).alias("restored_sha256"),
    )


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens in two vocabularies, and how they align."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return alignment.align_texts(documents, alignment.read_vocabulary(), pieces.read_model())
