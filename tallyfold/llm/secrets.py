"""Finding secrets, such as passwords and access keys, that stand in texts.

Every long run of letters, digits and the signs of base64 is a candidate, and so is every value of six
characters or more, of whatever signs, that is set for a name such as password, token or key. Most candidates are no
secrets but numbers, names or long words, and a random forest takes those out. It is trained on
findings that were labelled before, and looks at a candidate's length, at how often its characters
change from one kind to another, at how much of it a dictionary covers, at the words of the path and
at the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a value that may be a secret, but for a quotation mark.
_SET = "(?i:passw(?:or)?d|passphrase|pwd|token|secret|key)[\"']?\\s{0,3}[=:]{1,2}\\s{0,3}"
#: A named value, up to its closing mark or the next blank, or a long run. The first two tests only save time.
CANDIDATE = (
    "(?<=[\\s=:\"'])(?<=[=:]\\s{0,3}[\"']?)"
    f"(?:(?<={_SET}\")[^\\s\"]{{6,}}+|(?<={_SET}')[^\\s']{{6,}}+|(?<={_SET})[^\\s\"'=:]\\S{{5,}}(?<![,;]))"
    "|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
)
#: Between characters of different kinds: letters and digits, lower case and capitals.
CHANGE = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
#: Characters on either side in which neighbouring words are looked for.
AROUND = 40
#: Words in the dictionary: those that most texts have, of four letters or more.
DICTIONARY = 500
#: Labelled findings of either kind that are learned from, at most.
SAMPLE = 5000
#: Places for words of the path and neighbours in the forest's input.
WORD_PLACES = 128
TREES = 40


def candidates(documents: DataFrame, id: str = "doc_id", path: str = "source", text: str = "text") -> DataFrame:
    """One row for each candidate: ``id``, path, place (its number in the text, from 0), before, candidate, after.

    before and after are up to 40 characters around it, without other candidates. A null or empty
    text has none; a null path is empty. Other columns are not returned.
    """
    found = documents.select(
        F.col(id).alias(id), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(text, CANDIDATE).alias("between"),
    )
    parts = F.arrays_zip(
        F.col("found").alias("candidate"),
        F.transform("between", lambda gap: F.right(gap, F.lit(AROUND))).alias("before"),
        F.transform(F.slice(F.col("between"), F.lit(2), F.size("between")), lambda gap: F.left(gap, F.lit(AROUND))).alias("after"),
    )
    rows = found.where(F.size("found") > 0).select(id, "path", F.posexplode(parts).alias("place", "part"))
    rows = rows.select(id, "path", "place", "part.before", "part.candidate", "part.after")
    return rows.where("candidate is not null")  # one more stretch lies between than there are candidates


def dictionary(documents: DataFrame, text: str = "text", size: int = DICTIONARY) -> list[str]:
    """The words that most texts have, in lower case."""
    held = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("\\p{L}{4,}+"), F.lit(0)))
    counted = documents.select(F.explode(held).alias("word")).groupBy("word").count()
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def _described(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates with the features that the forest reads."""
    length = F.length("candidate")
    in_words = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    uncovered = F.length(F.regexp_replace(F.lower("candidate"), in_words, ""))
    named = lambda kind, column, pattern: F.transform(
        F.regexp_extract_all(F.lower(column), F.lit(pattern), F.lit(0)), lambda word: F.concat(F.lit(kind), word)
    )
    last_first = F.reverse(named("before ", "before", "\\p{L}+"))
    return found.select(
        "*", length.cast("double").alias("length"),
        (F.regexp_count("candidate", F.lit(CHANGE)) / F.greatest(length, F.lit(1))).alias("changes"),
        (1 - uncovered / F.greatest(length, F.lit(1))).alias("covered"),
        F.concat(F.slice(last_first, 1, 2), F.slice(named("after ", "after", "\\p{L}+"), 1, 1),
                 named("path ", "path", "[\\p{L}0-9]+")).alias("words"),
    )


def train(findings: DataFrame, words: list[str]) -> PipelineModel:
    """A forest that tells secrets from other candidates.

    ``findings`` has the columns of ``candidates`` and is_secret, 0 or 1; other labels and null ones
    are passed over. Up to 5,000 findings of each label are learned from, chosen by a hash.
    """
    columns = ["path", "before", "candidate", "after"]
    order = F.xxhash64(*columns)
    sample = findings.sparkSession.createDataFrame([("", "", "", "", 0), ("", "", "", "", 1)], [*columns, "is_secret"])
    for label in (0, 1):  # to which the two empty findings add, so neither label is ever missing
        sample = sample.union(findings.where(F.col("is_secret") == label).select(*columns, "is_secret").orderBy(order, *columns).limit(SAMPLE))
    forest = RandomForestClassifier(
        labelCol="is_secret", numTrees=TREES, maxDepth=8, featureSubsetStrategy="onethird", seed=0,
        rawPredictionCol="", predictionCol="",
    )
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="hashed", numFeatures=WORD_PLACES, binary=True),
        VectorAssembler(inputCols=["length", "changes", "covered", "hashed"], outputCol="features"),
        forest,
    ]).fit(_described(sample, words).coalesce(1))


def scored(found: DataFrame, model: PipelineModel, words: list[str]) -> DataFrame:
    """Candidates with score, from 0 to 1: the share of trees that take each one for a secret."""
    score: Column = vector_to_array("probability")[1]
    return model.transform(_described(found, words)).select(*found.columns, score.alias("score"))


def secrets(found: DataFrame, model: PipelineModel, words: list[str]) -> DataFrame:
    """Candidates without the false ones: those with a score of 0.5 or more."""
    return scored(found, model, words).where("score >= 0.5")
