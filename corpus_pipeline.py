"""Preparing a table of documents for training a language model.

`run` applies the stages of STAGES one after another. Each takes the documents that the one before
it kept, and each result is written as Parquet and read again, so a lost executor costs at most one stage.
All but the last stage keep the columns of the documents:

* languages: documents without a clear language go.
* near_duplicates: one document of each group of near duplicates stays, that with the least doc_id.
* repeated_passages: passages that start twice in the corpus are cut out of their documents; documents
  of which no word is left go.
* benchmark_passages: documents that hold a benchmark item, or a long passage of one, go. Items under
  LEAK_WORDS words do not count, since any text may hold them by chance.
* mixture: sources are mixed to target weights. `taken` says how many words of a document the mix
  takes, repeats counted; documents of which it takes none go.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm import benchmark_leaks, jobs, languages, mixing, near_duplicates, repeated_passages
from dailymart.sources.storage import fresh_folder
from dailymart.sources.tables import read_table

#: The share of a text's words that its main language must have, as the mean of their probabilities.
MIN_LANGUAGE_SCORE = 0.4
#: Bytes of the shortest passage that counts as repeated: fewer than 50 words have.
PASSAGE_BYTES = 200
LEAK_WORDS = 6
#: Documents are whole texts, so a batch of them is far larger than one of usual rows.
BATCH_ROWS = 500


#: Where a packed document has its text.
TEXT = "_row.text"


def _packed(docs: DataFrame, *more: str) -> DataFrame:
    """Each document's row as one column beside its id, so that no column of its own is replaced."""
    return docs.select("doc_id", *more, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = languages.train(docs)
    if not model.names and not docs.isEmpty():
        raise ValueError("no document has a language label to learn from, so all would go")
    found = languages.identify(F.col("text"), model)
    clear = (found["lang"] != languages.UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE)
    return docs.where(clear)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    classes = near_duplicates.classify(_packed(docs), TEXT)
    first = classes.groupBy(F.col("class_key").alias("_class")).agg(F.min("doc_id").alias("_first"))
    kept = classes.join(first, (F.col("class_key") == F.col("_class")) & F.col("doc_id").eqNullSafe(F.col("_first")))
    return kept.dropDuplicates(["class_key"]).select("_row.*")  # a doc_id may stand in several rows


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = repeated_passages.remove_repeats(_packed(docs), TEXT, PASSAGE_BYTES)
    cut = F.col("n_removed") > 0
    # A passage may begin or end within a character, of which the rest is cut off as well.
    found = found.withColumn("text", F.when(cut, repeated_passages.whole_characters(F.col("kept"))).otherwise(F.col(TEXT)))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return (found.where(~cut | F.col("text").rlike(r"\p{L}"))
            .select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = benchmark_leaks.find_leaks(_packed(docs, "text"), read_table(spark, folder, "benchmark"))
    return found.where(~F.exists("leaks", lambda leak: leak["n_words"] >= LEAK_WORDS)).select("_row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    words = mixing.word_count(F.col("text"))
    return mixing.mix(docs, jobs.cycled_weights(docs), words, ["doc_id", "text"]).where("taken > 0")


STAGES = [
    ("languages", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmarks),
    ("mixture", mixed),
]


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Pass BATCH_ROWS rows at a time to Python, as a task holds its batch several times over; the setting is put back."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed training documents made from a folder's `documents` and `benchmark` tables."""
    docs = read_table(spark, folder, "documents")
    with _small_batches(spark):
        for name, stage in STAGES:
            path = fresh_folder(spark, name)
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
