"""Corpus jobs of (spark, folder): each reads a folder's tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailymart.llm import (
    benchmark_leaks,
    fill_in_middle,
    languages,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    perplexity,
    quality_rules,
    repeated_passages,
    toxicity,
    vector_search,
    word_model,
    word_runs,
)
from dailymart.llm.sampling import sample_per_label
from dailymart.sources.tables import read_table


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Weights dealt in turn to the sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights)))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed to weighted targets of 150 % of all words, each taken at most twice."""
    docs = read_table(spark, folder, "documents")
    return (mixing.mix(docs, cycled_weights(docs), mixing.word_count(F.col("text")), ["doc_id", "text"])
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it.

    `base_failed` marks texts under 20 words or with over 30 % of words in repeated windows.
    """
    docs = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), lang="lang")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"),
                       (~base_failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near duplicates, named by the least doc_id in it."""
    docs = near_duplicates.classify(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    # A checkpoint before the join lets Spark split the documents of a very large class.
    names = docs.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")).checkpoint()
    return docs.join(names, "class_key").select("doc_id", "class_id", "n_links", "class_size")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, with the words they share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return (found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in the part held out from training, by a checksum of its id."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(remainder == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model fitted on the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = languages.train(docs.where(~_held_out(5, 0)))
    return (docs.select("doc_id", _held_out(5, 0).alias("held_out"), languages.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


TRAINING_TEXTS_PER_CLASS = 2000


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model fitted on labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~_held_out(4, 2) & F.col("toxic").isin(0, 1))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # The sample is bounded, so it may be sent to the documents instead of moving their texts.
    sample = F.broadcast(sample_per_label(labels.select("doc_id", "toxic"), "toxic", "doc_id", TRAINING_TEXTS_PER_CLASS))
    model = toxicity.train(docs.join(sample, "doc_id"), share=share)
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that start twice in the corpus.

    In `text`, characters of which a cut took a part are left out; the checksum is of the bytes left.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (repeated_passages.remove_repeats(docs.withColumn("n_bytes", size))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                    repeated_passages.whole_characters(F.col("kept")).alias("text")))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return (page_text.main_text(pages).select("page_id", "url", F.col("main_text").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """How surprising each document is to a model of the documents labelled as good, and whether it is kept.

    The words of a document are held against those of good ones, and so are its characters (`char_perplexity`);
    it is kept when neither surprises more than `most` and `char_most`. A tenth of the good documents is not
    counted: it shows how surprising good text is that the model has not seen.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    trusted = docs.join(good.where(~_held_out(10, 3)), "doc_id", "left_semi")
    chars = perplexity.train(trusted)
    docs = docs.withColumn("perplexity", perplexity.perplexity(F.col("text"), chars))
    scored = word_model.score(docs, word_model.train(trusted, chars)).checkpoint()
    unseen = good.where(_held_out(10, 3))
    if scored.join(unseen, "doc_id", "left_semi").where("loss IS NOT NULL").isEmpty():  # very few good documents
        unseen = good
    usual = scored.join(unseen, "doc_id", "left_semi").agg(F.sum("loss") / F.sum("n_words")).first()[0] or 0.0
    unseen = unseen.withColumn("trusted", F.lit(True))
    by_chars = perplexity.judge(scored, unseen, by="doc_id").withColumnsRenamed(
        {"perplexity": "char_perplexity", "most": "char_most", "kept": "_kept"})
    return (perplexity.judge(by_chars.withColumn("perplexity", word_model.perplexity(usual)), unseen, by="doc_id")
            .select("doc_id", "lang", "perplexity", "most", (F.col("kept") & F.col("_kept")).alias("kept"), "char_perplexity", "char_most"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in its form for training on filling in the middle, by checksums of it and of the text rebuilt from it."""
    docs = fill_in_middle.move_middles(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each document: their number, the longest, and checksums of them all and of what is left.

    Of runs of equal length the first counts, then that of the smaller period.
    """
    found = docs.select("doc_id", word_runs.word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listing = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the greatest inner products with each hundredth vector."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
