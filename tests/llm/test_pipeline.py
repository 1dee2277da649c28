"""The corpus pipeline over documents made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import words


def test_each_stage_acts_and_keeps_clean_documents(spark, scratch_dir):
    sounds = words(0, 400)

    def text(seed, n=80):
        return " ".join(words(seed, 3) + [sounds[(seed * 7919 + i * i * 31 + i) % 400] for i in range(n)])

    passage, item = text(900, 60), text(901, 40)
    texts = {k: text(k) for k in range(30)}  # clean
    texts |= {30: None, 31: "", 32: "123 ...", 33: texts[0], 34: texts[1] + " end", 35: f"{text(35)} {passage} {text(36)}",
              36: f"{text(37)} {passage} {text(38)}", 37: f"{text(39)} {item} {text(40)}", 38: passage}
    rows = [(k, t, "aa", f"s{k % 3}" if k % 5 else None, len(t or "")) for k, t in texts.items()]
    rows.append(rows[2])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept, left = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, scratch_dir)
        assert after.columns == docs.columns
        left = after.checkpoint()
        kept[name] = sorted(r["doc_id"] for r in left.select("doc_id").collect())
    clean = list(range(30))
    assert kept["languages"] == sorted([*clean, 2, *range(33, 39)])
    assert kept["near_duplicates"] == [*clean, *range(35, 39)]
    assert kept["repeated_passages"] == [*clean, 35, 36, 37]
    assert kept["benchmark_passages"] == [*clean, 35, 36]
    cut = {r["doc_id"]: r for r in left.collect()}
    assert all(cut[k]["text"] == texts[k] for k in clean)
    assert passage not in cut[35]["text"] and cut[35]["text"].startswith(text(35)[:-20]) and cut[35]["n_chars"] == len(cut[35]["text"])
    final = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "text", "taken"} <= set(final.columns)
    assert final.where(F.col("taken") > 2 * F.col("size")).count() == 0
    assert {r["doc_id"] for r in final.collect()} <= {*clean, 35, 36}


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    texts = [" ".join(words(k, 60)) for k in range(8)]
    texts += [f"{texts[0]} {' '.join(words(50, 90))}", f"{texts[0]} {' '.join(words(51, 90))}", " ".join(words(52, 40_000))]
    names = ["kept", "n_removed", "n_spans", "class_key", "n_links", "text_key", "leaks", "clear", "a.b"]
    rows = [(k, t, "aa", None, *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir).checkpoint()
        assert left.columns == docs.columns
    got = {r["doc_id"]: r for r in left.collect()}
    assert sorted(got) == [*range(1, 8), 8, 9, 10]  # the first document stands whole in two others
    assert all(tuple(got[k])[4:] == rows[k][4:] for k in got)
    assert got[10]["text"] == texts[10] and texts[0] not in got[8]["text"]


def test_documents_without_any_language_label_are_an_error(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.with_language(spark, docs, scratch_dir)
    assert corpus_pipeline.with_language(spark, docs.limit(0), scratch_dir).count() == 0
