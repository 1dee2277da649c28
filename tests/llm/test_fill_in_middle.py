"""Texts with moved middles, against cuts by regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailymart.llm import fill_in_middle

UNITS = {"word": "[A-Za-z]+|[^A-Za-z]", "char": "(?s)."}


def expected(key, text, unit):
    units = re.findall(UNITS[unit], text)
    digits = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_texts_are_cut_and_restored_as_by_regular_expression(spark, unit):
    pick = random.Random(3)
    texts = [None, "", " ", "é", "🎈", "a" * 300_000, "no <P> here", "<S>", "<M", "P>x<", "\x00 a", "word é " * 50_000]
    texts += ["".join(pick.choices("ab <>PSM\né世🎈", k=pick.randint(1, 40))) for _ in range(400)]
    rows = [(None if i == 20 else i, t, "kept", t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[30]], "doc_id long, text string, more string, output string")
    got = fill_in_middle.move_middles(docs, "doc_id", unit=unit)
    assert got.columns == ["doc_id", "text", "more", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = got.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert tuple(r[3:8]) == expected(r["doc_id"], r["text"] or "", unit)
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_texts_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.move_middles(docs, "doc_id").count() == 0


def test_offsets_convert_both_ways():
    text = "aé世b🎈c" * 30
    index = fill_in_middle.OffsetIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    offsets = np.array([len(text[:k].encode()) for k in chars])
    assert index.to_bytes(chars).tolist() == offsets.tolist()
    assert index.to_chars(offsets).tolist() == chars.tolist()
