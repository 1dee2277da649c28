"""Text quality as the perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over strings of ORDER characters, which are
mapped to SYMBOLS kinds. All trusted text is counted. The counts of each order are then joined on their contexts
with those of the next lower one, which gives the probabilities. There are at most SYMBOLS ** ORDER strings
however much text there is, so the model (under 12 MB) may be sent to all tasks and every text is scored where
it is stored.

A text is kept when it is no more surprising than nearly all trusted texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.words import CHUNK_BYTES, text_bytes
from dailymart.sources.storage import shared_dir

ORDER = 4
#: Short texts vary more, so this many characters of usual text are added to each one.
USUAL_CHARS = 100


class TextModel(NamedTuple):
    """The logarithm of each string's probability (that its last character follows the others), and the usual loss."""

    logs: np.ndarray
    usual: float


def _kinds() -> np.ndarray:
    """A symbol for each byte: letters, one for capitals, digits, space and marks; UTF-8 letters have two."""
    table = np.zeros(256, dtype=np.int32)
    for byte in range(128):
        char = chr(byte)
        table[byte] = (byte - ord("a") if "a" <= char <= "z" else 26 if char.isupper() else 27 if char.isdigit()
                       else 28 if char.isspace() else 29 if char == "." else 30 if char == "," else 31)
    table[128:192] = 32 + np.arange(64) % 8
    table[192:] = 40
    return table


KINDS = _kinds()
SYMBOLS = 41


def _strings(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, string) of every place that has ORDER characters of its text, in parts of CHUNK_BYTES."""
    data, ends = text_bytes(texts)
    for begin in range(int(ends[0]), int(ends[-1]) - ORDER + 1, CHUNK_BYTES):
        kinds = KINDS[data[begin:min(begin + CHUNK_BYTES + ORDER - 1, int(ends[-1]))]]
        n = len(kinds) - ORDER + 1
        code = kinds[:n]
        for k in range(1, ORDER):
            code = code * SYMBOLS + kinds[k:k + n]
        place = begin + np.arange(n)
        text = np.searchsorted(ends, place, side="right") - 1
        inside = place + ORDER <= ends[text + 1]
        yield text[inside], code[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of a task's texts with their counts."""
    counts = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
    for batch in batches:
        for _, code in _strings(batch.column(0)):
            np.add.at(counts, code, 1)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["string", "n"])


def discount(counts: DataFrame, n: str = "n") -> Column:
    """What is taken off a count for what was never seen: one value each for counts of 1, 2 and more.

    They follow from how many counts of 1 to 4 there are, and are kept within bounds where a small corpus lacks some.
    """
    few = {r["n"]: r["of"] for r in counts.where(F.col(n) < 5).groupBy(F.col(n).alias("n")).agg(F.count("*").alias("of")).collect()}
    share = few.get(1, 0) / max(1, few.get(1, 0) + 2 * few.get(2, 0))
    cut = [min(k, max(0.1 * k, k - (k + 1) * share * few.get(k + 1, 0) / max(1, few.get(k, 0)))) for k in (1, 2, 3)]
    return F.when(F.col(n) == 1, cut[0]).when(F.col(n) == 2, cut[1]).otherwise(cut[2])


def _smoothed(counts: DataFrame) -> DataFrame:
    """The discounted probability of each (string, n) after its context, and what is left to lower orders."""
    context = F.floor(F.col("string") / SYMBOLS)
    own = counts.select("string", context.alias("context"), "n", discount(counts).alias("cut"))
    totals = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
    return own.join(totals, "context").select(
        "string", "context", "n", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"), (F.col("left") / F.col("total")).alias("left"))


def train(trusted: DataFrame, text: str = "text") -> TextModel:
    """Fit the model on all trusted text.

    Orders below the highest count in how many different contexts a string stands. The lowest one is mixed with
    equal chances for all symbols, which are all that a model without text has.
    """
    shared_dir(trusted.sparkSession)
    counts = (trusted.select(text).mapInArrow(_count, "string bigint, n bigint")
              .groupBy("string").agg(F.sum("n").alias("n")).checkpoint())
    orders = [counts]
    for k in range(ORDER - 1, 0, -1):
        orders.append(orders[-1].groupBy((F.col("string") % SYMBOLS ** k).alias("string")).agg(F.count("*").alias("n")))
    chances = np.full(1, 1 / SYMBOLS)
    for k, order in enumerate(reversed(orders), 1):
        found = _smoothed(order).toPandas()
        left = np.ones(SYMBOLS ** (k - 1))  # contexts never seen leave all to the lower order
        left[found["context"]] = found["left"]
        chances = np.repeat(left, SYMBOLS) * np.tile(chances, SYMBOLS)
        chances[found["string"]] += found["p"]
    logs = np.log(chances).astype(np.float32)
    return TextModel(logs, float(-np.average(logs[found["string"]], weights=found["n"])) if len(found) else np.log(SYMBOLS))


def perplexity(text: Column, model: TextModel) -> Column:
    """Each text's perplexity; NULL for texts under ORDER characters."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            loss, n = np.zeros(len(texts)), np.zeros(len(texts))
            for row, code in _strings(texts):
                loss -= np.bincount(row, model.logs[code], len(texts))
                n += np.bincount(row, minlength=len(texts))
            yield pa.array(np.exp((loss + USUAL_CHARS * model.usual) / (n + USUAL_CHARS)), mask=n == 0)

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def judge(scored: DataFrame, trusted: DataFrame, by: str, lang: str = "lang", quantile: float = 0.995, slack: float = 1.1) -> DataFrame:
    """Add `most`, `slack` times the quantile of perplexity among trusted texts of the same language, and `kept`.

    `trusted` has each trusted id once and a column `trusted`. Texts in languages without trusted text, or without a
    language, are held against all trusted text. Texts without a perplexity are not kept.
    """
    shared_dir(scored.sparkSession)
    scored = scored.checkpoint()
    known = scored.join(trusted, by, "left_semi").where("perplexity IS NOT NULL")
    most = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_lang = known.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("_lang")).agg(most.alias("_most"))
    overall = known.agg(most).first()[0]
    return (scored.join(by_lang, F.col(lang) == F.col("_lang"), "left")
            .withColumn("most", F.coalesce("_most", F.lit(overall).cast("double")) * slack)
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(False)))
            .drop("_lang", "_most"))
