"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text (length, symbol, stop-word and line ratios). The
measures and the rules are built-in column expressions, so a corpus is judged in one pass
over its rows without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Frequent function words by language; counted as written here and capitalised.
STOP_WORDS = {
    "en": "the be to of and that have with in is it for was on a".split(),
    "de": "der die das und ist von zu den mit nicht des ein eine im".split(),
    "fr": "le la les de et est un une du pour dans que qui au par".split(),
    "es": "el los las y en se del por con para su al no".split(),
}


@dataclass(frozen=True)
class Rule:
    """A text passes when `low <= measure <= high`; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Bounds in the manner of published web-text filters.
RULES = (
    Rule("length", "n_words", 20, None),
    Rule("word_length", "mean_word_chars", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("duplicate_lines", "dup_line_ratio", None, 0.3),
    Rule("repeated_words", "repeat_word_ratio", None, 0.3),
)


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space.

    Plain replacements and a split at single spaces take half the time of one regular expression.
    """
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once; a plain expression is repeated at each use."""
    return F.transform(F.array(value), use)[0]


def _paired(hashes: Column, step: int) -> Column:
    """Hash each element with the one `step` places on; the last `step` have none and go."""
    return _let(hashes, lambda hs: F.transform(
        F.slice(hs, 1, F.greatest(F.size(hs) - step, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hs, i + step))))


def _repeated_words(words: Column) -> Column:
    """Words in windows of WINDOW = 8 words that occur at least twice in the text.

    Windows are compared by a 64-bit hash, made by pairing hashes of 1, 2 and 4 words. Texts
    without an equal pair, nearly all of them, stop after one hash set; in the others the
    windows are sorted by hash and position, and the places of equal neighbours are merged.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _paired(hashes, step)

    def covered(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, i: (F.get(ranked, i - 1)["h"] == x["h"])
                         | (F.get(ranked, i + 1)["h"] == x["h"]))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"),
                                  (s + WINDOW).alias("end")))["n"]

    return _let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(
        _let(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def _without(text: Column, chars: str) -> Column:
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def measure(docs: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """Add the counts and ratios that rules bound; existing columns of these names are replaced.

    Words are runs of characters other than ASCII white space; a NULL text has none. A ratio
    of a text without words (or lines) is 0. `stop_word_ratio` is NULL where the column `lang` names a language
    whose stop words are not known.
    """
    stop_words = [w for own in STOP_WORDS.values() for w in own]
    known = F.coalesce(F.col(lang).isin(*STOP_WORDS), F.lit(True)) if lang else F.lit(True)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    own = docs.withColumn("_words", split_words(body))
    own = own.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long"),
        "_lines": _let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*stop_words, *[s.title() for s in stop_words]))).cast("long"),
    })
    return own.withColumns({
        "n_dup_lines": F.col("_lines.dup").cast("long"),
        "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": _ratio(F.col("n_symbols"), F.col("n_words")),
        "stop_word_ratio": F.when(known, _ratio(F.col("n_stop_words"), F.col("n_words"))),
        "dup_line_ratio": _ratio(F.col("_lines.dup"), F.col("_lines.n")),
        "repeat_word_ratio": _ratio(F.col("n_repeat_words"), F.col("n_words")),
    }).drop("_words", "_lines")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured row breaks, as one array expression."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", lang: str | None = None) -> DataFrame:
    """Measure every text and add `broken_rules`, the names of the rules it breaks; a measure that is NULL breaks none."""
    return measure(docs, text, lang).withColumn("broken_rules", compile_rules(rules))
