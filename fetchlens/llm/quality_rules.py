"""Keep or drop documents by simple text statistics.

A table of thresholds is compiled into one projection over length, symbol,
stop-word and line ratios.  Only built-in functions run, so nothing is shuffled
and no Python runs on executors.  Texts of any length are judged whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be at by this from are a "
    "der die das und ist von den mit zu ein eine nicht für im des "
    "le la les et est un une de que en dans pour pas qui "
    "el los las y es una por con no se del al lo"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document fails when ``numerator / denominator`` leaves [low, high]; a null bound is open."""

    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0  # shorter documents are not judged by this rule


#: The rules every document must pass, then the further ones.
BASE_RULES = (
    Threshold("n_words", low=20),
    Threshold("n_repeat_words", "n_words", high=0.3),
)
FURTHER_RULES = (
    Threshold("word_chars", "n_words", low=2, high=15),
    Threshold("n_symbols", "n_words", high=0.3),
    Threshold("n_dup_lines", "n_lines", high=0.5),
    Threshold("n_stop_words", "n_words", low=0.02, from_words=50),
)


def _fails(rule: Threshold) -> Column:
    value, unit = F.col(rule.numerator), F.col(rule.denominator) if rule.denominator else F.lit(1)
    # Bounds are multiplied out in hundredths, so that a value on the bound is judged exactly.
    sides = [side for side, bound in ((100 * value < round(100 * (rule.low or 0)) * unit, rule.low),
                                      (100 * value > round(100 * (rule.high or 0)) * unit, rule.high)) if bound is not None]
    return reduce(Column.__or__, sides) & (F.col("n_words") >= rule.from_words)


def any_fails(rules: tuple[Threshold, ...]) -> Column:
    """True where a document breaks one of ``rules``."""
    return reduce(Column.__or__, map(_fails, rules), F.lit(False))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of 8 words that occur twice or more in the text, the first occurrence included."""
    last = F.size(hashes) - REPEAT_WINDOW
    windows = F.transform(
        F.sequence(F.lit(1), last + 1),
        lambda i: F.xxhash64(*(F.element_at(hashes, i + k) for k in range(REPEAT_WINDOW))),
    )

    def positions(placed: Column) -> Column:
        """Of (hash, position) pairs in order, the positions whose hash a neighbour shares."""
        same = lambda a, b: F.coalesce(F.get(placed, a)["h"] == F.get(placed, b)["h"], F.lit(False))
        pairs = F.filter(placed, lambda p, k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(pairs, lambda p: p["i"]))

    def covered(windows: Column) -> Column:
        """Add up what each repeated window covers beyond the one before it."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            let(placed, positions),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("at")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(REPEAT_WINDOW), i - s["at"])).alias("n"), i.alias("at")),
            lambda s: s["n"],
        )

    none = F.lit(0).cast("long")
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(covered(w)))
    return F.when(last < 0, none).otherwise(found)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the thresholds refer to, replacing columns of these names.  A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    n = lambda array: F.size(array).cast("long")
    zero = F.lit(0).cast("long")
    of_words = let(F.filter(F.split(whole, SPACE), lambda w: w != ""), lambda words: F.struct(
        n(words).alias("n_words"),
        F.aggregate(words, zero, lambda total, w: total + F.char_length(w)).alias("word_chars"),
        n(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        let(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words).alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda lines: F.struct(
        n(lines).alias("n_lines"), (n(lines) - n(F.array_distinct(lines))).alias("n_dup_lines")))
    return (
        docs.withColumns({"_words": of_words, "_lines": of_lines,
                          "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long")})
        .withColumns({k: F.col("_words")[k] for k in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")}
                     | {k: F.col("_lines")[k] for k in ("n_lines", "n_dup_lines")})
        .drop("_words", "_lines")
    )


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Threshold, ...] = FURTHER_RULES) -> DataFrame:
    """Add the text statistics, ``base_failed`` and ``kept``.  Empty and null texts fail the base rules."""
    judged = text_statistics(docs, text).withColumn("base_failed", any_fails(BASE_RULES))
    return judged.withColumn("kept", ~F.col("base_failed") & ~any_fails(rules))


def document_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every whole document by the default rules."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return judge_quality(docs).drop("text")
