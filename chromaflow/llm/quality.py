"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it.  The order of the rules never changes the verdict, only the work: a
rule is evaluated only if all earlier ones let the document pass.  So each rule's cost and its share of
rejections are measured on a sample, and the rules run in the order of rejections per cost.  Everything is a
Spark SQL expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE), lambda w: w != "")


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window take the second step: their
    windows are sorted by hash, those equal to a neighbour keep their places, and the lengths of the places'
    union are added up.
    """
    def count(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(
            F.array_sort(F.transform(
                F.filter(F.transform(s, lambda x, i: F.struct(x["i"].alias("i"), (
                    (F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))) |
                    (F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))).alias("twice"))),
                    lambda x: x["twice"]), lambda x: x["i"])),
            lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))),
                                   F.lit(0).cast("bigint"), lambda total, x: total + x)))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)), lambda i: F.xxhash64(F.slice(hashes, i, width)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= width, F.lit(0).cast("bigint")).otherwise(
        let(let(hashed, windows_of), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), count(w)).otherwise(F.lit(0).cast("bigint"))))


def count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)


def word_characters(words: Column) -> Column:
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda total, x: total + F.length(x))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` gives the condition under which a document is bad."""
    name: str
    rejects: Callable[[Column, Column], Column]


#: Too short to be a document, or over 30 % of the words in repeated windows of eight.
BASE_RULE = Rule("short_or_repetitive", lambda text, words: (F.size(words) < 20) | (100 * repeated_window_words(words) > 30 * F.size(words)))

#: Rules for running text in languages written with spaces.
RULES = (
    Rule("symbol_heavy", lambda text, words: 10 * count_characters(text, SYMBOLS) > F.size(words)),
    Rule("odd_word_length", lambda text, words: ~word_characters(words).between(2 * F.size(words), 14 * F.size(words))),
    Rule("repeated_lines", lambda text, words: 2 * repeated_lines(text) > F.size(lines_with_words(text))),
    # a fifth of the words up to 2,000; longer texts repeat more of their words, so the share falls with the square root of the length
    Rule("few_distinct_words", lambda text, words: (F.size(words) >= 50) & (5 * F.size(F.array_distinct(words)) < F.least(F.size(words), F.sqrt(2000 * F.size(words).cast("double"))))),
    Rule("mostly_digits", lambda text, words: 4 * count_characters(text, "0123456789") > F.length(text)),
)


def order_rules(texts: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejections per second, most first, as measured on at most ``sample_rows`` rows of ``texts``.

    ``texts`` has the column ``text``.  A rule's time is the shorter of two runs.  The sample sets the order only.
    """
    sample = texts.select(F.coalesce("text", F.lit("")).alias("text")).limit(sample_rows).persist()
    try:
        sample.count()
        worth = {}
        for rule in rules:
            took = []
            for _ in range(2):
                began = time.perf_counter()
                rejected = sample.where(let(words_of(F.col("text")), lambda w: rule.rejects(F.col("text"), w))).count()
                took.append(time.perf_counter() - began)
            worth[rule.name] = rejected / min(took)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def rejected(text: Column, words: Column, rules: list[Rule]) -> Column:
    """True if a rule rejects the document; the rules after it are not evaluated."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(text, words), F.lit(False)), F.lit(True)).otherwise(verdict)
    return verdict


def keep_good(df: DataFrame, rules: tuple[Rule, ...] = (BASE_RULE, *RULES), sample_rows: int = 500, text: str = "text") -> DataFrame:
    """The rows of ``df`` that no rule rejects, with all their columns.  A NULL text counts as empty."""
    order = order_rules(df.select(df[text].alias("text")), rules, sample_rows)
    body = F.coalesce(df[text], F.lit(""))
    return df.where(let(words_of(body), lambda w: ~rejected(body, w, order)))


def judge(df: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict of every row of ``df``.

    Returns ``key``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in repeated windows of eight), ``base_failed`` (the verdict of ``BASE_RULE``) and
    ``kept``.  A NULL or empty text has zeros and fails.  Repeated keys give repeated rows; other columns are
    ignored.
    """
    rows = df.select(df[key].alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    order, body = order_rules(rows, rules, sample_rows), F.col("text")
    failed = lambda words, repeats: (F.size(words) < 20) | (100 * repeats > 30 * F.size(words))
    facts = let(words_of(body), lambda words: let(repeated_window_words(words), lambda repeats: F.struct(
        F.size(words).cast("bigint").alias("n_words"), word_characters(words).alias("word_chars"), repeats.alias("n_repeat_words"),
        failed(words, repeats).alias("base_failed"),
        F.when(failed(words, repeats), F.lit(False)).otherwise(~rejected(body, words, order)).alias("kept"))))
    return (rows.select(F.col("key").alias(key), facts.alias("w"), count_characters(body, SYMBOLS).cast("bigint").alias("n_symbols"),
                        repeated_lines(body).cast("bigint").alias("n_dup_lines"))
            .select(key, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.base_failed", "w.kept"))
