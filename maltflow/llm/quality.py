"""Quality rules for documents, checked in the order that rejects most for the least work.

Everything here is built from SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"  # as a class of a regular expression
SAMPLE_ROWS = 500  # enough to order a few rules


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class the text has."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, "[ \t-\r]+"), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """An array with the body's value, for which the given value is computed only once."""
    return F.transform(F.array(value), body)


def repeated_words(split: Column) -> Column:
    """How many words stand in 3-word windows that occur twice or more.

    Windows are compared by hash.  Each hash gives up its highest bits for the
    window's place, so that sorting the numbers brings equal windows together;
    a text without repeats skips that."""
    windows = F.transform(
        F.slice(split, 1, F.greatest(F.size(split) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(split, i + 1), F.get(split, i + 2)))
    bits = F.ceil(F.log2(F.size(split) + 1)).cast("int")

    def count(placed: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0

        twice = F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1)))
        at = F.transform(twice, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    def sort(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, i: F.call_function("shiftleft", key, bits).bitwiseOR(i.cast("long"))))
        return F.when(F.size(keys) > F.size(F.array_distinct(keys)), _once(placed, count)[0]).otherwise(0)

    return _once(windows, sort)[0].cast("long")


def base_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A NULL text counts as empty.  The statistics come out of a generator, so
    that later filters use them without computing them again."""
    body = F.coalesce(F.col(text), F.lit(""))

    def measure(split: Column) -> Column:
        return F.struct(
            F.size(split).cast("long").alias("n_words"),
            F.length(F.array_join(split, "")).cast("long").alias("word_chars"),
            _count(body, SYMBOLS).cast("long").alias("n_symbols"),
            repeated_lines(body).alias("n_dup_lines"), repeated_words(split).alias("n_repeat_words"))

    return docs.select("*", F.inline(_once(words(body), measure)))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``rejects`` is true."""

    name: str
    rejects: Column


def default_rules(text: str = "text") -> list[Rule]:
    """Signs of markup, tables, shouting, boilerplate and broken words, for texts with base statistics."""
    body, n = F.coalesce(F.col(text), F.lit("")), F.col("n_words")
    capitals = _count(body, r"\p{Lu}")
    letters = F.length(F.regexp_replace(body, r"\P{L}+", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 5 > n),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(body, "\n"))),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("capitals", capitals * 2 > letters),
        Rule("exclamations", _count(body, "!") * 5 > n),
        Rule("few_letters", letters * 2 < F.col("word_chars")),
    ]


def cheapest_first(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, measured on at most ``sample_rows`` rows.

    The order changes only how soon a document is settled, never the verdict."""
    sample = docs.limit(sample_rows).cache()
    try:
        total = sample.count()

        def run(measure: Column) -> tuple[int, float]:
            begin = time.perf_counter()
            hits = sample.agg(F.sum(measure.cast("long"))).first()[0] or 0
            return hits, time.perf_counter() - begin

        run(F.lit(True))
        idle = min(run(F.lit(True))[1] for _ in range(2))
        gain = {}
        for rule in rules:
            run(rule.rejects)
            hits, seconds = min((run(rule.rejects) for _ in range(2)), key=lambda x: x[1])
            gain[rule.name] = (hits + 1) / (total + 2) / max(seconds - idle, 1e-4)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Adds the base statistics, base_failed, failed_rule and kept.

    A document that fails the base is out; the others meet the rules one by
    one, and the first that rejects a document ends its checks.  Columns of the
    added names are replaced.  NULL and empty texts fail the base."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rule", "kept"]
    docs = docs.drop(*added)
    measured = base_statistics(docs, text).withColumn("base_failed", base_failed())
    # Limited before it is measured, so that no other rows are.
    sample = base_statistics(docs.limit(SAMPLE_ROWS), text)
    cascade = F.when(F.col("base_failed"), "base")
    for rule in cheapest_first(sample, default_rules(text) if rules is None else rules):
        cascade = cascade.when(rule.rejects, rule.name)
    return measured.withColumn("failed_rule", cascade).withColumn("kept", F.col("failed_rule").isNull())
