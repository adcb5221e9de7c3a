"""Rejection of low-quality texts by a cascade of rules, in built-in Spark SQL functions only.

Each rule's running time and rejection rate are measured on a sample. The cascade then tries the
rules in the order of rejections per second, and a text that one rule rejects is not looked at
by later ones. The order changes the cost, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.columns import let
from ledgerlake.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5
SAMPLE_ROWS = 500

Measures = Mapping[str, Column]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{SPACE}+"))


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 5-word windows that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only texts with a repeated hash are sorted.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(found: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(found, k)["h"] == x["h"], F.lit(False))
            return F.filter(found, lambda x, k: same(x, k - 1) | same(x, k + 1))

        at = F.sort_array(F.transform(let(ranked, repeated), lambda x: x["i"]))
        gaps = let(
            at,
            lambda starts: F.transform(
                starts,
                lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW_WORDS))),
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))

    windows = let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW_WORDS))),
        ),
    )
    return F.when(F.size(words) <= WINDOW_WORDS, F.lit(0)).otherwise(let(windows, counted)).cast("long")


def _adjacent_repeats(words: Column) -> Column:
    return let(words, lambda w: F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i + 1) == x, F.lit(False)))))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, as expressions that are evaluated where a rule reads them."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_window_words(words),
        "n_lines": F.regexp_count(text, F.lit(r"(?m)^.*[^\x20\x09-\x0D]")).cast("long"),
        "n_letters": F.regexp_count(text, F.lit(r"\p{L}")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_adjacent_repeats": _adjacent_repeats(words).cast("long"),
    }


BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the condition under which a text is dropped; it is never null."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["n_letters"]),
    Rule("stuttering", lambda m: 5 * m["n_adjacent_repeats"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)


@dataclass(frozen=True)
class Estimate:
    """Measured on a sample: seconds a rule takes, and the share of rows that it rejects."""

    seconds: float
    rejected: float

    @property
    def gain(self) -> float:
        return self.rejected / self.seconds


def estimate(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> dict[str, Estimate]:
    """Cost and selectivity of each rule on a random sample of about ``sample_rows`` rows."""
    spark = docs.sparkSession
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    path = new_work_dir(spark, "quality-sample")
    docs.select("text").sample(fraction, seed=17).write.parquet(path)
    sample = spark.read.parquet(path)

    def timed(rejects: Callable[[Measures], Column]) -> tuple[float, int, int]:
        condition = let(split_words(F.col("text")), lambda words: rejects(measures(F.col("text"), words)))
        seconds = []
        for _ in range(2):  # the first run also compiles code
            start = time.perf_counter()
            rows, rejected = sample.agg(F.count(F.lit(1)), F.count_if(condition)).first()
            seconds.append(time.perf_counter() - start)
        return min(seconds), rows, rejected

    idle = timed(lambda m: m["n_words"] < 0)[0]
    result = {}
    for rule in rules:
        seconds, rows, rejected = timed(rule.rejects)
        result[rule.name] = Estimate(max(seconds - idle, 1e-3), rejected / max(1, rows))
    return result


def order_rules(rules: tuple[Rule, ...], estimates: Mapping[str, Estimate]) -> tuple[Rule, ...]:
    """Rules by rejections per second, highest first; ties keep their given order."""
    return tuple(sorted(rules, key=lambda r: -estimates[r.name].gain))


def first_rejection(rules: tuple[Rule, ...], found: Measures) -> Column:
    """Name of the first rule that rejects, or null. Rules after it are not evaluated."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects(found), F.lit(rule.name))
    return chain.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def keep_good_documents(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, estimates: Mapping[str, Estimate] | None = None
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    Null, empty and blank texts have no words and are dropped by ``few_words``. Repeated rows are
    judged alike. All columns are kept, whatever their names are.
    """
    ordered = order_rules(rules, estimates or estimate(docs, rules))
    text = docs["text"].cast("string")
    rejected_by = let(split_words(text), lambda words: first_rejection(ordered, measures(text, words)))
    return docs.filter(rejected_by.isNull())


def judge_documents(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, estimates: Mapping[str, Estimate] | None = None
) -> DataFrame:
    """One row per input row: ``doc_id``, the base measures, ``base_failed``, ``kept`` and ``rejected_by``.

    ``rejected_by`` names a rule that rejects the text. Which one is named when several do depends
    on the measured order, apart from the base rules, which are looked at first because their
    measures are returned anyway. Null texts count as empty.
    """
    base = {r.name for r in BASE_RULES}
    others = tuple(r for r in rules if r.name not in base)
    ordered = BASE_RULES + order_rules(others, estimates or estimate(docs, others))
    text = docs["text"].cast("string")

    def judged(words: Column) -> Column:
        found = measures(text, words)
        base_measures = F.struct(*(found[name].alias(name) for name in BASE_MEASURES))
        return let(
            base_measures,
            lambda base_found: F.struct(
                *(base_found[name].alias(name) for name in BASE_MEASURES),
                first_rejection(ordered, found | {name: base_found[name] for name in BASE_MEASURES}).alias("rejected_by"),
            ),
        )

    rejected_by = F.col("judged.rejected_by")
    return docs.select("doc_id", let(split_words(text), judged).alias("judged")).select(
        "doc_id",
        *(F.col(f"judged.{name}").alias(name) for name in BASE_MEASURES),
        F.coalesce(rejected_by.isin(*base), F.lit(False)).alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )
