"""Quality rules run as a short-circuit cascade.

A document passes through rules until one rejects it.  What a rule costs and how
many documents it rejects are measured on a sample, and the rules with the most
rejections per second run first, so most bad documents never reach the dear
rules.  The order changes the work, not the verdict.  Everything runs as Spark
column expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import WORD_GAP, read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents on which costs and rejections are estimated.
SAMPLE_DOCUMENTS = 2_000

#: Words inside 3-word windows that occur at least twice.  ``ws`` holds the words.
#: Windows are sorted by hash to find equal neighbours; the positions found are
#: sorted again and each adds the words that the next one does not cover.
_REPEATED = """
transform(array(transform(sequence(0, size(ws) - 3), i -> xxhash64(ws[i], ws[i + 1], ws[i + 2]))), hs ->
  if(size(array_distinct(hs)) = size(hs), 0,
    transform(array(array_sort(transform(hs, (h, i) -> struct(h AS h, i AS i)))), s ->
      transform(array(array_sort(transform(
          filter(s, (x, k) -> coalesce(get(s, k - 1).h = x.h, false) OR coalesce(get(s, k + 1).h = x.h, false)),
          x -> x.i))), at ->
        aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0, (a, b) -> a + b)
      )[0])[0]))[0]
"""


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    held = docs.withColumn("_words", F.array_remove(F.split(t, WORD_GAP), ""))
    repeated = F.expr(f"transform(array(_words), ws -> if(size(ws) < 4, 0, {_REPEATED}))[0]")
    return held.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(t, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long"),
        "n_repeat_words": repeated.cast("long"),
    }).drop("_words")


def rejection_rules(text: str = "text") -> dict[str, Column]:
    """Rules over a document with its measures; each is true for a bad document."""
    t = F.coalesce(F.col(text), F.lit(""))
    letters = F.length(F.regexp_replace(t, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(t, r"[^\p{Lu}]+", ""))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 10 > 3 * F.size(F.split(t, "\n")),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "few_letters": letters * 10 < 6 * F.col("word_chars"),
        "capitals": capitals * 10 > 4 * letters,
    }


def cascade_order(measured: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on the sample ``measured``."""
    def run(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = measured.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).first()[0] or 0.0
        return share, time.perf_counter() - began
    run(F.lit(False))
    idle = run(F.lit(False))[1]
    found = {name: run(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - idle, 1e-3))


def apply_quality_rules(docs: DataFrame, text: str = "text",
                        sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add the text measures, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: fewer than 50 words, or over half of the words repeat.  Such
    documents skip the cascade.  An empty table gives an empty result.
    """
    rules = rejection_rules(text)
    total = docs.count()
    sample = with_text_measures(
        docs.select(text).sample(min(1.0, sample_documents / max(total, 1)), seed=7), text).persist()
    order = cascade_order(sample, rules)
    sample.unpersist()
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return with_text_measures(docs, text).withColumn("base_failed", base).withColumn("kept", verdict.otherwise(True))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
