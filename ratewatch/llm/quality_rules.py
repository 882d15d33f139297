"""Rules that reject low-quality documents, checked in the cheapest order.

Everything here is made of built-in column functions. Each rule is a condition
over a document's counts. On a sample, the time a rule takes and the share of
documents it rejects are measured; the rules then run as one short-circuit
cascade ordered by rejections per cost. The order never changes which documents
are kept.

Defined results: a null, empty or blank text has no words and is rejected as too
short; repeated rows get equal results; extra columns are ignored.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tables import read
from ratewatch.work import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
# Documents on which rules are timed; the order of rules is all that depends on it.
SAMPLE_ROWS = 500

# A document is rejected if any of these holds.
RULES: dict[str, str] = {
    "too_short": f"n_words < {LEAST_WORDS}",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 14 * n_words",
    "shouting": r"2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars",
    "no_letters": r"2 * length(regexp_replace(text, '[^\\p{L}]+', '')) < word_chars",
}


def _repeat_words() -> list[dict[str, Column]]:
    """Steps that count the words inside three-word runs that occur more than once."""
    grams = F.when(
        F.col("n_words") >= 3,
        F.transform(F.sequence(F.lit(0), F.col("n_words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))
    # Only documents with a repeated run need positions: (run, position) pairs in order.
    pairs = F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))),
    )
    same = lambda x, i: F.get("pairs", i).getField("gram") == x.getField("gram")
    places = F.sort_array(F.transform(F.filter("pairs", lambda x, i: same(x, i + 1) | F.coalesce(same(x, i - 1), F.lit(False))), lambda x: x.getField("at")))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen.n + at + 3 - F.greatest(seen.end, at)).alias("n"), (at + 3).alias("end")),
        lambda seen: seen.n,
    )
    return [{"grams": grams}, {"pairs": pairs}, {"places": places}, {"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")}]


def with_counts(docs: DataFrame, *carried: Column) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that the rules read, and ``carried`` columns."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = [
        {"text": text},
        {"words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), "lines": lines},
        {
            "n_words": F.size("words").cast("int"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": (F.length("text") - F.length(F.regexp_replace("text", SYMBOL, ""))).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        },
        *_repeat_words(),
    ]
    counted = reduce(DataFrame.withColumns, steps, docs.select("doc_id", "text", *carried))
    return counted.drop("words", "lines", "grams", "pairs", "places").withColumn("n_words", F.col("n_words").cast("long"))


def ordered_rules(counted: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rule names by rejections per second on a sample, best first."""
    sample = counted.limit(SAMPLE_ROWS).persist()
    try:
        rows = sample.count()
        gain = {}
        for name, condition in rules.items():
            began = time.perf_counter()
            rejected = sample.where(condition).count()
            gain[name] = (rejected + 1) / (rows + 1) / (time.perf_counter() - began)
        return sorted(rules, key=lambda name: -gain[name])
    finally:
        sample.unpersist()


def cascade(rules: dict[str, str], order: list[str]) -> Column:
    """Name of the first rule, in order, that rejects the document; null if none does."""
    first, *rest = order
    return reduce(lambda case, name: case.when(F.expr(rules[name]), name), rest, F.when(F.expr(rules[first]), first))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document: base_failed, kept, and the rule that rejected it.

    The result is a written table, so a filter on it does not compute the counts again.
    """
    counted = with_counts(docs)
    rejected_by = cascade(RULES, ordered_rules(counted, RULES))
    base = F.expr(f"({RULES['too_short']}) or ({RULES['repeated_phrases']})")
    judged = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), rejected_by.alias("rejected_by"),
    ).select("*", F.col("rejected_by").isNull().alias("kept"))
    return WorkTables(docs.sparkSession, "quality-rules").finish(judged)


def keep(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents; all columns stay.

    Each row is judged by itself, so ids may be null or repeated. The verdicts are
    written, or the filter would compute the counts again.
    """
    counted = with_counts(docs, F.struct("*").alias("document"))
    judged = counted.select("document", cascade(RULES, ordered_rules(counted, RULES)).isNull().alias("kept"))
    return WorkTables(docs.sparkSession, "quality-rules").finish(judged).where("kept").select("document.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table."""
    return judge(read(spark, data_dir, "documents"))
