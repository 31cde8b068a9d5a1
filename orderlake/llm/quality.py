"""Quality rules as a short-circuit cascade, ordered by rejections per unit of cost.

Every rule is a SQL expression that is true for a text to reject. A bounded
sample of the texts is stored once; each rule is timed on it and its share of
rejections counted. The verdict is a CASE expression that asks the rule with
the most rejections per second first, so later, dearer rules only run on texts
that all earlier ones let pass. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: A word is a run of characters other than these white space characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Rows of the sample that costs and selectivities are estimated on.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is SQL over the text, as ``text``, and its counts; NULL counts as a pass."""

    name: str
    rejects: str


BASE_RULES = (
    Rule("too few words", "n_words < 10"),
    Rule("repeated passages", "100 * n_repeat_words > 20 * n_words"),
)

RULES = (
    *BASE_RULES,
    Rule("mostly symbols", "5 * n_symbols > n_words"),
    Rule("mostly repeated lines", r"2 * n_dup_lines > regexp_count(text, '(?dm)^[\\x20\\x09\\x0B-\\x0D]*+[^\\x20\\x09-\\x0D]')"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("stuttering", r"5 * regexp_count(text, '(?<![^\\x20\\x09-\\x0D])([^\\x20\\x09-\\x0D]+)[\\x20\\x09-\\x0D]+\\1(?![^\\x20\\x09-\\x0D])') > n_words"),
    Rule("mostly capitals", r"2 * regexp_count(text, '\\p{Lu}') > word_chars"),
)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    ``n_repeat_words`` counts the words covered by windows of five words that
    occur at least twice in the text. Equal windows are found by sorting their
    64-bit hashes inside the row, so no text is spread over rows.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    counted = docs.withColumns({"__words": F.array_remove(F.split(value, SPACE + "+"), ""), "__lines": F.transform(lines, lambda line: F.xxhash64(line))})
    counted = counted.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__hashes": F.transform("__words", lambda word: F.xxhash64(word)),
        }
    ).drop("__words", "__lines")
    # Naming __hashes more than once keeps the optimizer from inlining it into the function that runs per window.
    following = lambda i: [F.get(F.col("__hashes"), i + k) for k in range(1, 5)]
    windows = F.transform("__hashes", lambda word, i: F.xxhash64(word, *following(i)))
    counted = counted.withColumn("__windows", F.slice(windows, 1, F.greatest(F.size("__hashes") - 4, F.lit(0)))).drop("__hashes")
    some = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.sort_array(F.transform("__windows", lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
    counted = counted.withColumn("__sorted", F.when(some, placed)).drop("__windows")
    return counted.withColumn("n_repeat_words", F.coalesce(_covered(F.col("__sorted")), F.lit(0)).cast("long")).drop("__sorted")


def _covered(windows: Column) -> Column:
    """Words that the repeated ones of the sorted (hash, start) windows cover."""

    def repeated(item: Column, i: Column) -> Column:
        same = lambda other: F.coalesce(other["w"] == item["w"], F.lit(False))
        return same(F.get(windows, i - 1)) | same(F.get(windows, i + 1))

    starts = F.sort_array(F.transform(F.filter(windows, repeated), lambda item: item["i"]))
    # Each window adds the words that the one before does not cover; (words, last start) is carried along.
    first = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("at"))
    return F.aggregate(starts, first, lambda a, at: F.struct((a["n"] + F.least(F.lit(5), at - a["at"])).alias("n"), at.alias("at")), lambda a: a["n"])


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling rejections per second, both measured on a stored sample of about ``sample_rows`` texts."""
    rows = docs.count()
    if not rows:
        return list(rules)
    # The sample has its counts at hand, as they are when the cascade runs.
    sampled = text_counts(docs.select("text").sample(min(1.0, sample_rows / rows), seed=7))
    sample = Workspace(docs.sparkSession, "quality-sample").keep(sampled, "rows")

    def run(rejects: str) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(F.expr(rejects)), F.sum(F.length("text"))).first()[0]
        return time.perf_counter() - began, int(hits)

    run("false")
    idle = run("false")[0]
    worth = {}
    for rule in rules:
        seconds, hits = run(rule.rejects)
        worth[rule] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule])


def verdict(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects, NULL if none does; a rule runs only if all before it let the text pass."""
    out = F
    for rule in rules:
        out = out.when(F.coalesce(F.expr(rule.rejects), F.lit(False)), F.lit(rule.name))
    return out.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the counts of its texts, ``base_failed`` and ``kept``.

    Reads the column ``text``; NULL counts as empty and is rejected for its
    lack of words. All input columns stay, but columns named like a count or a
    verdict are replaced.
    """
    replaced = [c for c in docs.columns if c.lower() in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")]
    docs = docs.drop(*replaced)
    ordered = order_rules(docs, rules)
    failed = F.expr(" OR ".join(f"({rule.rejects})" for rule in BASE_RULES))
    # A filter on ``kept`` must not be moved below the counts, which would then be worked out anew for every use. The
    # optimizer moves no filter past a row number, so the verdict reads one.
    counted = text_counts(docs).withColumn("__row", F.monotonically_increasing_id())
    return counted.withColumns({"base_failed": failed, "kept": verdict(ordered).isNull() & (F.col("__row") >= 0)}).drop("__row")


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of the whole documents table."""
    judged = judge(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
