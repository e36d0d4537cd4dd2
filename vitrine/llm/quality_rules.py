"""Rule-based text quality: a table of thresholds compiled into one projection.

Every measure is a built-in function of the text, so the scan, the measures and
the verdict run inside Spark's own operators, and rules can be added or changed
as rows of ``RULES``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import computed_once

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Words in a repeated passage, at least.
WINDOW = 5
# The most frequent function words of a language. Texts in other languages are not judged by them.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he at from this are or an have but which they",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine in es an als auch er sie war hat",
    "fr": "de la le et les à un une du en que est pour qui dans par sur pas des il ne se ce au plus son avec sont",
    "es": "de la el y en que a los se del las un por con no una su para es al lo como más o pero sus le ha este",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``value``, a SQL expression over the measures, lies within the limits; NULL passes."""

    name: str
    value: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", high=0.3),
    Rule("stop_words", "if(n_words >= 20, n_stop_words / n_words, NULL)", low=0.03),
    Rule("upper_case", "n_upper / word_chars", high=0.4),
    Rule("duplicate_lines", "n_dup_lines / n_lines", high=0.5),
    Rule("marked_lines", "n_marked_lines / n_lines", high=0.9),
)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _stop_words(language: Column, words: Column) -> Column:
    """How many of the words are stop words of the language; NULL for a language without a list."""

    def counted(known: list[str]) -> Column:
        return F.size(F.filter(words, lambda w: w.isin(known)))

    return F.coalesce(*[F.when(language == name, counted(known.split())) for name, known in STOP_WORDS.items()]).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures that rules may use, all long, per document.

    n_stop_words is NULL where the column lang, if there is one, names no
    language of ``STOP_WORDS``.

    n_repeat_words counts the words that stand in a window of ``WINDOW`` words
    found more than once in the text. Windows are compared by 64-bit hash: in
    order of hash the repeated ones are neighbours, and in order of position
    each of them covers the words up to the next. Only texts that have repeated
    windows are sorted.
    """
    words, lines = F.col("words"), F.col("lines")
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    split = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), language.cast("string").alias("language")
    ).select(
        "doc_id",
        "text",
        "language",
        F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "words",
        F.size(words).cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        _stop_words(F.col("language"), words).alias("n_stop_words"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]|(\.\.\.|…)\s*$"))).cast("long").alias("n_marked_lines"),
    )
    measures = [c for c in counted.columns if c != "words"]
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])),
        1,
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    hashed = counted.select(*measures, windows.alias("windows"))
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(*measures, F.when(repeats, by_hash).alias("by_hash"))

    def place(window: Column, at: Column) -> Column:
        last = F.get(F.col("by_hash"), F.greatest(at - 1, F.lit(0)))
        twice = ((at > 0) & (last["h"] == window["h"])) | (F.get(F.col("by_hash"), at + 1)["h"] == window["h"])
        return F.when(twice, window["i"])

    places = F.sort_array(F.filter(F.transform("by_hash", place), lambda at: at.isNotNull()))
    placed = ordered.select(*measures, places.alias("places"))
    covers = F.transform("places", lambda at, k: F.coalesce(F.least(F.get(F.col("places"), k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return computed_once(placed.select(*measures, F.coalesce(_sum(covers), F.lit(0).cast("long")).alias("n_repeat_words")))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures breaks, in the order of the table."""
    checks = []
    for rule in rules:
        value, broken = F.expr(rule.value), F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its measures, base_failed, the names of the failed rules, and kept.

    base_failed holds for fewer than 10 words, or if more than a fifth of the
    words repeat a passage. A document is kept if it passes that and every rule.
    NULL texts have no words.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = F.when(F.col("n_words") > 0, failed_rules(rules)).otherwise(F.array().cast("array<string>"))
    return (
        measured(docs)
        .select("*", base_failed.alias("base_failed"), failed.alias("failed_rules"))
        .select("*", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))
    )
