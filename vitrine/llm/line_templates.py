"""Lines that recur across documents, found by their log template.

As in log parsing with a tree of fixed depth, a line is led by its number of
tokens and its first tokens to a leaf. Fields that hold digits and the name in a
byline are variable everywhere. Short lines share a template if nothing else
differs. In longer ones other words may vary too:

* a word is fixed if enough lines of the leaf have it at its place, and lines
  with the same fixed words share a template, if these make up enough of the line;
* a line that equals a recurring template in enough places belongs to it;
* the lines then left are compared with each other, so that a small group is
  found however many lines its leaf has.

Everything is DataFrame functions. Only leaves with enough lines are looked into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.rows import broadcast_if_few, column, computed_once
from vitrine.session import saved

# Fewer would bring ever more lines together by chance as a corpus grows.
LEADING_TOKENS = 4
# From so many tokens on, words that aren't fields may vary as well.
LONG_LINE = 12
# A long line agrees with its template in this percentage of the tokens after the leading ones.
EQUAL_PCT = 60
# A fixed word stands at its place in one of so many lines of the leaf at least.
FIXED_AMONG = 50
IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
VARIABLE_FIELD = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
# The name after "by": up to four capitalised words, initials and particles among them.
BYLINE_NAME = r"([Bb]y|BY)(?<![^ ]..):? \p{Lu}[^ ,;|]*(?: (?:(?:de|da|di|van|von|der|la|le|bin|al) )*\p{Lu}[^ ,;|]*){1,3}"
# A line of more words is a passage of its own: it recurs as soon as a second document has it.
PASSAGE_WORDS = 50
# Stands for a variable word in a template.
ANY = 0
# A line: its document, told apart by the text too, and its position there.
LINE = ("doc_id", "text_hash", "at")


def _lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Every line with a word: its leaf, the hash of its form, the number of documents it needs to recur, and long forms.

    A line's form has single spaces and 0 in place of its variable fields.
    """
    key = (F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    lines = docs.where("text IS NOT NULL").select(*key, F.posexplode(F.split("text", "\\n")).alias("at", "line"))
    spaced = F.trim(F.regexp_replace("line", IRREGULAR_SPACE, " "))
    named = computed_once(lines.select(*LINE, F.regexp_replace(spaced, BYLINE_NAME, "$1 0").alias("form")))
    fields = F.when(F.col("form").rlike("[0-9]"), F.regexp_replace("form", VARIABLE_FIELD, "0")).otherwise(F.col("form"))
    formed = computed_once(named.select(*LINE, fields.alias("form")))
    sized = computed_once(formed.select(*LINE, "form", F.size(F.split("form", " ")).alias("size")))
    return sized.where("form != ''").select(
        *LINE,
        F.xxhash64("size", F.substring_index("form", " ", LEADING_TOKENS)).alias("leaf"),
        F.xxhash64("form").alias("template"),
        F.when(F.col("size") > PASSAGE_WORDS, min(2, min_documents)).otherwise(min_documents).alias("needed"),
        F.when(F.col("size") >= LONG_LINE, F.col("form")).alias("form"),
    )


def _often(lines: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that as many lines have as one of them needs documents.

    They are few, so that lines can usually be joined with them without a shuffle.
    """
    counted = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("needed").alias("least"))
    return broadcast_if_few(saved(counted.where("n >= least").select(key), "line-frequent"))


def _recurring(lines: DataFrame) -> DataFrame:
    """(template, first): templates found in as many documents as needed, with their first line."""
    by_document = (
        lines.join(_often(lines, "template"), "template", "left_semi")
        .groupBy("template", "needed", "doc_id", "text_hash")
        .agg(F.min("at").alias("at"))
    )
    found = by_document.groupBy("template", "needed").agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct(*LINE)).alias("first"))
    return broadcast_if_few(saved(found.where("documents >= needed").select("template", "first"), "line-templates"))


def _but_first(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """The lines of ``recurring`` templates without the first of each."""
    return lines.join(recurring, "template").where(F.struct(*LINE) != F.col("first")).select(*LINE)


def _compared(words: Column) -> Column:
    """The words that decide whether a line agrees with a template: all but the leading ones."""
    return F.slice(words, LEADING_TOKENS + 1, F.size(words))


def _agree(words: Column, template: Column) -> Column:
    same = F.zip_with(_compared(words), _compared(template), lambda word, fixed: (word == fixed).cast("int"))
    equal = F.aggregate(same, F.lit(0), lambda total, one: total + one)
    return equal * 100 >= (F.size(words) - LEADING_TOKENS) * EQUAL_PCT


def _with_fixed_words(lines: DataFrame) -> DataFrame:
    """Long ``lines`` that agree with the fixed words of their leaf, with these as ``pattern`` and its hash as ``template``.

    A word that isn't fixed gives way to the one that most lines have at its
    place, so that a changed word doesn't hide the template; where no word is
    fixed, the place is variable.
    """
    sizes = lines.groupBy("leaf").agg(F.greatest(F.max("needed"), F.ceil(F.count(F.lit(1)) / FIXED_AMONG)).alias("least"))
    sizes = broadcast_if_few(saved(sizes, "line-leaves"))
    places = lines.select("leaf", F.posexplode("words").alias("place", "word"))
    counted = places.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n")).join(sizes, "leaf")
    often = F.when(F.col("n") >= F.col("least"), F.struct((-F.col("n")).alias("n"), "word"))
    by_place = counted.groupBy("leaf", "place").agg(F.array_sort(F.collect_list(often)).getField("word").alias("fixed"))
    fixed = by_place.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "fixed"))).getField("fixed").alias("fixed"))
    pattern = F.zip_with(
        "words",
        "fixed",
        lambda word, known: F.when(F.array_contains(known, word), word).otherwise(F.coalesce(F.get(known, F.lit(0)), F.lit(ANY))),
    )
    parsed = computed_once(lines.join(fixed, "leaf").select(*LINE, "leaf", "needed", "words", pattern.alias("pattern")))
    agreeing = parsed.where(_agree(F.col("words"), F.col("pattern"))).drop("words")
    return agreeing.withColumn("template", F.xxhash64("leaf", "pattern"))


def _signature(words: Column) -> Column:
    """The words of which a line and any template it agrees with share one at least.

    Both have as many words, and to agree, no more than so many may differ. So in
    any one order of places and words, one of the first so many and one more is
    equal. Ordering by hash spreads lines over different words.
    """
    placed = F.transform(_compared(words), lambda word, place: F.xxhash64(place, word))
    compared = F.size(words) - LEADING_TOKENS
    return F.slice(F.array_sort(placed), 1, compared - F.ceil(compared * EQUAL_PCT / 100).cast("int") + 1)


def _similar(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Long ``lines`` that agree with one of ``templates`` (leaf, pattern, pattern_id).

    Pairs are found by ids; the words of a line are only fetched once for each of its pairs.
    """
    asked = lines.select("leaf", "template", F.explode(_signature(F.col("words"))).alias("shared"))
    signed = templates.select("leaf", "pattern_id", F.explode(_signature(F.col("pattern"))).alias("shared"))
    pairs = broadcast_if_few(saved(asked.join(signed, ["leaf", "shared"]).select("template", "pattern_id").distinct(), "line-pairs"))
    return (
        lines.select(*LINE, "template", "words")
        .join(pairs, "template")
        .join(templates.select("pattern_id", "pattern"), "pattern_id")
        .where(_agree(F.col("words"), F.col("pattern")))
        .select(*LINE)
    )


def _linked(lines: DataFrame) -> DataFrame:
    """Long ``lines`` once for each line of their leaf that they agree with, whose form is then their ``template``.

    Lines that agree share one of their rarest words at its place, by the same
    count as in ``_signature``. Most of these stand in no other line, so common
    words bring no pairs together.
    """
    forms = saved(lines.dropDuplicates(["template"]).select("template", "leaf", "words"), "line-forms")
    size = F.size("words") - LEADING_TOKENS
    rarest = (size - F.ceil(size * EQUAL_PCT / 100) + 1).alias("rarest")
    places = forms.select("template", "leaf", rarest, F.posexplode(_compared(F.col("words"))).alias("place", "word"))
    counted = places.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    order = F.row_number().over(Window.partitionBy("template").orderBy("n", "place", "word"))
    ranked = places.join(counted, ["leaf", "place", "word"]).withColumn("order", order)
    shared = saved(ranked.where("order <= rarest AND n > 1").select("leaf", "place", "word", "template"), "line-shared")
    others = shared.withColumnRenamed("template", "other")
    pairs = shared.join(others, ["leaf", "place", "word"]).where("template < other").select("template", "other").distinct()
    linked = saved(
        pairs.join(forms.select("template", "words"), "template")
        .join(forms.select(F.col("template").alias("other"), F.col("words").alias("other_words")), "other")
        .where(_agree(F.col("words"), F.col("other_words")))
        .select("template", "other"),
        "line-links",
    )
    both = linked.union(linked.select("other", "template"))
    links = both.union(both.select("template", "template")).distinct()
    return lines.select(*LINE, "needed", F.col("template").alias("other")).join(links, "other").drop("other")


def recurring_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """(doc_id, text_hash, at): lines to drop, by their position in the text.

    A template recurs if it is found in at least ``min_documents`` documents, and
    one of more than ``PASSAGE_WORDS`` words if it is found in two. Its first
    line, by doc_id and position, is not in the result, so every passage stays
    in the corpus once.
    """
    lines = saved(_lines(docs, min_documents), "lines")
    equal = _recurring(lines)
    # Of a long recurring line, one copy is compared with the other long lines of its leaf.
    is_first, known = F.col("first") == F.struct(*LINE), F.col("first").isNotNull()
    places = lines.where("form IS NOT NULL").select(*LINE, "leaf", "template", "needed")
    distinct = places.join(equal, "template", "left").where(F.col("first").isNull() | is_first)
    leaves = _often(distinct.withColumn("needed", F.when(known, 2).otherwise(F.col("needed"))), "leaf")
    words = F.transform(F.split("form", " "), lambda word: F.hash(word)).alias("words")
    held = saved(
        lines.where("form IS NOT NULL")
        .join(leaves, "leaf", "left_semi")
        .join(equal, "template", "left")
        .where(F.col("first").isNull() | is_first)
        .select(*LINE, "leaf", "template", "needed", known.alias("known"), words),
        "line-words",
    )
    others = held.where("NOT known")
    parsed = saved(_with_fixed_words(others), "line-patterns")
    varied = _recurring(parsed)
    of_template = parsed.join(varied, "template")
    patterns = of_template.where(is_first).select("leaf", "pattern", "template")
    placed = broadcast_if_few(saved(of_template.select(*LINE), "line-places"))
    unplaced = others.join(placed, [*LINE], "left_anti")
    templates = patterns.union(held.where("known").select("leaf", "words", "template")).withColumnRenamed("template", "pattern_id")
    similar = saved(_similar(unplaced, templates), "line-similar")
    linked = _linked(unplaced.join(similar, [*LINE], "left_anti"))
    found = [_but_first(lines, equal), _but_first(parsed, varied), similar, _but_first(linked, _recurring(linked))]
    return reduce(DataFrame.union, found).distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, counted_as: str = "n_dropped_lines") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; all other columns and rows stay as they are.

    Adds the number of these lines as ``counted_as``, in place of a column of
    that name. NULL texts stay NULL. A text may lose all its lines and is then
    empty. Rows with the same doc_id and text are one document and are treated
    alike.
    """
    dropped = (
        recurring_lines(docs, min_documents)
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash"))
        .agg(F.collect_list("at").alias("__dropped"))
    )
    dropped = broadcast_if_few(saved(dropped, "line-places"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_hash"))
    marked = docs.join(dropped, same, "left").withColumn("__lines", F.when(F.col("__dropped").isNotNull(), F.split("text", "\n")))
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    left = F.array_join(F.transform(places, lambda at: F.get(F.col("__lines"), at)), "\n")
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(left).alias("text")
    n_dropped = F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).alias(counted_as)
    kept = [text if c == "text" else column(c) for c in docs.columns if c != counted_as]
    return computed_once(marked.select(*kept, n_dropped))
