"""Credentials in documents, judged by who else has them.

Three patterns find what looks like a credential: a value assigned to a telling
name, an access key id, a long hexadecimal run. A fourth, looser one finds other
long mixed tokens, which are as often identifiers or sample values. How many
distinct owners and repositories hold the same value tells these apart: a value
copied by many is an example, while one that a single owner has may be live.
Loose candidates are reported only if they are owner-specific.

Everything is DataFrame functions. Positions come from splitting a text at the
matches and adding up the lengths, per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, the group that is the credential, and the fewest characters of it, in order of report.
PATTERNS = (
    ("assign", ASSIGNED, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("opaque", r"[A-Za-z0-9+/_=-]{24,}", 0, 24),
)
LOOSE = "opaque"
# A value held by this many distinct owners is taken for an example,
EXAMPLE_OWNERS = 3
# and so is one in this many repositories, unless a single owner has them all.
EXAMPLE_REPOSITORIES = 10


def _matches(kind: int) -> Column:
    """Per match: the characters since the previous one, its own, the hash of the credential, and whether it counts."""
    name, pattern, group, least = PATTERNS[kind]
    text, regex = F.col("text"), F.lit(pattern)
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def described(match: Column, at: Column) -> Column:
        value = match["value"]
        counts = F.length(value) >= least
        if name == LOOSE:
            counts = counts & value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        return F.struct(
            F.lit(kind).alias("kind"),
            at.alias("at"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["found"]).alias("size"),
            F.sha2(value, 256).alias("value_hash"),
            counts.alias("counts"),
        )

    found = F.filter(F.transform(zipped, described), lambda m: m["size"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,value_hash:string,counts:boolean>>"))


def secret_spans(docs: DataFrame, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """(rows, spans) of ``docs``.

    rows has one row (row_id, doc_id) per document row. spans has one row per
    credential: row_id, kind (position in ``PATTERNS``), start and end in
    characters, value_hash, owners and repositories that hold the value.
    """
    scanned = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).select("row_id", "doc_id", "owner", "repository", F.concat(*map(_matches, range(len(PATTERNS)))).alias("matches")),
        "secret-candidates",
    )
    so_far = Window.partitionBy("row_id", "kind").orderBy("at")
    found = (
        scanned.select("row_id", "owner", "repository", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .where("counts")
    )
    # A loose candidate that touches a span of the other patterns is that span again.
    strict = F.col("kind") != len(PATTERNS) - 1
    in_text = Window.partitionBy("row_id").orderBy("start", "kind")
    before = F.max(F.when(strict, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(strict, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    own = (
        found.withColumn("before", before)
        .withColumn("after", after)
        .where(strict | (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("after"), F.col("end")) >= F.col("end")))
    )
    own = saved(own.select("row_id", "kind", "start", "end", "value_hash", "owner", "repository"), "secret-spans")
    holders = (
        own.groupBy("value_hash", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    spans = own.drop("owner", "repository").join(holders, "value_hash")
    return scanned.select("row_id", "doc_id"), spans


def _listed(chosen: Column) -> Column:
    """``kind:start:end`` of the chosen spans, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in PATTERNS])
    ordered = F.sort_array(F.collect_list(F.when(chosen, F.struct("start", "kind", "end"))))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def scan_documents(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document row with its credentials.

    n_assign, n_access and n_hex count the strict kinds; base_sha256 is the
    SHA-256 of their list and spans lists all kinds. n_example counts the spans
    whose value is widely copied: at least ``EXAMPLE_OWNERS`` owners hold it, or
    more than one owner and ``EXAMPLE_REPOSITORIES`` repositories. n_live counts
    the others; live_repositories is in how many repositories the most frequent
    of these stands, which tells where a leaked credential must be replaced.
    NULL text is empty; a NULL owner or repository counts as one more.
    """
    rows, spans = secret_spans(docs, owner, repository)
    loose = F.col("kind") == len(PATTERNS) - 1
    example = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    told = (
        spans.where(~(loose & example))
        .groupBy("row_id")
        .agg(
            *[F.count_if(F.col("kind") == i).alias(f"n_{name}") for i, (name, *_) in enumerate(PATTERNS) if name != LOOSE],
            _listed(~loose).alias("base"),
            _listed(F.lit(True)).alias("spans"),
            F.count_if(example).alias("n_example"),
            F.count_if(~example).alias("n_live"),
            F.max(F.when(~example, F.col("repositories"))).alias("live_repositories"),
        )
    )
    zero, none = F.lit(0).cast("long"), F.lit("")
    return rows.join(told, "row_id", "left").select(
        "doc_id",
        *[F.coalesce(c, zero).alias(c) for c in ("n_assign", "n_access", "n_hex")],
        F.sha2(F.coalesce("base", none), 256).alias("base_sha256"),
        F.coalesce("spans", none).alias("spans"),
        *[F.coalesce(c, zero).alias(c) for c in ("n_example", "n_live", "live_repositories")],
    )
