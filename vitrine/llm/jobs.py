"""The operators of this package applied to the tables of one folder.

Every job is ``job(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    benchmark_leaks,
    line_templates,
    manifest,
    quality_model,
    quality_rules,
    secret_scan,
    segmentation,
    simhash,
    token_files,
    top_k,
    vector_codes,
)
from vitrine.llm.vectors import whole_vectors
from vitrine.session import new_work_dir, saved
from vitrine.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; its source is the owner, and each document a repository of it."""
    return secret_scan.scan_documents(table(spark, data_dir, "documents"))


def nbest_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentation of every document and the next three, and the MD5 digest of the text its ids decode to."""
    model = segmentation.model_bytes()
    encoded = segmentation.encode_documents(table(spark, data_dir, "documents"), model)
    return encoded.withColumn("decoded_md5", F.md5(segmentation.decoded_text(F.col("ids"), model)))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and describe every document from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and rule verdict of every document."""
    judged = quality_rules.judge_documents(table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, by a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.train(docs, quality_model.graded(table(spark, data_dir, "labels")))
    return quality_model.grade_documents(docs, model)


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree by language, and whether its row still leads to the root.

    To show that a change is found, n_chars is raised by 1 in about every seventh
    document before it is verified.
    """
    docs = table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        "doc_id",
        "lang",
        manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(changed, manifest.leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("changed_leaf"),
    )
    proven = manifest.with_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its squared error and that of its label."""
    vectors = saved(whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024, ("label",)), "whole-vectors")
    codebooks = vector_codes.fit_codebooks(vectors, "vec_id", "embedding")
    components = ",".join(str(x) for book in codebooks for x in book.entries.flat)
    coded = saved(vector_codes.encode_vectors(vectors, codebooks, "embedding"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings of the highest inner product with each one whose vec_id is divisible by 20."""
    vectors = saved(whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64), "whole-vectors")
    return top_k.top_products(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")
