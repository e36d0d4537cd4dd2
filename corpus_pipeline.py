"""Training corpus from raw documents: each stage filters or rewrites what the one before kept.

``run(spark, data_dir)`` applies ``STAGES`` in order to the documents table. A
stage is ``stage(spark, docs, data_dir)``; its result is written as Parquet and
read again as the next one's documents. All but the last keep the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import benchmark_leaks, line_templates, quality_model, segmentation, simhash
from vitrine.llm.jobs import table
from vitrine.session import saved


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality, by a model fitted on the labels table."""
    return quality_model.keep_good(docs, table(spark, data_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without recurring lines. One that consisted of such lines alone is left out."""
    cleaned = line_templates.drop_recurring_lines(docs, counted_as="__dropped_lines")
    emptied = (F.col("__dropped_lines") > 0) & ~F.col("text").rlike(r"\S")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).drop("__dropped_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return benchmark_leaks.without_leaks(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids: the tokenizer's own (merged_ids), and the best segmentations by score."""
    return segmentation.encode_documents(docs, segmentation.model_bytes(), merged=True)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the documents table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
