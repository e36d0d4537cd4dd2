r"""CSV report folders, one folder per term, that read back exactly.

Fields are quoted RFC-4180 style (quotes doubled), white space is never
trimmed, NULL is written as the marker \N while an empty string is a quoted
empty field, and timestamps keep microseconds and their UTC offset. Text that
begins with a backslash is written with one more, so none equals the marker.
A folder is named by the SHA-256 of its term, which fits any file system
whatever the term holds; the term itself is a column of the files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKER = "\\N"

# The number of the task that wrote a file, in its name.
TASK_OF_FILE = re.compile(r"part-(\d+)-[^/]*$")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _replaced_texts(schema: StructType, pattern: str, replacement: str) -> dict[str, Column]:
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return {name: F.regexp_replace(name, pattern, replacement) for name in texts}


def dealt_by_term(rows: DataFrame, order: list, copies_share: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` in ranges of (term, order); of copies, which are equal in the columns ``copies_share``, one stays.

    If these columns include the term and those of ``order``, copies meet in the
    same range, so long names and links are shuffled once.
    """
    dealt = rows.repartitionByRange("term", *order)
    return dealt.dropDuplicates(list(copies_share)) if copies_share else dealt


def write_term_report(rows: DataFrame, path: str, order: list, copies_share: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as one CSV folder per term, each sorted by ``order``, without copies (see ``dealt_by_term``).

    The rows are range-partitioned by (term, order) before writing, so a busy
    term is spread over several tasks whose files, in name order, follow the
    sort order; no term is gathered in one task.
    """
    escaped = _replaced_texts(rows.schema, r"\A\\", r"\\\\")
    named = dealt_by_term(rows, order, copies_share).withColumns({"term_sha256": F.sha2("term", 256), **escaped})
    written = named.sortWithinPartitions("term_sha256", *order)
    written.write.options(**CSV_OPTIONS).partitionBy("term_sha256").mode("overwrite").csv(path)


def read_term_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder back; ``schema`` has the columns in the order they were written."""
    return _report_files(spark, path, schema).select(*schema.names)


def read_sorted_term_report(spark: SparkSession, path: str, schema: StructType, order: list) -> DataFrame:
    """Read a report folder back, sorted by term and ``order``, which must be the order it was written in.

    Each writing task had one range of the sorted rows, and its number is in the
    names of its files. The rows of a task are brought together by that number,
    so the files are read once; ``orderBy`` would first read them to find ranges.
    """
    files = _report_files(spark, path, schema)
    tasks = 1 + max((int(TASK_OF_FILE.search(name)[1]) for name in files.inputFiles()), default=0)
    task = F.regexp_extract("_metadata.file_name", TASK_OF_FILE.pattern, 1).cast("int")
    ranges = files.select(*schema.names, task.alias("_task")).repartitionById(tasks, "_task")
    return ranges.drop("_task").sortWithinPartitions("term", *order)


def _report_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    opts = dict(CSV_OPTIONS, multiLine="true", emptyValue="")
    rows = spark.read.options(**opts).schema(schema).csv(path)
    return rows.withColumns(_replaced_texts(schema, r"\A\\\\", r"\\"))
