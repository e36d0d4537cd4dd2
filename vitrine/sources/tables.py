"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema; nothing is inferred."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a layer folder written by this library (bronze, silver, gold, ledger, outbox)."""
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def bronze(self) -> DataFrame:
        return self._read("bronze_offers")

    def cards(self) -> DataFrame:
        return self._read("card_captures")

    def pages(self) -> DataFrame:
        return self._read("page_captures")

    def json_snapshots(self) -> DataFrame:
        return self._read("json_snapshots")

    def own_prices(self) -> DataFrame:
        return self._read("own_prices")

    def reviews(self) -> DataFrame:
        return self._read("offer_reviews")

    def search_terms(self) -> DataFrame:
        return self._read("search_terms")

    def stores(self) -> DataFrame:
        return self._read("store_profiles")


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a layer still kept in a relational database, in parallel ranges of a numeric column.

    ``partition_column`` (for example the offer id) is split into
    ``num_partitions`` ranges between the bounds, one query per range, so no
    single connection streams the whole table. Columns are then cast to the
    declared schema. The JDBC driver for the database must be on the classpath.
    """
    from pyspark.sql import functions as F

    raw = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
