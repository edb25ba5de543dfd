"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reads are lazy; selecting columns and filtering afterwards lets Spark prune
columns and push predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_COLUMNS = [
    "data_source", "commission_year", "commission_month", "revenue_date", "sales_rep",
    "product_line", "sales_actual", "rev_actual", "row_hash",
]

INCOMING_COLUMNS = ["batch_id", "loaded_at"] + FACT_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A stored table, whole or projected to ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessors for the tables under one base folder.

    ``overrides`` replaces named tables with given DataFrames, for instance
    the statement cells of one streaming micro-batch.
    """

    def __init__(self, spark: SparkSession, base: str, **overrides: DataFrame):
        self.spark = spark
        self.base = base
        self._overrides = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.base, name)

    def facts(self) -> DataFrame:
        return self.fact_lines.select(*FACT_COLUMNS)

    def incoming(self) -> DataFrame:
        return self.incoming_lines.select(*INCOMING_COLUMNS)
