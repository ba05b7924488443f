"""Ad hoc SQL over the raw and derived ride tables under stable names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import configure


def register_tables(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> list[str]:
    """Register each path as a temporary view under its name."""
    configure(spark)
    for name, path in tables.items():
        reader = spark.read.format(fmt)
        if fmt == "parquet":
            reader = reader.option("mergeSchema", "true")
        reader.load(path).createOrReplaceTempView(name)
    return sorted(tables)


DERIVED_TABLES = ("enriched_rides", "city_metrics", "hourly_patterns", "driver_metrics")


def derived_tables(output_root: str) -> dict[str, str]:
    """Stable names for the tables a metrics refresh writes under ``output_root``."""
    return {name: f"{output_root.rstrip('/')}/{name}" for name in DERIVED_TABLES}


def run_sql(spark: SparkSession, tables: dict[str, str], query: str, fmt: str = "parquet") -> DataFrame:
    """Register the tables, then run one SQL statement over them."""
    register_tables(spark, tables, fmt)
    return spark.sql(query)
