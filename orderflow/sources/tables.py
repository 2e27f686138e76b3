"""Readers for the Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow import schemas


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    return read_table(spark, f"{root.rstrip('/')}/{name}.parquet", schemas.TABLES[name])
