"""Scanning the declared source tables.

``read_table`` reads one table with its declared schema; ``distinct_rows``
removes exact repeats.  Removing repeats by the table's copy key (the
columns whose equality implies the whole row is equal) gives the same rows
as ``distinct()`` while hashing only the key columns, and the aggregate
de-duplicates map-side before the shuffle, so a key carrying a large share
of all copies is collapsed inside each input task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import COPY_KEYS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_checked: set[tuple[str, str, str]] = set()


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or has it in another type."""


def enforce_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a table lacks a declared column or stores it with another type."""
    actual = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    declared = SCHEMAS[name].fields
    missing = [f.name for f in declared if f.name not in actual]
    wrong = [f.name for f in declared if f.name in actual and not same_type(actual[f.name], f.dataType)]
    if missing or wrong:
        raise SchemaMismatch(f"{name}: missing columns {missing}, wrong types {wrong}")


def same_type(stored: T.DataType, declared: T.DataType) -> bool:
    """Equal types; whether stored times count as zone-less is the session's setting."""
    times = (T.TimestampType, T.TimestampNTZType)
    return stored == declared or isinstance(stored, times) and isinstance(declared, times)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema, which the stored one must match.

    A table is checked when an application first reads it; looking at the files each time would take longer
    than planning many of the jobs.
    """
    seen = (spark.sparkContext.applicationId, root, name)
    if seen not in _checked:
        enforce_schema(spark, root, name)
        _checked.add(seen)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeats of a source table's rows."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


class Sources:
    """Lazily scanned source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def distinct(self, name: str) -> DataFrame:
        return distinct_rows(self.raw(name), name)
