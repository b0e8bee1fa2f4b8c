"""Declared sink tables and positional inserts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def declare_table(spark: SparkSession, name: str, columns: str, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str:
    """Create an external table ``name`` with ``columns`` (DDL) stored at ``path``.

    The name gets a unique suffix so concurrent runs do not collide; the full
    name is returned.
    """
    full = f"{re.sub(r'[^A-Za-z0-9_]', '_', name)}_{uuid.uuid4().hex[:12]}"
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {fmt}{opts} LOCATION '{path}'")
    return full


def _quote(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` matching columns by position, not by name, and wait."""
    df.write.insertInto(table, overwrite=overwrite)
