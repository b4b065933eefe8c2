"""Vault tables in a relational database over JDBC.

Tables are appended (created when absent) and read back in parallel: the read is split
into one range per leading hex digit of the table's hash key, plus one for anything else,
so every executor reads a slice and no numeric key is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEX = "0123456789abcdef"


def key_ranges(key: str) -> list[str]:
    """WHERE clauses that split a table by the first character of its hash key, covering all rows.

    The key is quoted as Spark quotes column names when it creates the table, and its first
    character is cast to a short text so the comparison also works on large-object text.
    """
    first = f'CAST(SUBSTR("{key}", 1, 1) AS VARCHAR(1))'
    ranges = [f"{first} = '{h}'" for h in HEX]
    listed = ", ".join(f"'{h}'" for h in HEX)
    ranges.append(f'("{key}" IS NULL OR {first} NOT IN ({listed}))')
    return ranges


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table, creating it with matching column types if absent."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> DataFrame:
    """Read a database table back in parallel ranges of its hash key, times without zone."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=key_ranges(key), properties=props)
