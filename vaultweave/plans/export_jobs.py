"""Exporting the vault to a relational database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.model import VAULT_TABLES, columns
from vaultweave.sources import jdbc
from vaultweave.sources.tables import read_table

# An embedded in-memory database private to this process; pass a real URL in production.
EMBEDDED_URL = "jdbc:derby:memory:vault_{};create=true"


def round_trip(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Append each stored vault table to the database, read it back in parallel, and compare.

    ``same`` is true when the rows read back equal the rows written as a multiset.
    """
    url = url or EMBEDDED_URL.format(uuid.uuid4().hex[:12])
    results = []
    for name in VAULT_TABLES:
        df = read_table(spark, root, name)
        key = columns(name)[0]
        try:
            jdbc.write_table(df, url, name)
        except Exception:
            results.append((name, 0, 0, False))
            continue
        back = jdbc.read_table(spark, url, name, key)
        back = back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
        written, read = df.count(), back.count()
        same = written == read and df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
        results.append((name, written, read, same))
    return spark.createDataFrame(results, "table_name STRING, rows_written BIGINT, rows_read BIGINT, same BOOLEAN")


def vault_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the stored vault tables through an embedded database."""
    return round_trip(spark, root)
