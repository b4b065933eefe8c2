"""Key-existence joins against stored tables.

``insert_if_absent`` keeps candidate rows whose key is not stored. The stored table grows with every load, the
candidates do not. So the stored keys are first reduced to those that occur among the candidates: a semi join whose
small side Spark can broadcast, or turn into a Bloom filter on the stored table's scan. Only what is left meets
the candidates in the anti join. No row count is taken beforehand; Catalyst and adaptive execution choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_if_absent(candidates: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate rows whose key is not in ``stored``; stored rows are never changed."""
    held = stored.select(*keys).join(candidates.select(*keys), keys, "left_semi")
    return candidates.join(held, keys, "left_anti")
