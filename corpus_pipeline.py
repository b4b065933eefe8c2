"""Prepares a corpus for training: clean, deduplicate, decontaminate, encode.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table. Each stage sees what the one
before it kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import decontaminate, line_rules, near_copies, pieces, repeats
from vaultweave.session import new_run_folder


def _with_text(docs: DataFrame, columns: list[str], text) -> DataFrame:
    """These columns of ``docs`` with another text, and its length where they have one."""
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {})
    return docs.select(*[changed[c].alias(c) if c in changed else docs[c] for c in columns])


def _new_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_" + max(docs.columns, key=len)


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that fail a rule, and documents that are rejected."""
    new = _new_name(docs)
    return _with_text(line_rules.rate(docs, out=new).where(F.col(new)["kept"]), docs.columns, F.col(new)["cleaned"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    first = near_copies.near_copies(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that occur more than once, and documents of which nothing is left."""
    new = _new_name(docs)
    left = repeats.remove_repeats(docs, as_text=True, out=new).where(F.col(new)["kept"].rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(left, docs.columns, F.col(new)["kept"])


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    leaks = decontaminate.find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's SentencePiece ids."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The prepared corpus: the columns of ``documents`` and ``ids``."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
