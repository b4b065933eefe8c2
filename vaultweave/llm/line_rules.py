"""Quality rules that look at lines first and at documents second.

Each line is judged alone: too many symbols or doubled exclamation marks (punctuation), menu
separators between short items (navigation), short lines that page templates leave (boilerplate).
Failing lines are removed. A document is rejected when that takes too much of its words, or when
the document as a whole is too short or repeats itself.

Everything is a built-in SQL function, so no row leaves the JVM. Steps that reuse a value go
through ``inline``: a generator keeps the optimizer from repeating the earlier expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
SEPARATOR = r"[|»›•·]"
SHOUT = r"[!?]{2,}"
# Phrases of page templates, in lower case. A longer line than this many words is prose that mentions one.
TEMPLATE_WORDS = 20
BOILERPLATE = [
    "accept all cookies",
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "skip to main content",
    "terms of service",
    "terms of use",
]
# Whole lines that templates fill in: copyright notes, counters, page numbers and links to more.
TEMPLATE_LINE = (
    r"(?im)^[ \t]*(?:(?:©|\(c\)|copyright)[ \t©(c)]*(?:19|20)\d\d\b.*|\d+ (?:comments?|likes?|shares?|views?)"
    r"|page \d+ of \d+|(?:load|read|show) more|(?:next|previous) (?:article|page|post))[ \t.»›]*$"
)
MIN_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
LOST_PERCENT = 40


def _fields(**columns: Column) -> Column:
    """A generator of exactly one row with these columns."""
    return F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()])))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _window_hashes(words: Column) -> Column:
    """Hash of every window of ``WINDOW`` (five) words: pairs first, then pairs of pairs, then the fifth."""

    def pair(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda x, y: F.xxhash64(x, y))

    fours = _bind(pair(words, words, 1), lambda two: pair(two, two, 2))
    return F.slice(pair(fours, words, 4), 1, F.size(words) - WINDOW + 1)


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more, the first time included."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _bind(
            ranked,
            lambda r: F.filter(
                r,
                lambda x, k: F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twins, lambda x: x["i"]))
        return _bind(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    windows = _bind(F.transform(words, lambda w: F.xxhash64(w)), _window_hashes)
    counted = _bind(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
    )
    return F.when(F.size(words) < WINDOW + 1, F.lit(0).cast("long")).otherwise(counted)


def _has_boilerplate(text: Column) -> Column:
    phrases = _bind(F.lower(text), lambda low: reduce(or_, [low.contains(phrase) for phrase in BOILERPLATE]))
    return phrases | text.rlike(TEMPLATE_LINE)


def line_fault(line: Column) -> Column:
    """Name of the first rule that a line fails, or null."""

    def judge(words: Column) -> Column:
        return (
            F.when(F.regexp_count(line, F.lit(SEPARATOR)) * 4 > words, "navigation")
            .when(F.regexp_count(line, F.lit(SYMBOL)) * 2 > words, "punctuation")
            .when(F.regexp_count(line, F.lit(SHOUT)) * 4 > words, "punctuation")
            .when((words <= TEMPLATE_WORDS) & _has_boilerplate(line), "boilerplate")
        )

    return _bind(F.size(F.split(F.trim(line), SPACE + "+")), judge)


def rate(docs: DataFrame, text: str = "text", out: str = "rating") -> DataFrame:
    """``docs`` with one more column, the struct ``out``, for every row.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    lost_chars (code points of words in removed lines) and cleaned (the text without them).

    A null or empty text has no words, so it is not kept. An input column called like ``out`` is
    replaced; all others stay as they are, whatever their names. Repeated rows are rated alike.
    """
    kept_columns = [c for c in docs.columns if c.lower() != out.lower()]
    # The input travels as one struct, so no name of its own can clash with the names used here.
    rows = docs.select(F.struct(*[docs[c] for c in kept_columns]).alias("row"), F.coalesce(docs[text], F.lit("")).alias("t"))
    split = rows.select(
        "row",
        "t",
        _fields(pieces=F.split("t", SPACE), lines=F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))),
    )
    measured = split.select(
        "row",
        "t",
        _fields(
            word_chars=(F.length("t") - F.size("pieces") + 1).cast("long"),
            n_symbols=F.regexp_count("t", F.lit(SYMBOL)).cast("long"),
            n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            words=F.array_remove("pieces", ""),
            # Most texts hold nothing that a line could fail for; one look at the whole text tells.
            faulty=F.when(
                F.col("t").rlike(f"{SYMBOL}|{SEPARATOR}|{SHOUT}") | _has_boilerplate(F.col("t")),
                F.filter("lines", lambda x: line_fault(x).isNotNull()),
            ).otherwise(F.array().cast("array<string>")),
        ),
    )
    n_words = F.size("words").cast("long")
    counted = measured.select(
        "row",
        "word_chars",
        _fields(
            n_words=n_words,
            n_symbols=F.col("n_symbols"),
            n_dup_lines=F.col("n_dup_lines"),
            n_repeat_words=repeated_words(F.col("words")),
            lost_chars=F.length(F.regexp_replace(F.concat_ws("", "faulty"), SPACE, "")).cast("long"),
            cleaned=F.when(F.size("faulty") == 0, F.col("t")).otherwise(
                F.concat_ws("\n", F.filter(F.split("t", "\n"), lambda x: line_fault(x).isNull()))
            ),
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEATED_PERCENT)
    kept = ~failed & (F.col("lost_chars") * 100 <= F.col("word_chars") * LOST_PERCENT)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rating = F.struct(*names, failed.alias("base_failed"), kept.alias("kept"), "lost_chars", "cleaned")
    return counted.select("row.*", rating.alias(out))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base verdict and final verdict for every document."""
    rated = rate(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"]
    return rated.select("doc_id", *[f"rating.{n}" for n in names])
