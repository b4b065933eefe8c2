"""Finds secrets in texts: keys and passwords by their usual form, and any other string that looks random.

A battery of tests judges every unbroken string of 16 or more letters, digits and ``+/_-``. Its encoding is the
smallest alphabet that holds all its symbols. A random string of that alphabet passes three tests: its symbols
are uniform (chi-squared), kinds of symbol follow each other in runs of the expected number, and neighbours
do not correlate. Short words may pass as well, so passing is not enough: how unlikely are so few repeated symbols and so
many changes of kind in written language? These p-values are compared among strings of similar length over
the whole corpus (Benjamini-Hochberg), so a fixed small share of the strings reported may be false at
every length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.session import new_run_folder

FALSE_SHARE = 0.01
# Standard deviations that a random string may be off in each test.
LIMIT = 3.5
# How often two letters of a written text are equal, how often three are, and how often the kind of symbol changes.
PAIRS, TRIPLES, CHANGES = 0.0655, 0.0054, 0.25
# Bins of p-values: each is 10**(1/8) times smaller than the last.
PER_DECADE, LAST_BIN = 8, 2400

# In each, the last group is what must have the given length.
_ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS_KEY = re.compile(r"(AKIA[A-Z0-9]+)")
_HEX = re.compile(r"([0-9a-f]{16,})")
FORMS = {"assign": (_ASSIGNED, 12), "access": (_ACCESS_KEY, 18), "hex": (_HEX, 16)}
RANDOM = "random"
_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (
    _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER,
    _UPPER,
    "234567" + _UPPER,
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _LOWER + _UPPER,
    _DIGITS + _LOWER + _UPPER,
    _DIGITS + _LOWER + _UPPER + "+/",
    _DIGITS + _LOWER + _UPPER + "_-",
    _DIGITS + _LOWER + _UPPER + "+/_-",
)
_KIND = np.full(128, 3)
for _k, _symbols in enumerate((_DIGITS, _LOWER, _UPPER)):
    _KIND[list(_symbols.encode())] = _k
_SPAN = "array<struct<kind:string,start:long,end:long>>"


def _alphabets() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each alphabet its members, its size, each symbol's place in it, and each symbol's group for the runs test.

    Groups are kinds of symbol, or the two halves of an alphabet that has only one kind.
    """
    member, place, group = np.zeros((len(ALPHABETS), 128), dtype=bool), np.zeros((len(ALPHABETS), 128)), np.zeros((len(ALPHABETS), 128), dtype=int)
    for k, symbols in enumerate(ALPHABETS):
        codes = np.frombuffer(symbols.encode(), dtype=np.uint8)
        member[k, codes] = True
        place[k, codes] = np.arange(len(codes))
        kinds = _KIND[codes]
        group[k, codes] = kinds if len(set(kinds)) > 1 else np.arange(len(codes)) * 2 // len(codes)
    return member, member.sum(axis=1), place, group


_MEMBER, _SIZE, _PLACE, _GROUP = _alphabets()
_STAY = np.array([sum((np.bincount(_GROUP[k][_MEMBER[k]]) / _SIZE[k]) ** 2) for k in range(len(ALPHABETS))])


def battery(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string passes as random, and how likely written language has such a string (an upper bound)."""
    data = np.frombuffer("".join(strings).encode("ascii"), dtype=np.uint8)
    n = np.array([len(s) for s in strings])
    ends = np.cumsum(n)
    starts, owner = ends - n, np.repeat(np.arange(len(n)), n)
    counts = np.bincount(owner * 128 + data, minlength=len(n) * 128).reshape(len(n), 128)
    code = np.argmax(~((counts > 0) @ ~_MEMBER.T), axis=1)
    size = _SIZE[code]

    squares = (counts**2).sum(axis=1)
    chi = size / n * squares - n
    uniform = (chi - (size - 1)) / np.sqrt(2 * (size - 1) * (n - 1) / n)

    group, kind = _GROUP[code[owner], data], _KIND[data]
    inner = np.ones(len(data), dtype=bool)
    inner[starts] = False
    turns = inner & (group != np.roll(group, 1))
    turns = np.add.reduceat(turns, starts)
    often = 1 - _STAY[code]
    runs = (turns - (n - 1) * often) / np.sqrt((n - 1) * often * (1 - often))

    place = _PLACE[code[owner], data] - np.repeat((size - 1) / 2, n)
    serial = np.add.reduceat(np.where(inner, place * np.roll(place, 1), 0), starts) / np.sqrt(n - 1) / ((size**2 - 1) / 12)
    passes = (uniform <= LIMIT) & (np.abs(runs) <= LIMIT) & (np.abs(serial) <= LIMIT)

    # In written language more symbols are equal, and their kind changes less often.
    pairs, expected = (squares - n) / 2, n * (n - 1) / 2 * np.maximum(PAIRS, 1.7 / size)
    spread = expected + n * (n - 1) * (n - 2.0) * np.maximum(TRIPLES - PAIRS**2, 0.8 / size**2)
    few_equal = np.exp(-np.maximum(expected - pairs, 0) ** 2 / (2 * spread))
    changed = np.add.reduceat(inner & (kind != np.roll(kind, 1)), starts) / (n - 1)
    x = np.clip(changed, CHANGES, 1 - 1e-12)
    many_changes = np.exp(-(n - 1) * (x * np.log(x / CHANGES) + (1 - x) * np.log((1 - x) / (1 - CHANGES))))
    both = np.maximum(few_equal * many_changes, 1e-300)
    return passes, both * (1 - np.log(both))


def _formed(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the secrets that have a usual form, in order of start, then of ``FORMS``."""
    found = []
    for rank, (kind, (form, least)) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in form.finditer(text) if m.end(1) - m.start(1) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Secrets by form, and all strings tested with their length class and p-value's bin (negative if not random)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    test = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "length", "bin")]))
    for batch in batches:
        formed, tested, strings, places = [], [], [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            text = text or ""
            formed.append([{"kind": kind, "start": a, "end": b} for a, b, kind in _formed(text)])
            tested.append([])
            for m in _STRING.finditer(text):
                strings.append(m[0])
                places.append((k, m.start(), m.end()))
        for at in range(0, len(strings), 10_000):
            passes, chance = battery(strings[at : at + 10_000])
            bins = np.where(passes, np.minimum(-np.log10(chance) * PER_DECADE, LAST_BIN).astype(int), -1)
            for (k, a, b), bin_ in zip(places[at : at + 10_000], bins.tolist(), strict=True):
                tested[k].append({"start": a, "end": b, "length": (b - a).bit_length(), "bin": bin_})
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(formed, span), pa.array(tested, test)], names=["key", "formed", "tested"])


def _thresholds(found: DataFrame, share: float) -> Column | None:
    """The lowest bin reported, by length class. There are at most 64 classes of lengths."""
    bins = found.select(F.explode("tested").alias("t")).groupBy("t.length", "t.bin").agg(F.count("*").alias("n"))
    group = Window.partitionBy("length")
    upto = F.sum("n").over(group.orderBy(F.desc("bin")))
    ranked = bins.select("length", "bin", upto.alias("upto"), F.sum("n").over(group).alias("all"))
    chance = F.pow(F.lit(10.0), -F.col("bin") / PER_DECADE)
    least = ranked.where((F.col("bin") >= 0) & (chance * F.col("all") <= share * F.col("upto"))).groupBy("length").agg(F.min("bin").alias("bin"))
    known = [x for r in least.collect() for x in (F.lit(r.length), F.lit(r.bin))]
    return F.create_map(*known) if known else None


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: key and ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    Kinds are ``assign`` (a value given to a name like password), ``access`` (access key ids), ``hex`` and ``random``;
    a random string is left out where it overlaps one of the others. Spans are in order of start, then of
    kind as listed. Null and empty texts have none. Other columns are ignored; repeated rows are repeated.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "secrets")
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, formed {_SPAN}, tested array<struct<start:long,end:long,length:long,bin:long>>"
    rows.mapInArrow(_search, schema).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    least = _thresholds(found, false_share)
    spans = F.col("formed")
    if least is not None:
        apart = lambda t: ~F.exists("formed", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
        chosen = F.filter("tested", lambda t: F.coalesce(t["bin"] >= least[t["length"]], F.lit(False)) & apart(t))
        added = F.transform(chosen, lambda t: F.struct(F.lit(RANDOM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
        # Spans of the two lists never start together, and the first list is in order.
        spans = F.array_sort(F.concat("formed", added), _by_start)
    return found.select(F.col("key").alias(key), spans.cast(_SPAN).alias("secrets"))


def _by_start(a: Column, b: Column) -> Column:
    rank = lambda s: s["start"] * 4 + F.array_position(F.array(*[F.lit(k) for k in (*FORMS, RANDOM)]), s["kind"]) - 1
    return F.signum(rank(a) - rank(b)).cast("int")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the spans found by form, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    formed = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in FORMS], F.sha2(joined(formed).cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans")
    )
