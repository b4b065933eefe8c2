"""Column functions on made-up values, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from vaultweave.functions import hash_diff, hash_key, int32_id, iso_wall_clock, iso_zone_offset
from vaultweave.functions.json import field_text, has_key, is_clean_object, json_object_map


def one_col(spark, values, fn, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_int32_ids(spark):
    vals = ["7", "007", "+5", "-2147483648", "2147483647", "2147483648", "3000000000", "1.5", "abc", "", " 7", None,
            "0000000000000000000042"]
    want = [7, 7, 5, -2147483648, 2147483647, None, None, None, None, None, None, None, 42]
    assert one_col(spark, vals, int32_id) == want


def test_hash_keys(spark):
    assert one_col(spark, ["42", "", None, "iOS"], hash_key) == [
        "a1d0c6e83f027327d8461063f4ac58a6",
        "d41d8cd98f00b204e9800998ecf8427e",
        None,
        "1bdf605991920db11cbdf8508204c4eb",
    ]


def test_hash_diff_joins_without_separator(spark):
    df = spark.createDataFrame([("ab", None), ("a", "b"), (None, None)], "x string, y string")
    got = [r[0] for r in df.select(hash_diff("x", "y")).collect()]
    assert got[0] == got[1] and got[2] == "d41d8cd98f00b204e9800998ecf8427e"
    strict = [r[0] for r in df.select(hash_diff("x", "y", unambiguous=True)).collect()]
    assert strict[0] != strict[1]


def test_wall_clock_drops_offset(spark):
    vals = ["2024-01-01T10:05:00+03:00", "2024-01-01T10:05:00.5Z", "2024-01-01T10:05:00.1234567+00:00",
            "2024-02-30T10:00:00+00:00", "junk", "2024-01-01", None]
    got = one_col(spark, vals, iso_wall_clock)
    assert got[:3] == [dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 5, 0, 500000),
                       dt.datetime(2024, 1, 1, 10, 5, 0, 123456)]
    assert got[3:] == [None, None, None, None]
    assert one_col(spark, vals[:2], iso_zone_offset) == ["+03:00", "Z"]


def test_json_fields(spark):
    payloads = ['{"a": 7, "b": null, "c": "x y", "d": true}', '{"a": 1, "a": 2}', "[1]", "{bad", None]
    df = spark.createDataFrame([(p,) for p in payloads], "p string").select(json_object_map("p").alias("m"))
    rows = df.select(
        is_clean_object(F.col("m")), field_text(F.col("m"), "a"), has_key(F.col("m"), "b"),
        field_text(F.col("m"), "b"), field_text(F.col("m"), "d"),
    ).collect()
    assert tuple(rows[0]) == (True, "7", True, None, "true")
    assert [r[0] for r in rows[1:]] == [False, False, False, False]
