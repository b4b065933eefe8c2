"""Payload reading on texts that parsers tend to change or to accept by mistake."""

import pytest
from pyspark.sql import functions as F

from tests import brute
from vaultweave.functions.json import canonical_json, json_object_map

TEXTS = [
    '{"a":1.10,"b":1e2,"c":-0,"d":7,"e":"7","f":"1.10"}',
    '{"a":12345678901234567890123,"b":1.5E-7,"c":0.10}',
    '{"a" : 1.10 , "s":"x: 2.50, \\\\", "t":"\\"3.00\\": 4.0"}',
    '{"a":{"n":1.5,"m":2},"b":1.50,"c":[1,2.5]}',
    '{"a":1.10,"a":2.20}',
    '{"a":true,"b":null,"c":[],"d":{}}',
    '{"a":1}',
    ' {"a":1} \n',
    '{"a":1}] junk',
    '{"a":1}} junk',
    '{"a":1}]',
    '{"a":1}}',
    '{"a":1},{"b":2}',
    '{"a":1} {"b":2}',
    '{"a":1}, "b":{}',
    '{"a":"}"}',
    '{"a":{"b":1}}',
    '{"a":{"b":1}}}',
    '{"a":1.10',
    '{"a":1.10.1}',
    '{"a":01}',
    "[1]",
    "7",
    "",
    "{}",
    None,
    '{"a":2.50,"s":"' + "\\u00e9" * 3000 + '"}',
]


def test_fields_are_read_as_written(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k int, t string")
    got = {r.k: r.m for r in rows.select("k", F.map_entries(json_object_map("t")).alias("m")).collect()}
    for k, text in enumerate(TEXTS):
        _, pairs = brute.parse(text)
        want = None if pairs is None else [(a, brute.text(b)) for a, b in pairs]
        assert (None if got[k] is None else [tuple(e) for e in got[k]]) == want, text


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ('{"a":7}', '{"a":"7"}', False),
        ('{"a":{"x":1,"y":[1,{"p":1,"q":2}]},"b":1}', '{"b":1, "a":{"y":[1,{"q":2,"p":1}],"x":1}}', True),
        ('{"a":null}', "{}", False),
        ('{"a":[1,2]}', '{"a":[2,1]}', False),
        ('{"a":"\\u00e9"}', '{"a":"é"}', True),
    ],
)
def test_equal_values_have_one_text(spark, left, right, equal):
    row = spark.createDataFrame([(left, right)], "a string, b string").select(canonical_json("a").alias("a"), canonical_json("b").alias("b")).first()
    assert (row.a == row.b) == equal and row.a is not None
