"""Values that must survive the way through JSON text exactly."""

from pyspark.sql import functions as F

from vaultweave.functions.casts import int32_id, iso_wall_clock
from vaultweave.functions.json import json_object_map
from vaultweave.sources.outbox import iso_utc


def test_text_after_an_object_is_refused(spark):
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} junk',), ('{"a":1},{"b":2}',)], "t string")
    assert [r[0] for r in rows.select(json_object_map("t").isNotNull()).collect()] == [True, False, False]


def test_a_final_line_break_is_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("7\n", "2026-03-02T10:00:00\n")], "i string, t string")
    assert tuple(rows.select(int32_id("i"), iso_wall_clock("t")).first()) == (None, None)


def test_event_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' a, timestamp_ntz'2026-03-08 02:30:00.5' b")
        got = tuple(times.select(iso_utc(F.col("a")), iso_utc(F.col("b"))).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ("2026-03-08T02:30:00+00:00", "2026-03-08T02:30:00.500000+00:00")
