"""Values with anything before or after their exact form are refused."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.functions.parse import strict_clock_minutes, strict_date, strict_json, strict_long
from aerowx.functions.timefn import epoch_seconds_to_ntz
from aerowx.schemas import FLIGHT_RECORD_SCHEMA
from aerowx.sources.landing import read_json_arrays


def test_line_breaks_after_a_value(spark):
    row = spark.createDataFrame([("123\n", "2024-01-01\n", "10:00\n")], "n string, d string, t string").select(
        strict_long("n"), strict_date("d"), strict_clock_minutes("t")).first()
    assert list(row) == [None, None, None]


def test_times_out_of_range(spark):
    found = spark.createDataFrame([(99999999999999999,), (0,)], "s long").select(
        epoch_seconds_to_ntz("s").cast("string")).collect()
    assert [r[0] for r in found] == [None, "1970-01-01 00:00:00"]


def test_json_with_more_text(spark):
    texts = ['{"a": 1}', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}, 2', "", None, "[1, 2]"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(strict_json("t"))).collect()
    assert [r[0] for r in found] == ['{"a":1}', None, None, None, None, None, None, "[1,2]"]


def test_landed_file_with_text_after_the_array(spark, tmp_path):
    (tmp_path / "good.json").write_text('[\n {"flightID": "S1"}\n]\n')
    (tmp_path / "bad.json").write_text('[{"flightID": "S2"}] trailing')
    rows, quarantine = read_json_arrays(spark, str(tmp_path), FLIGHT_RECORD_SCHEMA)
    assert [r.flightID for r in rows.collect()] == ["S1"]
    assert [r.path for r in quarantine.collect()] == ["bad.json"]
