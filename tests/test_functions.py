import hashlib
import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slabstat.functions import columns as C


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_digits_to_int(spark):
    assert _one(spark, ["007", "1,234", "-5", "+5", "", "12\n", None], C.digits_to_int) == \
        [7, None, None, None, None, None, None]


def test_canonical_year(spark):
    assert _one(spark, ["1989", "0090", "0000", "19a", ""], C.canonical_year) == \
        ["1989", "90", "0", None, None]


def test_grade_value(spark):
    got = _one(spark, ["10", "10.0", "9.5", "9.55", "AUTH", " 9 ", "", "100", "99.9", "9\n"],
               C.grade_value)
    assert [None if g is None else float(g) for g in got] == \
        [10.0, 10.0, 9.5, None, None, None, None, None, 99.9, None]


def test_four_digit_year(spark):
    assert _one(spark, ["1799", "1800", "2100", "2101", "52", "1952 ", None], C.four_digit_year) == \
        [None, 1800, 2100, None, None, None, None]


def test_parse_completed(spark):
    got = _one(spark, ["3/5/2024", "12/31/2023", "2024-03-05", "2024-03-05T14:22:05Z", "Mar 5, 2024",
                       "pending", "", "2/30/2024", None], C.parse_completed)
    assert got == [datetime(2024, 3, 5), datetime(2023, 12, 31), datetime(2024, 3, 5),
                   datetime(2024, 3, 5, 14, 22, 5), None, None, None, None, None]


def test_url_helpers(spark):
    assert _one(spark, ["https://h.example:8080/a b", "http://x/y", "no-scheme"], C.url_host) == \
        ["h.example:8080", "x", ""]
    assert _one(spark, ["a%20b%20c", "a b"], C.spaced_url) == ["a b c", "a b"]
    assert _one(spark, ["T-0012", "#0012", "t-0012 ", "ABC"], C.cert_digits) == \
        ["0012", "0012", "0012", ""]


def test_month_label_and_hms(spark):
    assert _one(spark, [datetime(2024, 3, 31, 23, 59)], C.month_label, "timestamp") == ["2024_03"]
    assert _one(spark, [0.0, 59.9, 3661.5, 90061.0], C.hms_text, "double") == \
        ["0:00:00", "0:00:59", "1:01:01", "25:01:01"]


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(max_size=12), min_size=4, max_size=4))
def test_card_uid_matches_json_md5(spark, parts):
    df = spark.createDataFrame([tuple(parts)], "a string, b string, c string, d string")
    got = df.select(C.card_uid("a", "b", "c", "d")).collect()[0][0]
    assert got == hashlib.md5(json.dumps(parts).encode()).hexdigest()


def test_json_string_edge_characters(spark):
    texts = ["\x7f", "\x00", "\x1f", "~", " ", "퟿", "", "\U0001f600", 'q"\\', "é"]
    got = _one(spark, texts, C.json_string)
    assert got == [json.dumps(t) for t in texts]


def test_capture_key_canonical_json_and_month_bounds(spark):
    df = spark.createDataFrame([("https://h/x", '{"b": 1, "a": [2, {"d": 1, "c": 0}]}',
                                 datetime(2024, 12, 31, 23, 59))],
                               "url string, js string, ts timestamp")
    r = df.select(C.capture_key(url="url").alias("k"),
                  C.capture_key(category=F.lit("cards"), key=F.lit("Baseball")).alias("k2"),
                  C.canonical_json("js").alias("j"), C.month_start("ts").alias("m0"),
                  C.next_month_start("ts").alias("m1")).collect()[0]
    assert r.k == hashlib.md5(b"https://h/x").hexdigest() and r.k2 == "cards:Baseball"
    assert r.j == json.dumps(json.loads('{"b": 1, "a": [2, {"d": 1, "c": 0}]}'), sort_keys=True,
                             separators=(",", ":"))
    assert (r.m0, r.m1) == (datetime(2024, 12, 1), datetime(2025, 1, 1))
