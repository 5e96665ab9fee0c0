"""Column expressions: wall-clock waits, calendar parts, board ids, labels, tokens."""

import datetime as dt

from pyspark.sql import functions as F

from civicflow.functions import text, time


def test_wait_days_whole_seconds_and_sign(spark):
    rows = [
        ("2025-09-01 00:00:00", "2025-09-02 12:00:00", 1.5),
        ("2025-09-01 00:00:00", "2025-09-01 00:00:00", 0.0),
        ("2025-09-01 00:00:00", "2025-09-01 00:00:01.2", 1 / 86400),
        ("2025-09-01 00:00:00.5", "2025-09-01 00:00:00", 0.0),
        ("2025-09-01 01:00:00", "2025-09-01 00:00:00", -1 / 24),
        ("2025-09-01 01:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want double").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want"
    )
    for r in df.select(time.wait_days(F.col("a"), F.col("b")).alias("got"), "want").collect():
        assert (r.got is None and r.want is None) or abs(r.got - r.want) < 1e-12


def test_wait_ignores_daylight_saving_in_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00", "2025-03-09 04:00:00")], "a string, b string")
        got = df.select(
            time.wait_hours(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
        ).first()[0]
        assert got == 1.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2025, 9, 1),), (dt.date(2025, 9, 6),), (dt.date(2025, 9, 7),)], "d date")
    got = [tuple(r) for r in df.select(*time.calendar_columns(F.col("d"))).select("weekday", "is_weekend").collect()]
    assert got == [(0, 0), (5, 1), (6, 1)]


def test_cursor_text_fraction_only_when_needed(spark):
    df = spark.createDataFrame([("2025-09-01 10:11:12",), ("2025-09-01 10:11:12.000042",), (None,)], "t string")
    got = [r[0] for r in df.select(time.cursor_text(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["2025-09-01T10:11:12", "2025-09-01T10:11:12.000042", None]


def test_micros_round_trip(spark):
    df = spark.createDataFrame([("1969-12-31 23:59:59.999999",), ("2025-11-02 01:30:00.25",)], "t string")
    ts = F.col("t").cast("timestamp_ntz")
    back = df.select((time.micros_to_ntz(time.ntz_to_micros(ts)) == ts).alias("same")).collect()
    assert all(r.same for r in back)


def test_board_id_first_token(spark):
    rows = [("07 QUEENS",), ("0 Unspecified",), ("",), ("   ",), (None,), ("Unspecified HARBOR",), (" 12 X",)]
    df = spark.createDataFrame(rows, "b string")
    got = [r[0] for r in df.select(text.board_id(F.col("b"))).collect()]
    assert got == ["07", "0", None, None, None, "Unspecified", "12"]


def test_missing_tokens_exact(spark):
    df = spark.createDataFrame([("N/A",), (" NA",), ("",), ("null",), ("ok",)], "v string")
    got = [r[0] for r in df.select(text.missing_to_null(F.col("v"))).collect()]
    assert got == [None, " NA", None, None, "ok"]


def test_every_phrase_gives_its_label_in_any_case(spark):
    rows = [(phrase.upper(), label) for label, phrases in text.RESOLUTION_RULES for phrase in phrases]
    assert len(rows) == 32
    df = spark.createDataFrame(rows, "t string, want string")
    for r in df.select(text.classify_resolution(F.col("t")).alias("got"), "want").collect():
        assert r.got == r.want


def test_first_rule_wins_and_default(spark):
    rows = [
        ("A report was prepared and officers issued a summons.", "ENFORCEMENT_ACTION"),
        ("Closed without comment.", "NO_VIOLATION_FOUND"),
        # A curly apostrophe breaks the phrase, so the next rule that matches decides.
        ("This does not fall under the police department’s jurisdiction.", "NO_VIOLATION_FOUND"),
        ("The  condition was corrected", "CONDITION_RESOLVED_NO_ENFORCEMENT"),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    got = [r.got for r in df.select(text.classify_resolution(F.col("t")).alias("got")).collect()]
    assert got == [r[1] for r in rows]
