"""Column expressions on small made-up values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from trendlens.functions.text import (clean_text, date_text_valid, format_tokens, post_date, post_instant,
                                      words_of)
from trendlens.sources.sinks import decimal_text


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_clean_text_removes_only_apostrophe_and_dollar(spark):
    assert _one(spark, clean_text, "I'm $late’s \\$x\n") == "Im late’s \\x\n"


def test_post_date_cuts_before_t(spark):
    assert _one(spark, post_date, "2024-03-05T23:59:59.000Z") == dt.date(2024, 3, 5)
    assert _one(spark, post_date, "2024-03-05T10:00:00+05:00") == dt.date(2024, 3, 5)
    assert _one(spark, post_date, "2024-03-05") == dt.date(2024, 3, 5)
    for bad in ["2024-3-5T00:00:00Z", "2024-02-30T00:00:00Z", "", "yesterday", None]:
        assert _one(spark, post_date, bad) is None
    assert _one(spark, date_text_valid, "None") is None


def test_post_instant_reads_z_and_offsets(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    z = _one(spark, post_instant, "2024-03-05T10:11:12.000Z")
    off = _one(spark, post_instant, "2024-03-05T12:11:12+02:00")
    assert z == off == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert _one(spark, post_instant, "not a time") is None


def test_format_tokens(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "v array<string>")
    assert [r.r for r in df.select(format_tokens("v").alias("r")).collect()] == ["{a, b, c}", "{}"]


def test_decimal_text_is_short_and_plain(spark):
    df = spark.createDataFrame([(3.49676,), (-66.48677,), (12.0,), (0.000123,), (78.7258,)], "v double")
    got = [r.r for r in df.select(decimal_text("v").alias("r")).collect()]
    assert got == ["3.49676", "-66.48677", "12.0", "0.000123", "78.7258"]


def test_words_of_splits_on_non_word_runs(spark):
    assert _one(spark, words_of, "Name's #NAME, name_x  ÖL-2") == ["name", "s", "name", "name_x", "öl", "2"]


def test_decimal_text_round_trips_coordinates(spark):
    import random
    from decimal import Decimal
    rng = random.Random(3)
    values = [round(rng.uniform(-180, 180), rng.randint(0, 6)) for _ in range(300)] + [0.000001, -0.5, 90.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in zip(values, [r.r for r in df.select(decimal_text("v").alias("r")).collect()]):
        assert float(text) == v and "e" not in text.lower()
        assert text == format(Decimal(repr(v)), "f") or text == format(Decimal(repr(v)), "f") + ".0"
