"""Column functions against Python's own string semantics and worked examples."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions import dates, numbers, text

# Characters seen in claim feed text fields: ASCII letters, digits and
# punctuation, accented Latin letters, and the white space kinds that leak in
# from spreadsheets (tab, no-break space, ideographic space, line breaks).
FEED_ALPHABET = st.sampled_from(
    list("abcxyzABCXYZ019 -/'&.,()") + ["é", "Ö", "ñ", "\t", " ", "　", "\n", "\r"]
)
FEED_TEXT = st.text(alphabet=FEED_ALPHABET, max_size=24)


def _evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).collect()
    return [r.out for r in sorted(rows, key=lambda r: r.i)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(FEED_TEXT, min_size=1, max_size=40))
def test_strip_and_title_follow_python(spark, values):
    assert _evaluate(spark, values, text.strip_ws) == [v.strip() for v in values]
    assert _evaluate(spark, values, text.title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    values = ["o'neil", "ANESTHESIA/PAIN", "3rd party", "mary-jane  smith", "", None]
    assert _evaluate(spark, values, text.title_case) == [
        "O'Neil", "Anesthesia/Pain", "3Rd Party", "Mary-Jane  Smith", "", None,
    ]


def test_null_tokens_become_null(spark):
    values = ["NA", "n/a", "", "NULL", "None", " NA", "Cardiology", None]
    assert _evaluate(spark, values, text.null_tokens_to_null) == [
        None, None, None, None, None, " NA", "Cardiology", None,
    ]


def test_blank_to_unknown(spark):
    values = ["", "nan", None, "Oncology"]
    assert _evaluate(spark, values, text.blank_to_unknown) == [
        "Unknown", "Unknown", "Unknown", "Oncology",
    ]


def test_parse_month_examples(spark):
    values = {
        "202103": dt.date(2021, 3, 1),
        "20213": dt.date(2021, 3, 1),
        "20210315": dt.date(2021, 3, 1),
        "202103.0": dt.date(2021, 3, 1),
        " 202112 ": dt.date(2021, 12, 1),
        "2021-03": None,
        "202100": None,
        "202113": None,
        "2021": None,
        "abcd03": None,
        "": None,
        None: None,
    }
    assert _evaluate(spark, list(values), dates.parse_month) == list(values.values())


def test_next_month_and_cycle(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 12, 1),), (dt.date(2024, 1, 31),)], "m date"
    )
    sin_m, cos_m = dates.month_cycle(F.col("m"))
    rows = df.select(dates.next_month(F.col("m")).alias("n"), sin_m.alias("s"), cos_m.alias("c"),
                     dates.month_text(F.col("m")).alias("t")).collect()
    assert [r.n for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert [r.t for r in rows] == ["2023-12", "2024-01"]
    assert rows[0].s == pytest.approx(0.0, abs=1e-12) and rows[0].c == pytest.approx(1.0)
    assert rows[1].s == pytest.approx(0.5) and rows[1].c == pytest.approx(3 ** 0.5 / 2)


def test_coerce_amount_examples(spark):
    values = {
        "12.345": decimal.Decimal("12.35"),
        "-40": decimal.Decimal("-40.00"),
        "1e3": decimal.Decimal("1000.00"),
        " 7 ": decimal.Decimal("7.00"),
        " 7　": decimal.Decimal("7.00"),
        "pending": None,
        "$12.00": None,
        "1,204.50": None,
        "": None,
        None: None,
    }
    assert _evaluate(spark, list(values), numbers.coerce_amount) == list(values.values())


def test_sign_parts_sum0_and_ratio(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", -2.0), ("b", None)], "k string, x double")
    amount = F.col("x").cast("decimal(18,2)")
    rows = {
        r.k: r
        for r in df.groupBy("k").agg(
            numbers.sum0(numbers.pos_part(amount)).alias("pos"),
            numbers.sum0(numbers.neg_part(amount)).alias("neg"),
        ).collect()
    }
    assert rows["a"].pos == decimal.Decimal("5.00") and rows["a"].neg == decimal.Decimal("2.00")
    assert rows["b"].pos == 0 and rows["b"].neg == 0
    ratio = spark.range(1).select(
        numbers.safe_ratio(F.lit(1), F.lit(0)).alias("z"),
        numbers.safe_ratio(F.lit(3), F.lit(4)).alias("q"),
        numbers.round_half_even(F.lit(2.5)).alias("h"),
    ).first()
    assert ratio.z is None and ratio.q == 0.75 and ratio.h == 2.0
