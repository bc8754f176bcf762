"""The cleaning expressions against straightforward Python versions of the same rules, on
generated text that mixes digits, signs, dots, exponents, blanks and letters."""

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from respira.functions import cleaning as c

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
pieces = st.sampled_from(["0", "1", "2", "5", "9", "12", ".", ",", "+", "-", "e", "E", " ", "\t",
                          "a", "J", "j", "nan", "inf", "d", "00", "30", "99"])
texts = st.lists(pieces, max_size=6).map("".join) | st.none()


def py_number(s):
    if s is None or not NUMBER.match(s):
        return None
    return float(s.strip())


def py_icd(s):
    if s is None:
        return None
    code = re.sub("[^A-Z0-9]", "", s.upper())
    return code if re.fullmatch("[A-Z][0-9]{2,3}", code) else None


def py_band(age, unit):
    if age is None or not re.fullmatch("[0-9]+", age.strip(" ")):
        return "unknown"
    value, u = int(age.strip(" ")), (unit or "").strip(" ")
    years = {"4": value, "2": 0, "3": 0, "5": 100 + value}.get(u)
    if years is None:
        return "unknown"
    for label, start in reversed(c.AGE_BANDS):
        if years >= start:
            return label


def py_date(s):
    if s is None or not re.fullmatch("[0-9]{8}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def py_money(s):
    if s is None or not NUMBER.match(s):
        return None
    value = decimal.Decimal(s.strip())
    if abs(value) >= decimal.Decimal("1e12"):
        return None
    return value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=40))
def test_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(c.parse_number(F.col("a")), c.icd_code(F.col("a")), c.age_band(F.col("a"), F.col("b")),
                    c.money(F.col("a"))).collect()
    for (a, b), (num, icd, band, money) in zip(rows, got):
        assert num == py_number(a), a
        assert icd == py_icd(a), a
        assert band == py_band(a, b), (a, b)
        assert money == py_money(a), a


dates = st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)).map(
    lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}") | texts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=40))
def test_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(c.yyyymmdd_date(F.col("a"))).collect()]
    assert got == [py_date(v) for v in values]


def test_single_values_neither_fail_nor_distort(spark):
    """Hand-worked: one rounding of costs, ages that exceed any number, long billing years."""
    row = spark.sql("select '1.004999999999' cost, '1.005' half, '9223372036854775807' age").select(
        c.money(F.col("cost")).cast("string"), c.money(F.col("half")).cast("string"),
        c.age_band(F.col("age"), F.lit("5")), c.age_band(F.lit("9" * 60), F.lit("4")),
        c.age_band(F.lit("0" * 20 + "7"), F.lit("4")), c.age_band(F.lit("7"), F.lit("4"))).first()
    assert tuple(row)[:4] == ("1.00", "1.01", "80+", "80+") and row[4] == row[5]
