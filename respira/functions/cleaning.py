"""Cleaning of decoded admission fields: numbers, dates, diagnoses, age bands and sex.

All rules are native Spark expressions. Invalid input becomes null rather than failing the job,
because one bad record must never stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal number with optional sign, fraction and exponent, surrounded by optional blanks.
# 'NaN', 'inf', '1,5' and '1d' do not match, so they become null instead of odd doubles.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The same without surrounding blanks, for text that is trimmed first.
TRIMMED_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
BLANK_PATTERN = r"^\s*$"

# Age bands in years: (label, first age of the band); the last band is open-ended.
AGE_BANDS = (("0-4", 0), ("5-14", 5), ("15-19", 15), ("20-39", 20), ("40-59", 40),
             ("60-79", 60), ("80+", 80))
UNKNOWN = "unknown"
AGE_BAND_LABELS = tuple(label for label, _ in AGE_BANDS) + (UNKNOWN,)
# Sex codes of the admission records: 1 male; 2 and 3 female.
SEX_BY_CODE = {"1": "M", "2": "F", "3": "F"}
SEX_LABELS = ("M", "F", UNKNOWN)

MONEY = DecimalType(14, 2)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Empty or all-whitespace text becomes null; anything else is kept exactly."""
    return F.when(~c.rlike(BLANK_PATTERN), c)


def trimmed_or_null(c: Column) -> Column:
    """Text with surrounding spaces removed; blank becomes null."""
    t = F.trim(c)
    return F.when(t != "", t)


def parse_number(c: Column) -> Column:
    """Double when the text is a plain decimal number (blanks around it allowed), else null."""
    return F.when(c.rlike(NUMBER_PATTERN), _strip(c).try_cast("double"))


def parse_trimmed_number(c: Column) -> Column:
    """Double when the space-trimmed text is a plain decimal number, else null."""
    t = F.trim(c)
    return F.when(t.rlike(TRIMMED_NUMBER_PATTERN), t.try_cast("double"))


def whole_number(c: Column) -> Column:
    """Bigint when the text is a number with no fractional part, else null."""
    d = parse_number(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def money(c: Column) -> Column:
    """Amount rounded half up to cents, parsed from the decimal text so no binary rounding creeps
    in. Exponent forms the decimal parser rejects (such as '0e50') go through the double value;
    amounts too large for the column become null."""
    text = _strip(c)
    # The cast itself rounds half up, once, from all digits of the text.
    cents = F.coalesce(text.try_cast(DecimalType(38, 2)),
                       text.try_cast("double").try_cast(DecimalType(38, 2)))
    return F.when(c.rlike(NUMBER_PATTERN), cents.try_cast(MONEY))


def yyyymmdd_date(c: Column) -> Column:
    """Date from yyyyMMdd text; blank, malformed or impossible dates ('20200230') give null."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def death_flag(c: Column) -> Column:
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def icd_code(c: Column) -> Column:
    """Canonical ICD-10 code: upper case, only letters and digits, one letter then 2-3 digits."""
    code = F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")
    return F.when(code.rlike("^[A-Z][0-9]{2,3}$"), code)


def icd_category(code: Column) -> Column:
    """Three-character category of a canonical code."""
    return F.substring(code, 1, 3)


def is_respiratory(category: Column) -> Column:
    """ICD-10 chapter J (J00-J99)."""
    return category.startswith("J")


def age_in_years(age: Column, unit: Column) -> Column:
    """Age in years from the recorded age and its unit: 4 years, 2 days and 3 months (both under
    one year), 5 a hundred plus the value. Other units or an unreadable age give null."""
    text = F.trim(age)
    # Ages of more than nine digits are taken as a billion: they stay in the last band.
    value = (F.when(text.rlike("^0*[0-9]{1,9}$"), text.try_cast("decimal(38,0)").try_cast("bigint"))
             .when(text.rlike("^[0-9]+$"), F.lit(10**9).cast("bigint")))
    u = F.trim(unit)
    return (F.when(value.isNull(), F.lit(None).cast("bigint"))
            .when(u == "4", value)
            .when(u.isin("2", "3"), F.lit(0).cast("bigint"))
            .when(u == "5", value + 100))


def age_band(age: Column, unit: Column) -> Column:
    years = age_in_years(age, unit)
    expr = F.when(years.isNull(), F.lit(UNKNOWN))
    for (label, _), (_, next_start) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(years < next_start, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[-1][0]))


def decode_sex(code: Column) -> Column:
    t = F.trim(code)
    expr = F.when(t.isNull(), F.lit(UNKNOWN))
    for value, label in SEX_BY_CODE.items():
        expr = expr.when(t == value, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))
