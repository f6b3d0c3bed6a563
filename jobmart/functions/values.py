"""Typed values from free text: dates, integers and salary ranges, all as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import nfc

# A d/M/yyyy token not glued to other digits, and a yyyy-MM-dd token.
DMY_TOKEN = "(?<![0-9])([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])"
ISO_TOKEN = "(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"

# Salary words (lower case, NFC): negotiable, lower bound only, upper bound only.
NEGOTIABLE_WORDS = ["thỏa thuận", "thoả thuận", "cạnh tranh"]
FROM_WORDS = ["trên", "từ"]
UP_TO_WORDS = ["tới", "lên đến"]
MILLION = 1_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_date(c: Column, token: str, fmt: str) -> Column:
    tokens = F.regexp_extract_all(c, F.lit(token), 1)
    dates = F.transform(tokens, lambda t: F.try_to_date(t, fmt))
    return F.get(F.filter(dates, lambda d: d.isNotNull()), 0)


def first_dmy_date(col: Column | str) -> Column:
    """The first d/M/yyyy token of the text that is a real date; NULL if none."""
    return _first_date(_col(col), DMY_TOKEN, "d/M/yyyy")


def first_iso_date(col: Column | str) -> Column:
    """The first yyyy-MM-dd token of the text that is a real date; NULL if none."""
    return _first_date(_col(col), ISO_TOKEN, "yyyy-MM-dd")


def parse_any_date(col: Column | str) -> Column:
    """A d/M/yyyy date, else an ISO date, else NULL."""
    c = _col(col)
    return F.coalesce(first_dmy_date(c), first_iso_date(c))


def deadline_label(date: Column, missing: str) -> Column:
    """``yyyy-MM-dd`` text of a date, or the ``missing`` label when it is NULL."""
    return F.coalesce(date.cast("string"), F.lit(missing))


def first_int(col: Column | str) -> Column:
    """The first run of ASCII digits as an int; NULL when there is none or it overflows."""
    return F.regexp_extract(_col(col), "([0-9]+)", 1).try_cast("int")


def salary_fields(col: Column | str) -> dict[str, Column]:
    """Currency, bounds (million VND for VND) and negotiable flag of a free-text salary."""
    text = F.lower(nfc(_col(col)))
    joined = F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "")
    numbers = F.transform(F.regexp_extract_all(joined, F.lit("([0-9]+)"), 1), lambda n: n.cast("double"))
    count = F.size(numbers)
    is_usd = F.coalesce(text.contains("usd"), F.lit(False))
    currency = F.when(is_usd, F.lit("USD")).when(count > 0, F.lit("VND"))

    def scaled(n: Column) -> Column:
        return F.when(~is_usd & (n >= MILLION), n / MILLION).otherwise(n)

    first = scaled(F.get(numbers, 0))
    second = scaled(F.get(numbers, 1))
    before = F.regexp_extract(joined, "^([^0-9]*)", 1)
    has_from = F.lit(False)
    for word in FROM_WORDS:
        has_from = has_from | before.contains(word)
    has_up_to = F.lit(False)
    for word in UP_TO_WORDS:
        has_up_to = has_up_to | before.contains(word)
    salary_min = (F.when(count >= 2, first)
                  .when((count == 1) & has_from, first)
                  .when((count == 1) & has_up_to, F.lit(None).cast("double"))
                  .when(count == 1, first))
    salary_max = (F.when(count >= 2, second)
                  .when((count == 1) & has_from, F.lit(None).cast("double"))
                  .when(count == 1, first))
    negotiable = F.lit(False)
    for word in NEGOTIABLE_WORDS:
        negotiable = negotiable | F.coalesce(text.contains(word), F.lit(False))
    return {
        "currency": currency,
        "salary_min": salary_min.cast("double"),
        "salary_max": salary_max.cast("double"),
        "negotiable": negotiable,
    }
