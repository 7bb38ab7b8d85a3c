"""Business date and time-of-day expressions. A sheet's file name is the only source of both."""

import datetime
import itertools
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian keywords that identify morning and evening stock counts.
MORNING_WORD = "утро"
EVENING_WORD = "вечер"

_DAY_FIRST_DATE = r"\d\d\.\d\d\.\d\d\d\d"
_ISO_DATE = r"\A\d\d\d\d-\d\d-\d\d\z"


def parse_file_date(file_name: Column) -> Column:
    """Parse the first ``dd.mm.yyyy`` in the file name, or return null if missing or invalid."""
    raw_date = F.regexp_extract(file_name, _DAY_FIRST_DATE, 0)
    iso_date = F.concat_ws(
        "-", raw_date.substr(7, 4), raw_date.substr(4, 2), raw_date.substr(1, 2)
    )
    return _try_parse_date(F.replace(iso_date, F.lit("--")))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, or return null if invalid."""
    return _try_parse_date(F.regexp_extract(text, _ISO_DATE, 0))


def time_of_day(file_name: Column) -> Column:
    """Classify a file name as ``morning``, ``evening`` or ``unknown``. Morning takes precedence."""
    return (
        F.when(_contains_word(file_name, MORNING_WORD), "morning")
        .when(_contains_word(file_name, EVENING_WORD), "evening")
        .otherwise("unknown")
    )


def stock_count_priority(count_time: Column) -> Column:
    """Return the priority among same-day stock counts: evening 2, morning 1, otherwise 0."""
    return (
        F.when(count_time == "evening", 2).when(count_time == "morning", 1).otherwise(0)
    )


def week_start(date: Column) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def day_bitmask(date: Column) -> Column:
    """Encode the day of the month as one bit of a long, for monthly aggregation with ``bit_or``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(date))


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal. Unlike ``lit``, this is exact for very early years caused by typos."""
    return F.lit(day and day.isoformat()).cast("date")


def _try_parse_date(text: Column) -> Column:
    # Spark accepts year 0000, which Python and spreadsheets cannot represent.
    without_year_zero = F.replace(text, F.lit("0000"))
    # Failed casts are slow, so null out the many values that did not match the regex first.
    return F.nullif(without_year_zero, F.lit("")).try_cast("date")


def _contains_word(text: Column, word: str) -> Column:
    """Return whether the text contains the word, ignoring case."""
    # Regex matching has to decode the text, so short-circuit most rows with substring checks:
    # a missing bigram rules out a match, and a common casing confirms one.
    bigrams = map(
        "".join, itertools.product(*(letter + letter.upper() for letter in word[1:3]))
    )
    casings = [word, word.title(), word.upper()]
    return _contains_any(text, bigrams) & (
        _contains_any(text, casings) | text.rlike(_in_any_case(word))
    )


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(operator.or_, map(text.contains, substrings))


def _in_any_case(word: str) -> str:
    return "".join(f"[{letter}{letter.upper()}]" for letter in word)
