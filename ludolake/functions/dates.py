"""Release-date parsing for multilingual store texts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.common import col_of

#: Month names and their usual abbreviations, lower case: English, German, Russian (nominative and genitive).
MONTH_WORDS = {
    1: "january jan januar jän янв январь января",
    2: "february feb februar фев февр февраль февраля",
    3: "march mar märz mär мар март марта",
    4: "april apr апр апрель апреля",
    5: "may mai май мая",
    6: "june jun juni июн июнь июня",
    7: "july jul juli июл июль июля",
    8: "august aug авг август августа",
    9: "september sep sept сен сент сентябрь сентября",
    10: "october oct oktober okt окт октябрь октября",
    11: "november nov ноя нояб ноябрь ноября",
    12: "december dec dezember dez дек декабрь декабря",
}
MONTHS = {word: month for month, words in MONTH_WORDS.items() for word in words.split()}


def _month_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in MONTHS.items()))


def release_month(c, faithful: bool = False) -> Column:
    """First day of the month named in a release text, else null.

    The month is the first word that is a month's name or abbreviation, or the
    N of a Chinese ``N月``; the year is a four-digit number in the text.
    ``Coming soon``, ``Q3 2026`` and empty texts give null.

    ``faithful=True`` reproduces the legacy parser: Russian April counts as
    March and the year is the text's last four characters.
    """
    text = col_of(c)
    year = F.regexp_extract(text, r"(?<!\d)(\d{4})(?!\d)", 1)
    if faithful:
        year = F.regexp_extract(F.substring(text, -4, 4), r"^(\d{4})$", 1)
    cjk_month = F.regexp_extract(text, r"(?<!\d)(\d{1,2})月", 1)
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}{3,})"), 1)
    known = F.filter(words, lambda w: F.array_contains(F.map_keys(_month_map()), w))
    first_word = F.try_element_at(known, F.lit(1))
    word_month = F.try_element_at(_month_map(), first_word)
    if faithful:
        word_month = F.when(first_word.startswith("апр"), F.lit(3)).otherwise(word_month)
    month = F.coalesce(F.when(F.length(cjk_month) > 0, cjk_month.cast("int")), word_month)
    valid = (F.length(year) == 4) & month.between(1, 12)
    return F.when(valid, F.make_date(year.cast("int"), month, F.lit(1)))


def month_start(c) -> Column:
    """An ISO date text (or date) becomes the first day of its month; bad text gives null."""
    return F.trunc(F.try_to_date(col_of(c).cast("string"), "yyyy-MM-dd"), "month")


def date_parts(c) -> list[Column]:
    """Null-preserving year and month of a date as ``release_year`` and ``release_month``."""
    d = col_of(c)
    return [F.year(d).alias("release_year"), F.month(d).alias("release_month")]
