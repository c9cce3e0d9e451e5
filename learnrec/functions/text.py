"""Column expressions for cleaning scraped reviews.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review counts as a real review at 10 ** 1.25 (about 17.8) characters or
# more, i.e. at least 18 characters, counted without trimming.
MIN_REVIEW_CHARS = 18

# Learners whose valid reviews per distinct course reach 2 ** 1.55 (about
# 2.928) are active.
ACTIVITY_THRESHOLD = 2 ** 1.55

# Three-letter English month abbreviations, January to December.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_PRINTED_DATE = r"^([A-Z][a-z]{2}) ([0-9]{1,2}), ([0-9]{4})\z"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(text: str | Column) -> Column:
    """Length in code points; null text counts as empty."""
    return F.length(F.coalesce(_col(text), F.lit("")))


def is_valid_review(text: str | Column, min_chars: int = MIN_REVIEW_CHARS) -> Column:
    return text_length(text) >= min_chars


def clean_reviewer(name: str | Column, prefix_only: bool = False) -> Column:
    """Remove every case-sensitive "By" (or only a leading one) and trim Unicode space.

    Removing every occurrence turns "By Byron" into "ron"; ``prefix_only``
    removes just a leading "By".
    """
    name = _col(name)
    removed = F.regexp_replace(name, "^By", "") if prefix_only else F.replace(name, F.lit("By"), F.lit(""))
    return F.regexp_replace(removed, _EDGE_SPACE, "")


def parse_review_date(text: str | Column) -> Column:
    """Midnight (no time zone) of 'Mon D, YYYY' or 'YYYY-MM-DD'; anything else is null.

    Impossible dates such as 31 Feb and text with surrounding spaces give null.
    """
    text = _col(text)
    month_number = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    printed = F.try_make_timestamp_ntz(
        F.regexp_extract(text, _PRINTED_DATE, 3).try_cast("int"),
        F.try_element_at(month_number, F.regexp_extract(text, _PRINTED_DATE, 1)),
        F.regexp_extract(text, _PRINTED_DATE, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    iso = F.try_make_timestamp_ntz(
        F.regexp_extract(text, _ISO_DATE, 1).try_cast("int"),
        F.regexp_extract(text, _ISO_DATE, 2).try_cast("int"),
        F.regexp_extract(text, _ISO_DATE, 3).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return (
        F.when(text.rlike(_PRINTED_DATE), printed)
        .when(text.rlike(_ISO_DATE), iso)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
