"""Field-level cleaning rules for post, geo and user records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_placeholder(c: ColumnLike, placeholder: str) -> Column:
    """NULL when the value equals ``placeholder`` exactly, else the value.

    Only the whole, case-sensitive value matches: '' and near-misses stay.
    """
    c = _col(c)
    return F.when(c != F.lit(placeholder), c)


def expand_count_suffix(c: ColumnLike) -> Column:
    """Textual suffix expansion: every 'k' becomes '000', then every 'M' '000000'."""
    c = _col(c)
    return F.replace(F.replace(c, F.lit("k"), F.lit("000")), F.lit("M"), F.lit("000000"))


def follower_count_to_int(c: ColumnLike) -> Column:
    """Follower-count text to a 32-bit integer, NULL when it is not one.

    After suffix expansion the text must be a decimal integer in range
    (optional sign, surrounding white space ignored): '25k' is 25000 and
    '2M' 2000000, while '1.5k', '5K', '1,200', '3000M' and '' are NULL.
    """
    return expand_count_suffix(c).try_cast("int")


def strip_text(c: ColumnLike, text: str) -> Column:
    """Remove every occurrence of ``text``, wherever it occurs."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def coordinates(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Two-element array ``[latitude, longitude]``; NULL elements are kept."""
    return F.array(_col(lat).cast("double"), _col(lon).cast("double"))
