"""Grouping expressions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schemas import AGE_BANDS


def age_group(age: Column | str, bands=AGE_BANDS) -> Column:
    """Age band label; NULL for ages outside every band (under 18) or NULL.

    Bands are inclusive: 50 falls in '36-50', so '50+' starts at 51.
    """
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, low, high in bands:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
