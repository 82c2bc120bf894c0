"""Evaluate costly derived columns once per row.

When a filter refers to a column computed by a projection, the optimizer
pushes the filter below the projection by copying the column's expression
into it, so the expression runs twice (and a Python UDF inside it runs in two
separate Arrow passes). Producing the columns through a one-row ``inline``
(a Generate node) stops that: filters on generated columns stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated once per row."""
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
