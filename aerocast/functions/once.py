"""Evaluate costly expressions once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting their definitions into the condition.  For a JSON
parse that means parsing again inside the filter.  Producing the costly
columns through a one-element ``inline`` keeps any later filter above
them, so each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, keep: list, **exprs: Column) -> DataFrame:
    """``keep`` columns plus one column per keyword, each evaluated once."""
    row = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))
