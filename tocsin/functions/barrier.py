"""Optimization barrier that prevents Catalyst from re-evaluating an expensive expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream operators reuse its result instead of recomputing it.

    Catalyst inlines a projected expression into pushed-down filters, and a Python UDF into parent
    projections, once per reference. It does neither across a generator.
    """
    return F.explode(F.array(expr))
