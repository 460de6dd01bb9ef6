"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(*columns: Column) -> Column:
    """Select the aliased ``columns`` so that they are evaluated once per row.

    Catalyst's predicate pushdown inlines a projected expression everywhere the filter references
    it, so JSON would be parsed once per reference. Wrapping the columns in a generator prevents
    this, because Catalyst can't push the filter through it.
    """
    return F.inline(F.array(F.struct(*columns)))
