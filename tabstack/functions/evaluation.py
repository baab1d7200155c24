"""Control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for a new column so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on that column.
    A generator acts as an optimization barrier, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
