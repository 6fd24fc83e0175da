"""Let bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside
    higher-order array functions.
    """
    return F.transform(F.array(value), body)[0]
