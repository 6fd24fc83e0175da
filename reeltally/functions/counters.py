"""Column expressions for parsing, comparing and ranking 64-bit counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_counter(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; return null if invalid or too large."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def counter_or_zero(text: Column) -> Column:
    """Parse an API counter: 0 if missing (the API omits hidden counters), null if malformed."""
    return parse_counter(F.coalesce(text, F.lit("0")))


def most_viewed(*columns: str) -> Column:
    """Aggregate to a struct of ``video_id`` and ``columns`` from the row with the most views.

    Null views sort last and ties are broken by the smallest id.
    """
    return F.min(
        F.struct(
            F.col("views").isNull().alias("views_unknown"),
            F.bitwise_not("views").alias("views_descending"),
            "video_id",
            *columns,
        )
    )


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive ``count`` down to a power of ten.

    Uses the digit count because a floating-point logarithm rounds up just below a large power.
    """
    return F.pow(F.lit(10), F.length(count.cast("string")) - 1).cast("bigint")


def array_median(values: Column) -> Column:
    """Return the median of a small array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (F.get(sorted_values, F.shiftright(n, 1)) for n in (size - 1, size))
    return (lower.cast("double") + upper) / 2
