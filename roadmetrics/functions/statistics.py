"""Statistical aggregates that return null when undefined, instead of failing or returning floating-point noise."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation over rows with both values, or null if either column is constant.

    Spark's ``corr`` fails on a constant column in ANSI mode. Constant columns are detected from min and
    max, because rounding error can leave a variance merged from many tasks slightly above zero.
    """
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    return expr(
        f"IF(min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y}), "
        f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y})), NULL)"
    )


def co_moments(x: str, y: str) -> Column:
    """Compute the count and sums that ``merged_correlation`` needs, over rows with both values."""
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    terms = {
        "x": paired_x,
        "y": paired_y,
        "xx": f"{paired_x} * {x}",
        "yy": f"{paired_y} * {y}",
        "xy": f"{x} * {y}",
    }
    return struct(
        expr(f"count({x} * {y}) AS n"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )


def merged_correlation(moments: str) -> Column:
    """Merge per-group ``co_moments`` into a correlation, or null if a variance is too small to derive reliably from sums."""

    def centered_sum(a: str, b: str) -> str:
        return f"(sum({moments}.{a}{b}) - try_divide(sum({moments}.{a}) * sum({moments}.{b}), sum({moments}.n)))"

    has_variance = " AND ".join(
        f"nanvl({centered_sum(a, a)}, 0) > 1e-4 * sum({moments}.{a}{a})" for a in "xy"
    )
    return expr(
        f"IF({has_variance}, {centered_sum('x', 'y')} / sqrt({centered_sum('x', 'x')}) / sqrt({centered_sum('y', 'y')}), NULL)"
    )
