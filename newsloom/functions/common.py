"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_format,
    expr,
    floor,
    inline,
    lit,
    named_struct,
    to_date,
    transform,
)

UNKNOWN_MONTH = "unknown"


def sql_string(value: str) -> str:
    """Escape and quote a string as a SQL literal.

    Large expressions are built as SQL text, which takes one JVM call instead of hundreds.
    """
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct whose field names are preserved inside higher-order function lambdas."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that a downstream filter does not recompute them.

    Catalyst inlines projected expressions into the filters it pushes below the projection,
    but does not inline the output of a generator.
    """
    return inline(array(record(**columns)))


def carried(name: str) -> Column:
    """Return the first non-null value per group of a large column that is null in most rows.

    `first` would copy the value again for every row in the group.
    """
    return expr(f"get(collect_list({name}), 0) AS {name}")


def to_millionths(score: Column) -> Column:
    """Round a score to integer millionths so that floating-point error cannot affect a ranking."""
    return floor(score * 1e6 + 0.5)


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM`, or `unknown` if it is null."""
    return coalesce(date_format(to_date(timestamp), "yyyy-MM"), lit(UNKNOWN_MONTH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two wall-clock timestamps, regardless of the session time zone."""
    return (end - start).cast("bigint")
