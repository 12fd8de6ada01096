"""Column helpers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: null equals null and differs from any non-null value."""
    return ~column(left).eqNullSafe(column(right))


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` only once per row. Must be the outermost expression of its column.

    Catalyst inlines a regular projection into every filter that references it, which repeats expensive
    parsing. A generator acts as an optimization barrier, and this one yields exactly one row.
    """
    return F.explode(F.array(value))


def evaluate_all_once(*named_values: Column) -> Column:
    """Like :func:`evaluate_once` for several aliased expressions, each of which becomes a column."""
    return F.inline(F.array(F.struct(*named_values)))


def let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` only once however often ``function`` references it."""
    return F.transform(F.array(value), function)[0]
