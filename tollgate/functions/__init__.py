"""Column expressions. All are made of built-in functions, so they run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Accept a column by name as well, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName, use: Callable[[Column], Column]) -> Column:
    """Evaluate a costly `value` once per row, however often the expression `use` mentions it."""
    return F.transform(F.array(value), use)[0]
