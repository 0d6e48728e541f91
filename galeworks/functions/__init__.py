"""Column expressions. Each takes a column or column name and never raises on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Return a Column unchanged, or parse a string as a column name or SQL expression."""
    return expr(value) if isinstance(value, str) else value


def alias_all(**expressions: ColumnLike) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def first_matching_label(
    otherwise: str | None = None, **conditions: ColumnLike
) -> Column:
    """Return the keyword name of the first true condition. Null conditions count as false."""
    case_expr = F
    for name, condition in conditions.items():
        case_expr = case_expr.when(as_column(condition), name)
    return case_expr.otherwise(otherwise)
