"""Schema validation and data quality checks."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from galeworks.errors import DataQualityError, EmptyDatasetError, SchemaError
from galeworks.functions import alias_all

Ranges = Mapping[str, tuple[float, float]]
MAX_ERROR_EXAMPLES = 5


def require_columns(
    df: DataFrame, required: Iterable[str], allow_others: bool = True
) -> None:
    """Raise ``SchemaError`` listing any missing columns and, unless allowed, any extra ones."""
    required, actual = list(required), df.columns
    missing = [name for name in required if name not in actual]
    unknown = [] if allow_others else [name for name in actual if name not in required]
    errors = [
        f"{kind} columns: {', '.join(names)}."
        for kind, names in (("Missing", missing), ("Unknown", unknown))
        if names
    ]
    if errors:
        raise SchemaError(" ".join(errors))


def require_rows(df: DataFrame, message: str) -> None:
    """Raise ``EmptyDatasetError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise EmptyDatasetError(message)


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if there are any violations."""
    examples = violations_df.sort(violations_df.columns[0]).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message} For example: {[row.asDict() for row in examples]}"
        )


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast to the DDL schema, raising on missing or extra columns and on failed casts."""
    expected_schema = StructType.fromDDL(schema)
    require_columns(df, expected_schema.names, allow_others=False)
    actual_types = dict(df.dtypes)
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in expected_schema
        if field.dataType.simpleString() != actual_types[field.name]
    }
    if casts:
        is_castable = all_of(
            isnull(name) | value.isNotNull() for name, value in casts.items()
        )
        require_no_violations(
            df.filter(~is_castable).select(*casts),
            "Values don't fit their declared types.",
        )
    return df.withColumns(casts).select(*expected_schema.names)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_in_range(ranges: Ranges) -> Column:
    """Return a condition that all columns are within their bounds. Null and NaN yield false."""
    predicates = (
        f"{name} BETWEEN {low} AND {high}" for name, (low, high) in ranges.items()
    )
    return expr(f"({' AND '.join(predicates)}) IS TRUE")


def all_finite(columns: Iterable[str]) -> Column:
    """Return a condition that none of the columns is null, NaN or infinite."""
    predicates = (f"abs({name}) < double('inf')" for name in columns)
    return expr(f"({' AND '.join(predicates)}) IS TRUE")


def count_violations(
    df: DataFrame, keys: Sequence[str], ranges: Ranges, row_id_col: str
) -> DataFrame:
    """Count range violations by type and find the first invalid row ID, per key and column.

    All columns are checked in one pass, and only the counts are shuffled.
    """
    require_columns(df, [*keys, *ranges, row_id_col])
    checks = [
        struct(
            *alias_all(
                column_name=lit(name),
                row_count="count(*)",
                null_values=f"count_if({name} IS NULL)",
                non_finite_values=f"count_if(abs({name}) >= double('inf'))",
                below_range=f"count_if({name} < {low} AND {name} > double('-inf'))",
                above_range=f"count_if({name} > {high} AND {name} < double('inf'))",
                first_bad_row_id=f"min(if({name} BETWEEN {low} AND {high}, NULL, {row_id_col}))",
            )
        )
        for name, (low, high) in ranges.items()
    ]
    counts_df = df.groupBy(*keys).agg(array(*checks).alias("checks"))
    return counts_df.select(*keys, inline("checks"))
