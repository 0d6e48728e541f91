"""Split a landed table into delivery batches by arrival order, for replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import TimestampNTZType

from galeworks.functions.clock import epoch_seconds

NUM_DELIVERIES = 3


def delivery_number(
    df: DataFrame, arrival_col: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return each row's zero-based delivery index, using approximate quantiles of ``arrival_col``."""
    if num_deliveries < 2:
        raise ValueError("A replay needs at least two deliveries.")
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampNTZType)
    sort_key = epoch_seconds(arrival_col) if is_timestamp else col(arrival_col)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    return sum(((sort_key > boundary).cast("int") for boundary in boundaries), lit(0))


def split_into_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split a DataFrame into consecutive deliveries, with each row in exactly one."""
    delivery_index = delivery_number(df, arrival_col, num_deliveries)
    return [df.filter(delivery_index == i) for i in range(num_deliveries)]
