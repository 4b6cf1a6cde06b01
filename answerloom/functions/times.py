"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    expr,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    timestamp_millis,
    unix_millis,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_millis(value: Column, data_type: DataType) -> Column:
    """Convert to Unix epoch milliseconds, rounding down. Dates and ``timestamp_ntz`` values are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return unix_millis(value)
    seconds = (value.cast("timestamp_ntz") - expr(_EPOCH)).cast("decimal(20, 6)")
    return floor(seconds * 1000).cast("bigint")


def from_epoch_millis(millis: Column, data_type: DataType) -> Column:
    """Convert Unix epoch milliseconds to ``data_type``. Inverse of :func:`to_epoch_millis`."""
    if isinstance(data_type, TimestampType):
        return timestamp_millis(millis)
    return (expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * millis).cast(data_type)


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))
