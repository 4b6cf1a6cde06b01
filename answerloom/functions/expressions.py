"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, lit, transform
from pyspark.sql.types import DataType


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def constant(value: list | tuple | dict, data_type: DataType | str) -> Column:
    """Build an array or map literal of any size. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
