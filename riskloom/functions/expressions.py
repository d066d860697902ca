"""Helpers that reduce query planning overhead for large or expensive expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string; ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_double(number: float) -> str:
    """Format a double as a SQL expression without losing precision. Supports infinities."""
    return f"double('{float(number)!r}')"


def evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a generator so the optimizer cannot duplicate their expressions in filters or joins."""
    return F.inline_outer(F.array(F.struct(*columns)))
