"""Null-safe arithmetic and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def shuffle_key(id_col: Column | str, salt: str, seed: int) -> Column:
    """Hash a row ID to a deterministic, pseudorandom 64-bit integer.

    Unlike ``rand``, the result is stable across retries and repartitioning. Different salts give
    unrelated values, and distinct 64-bit IDs never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), id_col)


def uniform_fraction(id_col: Column | str, salt: str, seed: int) -> Column:
    """Scale ``shuffle_key`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(id_col, salt, seed), 11) / float(2**53)
