"""Exact products of doubles, rounded once.

A product is held between two bounds, ``low * 2**exponent`` and
``high * 2**exponent``, whole numbers of at most ``BITS`` bits. Values enter as
odd numbers times a power of two, so a product stays exact (``low == high``)
until it really has more bits than that. Both bounds round to the same double
unless the product lies within about 2**-200 of the middle between two doubles
without being that middle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 256
ONE = (1, 1, 0)
Bounds = tuple[int, int, int]


def bounds_of(value: float) -> Bounds:
    """A finite value above zero, as an odd number and an exponent."""
    top, bottom = value.as_integer_ratio()
    zeros = (top & -top).bit_length() - 1
    return top >> zeros, top >> zeros, zeros - bottom.bit_length() + 1


def times(a: Bounds, b: Bounds) -> Bounds:
    low, high, exponent = a[0] * b[0], a[1] * b[1], a[2] + b[2]
    spare = high.bit_length() - BITS
    return (low >> spare, -(-high >> spare), exponent + spare) if spare > 0 else (low, high, exponent)


def power(a: Bounds, n: int) -> Bounds:
    out = ONE
    while n:
        if n & 1:
            out = times(out, a)
        a, n = times(a, a), n >> 1
    return out


def product(factors: Iterable[Bounds]) -> Bounds:
    out = ONE
    for f in factors:
        out = times(out, f)
    return out


def _nearest(number: int, exponent: int) -> float:
    size = number.bit_length() + exponent
    if size > 1024:
        return float("inf")
    if size < -1080:
        return 0.0
    try:
        return float(number << exponent) if exponent >= 0 else number / (1 << -exponent)
    except OverflowError:
        return float("inf")


def rounded(a: Bounds) -> float:
    """The double nearest to the product, infinity beyond the largest and 0 below the smallest."""
    low, high = _nearest(a[0], a[2]), _nearest(a[1], a[2])
    if low != high:
        raise ArithmeticError(f"{BITS} bits don't decide between {low!r} and {high!r}")
    return low


def _as_text(a: Bounds) -> str:
    return f"{a[0]:x} {a[1]:x} {a[2]}"


def _from_text(text: str) -> Bounds:
    low, high, exponent = text.split()
    return int(low, 16), int(high, 16), int(exponent)


@F.pandas_udf(T.StringType())
def partial_product(values: pd.Series) -> pd.Series:
    """Bounds, as text, of the product of each array of finite values above zero."""
    return values.map(lambda v: _as_text(product(power(bounds_of(x), n) for x, n in Counter(v.tolist()).items())))


@F.pandas_udf(T.DoubleType())
def whole_product(parts: pd.Series) -> pd.Series:
    """The product of each array of partial products, rounded to a double."""
    return parts.map(lambda p: rounded(product(map(_from_text, p)))).astype(float)
