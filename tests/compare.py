"""Order-insensitive row comparison with decimal and float normalisation."""

import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected):
    a, b = normalised(got), normalised(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
