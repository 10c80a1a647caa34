"""Repeatable pseudo-random draws as column expressions.

Every draw is a hash of ``(seed, field, key...)``, so a generated row depends
only on its key and never on partitioning, task order or retries. The hash is
Spark's 64-bit xxHash, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def _cols(keys) -> list:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def hash64(seed: int, field: str, *keys) -> Column:
    """A signed 64-bit hash of the seed, the field name and the keys."""
    return F.xxhash64(F.lit(seed), F.lit(field), *_cols(keys))


def uniform(seed: int, field: str, *keys) -> Column:
    """A double in [0, 1)."""
    return (F.abs(hash64(seed, field, *keys)).bitwiseAND(F.lit(_MANTISSA))
            / F.lit(float(1 << 53)))


def randint(seed: int, field: str, lo, hi, *keys) -> Column:
    """An integer in [lo, hi], bounds inclusive; bounds may be columns."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = hi_c - lo_c + F.lit(1)
    return (lo_c + F.floor(uniform(seed, field, *keys) * span)).cast("long")


def uniform_between(seed: int, field: str, lo: float, hi: float, *keys) -> Column:
    """A double in [lo, hi)."""
    return F.lit(lo) + uniform(seed, field, *keys) * F.lit(hi - lo)


def weighted_choice(seed: int, field: str, values, weights, *keys) -> Column:
    """One of ``values`` with the given relative weights."""
    total = float(sum(weights))
    u = uniform(seed, field, *keys)
    out = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if out is None else out.otherwise(last)


def choice(seed: int, field: str, values, *keys) -> Column:
    """One of ``values`` with equal chance."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = randint(seed, field, 1, len(values), *keys).cast("int")
    return F.element_at(arr, idx)
