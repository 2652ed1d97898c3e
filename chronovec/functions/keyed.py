"""Keyed pseudo-random numbers.

Every random choice in the library is a pure function of a key built from the seed, a purpose label, the draw
number and the row's own key. The same rows therefore give the same draws however Spark partitions them, and a
re-run task after an executor loss reproduces its output exactly. ``rand()`` has neither property.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of an md5 digest are 52 bits, which a double holds exactly.
_SCALE = float(2**52)


def key(*parts) -> Column:
    """Join integer and string parts with a delimiter into one key string."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def uniform(*parts) -> Column:
    """A uniform double strictly inside (0, 1), fixed by the key parts and their types; fast enough for every row of a table."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def text_uniform(*parts) -> Column:
    """Like :func:`uniform`, but fixed by the key parts as text, whatever their types. It takes many times as long."""
    digest = F.md5(key(*parts))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_SCALE)


def normal(*parts) -> Column:
    """A standard normal value by Box–Muller from two keyed uniforms."""
    u1 = text_uniform(*parts, "a")
    u2 = text_uniform(*parts, "b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_sql(key_sql: str) -> str:
    """The same as :func:`text_uniform` as a SQL expression over a key string expression, for use inside lambdas."""
    return f"((cast(conv(substring(md5({key_sql}), 1, 13), 16, 10) as double) + 0.5) / {_SCALE!r})"
