"""Repeatable uniform draws keyed by text, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def uniform(key: Column) -> Column:
    """A value in [0, 1): the first 8 hex digits of ``md5(key)`` as an unsigned
    integer, divided by 2^32."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def keyed(*parts: Column | str) -> Column:
    """Text key joined with ``:``, e.g. ``keyed('42', id, 'split')`` -> ``42:<id>:split``."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])
