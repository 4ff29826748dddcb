"""Repeatable random draws from a hash of seed, purpose and row content.

A draw depends only on its inputs, never on partitioning or task order, so a
rerun on a cluster with a different layout gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A value in [0, 1) fixed by seed, salt and the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *parts)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def hash_order(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit sort key fixed by seed, salt and the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *parts)
