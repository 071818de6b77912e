"""Sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_readings(df: DataFrame, fraction: float = 0.1, seed: int | None = None,
                    keys: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``.

    Without ``keys`` every row, repeats included, is an independent trial
    (``DataFrame.sample``; repeatable for a given ``seed`` and partitioning).
    With ``keys`` the decision is a hash of those columns and the seed, so it
    is repeatable whatever the partitioning, and all rows sharing the key
    values are kept or dropped together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if keys:
        h = F.xxhash64(F.lit(seed or 0), *[F.col(k) for k in keys])
        u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
        return df.where(u < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
