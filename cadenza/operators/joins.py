"""Join helpers: broadcast only what has a measured, bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set (rows) that is broadcast to the executors instead of shuffled.
BROADCAST_KEY_ROWS = 2_000_000


def keys_for_join(keys: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """A small side to join against: broadcast when its counted size is small, else shuffled.

    The side is counted first, so the broadcast size is known, not estimated;
    a larger side is left to a shuffle join, where adaptive execution handles
    skewed keys.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
