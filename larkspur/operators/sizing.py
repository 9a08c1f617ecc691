"""Size checks that guard every broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (bytes of its values as text, plus 8 a column) that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Largest table of expanded ranges (rows of a few numbers and names) that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """True when the values of ``df`` take at most ``max_bytes``, measured in one parallel pass."""
    size = F.octet_length(F.to_json(F.struct("*"))) + F.lit(8 * len(df.columns))
    total = df.select(size.cast("bigint").alias("size")).agg(F.sum("size")).first()[0]
    return (total or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged.

    Without the hint Spark plans a shuffle join, and adaptive execution may
    still switch to a broadcast or split skewed partitions at run time.
    """
    return F.broadcast(df) if fits_in_bytes(df, max_bytes) else df
