"""Many-to-one joins against lookup tables with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys`` using null-safe equality.

    ``lookup_df`` grows with the data, so there is no broadcast hint. Spark broadcasts it if its
    runtime size is under the threshold, and otherwise shuffles and splits the skewed partitions of
    ``df``. Skew join optimisation only applies if the join has its own shuffles. The null-safe
    comparison ensures this, since no upstream or downstream aggregation can share its partitioning.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
