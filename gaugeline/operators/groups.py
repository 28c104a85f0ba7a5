"""Handle data skew by routing groups that are too large for one task to a separate plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.operators.joins import lookup
from gaugeline.storage import Save, materialise

Plan = Callable[[DataFrame], DataFrame]

# Maximum rows per group that a task holds in memory: a few megabytes of timestamps or measures.
MAX_GROUP_ROWS = 200_000


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_group_plan: Plan,
    large_group_plan: Plan,
    limit: int = MAX_GROUP_ROWS,
    save: Save = materialise,
) -> DataFrame:
    """Apply ``large_group_plan`` to groups over ``limit`` rows, ``small_group_plan`` to the rest.

    Both plans must produce the same result. ``small_group_plan`` may hold a whole group in memory,
    which usually takes a single shuffle. ``large_group_plan`` must not, but can afford several
    passes since it handles few keys. Group sizes are counted up front, so the limit is strictly
    enforced. Its value never affects the result.
    """
    group_sizes = df.groupBy(*keys).count()
    hot_keys = save(group_sizes.filter(col("count") > limit).select(*keys))
    if hot_keys.isEmpty():
        return small_group_plan(df)
    small_groups, large_groups = (
        lookup(df, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return small_group_plan(small_groups).unionByName(large_group_plan(large_groups))
