"""Data-parallel training by parameter averaging (McDonald, Hall and Mann, 2010)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from gaugeline.llm.frames import store
from gaugeline.operators.joins import lookup

_FEW_REPEATS = 16


def fit_and_average(
    examples: DataFrame, n_shards: int, fit: Callable[[pa.Table], np.ndarray], size: int
) -> np.ndarray:
    """Run ``fit`` on each shard of ``examples`` and average the weight vectors of length ``size``.

    Rows are sharded and sorted by the hash in the ``draw`` column, so the result is independent of
    partitioning and task retries. The exception is heavily duplicated rows, which are salted with
    their position in the materialised ``examples`` to avoid skew. Spark sums the vectors, and only
    the sum is collected to the driver. Returns a zero vector if there are no examples.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights_and_count = np.append(fit(shard.sort_by("draw")), 1.0)
        indices = np.flatnonzero(weights_and_count)
        return pa.table({"place": indices, "value": weights_and_count[indices]})

    hot_keys = store(
        examples.groupBy("draw").count().filter(col("count") > _FEW_REPEATS)
    )
    joined = lookup(
        examples.withColumn("row", monotonically_increasing_id()), hot_keys, ["draw"]
    )
    salt = when(isnotnull("count"), col("row"))
    sharded = joined.withColumn(
        "shard", pmod(xxhash64("draw", salt), lit(max(1, n_shards)))
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "place bigint, value double"
    )
    sums = store(
        shard_weights.groupBy("place").agg(F.sum("value").alias("value"))
    ).toArrow()
    total = np.zeros(size + 1)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total[:-1] / max(total[-1], 1)
