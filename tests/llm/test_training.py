from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col, when

from gaugeline.llm.training import fit_and_average


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    examples = spark.range(30_000).select(skewed_key.alias("draw"))
    mean_size, oversized_fraction = fit_and_average(
        examples, 30, lambda shard: np.array([len(shard), len(shard) > 1_200]), size=2
    )
    assert (mean_size, oversized_fraction) == (1_000, 0)
