"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement: each document draws a uniform ``u`` and is ranked by
``odds(u) / odds(its inclusion probability)``, and the lowest ranks are selected. The sample size is
fixed in advance, in the same unit as the targets. With a size of 1 per row it is a document count,
as in the standard method; with word counts, long documents cannot make a source miss its target.

To avoid sorting a whole source, a histogram of the ranks locates the bin containing the cutoff, and
only that bin is sorted. For a source of ``n`` rows, both have about ``sqrt(n)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.frames import extend, store
from gaugeline.operators.joins import lookup


def pareto_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    share: float = 1.0,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``inclusion`` and the number of ``copies`` to each document.

    Args:
        docs: Rows with ``doc_id``, ``source`` and ``size``; a null or negative size counts as 0.
        weights: Rows of ``source`` and ``weight``. Null is a valid source. A source without a
            positive weight is not sampled, and one listed more than once uses its maximum weight.
        max_copies: Maximum copies of a document. Any shortfall this causes in a source is
            redistributed among the other sources by weight.
        share: The size of the mix, as a fraction of the total input size.
        preference: A score from 0 to 1 (null counts as 0). Within a source, a higher score makes a
            document more likely to get the extra copy, whose nominal probability is ``inclusion``.

    A source's sampled size is within half a document of its target. Documents of size 0 get no
    copies. The random draw depends only on ``seed``, id and size, so reruns are deterministic.
    Duplicate rows each count towards the size and are selected or skipped together.
    """
    if max_copies < 1 or share < 0:
        raise ValueError("max_copies must be positive and share must not be negative")
    preference_score = (
        lit(0.0) if preference is None else nanvl(preference.cast("double"), lit(0.0))
    )
    unit = struct(
        greatest(col("size"), lit(0)).cast("bigint").alias("size"),
        least(greatest(preference_score, lit(0.0)), lit(1.0)).alias("preference"),
        _hash_to_uniform(lit(seed), col("doc_id"), col("size")).alias("draw"),
    )
    units = store(docs.select("source", unit.alias("unit")))
    plans = store(_build_sampling_plans(units, weights, max_copies, share))
    cutoffs = lookup(
        plans, _compute_rank_cutoffs(units, plans), ["source"]
    ).withColumnRenamed("source", "key")

    def build_sampling_columns(source: Column) -> dict[str, Column]:
        plan = source["plan"]
        is_sampled = coalesce(_pareto_rank(unit, plan) <= source["cutoff"], lit(False))
        copies = when(
            unit["size"] > 0, plan["certain"] + is_sampled.cast("int")
        ).otherwise(0)
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "inclusion": _inclusion_probability(unit, plan),
            "copies": copies,
        }

    return extend(docs, col("source"), store(cutoffs), build_sampling_columns)


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed_docs.withColumn("copy", explode(copy_indices))


def _build_sampling_plans(
    units: DataFrame, weights: DataFrame, max_copies: int, share: float
) -> DataFrame:
    """Build each source's ``plan``: target, ``certain`` copies and sampled fraction ``rest``."""
    size = col("unit.size")
    # A decimal sum does not depend on row order, so ranks are reproducible across runs.
    weighted_preference_sum = F.sum(
        (size * col("unit.preference")).cast("decimal(28,6)")
    ).cast("double")
    source_stats = units.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        coalesce(try_divide(weighted_preference_sum, F.sum(size)), lit(0.0)).alias(
            "mean_preference"
        ),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    positive_weights = weights.filter((col("weight") > 0) & ~isnan("weight")).groupBy(
        "source"
    )
    weighted_sources = lookup(
        source_stats, positive_weights.agg(F.max("weight").alias("weight")), ["source"]
    )

    # Water-filling: each level is the allocation per unit of weight if all preceding sources are at
    # capacity. Sources saturate in order of capacity per weight, and the true level is the maximum.
    weight = col("weight").cast("double")
    capacity = col("source_size") * max_copies
    saturation_order = Window.orderBy(capacity / weight, "source")
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = share * F.sum("source_size").over(full_window) - zeroifnull(
        F.sum(when(weight.isNotNull(), capacity)).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels = weighted_sources.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    )
    allocation = zeroifnull(F.max("level").over(full_window) * weight)
    targets = levels.withColumn("target", least(allocation, capacity.cast("double")))

    rate = zeroifnull(try_divide("target", "source_size"))
    guaranteed_copies = floor(rate).alias("certain")
    sample_fraction = (rate - floor(rate)).alias("rest")
    plan = struct(
        "source_size",
        "target",
        "mean_preference",
        "bins",
        guaranteed_copies,
        sample_fraction,
    )
    return targets.select("source", plan.alias("plan"))


def _compute_rank_cutoffs(units: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each source's rank cutoff. A row is selected if at least half of it fits the quota."""
    plan = col("plan")
    rank = _pareto_rank(col("unit"), plan)
    ranked = lookup(units, plans.filter(plan["rest"] > 0), ["source"], "inner").select(
        "source",
        "unit.size",
        rank.alias("rank"),
        floor(rank * plan["bins"]).alias("bin"),
        (plan["rest"] * plan["source_size"]).alias("wanted"),
    )
    size, quota = col("size"), col("wanted")
    cutoff_bins = (
        _compute_remaining_quota(ranked, "bin")
        .filter(quota > 0)
        .groupBy("source")
        .agg(F.max("bin").alias("bin"), F.min(quota).alias("wanted"))
    )
    cutoff_bin_rows = lookup(
        ranked.drop("wanted"), store(cutoff_bins), ["source", "bin"], "inner"
    )
    rank_quotas = _compute_remaining_quota(cutoff_bin_rows, "rank")
    # Fall back to just below the bin's lowest rank if none of its rows is selected.
    fallback_cutoff = F.min("rank") * (1 - 2.0**-52)
    max_selected_rank = F.max(when(size / 2 <= quota, col("rank")))
    return rank_quotas.groupBy("source").agg(
        coalesce(max_selected_rank, fallback_cutoff).alias("cutoff")
    )


def _compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
    """Sum ``size`` per source and ``order_col``, and subtract preceding sums from ``wanted``."""
    totals = df.groupBy("source", order_col, "wanted").agg(F.sum("size").alias("size"))
    preceding_window = (
        Window.partitionBy("source")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.withColumn(
        "wanted", col("wanted") - zeroifnull(F.sum("size").over(preceding_window))
    )


def _inclusion_probability(unit: Column, plan: Column) -> Column:
    """Return a probability that rises with preference and has a size-weighted mean of ``rest``."""
    max_adjustment = least(plan["rest"], 1 - plan["rest"])
    return plan["rest"] + max_adjustment * (
        unit["preference"] - plan["mean_preference"]
    )


def _pareto_rank(unit: Column, plan: Column) -> Column:
    """Return draw odds over inclusion odds, mapped monotonically to [0, 1] so bins fill evenly."""
    scaled_odds = try_divide(
        _odds(unit["draw"]), _odds(_inclusion_probability(unit, plan))
    ) * _odds(plan["rest"])
    return scaled_odds / (1 + scaled_odds)


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _hash_to_uniform(*keys: Column) -> Column:
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52
