"""Exact quantiles with linear interpolation, computed without gathering a
column in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
task. Here each needed order statistic is found by distributed selection:
every pass is one grouped aggregate that counts the values of each wanted
rank's current value range in ``bins`` equal buckets (map-side partial counts,
so the shuffle carries at most ranges x bins rows). The bucket holding the
wanted rank becomes the next range, bounded by the actual smallest and
largest values in it, so the range strictly shrinks. Once a range holds at
most ``collect_limit`` values they are gathered and the rank is read off.
Ranks and counts stay in stored tables, so the same path serves one group and
millions of them.

Quantile p of n sorted values x0..x(n-1) is at position p(n-1), linearly
interpolated between its neighbours (pandas, NumPy and SQL quantile_cont).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize

BINS = 256
COLLECT_LIMIT = 4_096


def _bucket(bins: int) -> Column:
    """The bucket of ``_v`` in the range ``_a`` to ``_b``. Both ends have buckets of
    their own, so every pass narrows a range, however its values are spread."""
    v, a, b = F.col("_v"), F.col("_a"), F.col("_b")
    inner = F.floor((v - a) / (b - a) * F.lit(bins))
    return (F.when(v == a, 0).when(v == b, bins - 1)
            .otherwise(F.greatest(F.lit(1), F.least(inner, F.lit(bins - 2))))).cast("int")


def _values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")).dropna(subset=keys)


def _groups(vals: DataFrame, keys: list[str]) -> DataFrame:
    """One stored row per group: n, min, max, mean and sample std."""
    return materialize(vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"),
        F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std")), "quantile-groups")


def _select(vals: DataFrame, keys: list[str], groups: DataFrame, ranks: Column,
            bins: int, collect_limit: int) -> DataFrame:
    """(keys, _rank, _x): the value at each of ``ranks`` (0-based, an array over the
    columns of ``groups``) among the sorted ``_v`` of the group. Ranks that share
    a value range share one histogram, so each value is bucketed once per pass."""
    span = [*keys, "_a", "_b"]
    targets = groups.select(*keys, F.explode(F.array_distinct(ranks)).alias("_rank"),
                            F.col("min").alias("_a"), F.col("max").alias("_b"),
                            F.col("n").alias("_cnt"), F.lit(0).cast("long").alias("_below"))
    wide = (F.col("_cnt") > collect_limit) & (F.col("_a") < F.col("_b"))

    def within(ranges: DataFrame) -> DataFrame:
        return vals.join(ranges.select(*span).distinct(), keys).where(
            (F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))

    while not (active := targets.where(wide)).isEmpty():
        before = Window.partitionBy(*span).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
        hist = (within(active).groupBy(*span, _bucket(bins).alias("_bk"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
                .withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))))
        want = F.col("_rank") - F.col("_below")
        chosen = (active.select(*span, "_rank", "_below").join(hist, span)
                  .where((F.col("_before") <= want) & (want < F.col("_before") + F.col("_c")))
                  .select(*keys, "_rank", F.col("_mn").alias("_a"), F.col("_mx").alias("_b"),
                          F.col("_c").alias("_cnt"), (F.col("_below") + F.col("_before")).alias("_below")))
        targets = materialize(targets.where(~wide).unionByName(chosen), "quantile-targets")

    narrow = targets.where("_a < _b")
    gathered = within(narrow).groupBy(*span).agg(F.sort_array(F.collect_list("_v")).alias("_vs"))
    place = (F.col("_rank") - F.col("_below") + 1).cast("int")
    picked = narrow.join(gathered, span).select(*keys, "_rank", F.element_at("_vs", place).alias("_x"))
    return targets.where("_a = _b").select(*keys, "_rank", F.col("_a").alias("_x")).unionByName(picked)


def order_statistics(df: DataFrame, value: str, ranks: Sequence[int],
                     bins: int = BINS, collect_limit: int = COLLECT_LIMIT) -> dict[int, float]:
    """The rank-th smallest non-null value (0-based) of a column, for each
    rank; ranks outside 0..n-1 are left out."""
    vals = _values(df.select(F.lit(0).alias("_g"), value), ["_g"], value)
    wanted = F.filter(F.array(*[F.lit(r).cast("long") for r in ranks]),
                      lambda r: (r >= 0) & (r < F.col("n")))
    found = _select(vals, ["_g"], _groups(vals, ["_g"]), wanted, bins, collect_limit)
    return {r["_rank"]: r["_x"] for r in found.collect()}


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], bins: int = BINS,
                    collect_limit: int = COLLECT_LIMIT,
                    moments: bool = False) -> DataFrame:
    """Per group of ``keys``: n (non-null count) and one column ``q<i>`` per
    probability, the exact linearly interpolated quantile of ``value``.
    Groups with no non-null value, or with a null key, are absent. With
    ``moments`` also min, max, mean and sample std, at no extra scan."""
    keys = list(keys)
    vals = _values(df, keys, value)
    groups = _groups(vals, keys)
    last = F.col("n") - 1
    places = [F.lit(float(p)) * last for p in probs]
    pairs = [(F.floor(at), F.least(F.floor(at) + 1, last)) for at in places]
    found = _select(vals, keys, groups, F.array(*[r for pair in pairs for r in pair]), bins, collect_limit)
    # A group has two ranks per probability at most.
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_x"))).alias("_at"))
    quantiles = []
    for i, (at, pair) in enumerate(zip(places, pairs)):
        low, high = (F.element_at("_at", r) for r in pair)
        share = at - F.floor(at)
        quantiles.append(F.when(share > 0, low + (high - low) * share).otherwise(low).alias(f"q{i}"))
    extra = ["min", "max", "mean", "std"] if moments else []
    return groups.join(by_rank, keys).select(*keys, "n", *quantiles, *extra)


def grouped_quantile(df: DataFrame, keys: Sequence[str], value: str, p: float,
                     name: str, bins: int = BINS,
                     collect_limit: int = COLLECT_LIMIT) -> DataFrame:
    """Per group of ``keys``: the exact quantile ``p`` of ``value`` as column ``name``."""
    return exact_quantiles(df, keys, value, (p,), bins, collect_limit).select(*keys, F.col("q0").alias(name))
