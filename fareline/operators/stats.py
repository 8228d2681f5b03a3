"""Distributed statistics: exact quantiles, Kruskal-Wallis, one-way ANOVA and least squares.

Ranks and order statistics come from a histogram of distinct values rather than a global sort.
The cumulative count below each distinct value is computed in buckets: approximate quantiles of
the distinct values split each key into ``buckets`` ranges, a window over the small
(key, bucket) table gives each bucket's offset, and a window inside each bucket gives the rest.
No key's values ever sit in a single task, and heavy ties (one value repeated by a third of
all rows) are just one histogram row.

Keys are low-cardinality labels (service, metric, time period). The side tables broadcast here
are bounded by construction: one row per key (bucket bounds, quantile targets) or at most
``buckets`` rows per key (bucket offsets), whatever the number of trips.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.special import chi2_sf, f_sf
from fareline.sources.sinks import staged

# Distinct values handled per bucket when the bucket count is chosen from the data.
VALUES_PER_BUCKET = 250_000


def choose_buckets(hist: DataFrame, keys: list[str]) -> int:
    """Bucket count that keeps about VALUES_PER_BUCKET distinct values per bucket of the largest key."""
    row = hist.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
    largest = (row["m"] or 0) if row else 0
    return max(1, math.ceil(largest / VALUES_PER_BUCKET))


def _lower_bound(bounds: str, value: str, size: int) -> Column:
    """Number of elements of the sorted array ``bounds`` strictly below ``value`` (binary search)."""
    steps = max(1, math.ceil(math.log2(size + 1)) + 1)
    mid = "CAST((s.lo + s.hi) div 2 AS INT)"
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({bounds})), "
        f"(s, i) -> CASE WHEN s.lo < s.hi THEN "
        f"CASE WHEN {bounds}[{mid}] < {value} "
        f"THEN named_struct('lo', {mid} + 1, 'hi', s.hi) "
        f"ELSE named_struct('lo', s.lo, 'hi', {mid}) END ELSE s END, s -> s.lo)"
    )


def cumulative_below(hist: DataFrame, keys: list[str], value: str = "value", count: str = "t",
                     buckets: int | None = None) -> DataFrame:
    """Add ``below``: the total ``count`` of strictly smaller ``value`` within the same ``keys``.

    ``hist`` holds one row per (keys, value) and is read several times, so it should be a stored table. Returns all its
    columns plus ``below``. ``buckets`` defaults to a count sized from the number of distinct values.
    """
    buckets = choose_buckets(hist, keys) if buckets is None else buckets
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = hist.groupBy(*keys).agg(
            F.percentile_approx(value, F.array(*[F.lit(f) for f in fractions]), max(10_000, 10 * buckets)).alias("_bounds"))
        bucketed = (
            hist.join(F.broadcast(bounds), keys)
            .withColumn("_bucket", _lower_bound("_bounds", value, buckets - 1))
            .drop("_bounds")
        )
    else:
        bucketed = hist.withColumn("_bucket", F.lit(0))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    bucketed = bucketed.withColumn("_cum", F.sum(count).over(in_bucket))
    bucket_totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_bt"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.withColumn("_offset", F.coalesce(F.sum("_bt").over(earlier), F.lit(0))).drop("_bt")
    return (
        bucketed.join(F.broadcast(offsets), keys + ["_bucket"])
        .withColumn("below", F.col("_offset") + F.col("_cum") - F.col(count))
        .drop("_offset", "_cum", "_bucket")
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    buckets: int | None = None) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position q*(n-1), 0-based).

    NULL values are skipped; keys without values give no row. ``probs`` maps output column
    names to probabilities. Works from the value histogram, so memory per task is bounded.
    """
    hist = staged(df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("t")), "histogram")
    cum = cumulative_below(hist, keys, value, "t", buckets)
    totals = hist.groupBy(*keys).agg(F.sum("t").alias("_n"))
    # positions needed per key: floor and ceil of q*(n-1)
    targets = totals.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("q_name"), (F.lit(q) * (F.col("_n") - 1)).alias("pos"))
        for name, q in probs.items()])).alias("tg")).select(*keys, "tg.q_name", "tg.pos")
    targets = targets.select(*keys, "q_name", "pos", F.explode(F.array(
        F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint"))).alias("rank0")).distinct()
    hits = cum.join(F.broadcast(targets), keys).where(
        (F.col("rank0") >= F.col("below")) & (F.col("rank0") < F.col("below") + F.col("t")))
    picked = hits.groupBy(*keys, "q_name", "pos").agg(
        F.min_by(value, "rank0").alias("v_lo"), F.max_by(value, "rank0").alias("v_hi"))
    interp = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    return (
        picked.withColumn("qv", interp)
        .groupBy(*keys).pivot("q_name", list(probs)).agg(F.first("qv"))
    )


def kruskal_wallis(df: DataFrame, keys: list[str], group: str, value: str,
                   buckets: int | None = None) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per key with mid-ranks, p-value from chi-square(k-1).

    Returns keys, n, k, h, p_value, significant (p < 0.05). Fewer than two groups or all values
    equal gives NULL statistics. NULL values and NULL groups are ignored.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    per_group = rows.groupBy(*keys, value, group).agg(F.count(F.lit(1)).alias("c"))
    hist = staged(per_group.groupBy(*keys, value).agg(
        F.sum("c").alias("t"), F.collect_list(F.struct(F.col(group).alias("g"), "c")).alias("parts")), "histogram")
    cum = cumulative_below(hist, keys, value, "t", buckets)
    mid = F.col("below") + (F.col("t") + 1) / 2.0
    ties = cum.groupBy(*keys).agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"))
    sums = (
        cum.select(*keys, mid.alias("mid"), F.explode("parts").alias("p"))
        .groupBy(*keys, "p.g")
        .agg(F.sum("p.c").alias("n_g"), F.sum(F.col("p.c") * F.col("mid")).alias("r_g"))
        .groupBy(*keys)
        .agg(F.sum("n_g").alias("n"), F.count(F.lit(1)).alias("k"),
             F.sum(F.pow("r_g", 2) / F.col("n_g")).alias("r2n"))
    )
    n = F.col("n").cast("double")
    raw_h = F.lit(12.0) / (n * (n + 1)) * F.col("r2n") - 3 * (n + 1)
    denom = F.lit(1.0) - F.col("tie") / (F.pow(n, 3) - n)
    h = F.when((F.col("k") >= 2) & (denom > 1e-12), raw_h / denom)
    out = sums.join(ties, keys).withColumn("h", h)
    out = out.withColumn("p_value", F.when(F.col("h").isNotNull(), chi2_sf(F.col("h"), F.col("k") - 1)))
    return out.withColumn("significant", F.col("p_value") < 0.05).select(*keys, "n", "k", "h", "p_value", "significant")


def anova_oneway(df: DataFrame, keys: list[str], group: str, value: str) -> DataFrame:
    """One-way ANOVA per key: k groups, n rows, F = MSB / MSW and its upper-tail p-value."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    g = rows.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("n_g"), F.avg(value).alias("m_g"), F.var_pop(value).alias("v_g"))
    tot = g.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"), F.sum("n_g").alias("n"),
        (F.sum(F.col("n_g") * F.col("m_g")) / F.sum("n_g")).alias("grand"))
    parts = g.join(tot, keys).groupBy(*keys, "k", "n").agg(
        F.sum(F.col("n_g") * F.pow(F.col("m_g") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("v_g") * F.col("n_g")).alias("ssw"))
    msb = F.col("ssb") / (F.col("k") - 1)
    msw = F.col("ssw") / (F.col("n") - F.col("k"))
    valid = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 1e-12 * (1 + F.abs("ssb")))
    out = parts.withColumn("f_stat", F.when(valid, msb / msw))
    out = out.withColumn("p_value", F.when(F.col("f_stat").isNotNull(),
                                           f_sf(F.col("f_stat"), F.col("k") - 1, F.col("n") - F.col("k"))))
    return out.withColumn("significant", F.col("p_value") < 0.05).select(*keys, "k", "n", "f_stat", "p_value", "significant")


def least_squares(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line y = intercept + slope * x per key, with R²."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(x) < F.max(x)).alias("_two_x"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    ok = F.col("_two_x")
    return out.select(*keys, "n", *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])
