"""Exact quantiles of grouped values without holding a group's values in one task.

Exact quantiles need order statistics. Holding every distinct value of a group in one
aggregation buffer (as an exact percentile aggregate does) fails when one group holds
a third of a very large table. Here, in two passes over the values:

1. one aggregation per group sketches approximate quantiles (rank error at most
   ``n / accuracy``) just below and above each wanted quantile, bracketing the exact
   order statistics; a group of at most ``accuracy`` values is bracketed by its whole
   range, which is then itself small. The sketch table (one row per group) is written
   to the checkpoint folder and broadcast;
2. every value either counts towards "below the bracket" or, inside a bracket, towards
   its own distinct value (both map-side combined); a running count over each bracket,
   with the below count first, gives every bracket value its range of global ranks.

The quantile interpolates linearly between the order statistics at ``floor`` and
``ceil`` of ``q (n - 1)``. Only the narrow brackets (about ``8 n / accuracy`` rows) are
ever ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import materialize

ACCURACY = 50_000


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    qs: Sequence[float],
    names: Sequence[str],
    value: str = "value",
    accuracy: int = ACCURACY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group of ``keys`` with ``n`` (non-null values), the ``extra``
    aggregates of the group's non-null values (over a column named ``value``) and one
    column per quantile in ``names``."""
    keys = list(keys)
    vals = long.select(*keys, F.col(value).cast("double").alias("value")).where(F.col("value").isNotNull())
    margin = 4.0 / accuracy
    fractions = []
    for q in qs:
        fractions += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile_approx("value", fractions, accuracy).alias("_s"),
        *extra,
    )
    small = F.col("n") <= accuracy
    n1 = F.col("n") - F.lit(1)
    bracket_cols = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * n1
        bracket_cols += [
            F.when(small, F.col("_min")).otherwise(F.col("_s")[2 * i]).alias(f"_lo{i}"),
            F.when(small, F.col("_max")).otherwise(F.col("_s")[2 * i + 1]).alias(f"_hi{i}"),
            F.floor(pos).cast("long").alias(f"_rlo{i}"),
            F.ceil(pos).cast("long").alias(f"_rhi{i}"),
            (pos - F.floor(pos)).alias(f"_f{i}"),
        ]
    extra_names = [c for c in sketch.columns if c not in (*keys, "n", "_min", "_max", "_s")]
    groups = materialize(sketch.select(*keys, "n", *extra_names, *bracket_cols))
    brackets = groups.select(*keys, *[c for c in groups.columns if c.startswith("_")])

    v = F.col("value")
    entries = F.array(
        *[
            F.when(v < F.col(f"_lo{i}"), F.struct(F.lit(i).alias("qi"), F.lit(True).alias("below"), F.lit(None).cast("double").alias("v")))
            .when(v <= F.col(f"_hi{i}"), F.struct(F.lit(i).alias("qi"), F.lit(False).alias("below"), v.alias("v")))
            for i in range(len(qs))
        ]
    )
    # One row per group: broadcast it, so a large group is never gathered by a join.
    tagged = vals.join(F.broadcast(brackets), keys).select(
        *keys, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    )
    counts = tagged.groupBy(*keys, F.col("e.qi").alias("_qi"), F.col("e.below").alias("_below"), F.col("e.v").alias("_v")).count()
    running = (
        Window.partitionBy(*keys, "_qi")
        .orderBy(F.col("_below").desc(), F.col("_v"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counts.withColumn("_end", F.sum("count").over(running)).where(~F.col("_below"))

    def pick(prefix: str):
        return F.element_at(F.array(*[F.col(f"{prefix}{i}") for i in range(len(qs))]), F.col("_qi") + 1)

    located = ranked.join(F.broadcast(brackets), keys).select(
        *keys,
        "_qi",
        "_v",
        (F.col("_end") - F.col("count")).alias("_first"),
        (F.col("_end") - F.lit(1)).alias("_last"),
        pick("_rlo").alias("_rlo"),
        pick("_rhi").alias("_rhi"),
        pick("_f").alias("_f"),
    )

    def at(rank: str):
        return F.max(F.when((F.col("_first") <= F.col(rank)) & (F.col(rank) <= F.col("_last")), F.col("_v")))

    per_q = located.groupBy(*keys, "_qi").agg(at("_rlo").alias("_a"), at("_rhi").alias("_b"), F.first("_f").alias("_f"))
    per_q = per_q.withColumn("_q", F.col("_a") + F.col("_f") * (F.col("_b") - F.col("_a")))
    found = per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    return groups.select(*keys, "n", *extra_names).join(found, keys)
