"""Where two versions of a total come apart: its slices by each dimension and each pair of them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col
from twinscope.operators.reconcile import aligned

TOTAL = T.DecimalType(38, 2)


def drilldown(source: DataFrame, clone: DataFrame, dimensions: Mapping[str, Column], amount: str = "amount") -> DataFrame:
    """Row counts and sums of ``amount`` on both sides, per slice.

    ``dimensions`` maps names to expressions over the common columns. For each
    dimension and each pair of them (a *choice*, named in ``dimensions``) there
    is one row per combination of values found on either side, NULL being a
    value; the other dimensions are NULL. ``difference`` is source minus clone,
    and ``difference_rank`` orders a choice's slices by its size, so that the
    first ones explain most of a mismatch. The slices of each choice add up to
    the whole tables.

    Both sides are summed up once by all dimensions; the choices are made from
    these sums.
    """
    s, c, _ = aligned(source, clone)
    names = list(dimensions)

    def side(df: DataFrame, in_source: int) -> DataFrame:
        value = F.coalesce(col(amount), F.lit(0))
        flags = [F.lit(in_source), F.lit(1 - in_source)]
        return df.select(
            *[dimensions[n].alias(n) for n in names],
            *[flag.cast("bigint").alias(f"{n}_orders") for n, flag in zip(("source", "clone"), flags, strict=True)],
            *[(value * flag).cast(s.schema[amount].dataType).alias(f"{n}_revenue") for n, flag in zip(("source", "clone"), flags, strict=True)],
        )

    counts, sums = ["source_orders", "clone_orders"], ["source_revenue", "clone_revenue"]
    added = [F.sum(n).alias(n) for n in counts] + [F.sum(n).cast(TOTAL).alias(n) for n in sums]
    finest = side(s, 1).unionByName(side(c, 0)).groupBy(*names).agg(*added)
    choices = [[n] for n in names] + [list(pair) for pair in combinations(names, 2)]
    # grouping_id has a bit for each dimension, set where a choice lacks it
    label = F.lit(None).cast("string")
    for choice in choices:
        missing = sum(1 << (len(names) - 1 - i) for i, n in enumerate(names) if n not in choice)
        label = F.when(F.col("choice") == missing, ", ".join(choice)).otherwise(label)
    slices = finest.groupingSets(choices, *names).agg(F.grouping_id().alias("choice"), *added)
    out = slices.withColumn("difference", (F.col("source_revenue") - F.col("clone_revenue")).cast(TOTAL))
    place = F.rank().over(Window.partitionBy("choice").orderBy(F.desc(F.abs("difference"))))
    return out.withColumn("difference_rank", place.cast("bigint")).select(
        label.alias("dimensions"), *names, *counts, *sums, "difference", "difference_rank"
    )
