"""Top-down proportional allocation of totals to cells.

Totals are pushed down through dimension tables by weights with
``floor(total x weight)``; some levels keep at least 1.  Flooring and the
minimum do not conserve totals, by design.  Arithmetic is in double and in
a fixed order, so ``floor(180 x 0.35)`` is 62 as the programme computes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dimension_grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of members of two dimension (code) tables.  Not for fact data."""
    return left.crossJoin(right)


def allocate_by_weight(total: Column, weight: Column, minimum: int | None = None) -> Column:
    """``floor(total × weight)``, raised to ``minimum`` when given."""
    share = F.floor(total.cast("double") * weight.cast("double"))
    return (F.greatest(share, F.lit(minimum)) if minimum is not None else share).cast("long")


def deal_exactly(shares: DataFrame, total: str, weight: str, group: Sequence[str], ties: Sequence[str],
                 out: str) -> DataFrame:
    """Deal each group's whole ``total`` to its rows by whole ``weight``s, as ``out``, without losing a unit.

    Shares are rounded down; the units left over go one each to the largest cut-off fractions, ties in the order of
    ``ties``.  Fractions are compared exactly.  A group's rows are sorted in one task: for code tables and their
    grids, not for fact data."""
    members = Window.partitionBy(*group)
    exact = "decimal(18,0)"
    parts = shares.withColumns({"__part": F.col(total).cast(exact) * F.col(weight).cast(exact),
                                "__whole": F.sum(weight).over(members).cast(exact)})
    parts = parts.withColumns({"__down": F.expr("__part div __whole"), "__rest": F.col("__part") % F.col("__whole")})
    left_over = F.col(total) - F.sum("__down").over(members)
    place = F.row_number().over(members.orderBy(F.desc("__rest"), *ties))
    return (parts.withColumn(out, F.col("__down") + (place <= left_over).cast("long"))
            .drop("__part", "__whole", "__down", "__rest"))


def months_of_period(start: dt.date, end: dt.date) -> Column:
    """Array of the first days of every month from ``start`` to ``end``."""
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


def spread_over_months(df: DataFrame, measure: str, months: Column, out: str, minimum: int = 1) -> DataFrame:
    """One row per month of the row's year: ``max(minimum, floor(total / months in that year))``.
    ``months`` is an array of month start dates for the row's year."""
    n = F.size(months)
    exploded = df.withColumn("__n", n).withColumn("month", F.explode(months))
    return exploded.withColumn(out, F.greatest(F.floor(F.col(measure).cast("double") / F.col("__n")),
                                               F.lit(minimum)).cast("long")).drop("__n")


def split_by_ratio(df: DataFrame, measure: str, ratio: float,
                   labels: tuple[tuple[str, str], tuple[str, str]] = (("Paid", "Completed"), ("Pending", "In Progress"))
                   ) -> DataFrame:
    """Split ``measure`` into ``floor(n × ratio)`` with the first labels and the
    rest with the second; empty parts are dropped.  Adds ``payment``, ``status``
    and ``part`` (0 for the first, 1 for the rest)."""
    first = F.floor(F.col(measure).cast("double") * F.lit(ratio)).cast("long")
    parts = F.array(
        F.struct(F.lit(labels[0][0]).alias("payment"), F.lit(labels[0][1]).alias("status"),
                 first.alias("n"), F.lit(0).alias("part")),
        F.struct(F.lit(labels[1][0]).alias("payment"), F.lit(labels[1][1]).alias("status"),
                 (F.col(measure) - first).alias("n"), F.lit(1).alias("part")))
    out = df.select("*", F.inline(parts))
    return out.where(F.col("n") > 0)


def union_systems(frames: dict[str, DataFrame], column: str = "system") -> DataFrame:
    """UNION ALL of per-system frames, each tagged with its system name."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(column, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def price_at_average(cells: DataFrame, services: DataFrame, apps: str = "apps", paid: Column | None = None,
                     default_price: float | None = None) -> DataFrame:
    """Revenue of paid cells at the service's average price (target revenue /
    target applications), 0 for other cells; ``default_price`` replaces a
    price that cannot be computed (no target applications)."""
    price = F.try_divide(F.col("__rev").cast("double"), F.col("__apps").cast("double"))
    if default_price is not None:
        price = F.coalesce(price, F.lit(default_price))
    s = services.select(F.col("title").alias("__svc"), F.col("target_revenue").alias("__rev"),
                        F.col("target_apps").alias("__apps"))
    joined = cells.join(s, F.col("service") == F.col("__svc"), "left")
    is_paid_cell = paid if paid is not None else (F.col("payment") == "Paid")
    rev = F.when(is_paid_cell, F.col(apps).cast("double") * price).otherwise(F.lit(0.0))
    return joined.withColumn("rev", rev).drop("__svc", "__rev", "__apps")
