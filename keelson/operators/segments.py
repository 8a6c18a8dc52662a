"""Customers in segments of similar behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelson.session import stored

#: Segments are final once a round would move at most this share of all rows.
MOST_MOVED = 0.001

Centre = Sequence[float]


def customer_figures(orders: DataFrame, value: DataFrame) -> DataFrame:
    """Per ``user_id`` its number of ``orders``, mean days between them and total ``value`` (0 where unknown)."""
    figures = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.avg("days_since_prior_order"), F.lit(0.0)).alias("avg_gap_days")
    )
    spent = F.coalesce(F.col("value").cast("double"), F.lit(0.0))
    return figures.join(value, "user_id", "left").select("user_id", "orders", "avg_gap_days", spent.alias("value"))


def _square_distance(centre: Centre) -> Column:
    return sum(((F.col(f"x{i}") - F.lit(c)) ** 2 for i, c in enumerate(centre)), F.lit(0.0))


def _nearest(centres: Sequence[Centre]) -> Column:
    """Number of the nearest centre, from 0; the lower one if two are equally near."""
    return F.array_min(F.array(*(F.struct(_square_distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres))))["i"]


def _another_centre(points: DataFrame, centres: Sequence[Centre], seed: int) -> Centre | None:
    """A point drawn with a chance that grows with its rows and its square distance to the centres.

    None if every point is a centre already. The draw is a race: each point gets a time by a hash
    and its weight, and the first one wins, so all tasks draw without knowing each other's points.
    """
    names = [c for c in points.columns if c.startswith("x")]
    distance = F.least(*(_square_distance(c) for c in centres), F.lit(float("inf"))) if centres else F.lit(1.0)
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit(len(centres)), *names), F.lit(2**40)) + 1) / (2**40 + 1)
    racing = points.where(distance > 0).select(*names, (-F.log(chance) / (distance * F.col("n"))).alias("time"))
    found = racing.agg(F.min(F.struct("time", *names))).first()[0]
    return None if found is None else tuple(found)[1:]


def _mean(sums: list[Row]) -> Centre | None:
    n = sum(r.n for r in sums)
    return tuple(sum(column) / n for column in zip(*(r.sums for r in sums))) if n else None


def segment_rows(rows: DataFrame, figures: Sequence[str], k: int = 4, seed: int = 42) -> DataFrame:
    """``rows`` with their ``segment`` (1 to ``k``): k-means over ``figures``, each scaled to deviation 1.

    A constant figure counts as 0, NULL as the mean. Rows with equal figures share a segment.
    Fewer than ``k`` distinct rows of figures give as many segments. An empty table stays empty.
    Rounds go on until at most one row in a thousand is nearer to another segment's mean.

    Equal rows are counted once before the first round. A round reads these points and brings
    ``k`` sums to the driver.
    """
    spread = rows.agg(*(f(c) for c in figures for f in (F.avg, F.stddev_pop))).first()
    scaled = [
        F.coalesce((F.col(c) - spread[2 * i]) / spread[2 * i + 1], F.lit(0.0)) if spread[2 * i + 1] else F.lit(0.0)
        for i, c in enumerate(figures)
    ]
    names = [f"x{i}" for i in range(len(figures))]
    points = stored(rows.select(*(x.alias(n) for x, n in zip(scaled, names))).groupBy(*names).agg(F.count("*").alias("n")), "points")
    total = points.agg(F.sum("n")).first()[0]

    centres: list[Centre] = []
    while len(centres) < k and (centre := _another_centre(points, centres, seed)):
        centres.append(centre)
    before: list[Centre] = []
    while centres:
        old = _nearest(before) if before else F.lit(-1)
        sums = points.groupBy(old.alias("old"), _nearest(centres).alias("new")).agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col(x) * F.col("n")) for x in names)).alias("sums")
        ).collect()
        if before and sum(r.n for r in sums if r.old != r.new) <= MOST_MOVED * total:
            break
        before, centres = centres, [_mean([r for r in sums if r.new == i]) for i in range(len(centres))]
        if None in centres:  # a segment lost all its rows
            centres = [c or _another_centre(points, before, seed) for c in centres]
            before = []
    segment = _nearest(before) + 1 if before else F.lit(1)
    placed = rows.select("*", *(x.alias(n) for x, n in zip(scaled, names)))
    return placed.withColumn("segment", segment).drop(*names)
