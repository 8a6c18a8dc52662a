"""Money that comes back: three payments in a row that return to the first sender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups
from keelson.session import stored


def payment_rings(payments: DataFrame, hours: int = 24) -> DataFrame:
    """Every ring in ``payments (source, target, at, amount)``, with time and amount of each payment.

    A ring goes from account a to b, on to c and back to a, each payment later than the one before
    and the last at most ``hours`` after the first. The accounts differ. Repeated payments make
    further rings. Payments without source, target or time take no part; amounts don't matter.

    Payments are not chained directly: an account that pays and is paid by very many would make a
    pair of every two of its payments. Instead, the trios of accounts that pay each other in a ring
    are found first among distinct links, always starting from the account with the fewest partners.
    Only payments between accounts of such a trio are then joined. Time is cut into windows twice
    as long as a ring may last, each starting halfway through the one before.
    """
    known = payments.dropna(subset=["source", "target", "at"]).where("source != target")
    minute = F.unix_date(F.to_date("at")).cast("long") * 1440 + F.hour("at") * 60 + F.minute("at")
    known = known.select("source", "target", "at", "amount", minute.alias("minute"))
    period = F.floor(F.col("minute") / (hours * 60))
    seen = stored(
        known.select("*", period.alias("period"), F.explode(F.array(period - 1, period)).alias("window")), "payments"
    )
    trios = stored(_trios(seen.select("window", "source", "target").distinct()), "trios")

    def step(n: int, sender: str, receiver: str) -> DataFrame:
        names = {"source": sender, "target": receiver, "minute": f"minute_{n}", "at": f"at_{n}", "amount": f"amount_{n}"}
        return (seen.where("period = window") if n == 1 else seen).drop("period").withColumnsRenamed(names)

    rings = trios.join(step(1, "a", "b"), ["window", "a", "b"])
    rings = rings.join(step(2, "b", "c"), ["window", "b", "c"])
    rings = rings.where((F.col("minute_2") > F.col("minute_1")) & (F.col("minute_2") < F.col("minute_1") + hours * 60))
    rings = rings.join(step(3, "c", "a"), ["window", "c", "a"])
    rings = rings.where((F.col("minute_3") > F.col("minute_2")) & (F.col("minute_3") <= F.col("minute_1") + hours * 60))
    accounts = [F.col(x).alias(f"account_{x}") for x in "abc"]
    order = ["first", "second", "third"]
    values = [F.col(f"{what}_{n}").alias(f"{name}_{what}") for what in ("at", "amount") for n, name in enumerate(order, 1)]
    return rings.select(*accounts, *values)


def _trios(links: DataFrame) -> DataFrame:
    """``(window, a, b, c)`` for all links a to b, b to c and c to a, once from each of the three.

    Each pair of partners is kept at its account with fewer partners, so no account keeps more than
    the square root of twice the number of pairs, and the pairs of partners to try stay few.
    """
    links = stored(links, "links")
    low, high = F.least("source", "target").alias("low"), F.greatest("source", "target").alias("high")
    pairs = stored(links.select("window", low, high).distinct(), "pairs")
    ends = pairs.select("window", F.explode(F.array("low", "high")).alias("account"))
    partners = stored(ends.groupBy("window", "account").agg(F.count("*").alias("partners")), "partners")
    for end in ("low", "high"):
        counts = partners.withColumnsRenamed({"account": end, "partners": f"{end}_partners"})
        pairs = join_groups(pairs, counts, ["window", end])
    ranked = [F.struct(F.col(f"{end}_partners").alias("partners"), F.col(end).alias("account")) for end in ("low", "high")]
    kept = stored(pairs.select("window", F.least(*ranked).alias("x"), F.greatest(*ranked).alias("y")), "kept-pairs")
    corner = kept.join(kept.withColumnRenamed("y", "z"), ["window", "x"]).where("y < z")
    closed = corner.join(kept.select("window", F.col("x").alias("y"), F.col("y").alias("z")), ["window", "y", "z"])
    names = [F.col(f"{corner}.account") for corner in "xyz"]
    turns = [(0, 1, 2), (1, 2, 0), (2, 0, 1), (0, 2, 1), (2, 1, 0), (1, 0, 2)]
    trios = F.array(*(F.struct(*(names[i].alias(c) for i, c in zip(turn, "abc"))) for turn in turns))
    found = closed.select("window", F.explode(trios).alias("trio")).select("window", "trio.*")

    def linked(rows: DataFrame, ends: str) -> DataFrame:
        return rows.join(links.withColumnsRenamed(dict(zip(("source", "target"), ends))), ["window", *ends], "left_semi")

    return reduce(linked, ("ab", "bc", "ca"), found)
