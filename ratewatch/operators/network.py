"""What the sites of a network saw together: chains of anomalies, shifted coincidences, a common rate curve.

All functions take small tables derived from the detection stages (one row per
anomaly, or per site and hour), which still grow with the network and its age, so
none of them is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.operators import scan
from ratewatch.work import WorkTables

SECOND = 1_000_000


def chains(triggers: DataFrame, dt_s: float, work: WorkTables) -> DataFrame:
    """Add ``start_us``, the time at which each trigger's chain began.

    A trigger (``us``, its time in microseconds) belongs to the chain of the one before
    it, at whatever site, if it comes at most ``dt_s`` seconds later. The triggers
    are sorted by time into range partitions. Each partition finds the starts inside
    it; a table with one row per partition tells where a chain from earlier
    partitions goes on.
    """
    gap = int(dt_s * SECOND)
    ranged = triggers.repartitionByRange("us", "site_id").withColumns({"network": F.lit(0), "part": F.spark_partition_id()})
    df = work.write(ranged, "by_time")
    keys = ["network"]
    w = scan.chunk_window(keys, "part", "us")
    df = df.withColumn("own_start", F.when(F.col("us") - F.lag("us").over(w) > gap, F.col("us")))
    df = df.withColumn("own_start", F.max("own_start").over(w.rangeBetween(scan.UNBOUNDED, scan.CURRENT)))
    order = scan.before(scan.chunk_order(keys, "part"))
    fresh = F.col("before_us").isNull() | (F.col("first_us") - F.col("before_us") > gap)
    df = scan.add_carry(
        df, keys, "part",
        [F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.max("own_start").alias("last_start")],
        carry_steps=[
            {"before_us": F.max("last_us").over(order)},
            {"first_start": F.when(fresh, F.col("first_us"))},
            # Starts rise with time, so the latest one is the greatest.
            {"open_start": F.coalesce("first_start", F.max(F.greatest("first_start", "last_start")).over(order))},
        ],
    )
    return df.select(*triggers.columns, F.coalesce("own_start", "open_start").alias("start_us"))


def network_events(triggers: DataFrame, dt_s: float, work: WorkTables) -> DataFrame:
    """Chains that hold triggers of at least two sites."""
    found = chains(triggers, dt_s, work).groupBy("start_us").agg(
        F.max("us").alias("end_us"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count_if(F.col("direction") == "HIGH").alias("n_high"),
        F.count_if(F.col("direction") == "LOW").alias("n_low"),
        F.min(F.struct("us", "site_id")).alias("first"),
    )
    return found.where("n_sites >= 2").select(
        F.timestamp_micros("start_us").alias("start_ts"), F.timestamp_micros("end_us").alias("end_ts"), "n_sites", "n_high",
        "n_low", F.col("first.site_id").alias("first_site_id"),
    )


def shifted_coincidences(a: DataFrame, b: DataFrame, dt_s: float, shift_s: float, shifts: int) -> DataFrame:
    """(a_site_id, b_site_id, k, n): pairs that lie within ``dt_s`` once b's times are moved by ``k * shift_s``.

    ``k`` runs from ``-shifts`` to ``shifts``. A pair counts for the one k that brings
    its times closest, so every shift is counted in a single join. Its keys are a wide
    stretch of time and the place within ``shift_s``, which must nearly agree.

    ``a`` has columns (a_site_id, b_site_id, us), ``b`` (b_site_id, us).
    """
    gap, step = int(dt_s * SECOND), int(shift_s * SECOND)
    if step <= 2 * gap:
        raise ValueError("shift_s must be more than twice dt_s")
    classes = step // max(gap, 1) if gap else 1000
    width, reach = step // classes, shifts * step + gap
    keys = {"stretch": F.floor(F.col("us") / reach), "place": F.least(F.floor(F.pmod("us", F.lit(step)) / width), F.lit(classes - 1))}
    near = lambda c: [F.col(c) - 1, F.col(c), F.col(c) + 1]
    left = a.withColumns(keys).withColumn("stretch", F.explode(F.array(*near("stretch"))))
    left = left.withColumn("place", F.explode(F.array_distinct(F.array(*[F.pmod(p, F.lit(classes)) for p in near("place")]))))
    right = b.withColumns(keys).withColumnRenamed("us", "b_us")
    apart = F.col("us") - F.col("b_us")
    k = F.round(apart / step).cast("long")
    pairs = left.join(right, ["b_site_id", "stretch", "place"]).withColumn("k", k)
    pairs = pairs.where((F.abs(F.col("k")) <= shifts) & (F.abs(apart - F.col("k") * step) <= gap))
    return pairs.groupBy("a_site_id", "b_site_id", "k").agg(F.count("*").alias("n"))


def coincidence_significance(triggers: DataFrame, dt_s: float, shift_s: float, shifts: int, work: WorkTables) -> DataFrame:
    """Site pairs with coincidences, and how many come about by chance, when one site's times are shifted."""
    b = triggers.select(F.col("site_id").alias("b_site_id"), "us")
    # Only sites with a trigger in the same or a neighbouring stretch of dt_s can coincide.
    slot = F.floor(F.col("us") / max(int(dt_s * SECOND), 1))
    seen = triggers.select("site_id", slot.alias("slot")).distinct()
    one = seen.select(F.col("site_id").alias("a_site_id"), F.explode(F.array(F.col("slot") - 1, "slot", F.col("slot") + 1)).alias("slot"))
    pairs = one.join(seen.withColumnRenamed("site_id", "b_site_id"), "slot").where("a_site_id < b_site_id").select("a_site_id", "b_site_id").distinct()
    a = triggers.select(F.col("site_id").alias("a_site_id"), "us").join(pairs, "a_site_id")
    counts = work.write(shifted_coincidences(a, b, dt_s, shift_s, shifts), "shifts")
    real = counts.where("k = 0").select("a_site_id", "b_site_id", F.col("n").alias("n_pairs"))
    chance = counts.join(real, ["a_site_id", "b_site_id"]).groupBy("a_site_id", "b_site_id", "n_pairs")
    return chance.agg(
        (F.sum(F.when(F.col("k") != 0, F.col("n")).otherwise(0)) / (2.0 * shifts)).alias("expected"),
        F.count_if((F.col("k") != 0) & (F.col("n") >= F.col("n_pairs"))).alias("n_shifts_as_many"),
    )


def linked_groups(links: DataFrame, work: WorkTables) -> DataFrame:
    """(hour, group_start): the earliest hour that sites link each hour with, directly or through others.

    In each round an hour takes the earliest group around it, hands it to the group that
    it was in, and then follows the groups found so far, which doubles their reach.
    """
    groups = work.write(links.select("hour", F.col("hour").alias("group_start")).distinct(), "groups0")
    turn = 0
    while True:
        of_site = links.join(groups, "hour").groupBy("site_id").agg(F.min("group_start").alias("least"))
        of_hour = links.join(of_site, "site_id").groupBy("hour").agg(F.min("least").alias("least")).join(groups, "hour")
        moved = of_hour.select("hour", "least").unionByName(of_hour.select(F.col("group_start").alias("hour"), "least"))
        moved = moved.groupBy("hour").agg(F.min("least").alias("least"))
        further = moved.select(F.col("hour").alias("least"), F.col("least").alias("group_start"))
        turn += 1
        after = work.write(moved.join(further, "least").select("hour", "group_start"), f"groups{turn}")
        changed = after.join(groups.withColumnRenamed("group_start", "old"), "hour").where("group_start <> old").limit(1).count()
        work.drop(f"groups{turn - 1}")
        groups = after
        if not changed:
            return groups


# The fit ends once the residuals have fallen by this factor.
TOLERANCE = 1e-13


def site_levels(links: DataFrame, work: WorkTables) -> DataFrame:
    """(site_id, level): the weighted least-squares site effects of ``y = level(site) + h(hour)``.

    The best h for given levels is the weighted mean of ``y - level`` in each hour. Put in
    place of h, it leaves equations in the levels alone, which conjugate gradients solve in
    rounds of two joins. Groups of sites without a common hour don't mix: their
    equations are independent, and each is fitted up to a constant of its own.
    """

    def apply(values: DataFrame, out: str) -> DataFrame:
        """For each site, the weighted sum of ``v`` less its mean over all sites of the same hour."""
        rows = links.join(values, "site_id").select("site_id", "hour", "weight", "v")
        means = rows.groupBy("hour").agg((F.sum(F.col("weight") * F.col("v")) / F.sum("weight")).alias("mean"))
        return rows.join(means, "hour").groupBy("site_id").agg(F.sum(F.col("weight") * (F.col("v") - F.col("mean"))).alias(out))

    weights = links.groupBy("site_id").agg(F.sum("weight").alias("total"))
    means = links.groupBy("hour").agg((F.sum(F.col("weight") * F.col("y")) / F.sum("weight")).alias("mean"))
    start = links.join(means, "hour").groupBy("site_id").agg(F.sum(F.col("weight") * (F.col("y") - F.col("mean"))).alias("r"))
    state = start.join(weights, "site_id").select("site_id", "total", F.lit(0.0).alias("level"), "r", (F.col("r") / F.col("total")).alias("v"))
    state = work.write(state, "fit0")
    size = first = state.agg(F.sum(F.col("r") * F.col("r") / F.col("total"))).first()[0] or 0.0
    turn = 0
    while size > first * TOLERANCE**2 and size > 0:
        turn += 1
        step = work.write(state.join(apply(state.select("site_id", "v"), "q"), "site_id"), f"step{turn}")
        curve = step.agg(F.sum(F.col("v") * F.col("q"))).first()[0]
        if curve <= 0:  # only rounding errors are left
            break
        alpha = size / curve
        step = step.withColumns({"level": F.col("level") + alpha * F.col("v"), "r": F.col("r") - alpha * F.col("q")})
        after = step.agg(F.sum(F.col("r") * F.col("r") / F.col("total"))).first()[0]
        step = step.withColumn("v", F.col("r") / F.col("total") + (after / size) * F.col("v")).drop("q")
        state = work.write(step, f"fit{turn}")
        work.drop(f"fit{turn - 1}", f"step{turn}")
        size = after
    return state.select("site_id", "level")


def network_intensity(hourly: DataFrame, work: WorkTables) -> DataFrame:
    """One relative rate curve of the network from each site's hourly rates, free of the sites' own levels."""
    links = work.write(hourly.where("rate_hz > 0").select("site_id", "hour", F.col("n_events").cast("double").alias("weight"),
                                                          F.ln("rate_hz").alias("y")), "links")
    free = links.join(site_levels(links, work), "site_id").groupBy("hour").agg(
        (F.sum(F.col("weight") * (F.col("y") - F.col("level"))) / F.sum("weight")).alias("h"), F.count("*").alias("n_sites")
    )
    curve = work.write(free.join(linked_groups(links, work), "hour"), "curve")
    middle = curve.groupBy("group_start").agg(F.avg("h").alias("middle"))
    return curve.join(middle, "group_start").select("hour", "group_start", "n_sites", F.exp(F.col("h") - F.col("middle")).alias("intensity"))
