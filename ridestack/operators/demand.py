"""Where taxis are in demand and how far rides go, from the pickup and drop-off points in Silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack.functions.points import great_circle_km, grid_number, point_coordinates

# Trips are first counted per stretch of this many metres, to find where a quantile lies.
QUANTILE_STEP_METRES = 100


def trip_flows(silver: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips per pair of pickup and drop-off grid cell; texts that are no points count under null cells.

    ``total_trips`` counts non-null trip ids, so a pair may have none.  Counting starts
    before the shuffle, so a busy pair sends one row per task.
    """
    cells = {}
    for end in ("pickup", "dropoff"):
        for axis, coordinate in zip("xy", point_coordinates(f"{end}_geom")):
            cells[f"{end}_{axis}"] = grid_number(coordinate, cells_per_degree)
    return silver.select("trip_id", *[c.alias(name) for name, c in cells.items()]).groupBy(*cells).agg(F.count("trip_id").alias("total_trips"))


def _real_position(x: str, y: str):
    at_origin = (F.col(x) == 0) & (F.col(y) == 0)
    return ~at_origin & (F.abs(F.col(x)) <= 180) & (F.abs(F.col(y)) <= 90)


def measured_trips(silver: DataFrame) -> DataFrame:
    """``day_of_week``, ``part_of_day`` and ``km`` of each trip with an id and two real positions.

    The coordinates pass through an array of one entry, so that Spark reads each text once
    and not again for every condition and term that uses a coordinate.
    """
    (x1, y1), (x2, y2) = point_coordinates("pickup_geom"), point_coordinates("dropoff_geom")
    ends = silver.where("trip_id IS NOT NULL").select(
        "day_of_week", "part_of_day", F.inline(F.array(F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))))
    )
    return ends.where(_real_position("x1", "y1") & _real_position("x2", "y2")).select(
        "day_of_week", "part_of_day", great_circle_km(*map(F.col, ("x1", "y1", "x2", "y2"))).alias("km")
    )


def trip_distances(silver: DataFrame, quantiles: dict[str, int] | None = None) -> DataFrame:
    """Per weekday and part of day: trips, their mean length and exact quantiles, all in km.

    A quantile is the smallest length that at least so many percent of the trips don't
    exceed.  Few groups hold all trips, so none is sorted as a whole: trips are counted
    per stretch of lengths, and only the stretch that holds a quantile is looked at
    more closely, as counts per distinct length.
    """
    quantiles = quantiles or {"median_km": 50, "p95_km": 95}
    keys = ["day_of_week", "part_of_day"]
    trips = measured_trips(silver).withColumn("stretch", F.floor(F.col("km") * 1000 / QUANTILE_STEP_METRES))
    stretches = trips.groupBy(*keys, "stretch").agg(F.count("*").alias("n"), F.sum("km").alias("km")).checkpoint(eager=True)
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("stretch")
    # The quantile is the trip with this number, counted from the shortest.
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(total * {percent} + 99) div 100").alias("number")) for name, percent in quantiles.items()])
    holding = (
        stretches.withColumns({"total": F.sum("n").over(whole), "last": F.sum("n").over(upto)})
        .select(*keys, "stretch", (F.col("last") - F.col("n")).alias("before"), "last", F.inline(wanted))
        .where((F.col("number") > F.col("before")) & (F.col("number") <= F.col("last")))
    )
    renamed = holding.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("stretch").alias("of_stretch"), "before", "name", "number")
    same = F.col("stretch") == F.col("of_stretch")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"of_{key}"))
    # One row per group and quantile: small enough to send to every task, so only trips of these stretches are shuffled.
    lengths = trips.join(F.broadcast(renamed), same).groupBy(*keys, "name", "before", "number", "km").agg(F.count("*").alias("n"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "name").orderBy("km"))
    found = (
        lengths.withColumn("reached", reached)
        .where("reached >= number")
        .groupBy(*keys)
        .agg(*[F.min(F.when(F.col("name") == name, F.col("km"))).alias(name) for name in quantiles])
    )
    totals = stretches.groupBy(*keys).agg(F.sum("n").alias("trips"), (F.sum("km") / F.sum("n")).alias("mean_km"))
    matched = totals.alias("t").join(found.alias("q"), F.expr(" AND ".join(f"t.{k} <=> q.{k}" for k in keys)))
    return matched.select(*[f"t.{k}" for k in keys], "trips", "mean_km", *quantiles)


def pickup_hotspots(silver: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Neighbouring busy pickup cells joined into hotspots, with their busiest cell and their bounds.

    A cell is busy with more trips than the average cell with any; cells that touch, also
    at a corner, are neighbours.
    """
    x, y = point_coordinates("pickup_geom")
    points = silver.where("trip_id IS NOT NULL").select(x.alias("px"), y.alias("py")).where("px IS NOT NULL AND NOT (px = 0 AND py = 0)")
    cells = (
        points.groupBy(grid_number(F.col("px"), cells_per_degree).alias("x"), grid_number(F.col("py"), cells_per_degree).alias("y"))
        .agg(F.count("*").alias("trips"))
        .checkpoint(eager=True)
    )
    trips, n = cells.agg(F.sum("trips"), F.count("*")).first()
    # Compared as whole numbers: more trips than trips / n.
    busy = cells.where(F.col("trips").cast("decimal(38,0)") * n > (trips or 0))
    areas = joined_cells(busy)
    return (
        areas.groupBy("spot")
        .agg(
            F.max(F.struct("trips", -F.col("x"), -F.col("y"))).alias("peak"),
            F.count("*").alias("areas"),
            F.sum("trips").alias("total_trips"),
            *[how(axis).alias(f"{name}_{axis}") for axis in "xy" for name, how in (("min", F.min), ("max", F.max))],
        )
        .select(
            (-F.col("peak.col2")).alias("peak_x"), (-F.col("peak.col3")).alias("peak_y"), F.col("peak.trips").alias("peak_trips"),
            "areas", "total_trips", "min_x", "max_x", "min_y", "max_y",
        )
    )


def joined_cells(cells: DataFrame) -> DataFrame:
    """The grid cells ``x``, ``y`` with ``spot``, the smallest cell that can be reached over neighbours.

    Every turn, a cell takes the smallest spot among its neighbours and then that spot's own
    spot, so the distance covered doubles; a long chain of cells needs few turns.
    """
    cell = F.struct("x", "y")
    spots = cells.withColumn("spot", cell).checkpoint(eager=True)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    while True:
        offered = spots.select("x", "y", "spot", F.inline(steps)).groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).agg(
            F.min("spot").alias("offer")
        )
        # A spot takes over what any of its cells was offered, so all of them move at once.
        moved = spots.join(offered, ["x", "y"])
        better = moved.groupBy("spot").agg(F.min("offer").alias("offer")).select(F.col("spot").alias("old"), F.col("offer").alias("new"))
        further = better.select(F.col("old").alias("via"), F.col("new").alias("beyond"))
        jumps = better.join(further, F.col("new") == F.col("via")).select("old", F.col("beyond").alias("new"))
        after = spots.join(jumps, F.col("spot") == F.col("old")).select(*cells.columns, F.col("new").alias("spot"), (F.col("new") != F.col("old")).alias("changed"))
        after = after.checkpoint(eager=True)
        if after.where("changed").isEmpty():
            return after.drop("changed")
        spots = after.drop("changed")
