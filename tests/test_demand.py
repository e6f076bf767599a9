"""Points, areas, distances and hotspots on rides made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridestack.functions.points import grid_number, point_coordinates
from ridestack.operators import demand


@pytest.mark.parametrize(
    "text, cell",
    [
        ("POINT(-73.98 40.75)", (-7398, 4075)),
        ("srid=4326;Point  (-73.98123   40.7)", (-7399, 4070)),
        ("POINT(0 0)", (0, 0)),
        ("POINT(-0.000000000000001 179.999999999999999)", (-1, 17999)),
        *[(odd, (None, None)) for odd in ("POINT(1 2)\n", " POINT(1 2)", "POINT( 1 2)", "POINT EMPTY", "POINT(1234 5)", "POINT(1. 2)", "POINT(1\t2)", "", None)],
    ],
)
def test_grid_cells_of_texts(spark, text, cell):
    x, y = point_coordinates("text")
    assert tuple(spark.createDataFrame([(text,)], "text string").select(grid_number(x, 100), grid_number(y, 100)).first()) == cell


def silver(spark, trips):
    return spark.createDataFrame([(n, "MONDAY", part, a, b) for n, part, a, b in trips], "trip_id long, day_of_week string, part_of_day string, pickup_geom string, dropoff_geom string")


def test_exact_quantiles_are_lengths_of_trips(spark):
    chance = random.Random(4)
    trips = [(n, None if n % 3 else "NIGHT", "POINT(10 50)", f"POINT(10 {50 + chance.randrange(30) / 100})") for n in range(120)]
    # Trips without an id or a real position don't count.
    odd = [(None, "NIGHT", "POINT(1 1)", "POINT(1 2)"), (1, "NIGHT", "POINT(0 0)", "POINT(1 2)"), (2, "NIGHT", "POINT(181 1)", "POINT(1 2)")]
    found = {r.part_of_day: r for r in demand.trip_distances(silver(spark, trips + odd)).collect()}
    for part, row in found.items():
        lengths = sorted(math.radians(float(b.split()[1][:-1]) - 50) * 6371 for _, p, _, b in trips if p == part)
        assert row.trips == len(lengths) and row.mean_km == pytest.approx(sum(lengths) / len(lengths))
        for got, percent in ((row.median_km, 50), (row.p95_km, 95)):
            assert got == pytest.approx(lengths[-(-len(lengths) * percent // 100) - 1], abs=1e-9)


def test_hotspots_equal_a_flood_fill(spark):
    chance = random.Random(5)
    # A long chain of cells, a random field, and one cell that is busy alone.
    cells = Counter({(k, k % 2): 9 for k in range(-40, 40)})
    cells.update({(chance.randrange(100, 130), chance.randrange(30)): chance.randrange(1, 9) for _ in range(400)})
    cells[500, 500] = 50
    trips = [(1, None, f"POINT({x / 1000 + 0.0005:.4f} {y / 1000 + 0.0005:.4f})", "") for (x, y), n in cells.items() for _ in range(n)]
    busy = {c for c, n in cells.items() if n * len(cells) > sum(cells.values())}
    want, left = Counter(), set(busy)
    while left:
        spot, edge = set(), [left.pop()]
        while edge:
            x, y = edge.pop()
            spot.add((x, y))
            near = {(x + a, y + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            edge += near
        (px, py), peak = min(((c, cells[c]) for c in spot), key=lambda item: (-item[1], item[0]))
        xs, ys = zip(*spot)
        want[px, py, peak, len(spot), sum(cells[c] for c in spot), min(xs), max(xs), min(ys), max(ys)] += 1
    assert Counter(map(tuple, demand.pickup_hotspots(silver(spark, trips)).collect())) == want


def test_empty_silver(spark):
    none = silver(spark, [(1, "x", "", "")]).where(F.lit(False))
    assert [job(none).count() for job in (demand.trip_flows, demand.trip_distances, demand.pickup_hotspots)] == [0, 0, 0]


def test_each_coordinate_is_read_from_its_text_once(spark):
    measured = demand.measured_trips(silver(spark, [(1, "NIGHT", "POINT(1 1)", "POINT(1 2)")]))
    assert measured._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 4
