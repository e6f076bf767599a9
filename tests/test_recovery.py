"""Appends by position and writes that follow a failed one, on the made-up rides of the other tests."""

import pytest
from pyspark.sql import functions as F

from ridestack.plans import refresh
from ridestack.sources import Warehouse
from ridestack.sources.warehouse import BRONZE
from tests.conftest import AT, INCREMENT_RIDES, as_load


def test_append_matches_by_position_and_refuses_other_shapes(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    before = wh.read(BRONZE).count()
    batch = as_load(spark, INCREMENT_RIDES)
    with pytest.raises(ValueError):
        refresh.append_to_bronze(wh, batch.drop("date"))
    assert wh.read(BRONZE).count() == before
    refresh.append_to_bronze(wh, batch.withColumnRenamed("pickup_geom", "start_point"))
    appended = wh.read(BRONZE).where("_ingested_at > '2024-02-01 00:30:00'")
    assert appended.where("pickup_geom is not null").count() == 4


def test_a_failed_write_does_not_block_the_next(spark, edge_source):
    wh = Warehouse.create(spark, "test")
    broken = edge_source.withColumn("id", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        refresh.full_refresh(wh, broken, AT, "EVENTS")
    refresh.full_refresh(wh, edge_source, AT, "EVENTS")
    assert wh.read(BRONZE).count() == edge_source.count()
    # A second handle takes the next load number, not the same one.
    other = Warehouse(spark, wh.root)
    first = refresh.append_to_bronze(wh, as_load(spark, INCREMENT_RIDES))
    assert refresh.append_to_bronze(other, as_load(spark, INCREMENT_RIDES)) == first + 1
