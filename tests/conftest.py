"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the TEST_DATA_DIR environment variable; there is no default.
"""

import os
from datetime import date, datetime, timezone

import pytest

from ridestack.schemas import BRONZE_SCHEMA, SOURCE_SCHEMA
from ridestack.session import local_session

AT = datetime(2024, 2, 1, 0, 0, tzinfo=timezone.utc)
LATER = datetime(2024, 2, 1, 1, 0, tzinfo=timezone.utc)
POINT = "POINT(-73.98 40.75)"


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def ride(id_, day_, dow, pod, pickup=POINT, dropoff=POINT, when="2015-12-01"):
    return (id_, None if when is None else date.fromisoformat(when), day_, dow, pod, pickup, dropoff)


# Rides made up for the tests, covering the tricky cases: padding and case, a
# repeated row, a null id inside a bucket, unknown and null labels, a null
# weekday, and the three kinds of rejected rows.
EDGE_RIDES = [
    ride(1, 1, "Tuesday", "morning"),
    ride(2, 1, " tuesday ", " Afternoon "),
    ride(2, 1, " tuesday ", " Afternoon "),
    ride(None, 1, "TUESDAY", "evening"),
    ride(5, 5, "Saturday", "night", when="2015-12-05"),
    ride(6, 5, "Saturday", "dawn", when="2015-12-05"),
    ride(7, 5, "Saturday", None, when="2015-12-05"),
    ride(8, 6, "Sunday", "morning", when="2015-12-06"),
    ride(9, 6, "Sunday", "morning", when="2015-12-06"),
    ride(10, 7, "Monday", "night", when="2015-12-07"),
    ride(11, 8, None, "morning", when="2015-12-08"),
    ride(12, 8, "Tuesday", "morning", pickup=None, when="2015-12-08"),
    ride(13, 8, "Tuesday", "night", dropoff=None, when="2015-12-08"),
    ride(14, 9, "Wednesday", "evening", when=None),
]

# A later load, also made up: a late row, a new date and year, a row only the
# ungated load keeps, an undated row, and a ride delivered again.
INCREMENT_RIDES = [
    ride(15, 1, "Tuesday", "night"),
    ride(16, 2, "Saturday", "morning", when="2016-01-02"),
    ride(17, 2, "Saturday", "evening", pickup=None, when="2016-01-02"),
    ride(18, 3, "Sunday", "night", when=None),
    ride(1, 1, "Tuesday", "morning"),
]


@pytest.fixture()
def edge_source(spark):
    return spark.createDataFrame(EDGE_RIDES, SOURCE_SCHEMA)


def as_load(spark, rides, at=LATER, source="EVENTS"):
    return spark.createDataFrame([r + (at, source) for r in rides], BRONZE_SCHEMA)
