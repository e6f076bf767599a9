"""Staged ride files, made up for the tests: odd texts survive, bad lines are set aside, each file counts once."""

import pytest

from ridestack.operators.refine import bronze_ingest
from ridestack.plans import refresh, staging
from ridestack.schemas import SOURCE_SCHEMA
from ridestack.sources.warehouse import BRONZE, UNREADABLE, Warehouse
from tests.conftest import AT, LATER

HEADER = "id,date,day,day_of_week,part_of_day,pickup_geom,dropoff_geom\n"


@pytest.fixture()
def wh(spark):
    found = Warehouse.create(spark, "test")
    refresh.publish_bronze(found, bronze_ingest(spark.createDataFrame([], SOURCE_SCHEMA), AT, "EVENTS"))
    return found


def test_each_file_is_loaded_once(spark, wh, tmp_path):
    (tmp_path / "one.csv").write_text(HEADER + '1,2015-12-01,1,  Tuesday\t,"",,"LINESTRING(1 2, 3 4)"\n2,2015-12-01,n/a,a,b,c,d\n3,,,"say ""hi""\n\\",,x,\n')
    (tmp_path / "ignored.txt").write_text("not rides")
    assert staging.ingest_staged_files(wh, str(tmp_path), LATER, "FILES") == [1]
    first = {tuple(r)[:7] for r in wh.read(BRONZE).collect()}
    assert {(r[0], r[3], r[4], r[5], r[6]) for r in first} == {(1, "  Tuesday\t", "", None, "LINESTRING(1 2, 3 4)"), (3, 'say "hi"\n\\', None, "x", None)}
    aside = wh.read(UNREADABLE).collect()
    assert [(r.line, r.file.rsplit("/", 1)[-1]) for r in aside] == [("2,2015-12-01,n/a,a,b,c,d", "one.csv")]
    assert staging.ingest_staged_files(wh, str(tmp_path), LATER, "FILES") == []
    (tmp_path / "two.csv").write_text(HEADER + "4,2015-12-02,2,a,b,c,d\n5,too short\n")
    assert staging.ingest_staged_files(wh, str(tmp_path), LATER, "FILES") == [2]
    assert sorted(r.id for r in wh.read(BRONZE).collect()) == [1, 3, 4] and wh.read(UNREADABLE).count() == 2


def test_interrupted_run_is_repeated_without_doubles(spark, wh, tmp_path, monkeypatch):
    (tmp_path / "one.csv").write_text(HEADER + "1,2015-12-01,1,a,b,c,d\n")
    finished = staging.drain

    def cut_short(stream, handler, checkpoint):
        def failing(batch, batch_id):
            handler(batch, batch_id)
            raise RuntimeError("made-up failure between the write and the commit")

        finished(stream, failing, checkpoint)

    monkeypatch.setattr(staging, "drain", cut_short)
    with pytest.raises(Exception, match="made-up failure"):
        staging.ingest_staged_files(wh, str(tmp_path), LATER, "FILES")
    monkeypatch.setattr(staging, "drain", finished)
    assert staging.ingest_staged_files(wh, str(tmp_path), LATER, "FILES") == [1]
    assert wh.read(BRONZE).count() == 1 and wh.last_load() == 1
