"""Tests that incremental publishing reads only recent results but matches a full scan's output."""

import shutil

import pytest

from addressflow import schemas
from addressflow.plans import load
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of
from tests.town import key_of

pytestmark = pytest.mark.usefixtures("at_scale")


def accepted(spark, houses, place_id=None):
    rows = [
        (key_of(n), "accepted", place_id or f"p{n}", None, 5.0, 7.0, "address")
        for n in houses
    ]
    return frame(spark, schemas.GEOCODE_RESULTS, rows)


@pytest.fixture
def publish(spark, tables, monkeypatch):
    """Publish 80 places and provide a publish function returning (rows read, added place IDs)."""
    append_final, read_counts = load.append_final, []

    def append_final_spy(results, *args):
        read_counts.append(results.count())
        return append_final(results, *args)

    def run_publish():
        added_df = load.publish_pending(tables.results, tables.final, "run")
        return read_counts[-1], [
            place_id for (place_id,) in rows_of(added_df, "place_id")
        ]

    monkeypatch.setattr(load, "append_final", append_final_spy)
    tables.results.append(accepted(spark, range(80)))
    run_publish()
    return run_publish


def test_reads_only_appended_and_rewritten_results(spark, tables, publish):
    assert publish() == (0, [])
    tables.results.append(accepted(spark, [80]))
    tables.results.append(accepted(spark, [81], place_id="p0"))
    assert publish() == (2, ["p80"])
    tables.results.update(accepted(spark, [7], place_id="moved"), "address_key")
    n_read, added_ids = publish()
    assert n_read < 20 and added_ids == ["moved"]
    assert tables.final.read().count() == 82


def test_republishes_place_deleted_from_final_table(spark, tables, publish):
    tables.final.delete(accepted(spark, [7]), "place_id")
    assert publish() == (80, ["p7"])
    assert publish() == (0, [])


@pytest.mark.parametrize(
    "stopped_write, still_to_add", [("append", ["p80"]), ("replace", [])]
)
def test_recovers_after_crash(
    spark, tables, publish, monkeypatch, stopped_write, still_to_add
):
    def interrupt(*_):
        raise InterruptedError

    tables.results.append(accepted(spark, [80]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, stopped_write, interrupt)
        publish()
    assert publish() == (1, still_to_add)
    assert tables.final.read().count() == 81


def test_recreated_results_table_triggers_full_scan(spark, tables, publish):
    shutil.rmtree(tables.results.path)
    tables.results.append(accepted(spark, [90, 91]))
    assert publish() == (2, ["p90", "p91"])
