"""Test the shuffle cost of searching a large street index. The street names are synthetic."""

import pytest

from addressflow.operators import incremental, similarity
from tests.helpers import spy_on, frame, rows_of

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.mark.parametrize(("small_batch", "n_shuffled"), [(150, 1), (0, 4)])
def test_small_batch_search_prunes_index_before_shuffle(
    spark, monkeypatch, small_batch, n_shuffled
):
    monkeypatch.setattr(incremental, "SMALL_BATCH", small_batch)
    street_rows = [
        ("TINKOND", f"{name} ROAD") for name in ("MILL", "CHURCH", "STATION", "QUARRY")
    ]
    streets_df = frame(spark, "city STRING, known STRING", street_rows)
    index = similarity.EditDistanceIndex(streets_df, ["city"], "known", 2)
    pair_join_calls = spy_on(monkeypatch, similarity, "pair_join")
    probes_df = frame(spark, "city STRING, typed STRING", [("TINKOND", "MIL ROAT")])
    assert rows_of(index.search(probes_df, "typed"), "known", "distance") == [
        ("MILL ROAD", 2)
    ]
    assert pair_join_calls[0][1].select("_right").distinct().count() == n_shuffled
