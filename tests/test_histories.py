"""Type-2 histories: replay semantics, incremental reuse, integrity and analyses."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom import jobs
from tests.compare import normalize
from tests.conftest import data_dir


def _load_time(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 2, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_histories_pass_integrity(spark, scale):
    got = jobs.check_history_integrity(spark, data_dir(scale)).collect()
    assert len(got) == 5
    for r in got:
        assert (r.keys_without_one_open, r.bad_intervals, r.overlaps, r.gaps) == (0, 0, 0, 0)
        assert r.open_versions == r.keys
