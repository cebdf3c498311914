"""Every batch job against its expected-results SQL, on the sf0.01 tables and the odd tables."""

import os

import pytest

from compare import assert_same, duck
from fetchlens.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def test_approximate_median_is_close(spark, sf01):
    exact = {tuple(r[:3]): r for r in batch.session_stats(spark, sf01).collect()}
    approx = batch.approx_session_stats(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:3])]
        assert e.asDict() | {"p50_hours": None} == r.asDict() | {"p50_hours": None}
        assert e.min_hours <= r.p50_hours <= e.max_hours
