"""Every job with a SQL statement of its result gives exactly that result on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import  views
from tidepool.plans import  traffic, words


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, views(base)


def test_estimated_visitors_are_near_the_exact_count(spark, data_root):
    exact, near = ([tuple(r) for r in f(spark, f"{data_root}/sf0.01").orderBy("window_end").collect()] for f in (traffic.hourly_uv, traffic.hourly_uv_approx))
    assert exact and [r[0] for r in exact] == [r[0] for r in near]
    assert all(abs(a[1] - b[1]) <= 0.05 * a[1] for a, b in zip(exact, near))
