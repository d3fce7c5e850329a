"""The approximate profile agrees with the exact one: counts exact, estimates close."""

from __future__ import annotations

import pytest

from henhouse.plans import cleaning


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_profile_is_close_to_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r["study_id"]: r for r in cleaning.value_profile(spark, root).collect()}
    approx = {r["study_id"]: r for r in cleaning.value_profile_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for sid, a in approx.items():
        e = exact[sid]
        assert (a["n_rows"], a["n_null_weight"]) == (e["n_rows"], e["n_null_weight"])
        # HyperLogLog with a 1 % relative standard deviation: 5 % is five sigmas.
        assert abs(a["n_pens_approx"] - e["n_pens"]) <= max(1.0, 0.05 * e["n_pens"])
        assert abs(a["n_birds_approx"] - e["n_birds"]) <= max(1.0, 0.05 * e["n_birds"])
