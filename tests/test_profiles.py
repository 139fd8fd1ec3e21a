"""Approximate profiles of the metadata against exact DuckDB counts, within
the error bounds of the sketches."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import duck
from fusionframe.operators import profiling
from fusionframe.plans import lines


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_end_seconds_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = duck(data_dir).execute(lines.CLEAN_LINES_SQL).df()
    clean = clean[clean.end_seconds.notna()]
    got = {r["show"]: r for r in lines.end_seconds_quantiles(spark, data_dir).collect()}
    groups = {(None if isinstance(k, float) else k): g for k, g in clean.groupby("show", dropna=False)}
    assert got.keys() == groups.keys()
    for show, g in groups.items():
        vals = np.sort(g.end_seconds.to_numpy())
        n = len(vals)
        assert got[show]["n"] == n
        slack = math.ceil(n / profiling.QUANTILE_ACCURACY)
        for p in profiling.QUANTILES:
            rank = max(0, math.ceil(p * n) - 1)
            lo, hi = vals[max(0, rank - slack)], vals[min(n - 1, rank + slack)]
            assert lo <= got[show][f"q{int(round(p * 100))}"] <= hi


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_keys_by_day_within_sketch_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck(data_dir).execute(
        "SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows, count(DISTINCT key) AS keys "
        "FROM dialogue_lines GROUP BY 1"
    ).fetchall()
    want = {d: (rows, keys) for d, rows, keys in exact}
    got = {r["day"]: (r["rows"], r["keys"]) for r in lines.approx_distinct_keys_by_day(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for day, (rows, keys) in want.items():
        assert got[day][0] == rows
        assert abs(got[day][1] - keys) <= max(1, 2.5 * profiling.DISTINCT_RSD * keys)
