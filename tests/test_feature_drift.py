"""Extractor drift report against a brute-force pandas and NumPy version."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from fusionframe import DIMS
from fusionframe.operators import features as FS
from fusionframe.plans import features


def brute_force(raw: pd.DataFrame) -> dict:
    """Per (modality, from, to): sorted distances, undefined and identical counts."""
    def valid(r):
        v = r["vector"]
        return v is not None and len(v) == DIMS.get(r["modality"], -1) and bool(np.all(np.isfinite(np.asarray(v, float))))
    rows = raw[raw.apply(valid, axis=1)]
    rows = rows.sort_values(["extracted_at", "feature_id"]).groupby(["modality", "extractor", "key"]).tail(1)
    out = {}
    for (modality, _key), g in rows.sort_values(["extracted_at", "feature_id"]).groupby(["modality", "key"]):
        recs = g.to_dict("records")
        for before, after in zip(recs, recs[1:]):
            a = np.asarray(before["vector"], dtype=np.float64)
            b = np.asarray(after["vector"], dtype=np.float64)
            na, nb = np.linalg.norm(a), np.linalg.norm(b)
            d = None if na == 0 or nb == 0 else 1.0 - float(a @ b) / (na * nb)
            e = out.setdefault((modality, before["extractor"], after["extractor"]), {"d": [], "undef": 0, "same": 0})
            if d is None:
                e["undef"] += 1
            else:
                e["d"].append(d)
            e["same"] += int(np.array_equal(np.asarray(before["vector"]), np.asarray(after["vector"])))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(data_dir, "feature_vectors.parquet"))
    raw["vector"] = raw["vector"].map(lambda v: None if v is None else list(v))
    expected = brute_force(raw)
    got = {(r["modality"], r["from_extractor"], r["to_extractor"]): r
           for r in features.feature_drift_by_extractor(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        r = got[k]
        d = sorted(e["d"])
        assert r["keys"] == len(d) + e["undef"]
        assert r["undefined"] == e["undef"] and r["identical"] == e["same"]
        if not d:
            assert r["mean_distance"] is None
            continue
        assert math.isclose(r["mean_distance"], float(np.mean(d)), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["max_distance"], d[-1], rel_tol=1e-9, abs_tol=1e-12)
        for p in FS.DRIFT_QUANTILES:
            # The smallest value with at least p of the values at or below it.
            want = d[max(0, math.ceil(p * len(d)) - 1)]
            assert math.isclose(r[f"p{int(round(p * 100))}_distance"], want, rel_tol=1e-9, abs_tol=1e-12)


def test_drift_on_handmade_vectors(spark):
    t0 = dt.datetime(2026, 1, 1)
    # Made up for the test: audio vectors 64 wide under three extractors.
    x = [1.0] + [0.0] * 63
    y = [0.0, 1.0] + [0.0] * 62
    z = [0.0] * 64
    rows = [
        (1, "audio", "k1", x, "a_v1", t0),
        (2, "audio", "k1", x, "a_v1", t0 + dt.timedelta(days=1)),  # newer copy under the same extractor
        (3, "audio", "k1", y, "a_v2", t0 + dt.timedelta(days=2)),  # orthogonal: distance 1
        (4, "audio", "k2", x, "a_v1", t0),
        (5, "audio", "k2", x, "a_v2", t0 + dt.timedelta(days=1)),  # identical: distance 0
        (6, "audio", "k3", x, "a_v1", t0),
        (7, "audio", "k3", z, "a_v2", t0 + dt.timedelta(days=1)),  # all zero: undefined
        (8, "audio", "k4", x, "a_v2", t0),                         # only one extractor: not compared
        (9, "audio", "k1", [float("nan")] * 64, "a_v3", t0 + dt.timedelta(days=3)),  # invalid: ignored
    ]
    df = spark.createDataFrame(rows, "feature_id long, modality string, key string, vector array<float>, "
                                     "extractor string, extracted_at timestamp")
    out = FS.extractor_drift(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["modality"], r["from_extractor"], r["to_extractor"]) == ("audio", "a_v1", "a_v2")
    assert (r["keys"], r["undefined"], r["identical"]) == (3, 1, 1)
    assert r["mean_distance"] == pytest.approx(0.5) and r["max_distance"] == pytest.approx(1.0)
    assert r["p50_distance"] == pytest.approx(0.0) and r["p99_distance"] == pytest.approx(1.0)
