"""Checkpoints, scoring, evaluation, splits and batches against NumPy and
pandas brute-force versions of the same definitions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from compare import assert_same, duck
from fusionframe.plans import features, lines, models

ENCODERS = ("text", "audio", "visual")


def _weights(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "fusion_weights.parquet"))


def _model(w, run_id, epoch):
    sel = w[(w.run_id == run_id) & (w.section == "model")]
    sel = sel[sel.epoch.isna()] if epoch is None else sel[sel.epoch == epoch]
    return {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"])) for _, r in sel.iterrows()}


def _logits(p, ex):
    hs = []
    for m in ENCODERS:
        x = np.stack(ex[m].to_numpy()).astype(np.float64)
        hs.append(np.maximum(x @ p[f"{m}_enc.fc.0.weight"].T + p[f"{m}_enc.fc.0.bias"], 0.0))
    h = np.maximum(np.concatenate(hs, axis=1) @ p["fusion.0.weight"].T + p["fusion.0.bias"], 0.0)
    return h @ p["fusion.3.weight"].T + p["fusion.3.bias"]


@pytest.fixture(scope="module")
def examples_pd(small_dir):
    return duck(small_dir).execute(features.ASSEMBLED_EXAMPLES_SQL).df().sort_values("key").reset_index(drop=True)


def test_score_fusion_matches_numpy(spark, small_dir, examples_pd):
    want = _logits(_model(_weights(small_dir), "run_w14_a", 3), examples_pd)
    got = models.score_fusion(spark, small_dir).toPandas().sort_values("key").reset_index(drop=True)
    assert list(got.key) == list(examples_pd.key)
    np.testing.assert_allclose(got[["logit0", "logit1"]].to_numpy(), want, rtol=1e-4, atol=1e-4)


def test_evaluate_model_matches_numpy(spark, small_dir, examples_pd):
    want = _logits(_model(_weights(small_dir), "run_w14_a_best", None), examples_pd)
    got = models.evaluate_model(spark, small_dir).toPandas().sort_values("key").reset_index(drop=True)
    assert list(got.key) == list(examples_pd.key)
    assert list(got.label) == list(examples_pd.label)
    np.testing.assert_allclose(got[["logit0", "logit1"]].to_numpy(), want, rtol=1e-4, atol=1e-4)
    clear = np.abs(want[:, 1] - want[:, 0]) >= 1e-4
    assert (got.pred.to_numpy()[clear] == (want[:, 1] > want[:, 0]).astype(int)[clear]).all()
    np.testing.assert_allclose(got.p1, 1 / (1 + np.exp(got.logit0 - got.logit1)), rtol=1e-9)


def test_predictions_csv_round_trip(spark, small_dir):
    back = models.write_predictions_csv(spark, small_dir).toPandas()
    scored = models.evaluate_model(spark, small_dir).toPandas()
    assert list(back.columns) == ["KEY", "pred", "true"]
    a = back.sort_values("KEY").reset_index(drop=True)
    b = scored.sort_values("key").reset_index(drop=True)
    assert list(a.KEY) == list(b.key)
    assert list(a.pred) == list(b.pred)
    assert list(a["true"]) == list(b.label)


def test_load_checkpoint(spark, small_dir):
    got = models.load_checkpoint(spark, small_dir, "run_w14_a", 2).toPandas().set_index("name")
    want = _model(_weights(small_dir), "run_w14_a", 2)
    assert set(got.index) == set(want)
    for name, arr in want.items():
        assert got.loc[name, "params"] == arr.size
        np.testing.assert_array_equal(np.asarray(got.loc[name, "values"], dtype=np.float64), arr.ravel())
    weights_only = models.load_checkpoint(spark, small_dir, "run_w14_a_best", None).count()
    assert weights_only == 10


def test_load_checkpoint_fails_on_missing_run(spark, small_dir):
    with pytest.raises(Exception):
        models.load_checkpoint(spark, small_dir, "no_such_run", 1).collect()


def test_average_checkpoints(spark, small_dir):
    w = _weights(small_dir)
    runs = sorted(w[(w.section == "model") & (w.epoch == 3)].run_id.unique())
    ms = [_model(w, r, 3) for r in runs]
    got = models.average_checkpoints(spark, small_dir).toPandas().set_index("name")
    for name in ms[0]:
        mean = np.mean([m[name].astype(np.float32) for m in ms], axis=0, dtype=np.float32)
        np.testing.assert_allclose(np.asarray(got.loc[name, "values"]), mean.ravel(), rtol=1e-6, atol=1e-7)


def test_weight_change(spark, small_dir):
    w = _weights(small_dir)
    got = models.weight_change_per_epoch(spark, small_dir).toPandas()
    rows = []
    for run in w[w.section == "model"].run_id.unique():
        epochs = sorted(int(e) for e in w[(w.run_id == run) & (w.section == "model")].epoch.dropna().unique())
        for e in epochs:
            if e - 1 not in epochs:
                continue
            a, b = _model(w, run, e - 1), _model(w, run, e)
            for name in b:
                if name in a and a[name].shape == b[name].shape:
                    d = b[name] - a[name]
                    norm = np.linalg.norm(a[name])
                    rows.append((run, name, e, np.linalg.norm(d), np.abs(d).max(), None if norm == 0 else np.linalg.norm(d) / norm))
    want = pd.DataFrame(rows, columns=["run_id", "name", "epoch", "l2", "max_abs", "rel"])
    assert len(got) == len(want)
    m = got.merge(want, on=["run_id", "name", "epoch"], suffixes=("", "_w"))
    assert len(m) == len(want)
    for c in ("l2", "max_abs", "rel"):
        np.testing.assert_allclose(m[c].astype(float), m[f"{c}_w"].astype(float), rtol=1e-5)


def test_validate_checkpoints(spark, small_dir):
    w = _weights(small_dir)
    got = models.validate_checkpoints(spark, small_dir).toPandas()
    groups = w.assign(epoch=w.epoch.fillna(-1)).groupby(["run_id", "epoch", "section"])
    assert len(got) == groups.ngroups
    for (run, ep, section), g in groups:
        row = got[(got.run_id == run) & (got.section == section) & (got.epoch.fillna(-1) == ep)].iloc[0]
        assert row.tensors == len(g)
        assert row.params == sum(len(v) for v in g["values"])
        assert row.mismatched == sum(int(np.prod(s)) != len(v) for s, v in zip(g["shape"], g["values"]))
        if section == "model":
            assert row.complete
            assert row.hidden == g[g["name"] == "text_enc.fc.0.bias"]["shape"].iloc[0][0]
        else:
            assert pd.isna(row.complete) and pd.isna(row.hidden)


def test_stratified_split_sizes(spark, small_dir):
    got = models.stratified_split(spark, small_dir).toPandas()
    assert got.key.is_unique
    n = len(got)
    val = got[got.split == "val"]
    assert len(val) == -(-n // 5)
    for label, g in got.groupby("label"):
        share = len(g) / 5
        assert int(np.floor(share)) <= (val.label == label).sum() <= int(np.floor(share)) + 1


def test_unshuffled_batches_match_sql(spark, small_dir):
    assert_same(models.assign_batches(spark, small_dir), duck(small_dir), models.UNSHUFFLED_BATCHES_SQL)


def test_shuffled_batches(spark, small_dir):
    e1 = models.assign_batches(spark, small_dir, epoch=1, shuffle=True).toPandas()
    e1b = models.assign_batches(spark, small_dir, epoch=1, shuffle=True).toPandas()
    e2 = models.assign_batches(spark, small_dir, epoch=2, shuffle=True).toPandas()
    assert e1.key.is_unique
    sizes = e1.groupby("batch_id").size().sort_index()
    assert list(sizes.index) == list(range(len(sizes)))
    assert (sizes.iloc[:-1] == 8).all() and 1 <= sizes.iloc[-1] <= 8
    key = ["key", "batch_id", "pos"]
    assert e1.sort_values("key")[key].values.tolist() == e1b.sort_values("key")[key].values.tolist()
    assert e1.sort_values("key")[key].values.tolist() != e2.sort_values("key")[key].values.tolist()


def test_show_evaluation_matches_pandas(spark, small_dir):
    scored = models.evaluate_model(spark, small_dir).toPandas()
    shows = duck(small_dir).execute(f"SELECT key, \"show\" FROM ({lines.CLEAN_LINES_SQL})").df()
    m = scored.merge(shows, on="key")
    got = models.show_evaluation(spark, small_dir).toPandas()
    assert len(got) == m["show"].nunique(dropna=False)
    for show, g in m.groupby("show", dropna=False):
        row = got[got["show"].isna()] if pd.isna(show) else got[got["show"] == show]
        f1 = 0.0
        for c in set(g.label) | set(g.pred):
            tp = ((g.label == c) & (g.pred == c)).sum()
            p = tp / (g.pred == c).sum() if (g.pred == c).sum() else 0.0
            r = tp / (g.label == c).sum() if (g.label == c).sum() else 0.0
            f1 += (2 * p * r / (p + r) if p + r else 0.0) * (g.label == c).sum() / len(g)
        assert row.rows.iloc[0] == len(g)
        assert abs(row.accuracy.iloc[0] - (g.label == g.pred).mean()) < 1e-9
        assert abs(row.weighted_f1.iloc[0] - f1) < 1e-9


def _weighted_f1(y: np.ndarray, p: np.ndarray) -> float:
    """Support-weighted F1 over the classes seen in either column; 0/0 is 0."""
    total = 0.0
    for c in np.union1d(y, p):
        tp = np.sum((p == c) & (y == c))
        fp = np.sum((p == c) & (y != c))
        fn = np.sum((p != c) & (y == c))
        f1 = 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
        total += f1 * np.sum(y == c)
    return total / len(y)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_evaluate_holdout_matches_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ex = duck(data_dir).execute(features.ASSEMBLED_EXAMPLES_SQL).df()
    ks = pd.read_parquet(os.path.join(data_dir, "key_sets.parquet"))
    listed = set(ks[(ks.set_name == models.HOLDOUT_SET) & ks.key.notna()].key)
    ex = ex[ex.key.isin(listed)].reset_index(drop=True)
    got = models.evaluate_holdout(spark, data_dir).collect()
    assert len(got) == 1 and got[0]["set_name"] == models.HOLDOUT_SET
    if ex.empty:
        assert got[0]["rows"] == 0 and got[0]["accuracy"] is None
        return
    logits = _logits(_model(_weights(data_dir), models.BEST_RUN, None), ex)
    pred = (logits[:, 1] > logits[:, 0]).astype(int)
    y = ex.label.to_numpy().astype(int)
    assert got[0]["rows"] == len(ex)
    assert got[0]["accuracy"] == pytest.approx(float(np.mean(pred == y)), abs=1e-12)
    assert got[0]["weighted_f1"] == pytest.approx(_weighted_f1(y, pred), abs=1e-12)


def test_ablation_matches_numpy(spark, small_dir, examples_pd):
    got = {r.modalities: r for r in models.modality_ablation(spark, small_dir).collect()}
    model = _model(_weights(small_dir), "run_w14_a_best", None)
    assert len(got) == 7
    for name, row in got.items():
        kept = examples_pd.copy()
        for m in {"text", "audio", "visual"} - set(name.split("+")):
            kept[m] = [np.zeros_like(v) for v in kept[m]]
        logits = _logits(model, kept)
        pred = (logits[:, 1] > logits[:, 0]).astype(int)
        label = kept["label"].to_numpy()
        assert row["rows"] == len(kept)
        assert row.accuracy == pytest.approx((pred == label).mean(), abs=2e-3)
        assert row.weighted_f1 == pytest.approx(_weighted_f1(label, pred), abs=3e-3)


def test_compared_models(spark, small_dir, examples_pd):
    w = _weights(small_dir)
    old, new = (_logits(_model(w, run, 3), examples_pd) for run in ("run_w14_a", "run_w15_b"))
    sure = np.minimum(abs(old[:, 1] - old[:, 0]), abs(new[:, 1] - new[:, 0])) > 1e-4
    pred = [(x[:, 1] > x[:, 0]).astype(int) for x in (old, new)]
    changed = sure & (pred[0] != pred[1])
    want = {k: "fixed" if n == y else "broken" for k, y, n in zip(examples_pd.key[changed], examples_pd.label[changed], pred[1][changed])}
    forth = {r.key: r.outcome for r in models.compare_models(spark, small_dir).collect()}
    back = {r.key: r.outcome for r in models.compare_models(spark, small_dir, ("run_w15_b", 3), ("run_w14_a", 3)).collect()}
    assert {k: v for k, v in forth.items() if k in want} == want and len(want) > 5
    assert back == {k: {"fixed": "broken", "broken": "fixed"}[v] for k, v in forth.items()}
    assert models.compare_models(spark, small_dir, ("run_w14_a", 3), ("run_w14_a", 3)).count() == 0
    with pytest.raises(ValueError):
        models.compare_models(spark, small_dir, new=("no_such_run", 3))


@pytest.mark.parametrize("job,scorer", [(models.compare_models, "score_models"), (models.write_predictions_csv, "score")])
def test_scored_examples_get_vectors_by_one_join(spark, tiny_dir, monkeypatch, job, scorer):
    scored, score = [], getattr(models, scorer)
    monkeypatch.setattr(models, scorer, lambda examples, *args, **kwargs: scored.append(examples) or score(examples, *args, **kwargs))
    job(spark, tiny_dir)
    plan = scored[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and "Broadcast" not in plan
