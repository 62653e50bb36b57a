"""The settings search against fits on the rows themselves."""

import numpy as np
import pytest

from fundlake.plans import cases as K
from fundlake.plans import tuning


def plain_f1(rows, names, numbers, fold, setting):
    """Encodes, fits and scores one fold without sums."""
    train, test = [r for r in rows if r["fold"] != fold], [r for r in rows if r["fold"] == fold]
    raw = lambda part: np.array([[np.nan if r[c] is None else r[c] for c in numbers] for r in part], float)
    mean = np.nanmean(raw(train), axis=0)
    filled = lambda part: np.where(np.isnan(raw(part)), mean, raw(part))
    spread = filled(train).std(axis=0)
    levels = [(c, v) for c in names for v in sorted({r[c] for r in rows})]

    def encode(part):
        flags = np.array([[float(r[c] == v) for c, v in levels] for r in part])
        return np.hstack([np.ones((len(part), 1)), (filled(part) - mean) / np.where(spread > 0, spread, 1), flags])

    x, y = encode(train), np.array([2.0 * r["label"] - 1 for r in train])
    weight = np.where(y > 0, setting["positive_weight"], 1.0)[:, None]
    penalty = np.diag([1e-9] + [setting["penalty"] * len(train)] * (x.shape[1] - 1))
    fitted = np.linalg.solve(x.T @ (weight * x) + penalty, x.T @ (weight[:, 0] * y))
    said, true = encode(test) @ fitted > setting["threshold"], np.array([r["label"] == 1 for r in test])
    tp = (said & true).sum()
    return 2 * tp / (said.sum() + true.sum()) if tp else 0.0


def test_search_equals_a_fit_per_fold_and_setting(spark, sf):
    trials = tuning.sample_settings(6)
    found = {(r["milestone"], r["trial"]): r for r in tuning.outcome_model_tuning(spark, sf, milestones=(4, 8), trials=6).collect()}
    assert set(found) == {(m, t) for m in (4, 8) for t in range(6)}
    for milestone in (4, 8):
        cohort = K.training_cohort(spark, sf, milestone)
        data = K.assign_folds(K.feature_frame(cohort, "label"), "claim_no", "label").collect()
        for t, setting in enumerate(trials):
            expected = np.mean([plain_f1(data, K.CATEGORY_FEATURES, K.NUMBER_FEATURES, f, setting) for f in {r["fold"] for r in data}])
            assert found[milestone, t]["mean_f1"] == pytest.approx(expected, abs=1e-9)
        scores = [found[milestone, t]["mean_f1"] for t in range(6)]
        assert [found[milestone, t]["best"] for t in range(6)] == [t == scores.index(max(scores)) for t in range(6)]


def test_one_class_null_numbers_and_no_rows(spark):
    rows = [(4, i % 2, 1, "a" if i % 3 else "b", None if i % 2 else float(i), None) for i in range(12)]
    data = spark.createDataFrame(rows, "milestone int, fold int, label int, c string, n double, m double")
    settings = [{"penalty": 0.1, "positive_weight": 1.0, "threshold": 0.0}]
    assert [tuple(r) for r in tuning.search(data, ["c"], ["n", "m"], settings).collect()] == [
        (4, 0, "penalty=0.1, positive_weight=1.0, threshold=0.0", 1.0, True)]
    assert tuning.search(data.where("false"), ["c"], ["n", "m"], settings).count() == 0


def test_settings_differ_and_follow_the_seed():
    first = tuning.sample_settings(20, seed=1)
    assert first == tuning.sample_settings(20, seed=1) and len({tuple(s.values()) for s in first}) == 20
    assert all(s[name] in values for s in first for name, values in tuning.SPACE.items())
