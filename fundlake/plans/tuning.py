"""Search of classifier settings by cross-validation from sums.

A ridge classifier needs no more of its training rows than the sums of the products
of their features.  One pass over the cases gives these sums per milestone, fold and
label; those of a training set are the sum over its folds.  Every setting is then
solved from small matrices, and one more pass scores all cases by all settings of
their fold.  The number of passes does not grow with settings, folds or milestones.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.plans import cases as K

#: ``penalty`` times the training rows is added to the squares of the weights,
#: ``positive_weight`` counts each positive case so many times, and cases that score
#: above ``threshold`` (between -1 and 1) are taken as positive.
SPACE = {
    "penalty": [0.0001, 0.001, 0.01, 0.1, 1.0],
    "positive_weight": [0.5, 1.0, 2.0, 4.0],
    "threshold": [-0.4, -0.2, 0.0, 0.2, 0.4],
}


def sample_settings(trials: int, seed: int = 42, space: dict[str, list[float]] | None = None) -> list[dict[str, float]]:
    """``trials`` different settings of the search space, the same ones for a seed."""
    space = space or SPACE
    grid = list(itertools.product(*space.values()))
    return [dict(zip(space, values)) for values in random.Random(seed).sample(grid, min(trials, len(grid)))]


def raw_features(data: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Adds ``x``: 1, the numbers with 0 for NULL, which of them are NULL, and a 0 or 1 per category level.

    Levels are a small set, read once.
    """
    sets = data.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in categories]).first()
    flag = lambda c: c.cast("double")
    return data.withColumn("x", F.array(
        F.lit(1.0), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers],
        *[flag(F.col(c).isNull()) for c in numbers],
        *[F.coalesce(flag(F.col(c) == level), F.lit(0.0)) for c in categories for level in sets[c]]))


def feature_products(data: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of ``x[i] * x[j]`` (i <= j) over the rows of each key, where not 0.

    Each task adds up its own rows first.
    """
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, rows in frame.groupby(list(keys)):
                x = np.stack(rows["x"].to_numpy())
                sums[key] = sums.get(key, 0) + np.triu(x.T @ x)
        for key, total in sums.items():
            i, j = np.nonzero(total)
            yield pd.DataFrame({**dict(zip(keys, key)), "i": i, "j": j, "value": total[i, j]})

    fields = ", ".join(f"{k} int" for k in keys)
    return data.select(*keys, "x").mapInPandas(products, f"{fields}, i int, j int, value double").groupBy(
        *keys, "i", "j").agg(F.sum("value").alias("value"))


def ridge_weights(negative: np.ndarray, positive: np.ndarray, numbers: int, settings: Sequence[dict]) -> np.ndarray:
    """Weights of the raw features, one row per setting, from the products of both classes.

    Numbers are scaled to mean 0 and deviation 1 and NULLs set to the mean, all by the
    rows that the products were taken from.
    """
    both, size = negative + positive, len(negative)
    scaled = np.eye(size)
    for j in range(1, numbers + 1):
        known = both[0, 0] - both[0, numbers + j]
        mean = both[0, j] / known if known else 0.0
        spread = np.sqrt(max((both[j, j] - mean ** 2 * known) / both[0, 0], 0.0))
        scaled[j] = 0.0
        if spread > 1e-9 * max(1.0, abs(mean)):
            scaled[j, [0, j, numbers + j]] = np.array([-mean, 1.0, mean]) / spread
        scaled[numbers + j] = 0.0
    found = []
    for s in settings:
        weighted = negative + s["positive_weight"] * positive
        target = scaled @ (s["positive_weight"] * positive[0] - negative[0])
        penalty = np.full(size, s["penalty"] * both[0, 0])
        penalty[0] = 1e-9
        weights = scaled.T @ np.linalg.solve(scaled @ weighted @ scaled.T + np.diag(penalty), target)
        weights[0] -= s["threshold"]
        found.append(weights)
    return np.stack(found)


def fold_weights(products: pd.DataFrame, size: int, numbers: int, settings: Sequence[dict]) -> dict[tuple, np.ndarray]:
    """The weights of every setting by milestone and fold, from the other folds' products."""
    sums: dict[tuple, np.ndarray] = {}
    for (milestone, fold, label), rows in products.groupby(["milestone", "fold", "label"]):
        total = np.zeros((size, size))
        total[rows["i"], rows["j"]] = total[rows["j"], rows["i"]] = rows["value"]
        sums[milestone, fold, label] = total
    weights = {}
    for milestone, fold in {key[:2] for key in sums}:
        classes = [sum((s for (m, f, c), s in sums.items() if (m, c) == (milestone, label) and f != fold),
                       np.zeros((size, size))) for label in (0, 1)]
        if classes[0][0, 0] + classes[1][0, 0]:
            weights[milestone, fold] = ridge_weights(*classes, numbers, settings)
    return weights


def outcomes(data: DataFrame, weights: dict[tuple, np.ndarray]) -> DataFrame:
    """True positives, false positives and false negatives per milestone, fold and trial."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (milestone, fold), rows in frame.groupby(["milestone", "fold"]):
                if (milestone, fold) in weights:
                    said = np.stack(rows["x"].to_numpy()) @ weights[milestone, fold].T > 0
                    true = rows["label"].to_numpy()[:, None] == 1
                    yield pd.DataFrame({"milestone": milestone, "fold": fold, "trial": range(said.shape[1]),
                                        "tp": (said & true).sum(0), "fp": (said & ~true).sum(0), "fn": (~said & true).sum(0)})

    return data.select("milestone", "fold", "label", "x").mapInPandas(
        count, "milestone int, fold int, trial int, tp long, fp long, fn long").groupBy("milestone", "fold", "trial").agg(
        *[F.sum(c).alias(c) for c in ["tp", "fp", "fn"]])


def search(data: DataFrame, categories: Sequence[str], numbers: Sequence[str], settings: Sequence[dict]) -> DataFrame:
    """Mean F1 of the positive class over the folds, per milestone and setting.

    ``data`` has ``milestone``, ``fold``, ``label`` (0 or 1) and the features.  A fold
    without a true positive scores 0.  ``best`` marks the first of the highest trials.
    """
    encoded = raw_features(data, categories, numbers).select("milestone", "fold", "label", "x").checkpoint(eager=True)
    first = encoded.first()
    products = feature_products(encoded, ["milestone", "fold", "label"]).toPandas() if first else None
    weights = fold_weights(products, len(first["x"]), len(numbers), settings) if first else {}
    f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    means = outcomes(encoded, weights).groupBy("milestone", "trial").agg(F.avg(f1).alias("mean_f1"))
    names = F.array(*[F.lit(", ".join(f"{k}={v}" for k, v in sorted(s.items()))) for s in settings])
    rank = F.row_number().over(Window.partitionBy("milestone").orderBy(F.col("mean_f1").desc(), "trial"))
    return means.select("milestone", "trial", names[F.col("trial")].alias("settings"), "mean_f1", (rank == 1).alias("best"))


def outcome_model_tuning(spark: SparkSession, root: str, milestones: Sequence[int] = tuple(K.MILESTONES),
                         trials: int = 20, seed: int = 42) -> DataFrame:
    """Random search of settings for a return-to-work classifier at each milestone.

    Each milestone has its own cohort and ten stratified folds; a case is scored by
    the weights that were fitted without its fold.
    """
    cohorts = K.training_cohorts(spark, root, milestones)
    features = K.feature_frame(cohorts, "milestone", "label").withColumn("part", 2 * F.col("milestone") + F.col("label"))
    return search(K.assign_folds(features, "claim_no", "part"), K.CATEGORY_FEATURES, K.NUMBER_FEATURES,
                  sample_settings(trials, seed))
