"""Boosted trees: early stopping, splits on categories, saving, and attributions against all subsets of features."""

from __future__ import annotations

import pickle
from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from retry_analytics.operators import boosting
from retry_analytics.operators.attribution import attributions, base_log_odds, leaf_shares


@pytest.fixture(scope="module")
def rows(spark):
    """Outcomes that depend on a number and a category together, and a column of noise."""
    rng = np.random.default_rng(5)
    made = []
    for i in range(3_000):
        x, z, kind = float(rng.normal()), float(rng.integers(5)), str(rng.choice(["a", "b", "c", "d"]))
        chance = 0.8 if (x > 0) == (kind in "ac") else 0.15
        made.append((i, x, z, kind, int(rng.random() < chance), i % 3))
    return spark.createDataFrame(made, "id long, x double, z double, kind string, y int, part int")


def fit(rows, parts=None, **kw):
    parts = parts or [(F.col("part") < 2, F.col("part") == 2)]
    return boosting.fit_boosted_trees(rows, "y", ["x", "z"], ["kind"], parts, **{"depth": 3, "learning_rate": 0.3} | kw)


@pytest.fixture(scope="module")
def model(rows):
    return fit(rows, rounds=8)[0]


def test_learns_an_interaction_and_survives_saving(spark, rows, model, scratch_dir):
    scored = model.predict(rows.where("part = 2"), "p").collect()
    assert np.mean([(r["p"] > 0.5) == r["y"] for r in scored]) > 0.78
    model.save(spark, scratch_dir + "/m")
    again = boosting.BoostedTrees.load(spark, scratch_dir + "/m")
    assert {r["id"]: r["p"] for r in again.predict(rows.where("part = 2"), "p").collect()} == {r["id"]: r["p"] for r in scored}
    odd = spark.createDataFrame([(None, float("inf"), None), (1.0, 2.0, "never seen")], "x double, z double, kind string")
    assert all(0 < r["p"] < 1 for r in model.predict(odd, "p").collect())
    share = model.importance()
    assert sum(share.values()) == pytest.approx(1) and share["z"] < 0.1


def test_partitions_and_company_do_not_change_a_model(rows, model):
    split = (F.col("part") < 2, F.col("part") == 2)
    other = (F.col("part") > 0, F.col("part") == 0)
    both = fit(rows.repartition(7), [other, split], rounds=8)
    for tree, same in zip(model.trees, both[1].trees, strict=True):
        assert (tree.value == same.value).all() and (tree.left == same.left).all()
    assert (both[0].trees[0].value != model.trees[0].value).any()


def test_only_splits_reach_the_driver(rows, monkeypatch):
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    fit(rows.repartition(6), rounds=4)
    assert len(sizes) == 13 and max(sizes) < 20_000


@pytest.mark.parametrize(("curve", "patience", "kept"), [
    ([0.5, 0.7, 0.6, 0.65, 0.8, 0.7, 0.7, 0.7, 0.9], 3, 4),  # a later round wins after a pause, the last one comes too late
    ([0.5, 0.7, 0.6, 0.65, 0.8], 2, 1),
    ([0.0] * 9, 3, 3),
])
def test_patience(rows, monkeypatch, curve, patience, kept):
    told = iter(curve)
    monkeypatch.setattr(boosting, "_auc", lambda counts: next(told))
    assert len(fit(rows, rounds=8, patience=patience)[0].trees) == kept


def test_margins_carried_over_renewals_equal_a_fresh_sum(rows, monkeypatch):
    whole = fit(rows, rounds=5, patience=9)[0]
    monkeypatch.setattr(boosting, "RENEW", 2)
    renewed = fit(rows, rounds=5, patience=9)[0]
    assert all((a.left == b.left).all() for a, b in zip(whole.trees, renewed.trees, strict=True))


def test_curve_area_equals_pairs():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 4, (2, 12))
    pairs = [(a > b) + (a == b) / 2 for b, n in enumerate(counts[0]) for a, m in enumerate(counts[1]) for _ in range(n * m)]
    assert boosting._auc(counts) == pytest.approx(np.mean(pairs))


def test_shortest_curve_keeps_the_area():
    rng = np.random.default_rng(1)
    curves = [rng.integers(0, high, (2, steps)) for high in (1, 2, 5, 3000) for steps in (1, 2, 7, 500) for _ in range(20)]
    for counts in [*curves, np.array([[4, 0], [0, 3]]), np.array([[0, 4], [3, 0]])]:
        short = boosting._shortest_curve(counts)
        assert short.shape[1] <= 5 and short.min() >= 0 and (short.sum(1) == counts.sum(1)).all()
        assert boosting._auc(short) == boosting._auc(counts)


def test_features_counted_together_come_apart_again():
    rng = np.random.default_rng(2)
    sizes = [64, 2, 31, 1, 5, 64, 7]
    bins = np.stack([rng.integers(0, size, 400) for size in sizes], 1).astype(np.uint8)
    joints = boosting._joint_features(sizes)
    assert len(joints) < len(sizes) and sorted(f for joint in joints for f in joint.features) == list(range(len(sizes)))
    for joint in joints:
        sums = np.bincount(joint.cells(bins), minlength=np.prod(joint.sizes))
        for feature, size, own in joint.apart(sums):
            assert (own == np.bincount(bins[:, feature], minlength=size)).all()


def test_attributions_equal_all_subsets(model):
    def expected(tree, node, row, known):
        if node >= len(tree.gain):
            return tree.value[node - len(tree.gain)]
        left, right = 2 * node + 1, 2 * node + 2
        if not tree.gain[node]:
            return expected(tree, left, row, known)
        if tree.feature[node] in known:
            return expected(tree, left if tree.left[node, row[tree.feature[node]]] else right, row, known)
        return sum(tree.rows[c] / tree.rows[node] * expected(tree, c, row, known) for c in (left, right))

    bins = np.array([[3, 1, 1], [60, 4, 2], [30, 0, 4], [31, 2, 0]], np.uint8)
    got = attributions(model, [leaf for t in model.trees for leaf in leaf_shares(t)], bins)
    for row, shares in zip(bins, got):
        def value(known):
            return model.start + sum(expected(t, 0, row, known) for t in model.trees)

        for f in range(3):
            rest = [g for g in range(3) if g != f]
            plain = sum(
                factorial(k) * factorial(2 - k) / 6 * (value({*s, f}) - value(set(s))) for k in range(3) for s in combinations(rest, k)
            )
            assert shares[f] == pytest.approx(plain, abs=1e-9)
        assert base_log_odds(model) == pytest.approx(value(set()))
    assert (got.sum(1) + base_log_odds(model)) == pytest.approx(model.log_odds(bins))
