"""Exact Shapley attributions of a boosted-tree score to its features.

A tree's expected value with only some features known follows a row's own
branch where the split's feature is known, and both branches in proportion to
their training rows where it is not (Lundberg et al., 2020). Seen from one
leaf, only the few features on its path matter, and each either lets the row
through or not. The attributions are therefore worked out once for every such
pattern of a leaf, over all subsets of the path's features, and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retry_analytics.functions.columns import uniform_int
from retry_analytics.operators.boosting import BoostedTrees, Tree
from retry_analytics.operators.features import FEATURES, sanitize

KEYS = ["linked_invoice_id", "invoice_attempt_no"]


class LeafShares(NamedTuple):
    """A leaf's distinct ``features``, its ``steps`` (place among them, bins that pass) and what each pattern credits them."""

    features: list[int]
    steps: list[tuple[int, np.ndarray]]
    credit: np.ndarray


def _subset_weights(size: int) -> np.ndarray:
    """Weight of each subset's value (rows) in each feature's Shapley value (columns)."""
    subsets = np.arange(1 << size)
    inside = (subsets[:, None] >> np.arange(size)) & 1
    known = inside.sum(1)
    orders = [factorial(k) * factorial(size - k - 1) / factorial(size) for k in range(size)]
    joins = np.array([0.0, *orders])[known]
    stays = np.array([*orders, 0.0])[known]
    return np.where(inside == 1, joins[:, None], -stays[:, None])


def leaf_shares(tree: Tree) -> list[LeafShares]:
    """The leaves of a tree that training rows reach and whose path has a split."""
    found = []
    depth = len(tree.value).bit_length() - 1
    for leaf, value in enumerate(tree.value):
        features: dict[int, float] = {}
        steps = []
        node = len(tree.value) - 1 + leaf
        if not tree.rows[node]:
            continue
        for _ in range(depth):
            parent, is_left = (node - 1) // 2, node % 2 == 1
            if tree.gain[parent]:
                feature = int(tree.feature[parent])
                features[feature] = features.get(feature, 1.0) * tree.rows[node] / tree.rows[parent]
                steps.append((feature, tree.left[parent] == is_left))
            node = parent
        if not features:
            continue
        places, unknown = list(features), np.array(list(features.values()))
        bits = (np.arange(1 << len(places))[:, None] >> np.arange(len(places))) & 1
        passes, subsets = bits[:, None, :], bits[None, :, :]
        worth = value * np.where(subsets == 1, passes, unknown).prod(2)
        found.append(LeafShares(places, [(places.index(f), ok) for f, ok in steps], worth @ _subset_weights(len(places))))
    return found


def attributions(model: BoostedTrees, shares: list[LeafShares], bins: np.ndarray) -> np.ndarray:
    """What each feature adds to each row's log-odds."""
    credit = np.zeros((len(bins), len(model.features)))
    for features, steps, table in shares:
        passes = np.ones((len(features), len(bins)), bool)
        for place, allowed in steps:
            passes[place] &= allowed[bins[:, features[place]]]
        credit[:, features] += table[(passes << np.arange(len(features))[:, None]).sum(0)]
    return credit


def base_log_odds(model: BoostedTrees) -> float:
    """The model's mean log-odds over its training rows, where no feature is known."""
    return model.start + sum(float(t.value @ t.rows[-len(t.value) :]) / max(1, t.rows[0]) for t in model.trees)


def shapley_sample(rows: DataFrame, model: BoostedTrees, sample_rows: int = 5000, seed: int = 42) -> DataFrame:
    """Attribution of every feature for up to ``sample_rows`` rows, drawn by a hash of their keys.

    One row per sampled row and feature: ``attribution``, the model's
    ``log_odds`` for the row and its ``base_log_odds``. The attributions of a
    row add up to the difference of the two.
    """
    drawn = rows.select(*dict.fromkeys([*KEYS, *FEATURES])).orderBy(uniform_int(seed, *KEYS), *KEYS).limit(sample_rows)
    inputs = sanitize(drawn).select(*KEYS, *[c.alias(f"x{i}") for i, c in enumerate(model.inputs())])
    base, features = base_log_odds(model), model.features

    def explain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = [leaf for tree in model.trees for leaf in leaf_shares(tree)]
        for batch in batches:
            bins = model.bins([c.to_numpy(zero_copy_only=False) for c in batch.columns[len(KEYS) :]])
            each = np.repeat(np.arange(batch.num_rows), len(features))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[key].take(pa.array(each)) for key in KEYS),
                    pa.array(features * batch.num_rows),
                    pa.array(attributions(model, shares, bins).ravel()),
                    pa.array(model.log_odds(bins)[each]),
                    pa.array(np.full(len(each), base)),
                ],
                [*KEYS, "feature", "attribution", "log_odds", "base_log_odds"],
            )

    types = dict(inputs.dtypes)
    keys = ", ".join(f"{key} {types[key]}" for key in KEYS)
    spread = inputs.repartition(max(1, min(inputs.sparkSession.sparkContext.defaultParallelism, sample_rows // 100)))
    return spread.mapInArrow(explain, f"{keys}, feature string, attribution double, log_odds double, base_log_odds double")
