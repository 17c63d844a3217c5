"""Gradient-boosted trees for a yes/no outcome, trained by one aggregate per tree level.

Features are binned once to one byte each: numbers at quantiles, categories by
frequency, with bin 0 for rare and unseen values. Every level of a tree is then
one job that sums gradients per node, feature and bin. The sums of a node meet
in one task, which finds its split, so that only the splits reach the driver.
Sums are taken over whole numbers, so a model does not depend on how its rows
are partitioned.

Several models that share rows, such as the folds of a cross-validation, grow
side by side in the same jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from retry_analytics.session import stored_table

BINS = 64
#: Gradients are summed in units of one millionth (as a power of two).
UNIT = 1 << 20
#: Validation scores are ranked at this many equal steps of the log-odds from -12 to 12.
AUC_STEPS = 1 << 14
#: The blocks are saved in the checkpoint folder after this many rounds, so a lost executor costs no more than these.
RENEW = 10
#: Stored blocks are put together until a task has this many rows, and further until there is one task for each core:
#: a job of many small tasks costs more than it saves, and every task passes on sums of its own.
TASK_ROWS = 50_000
#: Rows are counted in blocks of at least this many where a task has them, since each block also costs a pass over all cells.
BLOCK_ROWS = 100_000
#: Features are counted together as long as their bins make no more combinations than this.
JOINT_CELLS = 2048
#: One task finds the splits of about this many nodes.
TASK_NODES = 8
PENALTY = 1.0

#: What is known of a node after a level: the sums of its rows, its best split (feature -1: none) and those of its left side.
SPLIT = np.dtype([
    ("model", "i4"), ("node", "i4"), ("total", "f8", 3), ("feature", "i4"), ("left", "u1", BINS // 8), ("gain", "f8"), ("below", "f8", 3)
])


@dataclass
class Tree:
    """A full binary tree: node i has the children 2i + 1 and 2i + 2.

    ``left[i]`` tells for each bin of ``feature[i]`` whether its rows go left.
    A node that was not worth splitting has no gain and sends all rows left.
    ``rows`` counts the training rows of every node, leaves included.
    """

    feature: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row of ``bins`` has reached after ``levels`` splits."""
        node, row = np.zeros(len(bins), np.int64), np.arange(len(bins)) * bins.shape[1]
        left, flat = self.left.ravel(), bins.ravel()
        for _ in range(levels):
            node = 2 * node + 2 - left.take(node * BINS + flat.take(row + self.feature.take(node)))
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        depth = len(self.value).bit_length() - 1
        return self.value[self.nodes(bins, depth) - len(self.value) + 1]


@dataclass
class BoostedTrees:
    """A fitted model: how features are binned, the log-odds it starts from, and its trees."""

    numbers: dict[str, list[float]]
    categories: dict[str, list[str]]
    start: float = 0.0
    trees: list[Tree] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def inputs(self) -> list[Column]:
        """Numbers as they are; categories as their place among the known ones, 0 for any other."""
        known = [F.coalesce(F.array_position(F.array(*map(F.lit, v)), F.col(c)), F.lit(0)) if v else F.lit(0) for c, v in self.categories.items()]
        return [*(F.col(c).cast("double") for c in self.numbers), *(k.cast("double") for k in known)]

    def bin_counts(self) -> list[int]:
        return [len(known) + 1 for known in [*self.numbers.values(), *self.categories.values()]]

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """One byte per row and feature, from the values of ``inputs``."""
        cuts = list(self.numbers.values())
        number = [np.searchsorted(c, np.nan_to_num(x), "left") for c, x in zip(cuts, columns)]
        return np.stack([*number, *columns[len(cuts) :]], 1).astype(np.uint8)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return self.start + sum((tree.predict(bins) for tree in self.trees), np.zeros(len(bins)))

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the probability of success."""
        model = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            bins = model.value.bins([c.to_numpy() for c in columns])
            return pd.Series(1 / (1 + np.exp(-model.value.log_odds(bins))))

        return df.withColumn(out, probability(*self.inputs()))

    def importance(self) -> dict[str, float]:
        """Each feature's share of the gain of all splits."""
        total = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(total, tree.feature, tree.gain)
        return dict(zip(self.features, (total / max(total.sum(), 1e-300)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables: ``features`` and ``trees``."""
        features = [(i, c, cuts, None) for i, (c, cuts) in enumerate(self.numbers.items())]
        features += [(len(features) + i, c, None, known) for i, (c, known) in enumerate(self.categories.items())]
        trees = [
            (i, self.start, t.feature.tolist(), t.left.astype(int).ravel().tolist(), t.gain.tolist(), t.value.tolist(), t.rows.tolist())
            for i, t in enumerate(self.trees)
        ] or [(-1, self.start, [], [], [], [], [])]
        spark.createDataFrame(features, "place int, feature string, cuts array<double>, known array<string>").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/features")
        spark.createDataFrame(
            trees,
            "tree int, start double, feature array<int>, `left` array<int>, gain array<double>, value array<double>, rows array<long>",
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        features = spark.read.parquet(f"{path}/features").orderBy("place").collect()
        rows = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        trees = [
            Tree(np.array(r["feature"]), np.array(r["left"], bool).reshape(-1, BINS), *(np.array(r[c]) for c in ("gain", "value", "rows")))
            for r in rows
            if r["tree"] >= 0
        ]
        return cls(
            {r["feature"]: r["cuts"] for r in features if r["cuts"] is not None},
            {r["feature"]: r["known"] for r in features if r["known"] is not None},
            rows[0]["start"], trees,
        )


def feature_bins(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> BoostedTrees:
    """A model without trees that knows how to bin the features of ``rows``."""
    shares = F.array(*[F.lit(i / (BINS - 1)) for i in range(BINS - 1)])
    cuts = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, F.lit(10_000)).alias(c) for c in numbers]).first()
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categories]))
    counts = rows.select(cells.alias("c")).where("c.value is not null").groupBy("c.feature", "c.value").count()
    place = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("count"), "value"))
    known: dict[str, list[str]] = {c: [] for c in categories}
    for row in counts.withColumn("place", place).where(F.col("place") < BINS).orderBy("feature", "place").collect():
        known[row["feature"]].append(row["value"])
    return BoostedTrees({c: sorted({float(x) for x in cuts[c] or []}) for c in numbers}, known)


class Joint(NamedTuple):
    """Features that are counted together: each combination of their bins is one cell."""

    features: list[int]
    sizes: list[int]

    def cells(self, bins: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(bins[:, self.features].T.astype(np.intp), self.sizes).astype(np.uint16)

    def apart(self, sums: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each feature with its number of bins and its own sums, from ``sums`` whose last axis holds the cells."""
        if len(self.features) == 1:
            yield self.features[0], self.sizes[0], sums
            return
        table = sums.reshape(*sums.shape[:-1], self.sizes[0], -1)
        yield self.features[0], self.sizes[0], table.sum(-1)
        yield from Joint(self.features[1:], self.sizes[1:]).apart(table.sum(-2))


def _joint_features(sizes: Sequence[int]) -> list[Joint]:
    """Put features with ``sizes`` bins together, the largest first, each where it still fits."""
    joints: list[Joint] = []
    for feature in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        fitting = [j for j in joints if np.prod(j.sizes) * sizes[feature] <= JOINT_CELLS]
        joint = max(fitting, key=lambda j: np.prod(j.sizes), default=None)
        if joint is None:
            joints.append(joint := Joint([], []))
        joint.features.append(feature)
        joint.sizes.append(sizes[feature])
    return joints


class Block(NamedTuple):
    """Some rows: their bins, cells of joint features, outcomes, part in each model (1 trains, 2 validates), and log-odds so far."""

    bins: np.ndarray
    cells: np.ndarray
    y: np.ndarray
    role: np.ndarray
    margins: np.ndarray

    def with_trees(self, trees: dict[int, Tree]) -> Block:
        """Add a new tree of each model to its log-odds."""
        margins = self.margins.copy()
        for m, tree in trees.items():
            margins[:, m] += tree.predict(self.bins)
        return self._replace(margins=margins)


def _splits(sums: np.ndarray, n_numbers: int, min_rows: int) -> list[tuple[int, np.ndarray, float, np.ndarray] | None]:
    """The best split of every node: feature, bins that go left, gain and the sums of the left side.

    ``sums`` holds the gradient, its slope and the rows per node, feature and
    bin. Bins of a number stay in order; those of a category are ordered by the
    value they would get, which makes the best of all two-way splits one of the
    cuts between neighbours.
    """
    g, h, n = np.moveaxis(sums, -1, 0)
    key = np.broadcast_to(np.arange(BINS, dtype=float), g.shape).copy()
    key[:, n_numbers:] = np.where(n[:, n_numbers:] > 0, g[:, n_numbers:] / (h[:, n_numbers:] + PENALTY), np.inf)
    order = np.argsort(key, axis=2, kind="stable")
    below = np.cumsum(np.take_along_axis(sums, order[..., None], 2), 2)
    total = below[:, :, -1:]
    above = total - below

    def worth(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + PENALTY)

    gain = worth(below) + worth(above) - worth(total)
    gain[(below[..., 2] < min_rows) | (above[..., 2] < min_rows)] = 0
    found: list[tuple[int, np.ndarray, float, np.ndarray] | None] = []
    for node, gains in enumerate(gain):
        feature, cut = np.unravel_index(int(gains.argmax()), gains.shape)
        left = np.zeros(BINS, bool)
        left[order[node, feature, : cut + 1]] = True
        best = (int(feature), left, float(gains[feature, cut]), below[node, feature, cut])
        found.append(best if gains[feature, cut] > 1e-9 else None)
    return found


def _auc(counts: np.ndarray) -> float:
    """Area under the ROC curve from negatives and positives per step of the score; 0 without both."""
    negative, positive = counts
    if not negative.sum() or not positive.sum():
        return 0.0
    below = np.cumsum(negative) - negative / 2
    return float((positive * below).sum() / (negative.sum() * positive.sum()))


def _shortest_curve(counts: np.ndarray) -> np.ndarray:
    """At most five steps with as many negatives and positives as ``counts`` and the same area under the curve."""
    negative, positive = counts
    n, p = int(negative.sum()), int(positive.sum())
    if not n or not p:
        return np.array([[n], [p]])
    twice_won = int((positive * (2 * np.cumsum(negative) - negative)).sum())
    below, rest = divmod(twice_won, 2 * p)
    if below == n:
        return np.array([[n, 0], [0, p]])
    above, tied = divmod(rest, 2)
    return np.array([[below, 0, 1, 0, n - below - 1], [0, p - above - tied, tied, above, 0]])


def fit_boosted_trees(
    rows: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    parts: Sequence[tuple[Column, Column]],
    rounds: int = 1000,
    learning_rate: float = 0.05,
    depth: int = 6,
    patience: int = 50,
    min_rows: int = 10,
) -> list[BoostedTrees]:
    """One model for each of ``parts``, pairs of conditions that mark its training and its validation rows.

    A round adds a tree fitted to the gradients of the log loss. A model stops
    after ``patience`` rounds without a higher area under the ROC curve on its
    validation rows, and keeps the trees up to its best round. With no
    successes or no failures among those rows no round counts as better, and
    the first ``patience`` rounds stay.
    """
    shape = feature_bins(rows, numbers, categories)
    width, models = len(shape.features), len(parts)
    yes = F.col(label).cast("double")
    *rates, known = rows.agg(*[F.avg(F.when(train, yes)).alias(str(i)) for i, (train, _) in enumerate(parts)], F.count(yes).alias("known")).first()
    fitted = []
    for i in range(models):
        rate = min(max(rates[i] or 0.0, 1e-6), 1 - 1e-6)
        fitted.append(BoostedTrees(shape.numbers, shape.categories, float(np.log(rate / (1 - rate)))))
    if all(rate is None for rate in rates):
        return fitted
    starts = np.array([m.start for m in fitted])
    joints = _joint_features(shape.bin_counts())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, *roles = (c.to_numpy(zero_copy_only=False).astype(np.uint8) for c in batch.columns[: models + 1])
            bins = shape.bins([c.to_numpy(zero_copy_only=False) for c in batch.columns[models + 1 :]])
            row = np.c_[y, np.stack(roles, 1), bins]
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()])], ["rows"])

    def join(packed: Iterable[Row]) -> Iterator[Block]:
        held, size = [], 0
        for row in packed:
            held.append(row["rows"])
            size += len(row["rows"])
            if size >= BLOCK_ROWS * (1 + models + width):
                yield block(b"".join(held))
                held, size = [], 0
        if held:
            yield block(b"".join(held))

    def block(packed: bytes) -> Block:
        rows = np.frombuffer(packed, np.uint8).reshape(-1, 1 + models + width)
        bins = rows[:, 1 + models :]
        cells = np.stack([joint.cells(bins) for joint in joints])
        return Block(bins, cells, rows[:, 0], rows[:, 1 : 1 + models], np.tile(starts, (len(rows), 1)))

    roles = [F.when(train, 1).when(check, 2).otherwise(0).alias(f"role{i}") for i, (train, check) in enumerate(parts)]
    inputs = rows.where(yes.isNotNull()).select(yes.alias("y"), *roles, *[c.alias(f"x{i}") for i, c in enumerate(shape.inputs())])
    tasks = min(-(-known // TASK_ROWS) or 1, rows.sparkSession.sparkContext.defaultParallelism)
    stored = stored_table(inputs.mapInArrow(pack, "rows binary")).coalesce(tasks)
    blocks = stored.rdd.mapPartitions(join).persist(StorageLevel.MEMORY_AND_DISK)

    best, best_round = [0.0] * models, [0] * models
    growing, before = list(range(models)), blocks
    for done in range(rounds + 1):
        trees = {m: _empty_tree(depth) for m in growing}
        sums = {m: np.zeros((2 ** (depth + 1) - 1, 3)) for m in growing}
        for level in range(depth):
            splits, curves = _search(blocks, trees, level, joints, len(numbers), min_rows)
            if level == 0:
                if before is not blocks:
                    before.unpersist()
                for m in list(growing):
                    if (auc := _auc(curves[m])) > best[m]:
                        best[m], best_round[m] = auc, done
                    if done - best_round[m] >= patience or done == rounds:
                        growing.remove(m)
                        del trees[m]
                if not growing:
                    break
            for m in growing:
                _grow(trees[m], sums[m], splits[m], level)
        for m, tree in trees.items():
            leaves = sums[m][-len(tree.value) :]
            tree.value = -learning_rate * leaves[:, 0] / (leaves[:, 1] + PENALTY)
            tree.rows = sums[m][:, 2].astype(np.int64)
            fitted[m].trees.append(tree)
        if not growing:
            break
        before, blocks = blocks, _with_trees(blocks, trees, save=done % RENEW == RENEW - 1)
    blocks.unpersist()
    for m in range(models):
        fitted[m].trees = fitted[m].trees[: best_round[m] if best[m] else patience]
    return fitted


def _empty_tree(depth: int) -> Tree:
    splits = 2**depth - 1
    return Tree(np.zeros(splits, np.int64), np.ones((splits, BINS), bool), np.zeros(splits), np.zeros(splits + 1), np.zeros(0, np.int64))


def _grow(tree: Tree, sums: np.ndarray, splits: dict[int, tuple], level: int) -> None:
    """Split the nodes of one level, and note the sums of their children."""
    first = 2**level - 1
    if level == 0 and 0 in splits:
        sums[0] = splits[0][0]
    for i in range(first, 2 * first + 1):
        _, split = splits.get(i - first, (None, None))
        stopped = i > 0 and not tree.gain[(i - 1) // 2]
        if split is None or stopped:
            sums[2 * i + 1] = sums[i]
            continue
        tree.feature[i], tree.left[i], tree.gain[i], sums[2 * i + 1] = split
        sums[2 * i + 2] = sums[i] - sums[2 * i + 1]


def _with_trees(blocks: RDD, trees: dict[int, Tree], save: bool) -> RDD:
    """The blocks with new trees added to their log-odds, computed by the next job that reads them."""
    new = blocks.map(lambda block: block.with_trees(trees)).persist(StorageLevel.MEMORY_AND_DISK)
    if save:
        new.checkpoint()
    return new


def _search(
    blocks: RDD, trees: dict[int, Tree], level: int, joints: Sequence[Joint], n_numbers: int, min_rows: int
) -> tuple[dict[int, dict[int, tuple]], dict[int, np.ndarray]]:
    """Per model: sums and best split of every node of a level, and at the root how validation rows are scored."""
    nodes = 2**level
    width, sizes = sum(len(joint.features) for joint in joints), [int(np.prod(joint.sizes)) for joint in joints]

    def add(own: Iterable[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        sums = {m: [np.zeros((3, nodes * size)) for size in sizes] for m in trees}
        curves = {m: np.zeros(2 * AUC_STEPS, np.int64) for m in trees if level == 0}
        for block in own:
            for m, tree in trees.items():
                train = np.flatnonzero(block.role[:, m] == 1)
                y, p = block.y[train], 1 / (1 + np.exp(-block.margins[train, m]))
                node = tree.nodes(block.bins[train], level) - (nodes - 1)
                gradient, slope = np.rint((p - y) * UNIT), np.rint(p * (1 - p) * UNIT)
                for cells, size, total in zip(block.cells, sizes, sums[m]):
                    at = node * size + cells[train]
                    for i, part in enumerate((gradient, slope, None)):
                        total[i] += np.bincount(at, part, nodes * size)
                if m in curves:
                    check = block.role[:, m] == 2
                    step = np.clip((block.margins[check, m] + 12) * (AUC_STEPS / 24), 0, AUC_STEPS - 1).astype(np.int64)
                    curves[m] += np.bincount(step + AUC_STEPS * block.y[check].astype(np.int64), minlength=2 * AUC_STEPS)
        for m in trees:
            parts = np.zeros((nodes, 3, width, BINS), np.int64)
            for joint, total in zip(joints, sums.pop(m)):
                for feature, size, own_sums in joint.apart(total.reshape(3, nodes, -1)):
                    parts[:, :, feature, :size] = own_sums.swapaxes(0, 1)
            for node in np.flatnonzero(parts[:, 2, 0].any(1)):
                yield (m, int(node)), parts[node]
        for m, curve in curves.items():
            yield (m, -1), curve

    def decide(items: Iterable[tuple[tuple[int, int], np.ndarray]]) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
        found, curves = [], {}
        for (m, node), total in items:
            if node < 0:
                curves[m] = _shortest_curve(total.reshape(2, -1))
                continue
            sums = np.moveaxis(total, 0, -1) / np.array([UNIT, UNIT, 1.0])
            feature, left, gain, below = _splits(sums[None], n_numbers, min_rows)[0] or (-1, np.zeros(BINS, bool), 0.0, np.zeros(3))
            found.append((m, node, sums[0].sum(0), feature, np.packbits(left), gain, below))
        if found or curves:
            yield np.array(found, SPLIT), curves

    sums = blocks.mapPartitions(add)
    if (tasks := blocks.getNumPartitions()) > 1:
        finders = -(-len(trees) * (nodes + (level == 0)) // TASK_NODES)
        sums = sums.reduceByKey(np.add, min(tasks, finders), lambda key: key[0] + len(trees) * (key[1] + 1))
    splits: dict[int, dict[int, tuple]] = {m: {} for m in trees}
    curves = {}
    for found, scored in sums.mapPartitions(decide).collect():
        curves |= scored
        for s in found:
            split = (int(s["feature"]), np.unpackbits(s["left"]).astype(bool), float(s["gain"]), s["below"])
            splits[int(s["model"])][int(s["node"])] = (s["total"], split if s["feature"] >= 0 else None)
    return splits, curves
