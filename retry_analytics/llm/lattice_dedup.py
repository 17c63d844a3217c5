"""Near-duplicate embeddings by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.components import connected_components
from retry_analytics.llm.frames import runs, stored, whole_groups


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps from a cell to its neighbours."""
    whole = [
        [a * (k == i) + b * (k == j) for k in range(8)]
        for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)
    ]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + halves, float)


NEIGHBOURS = _minimal_vectors()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point closest to each row: the better of its two cosets of D8."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        off = y[odd] - point[odd]
        worst = np.abs(off).argmax(1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return point

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def lattice_cells(vectors: np.ndarray, table: int, cell: float, probes: int) -> np.ndarray:
    """Own cell and the ``probes`` next-nearest ones of each unit vector, as one integer each.

    Every table projects the vectors to eight dimensions in its own random way.
    """
    directions = np.random.default_rng([table, vectors.shape[1]]).normal(size=(vectors.shape[1], 8)) / cell
    x = vectors @ directions
    own = nearest_point(x)
    away = -2 * (x - own) @ NEIGHBOURS.T + (NEIGHBOURS**2).sum(1)
    near = np.argpartition(away, probes, axis=1)[:, :probes] if probes else np.zeros((len(x), 0), int)
    points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[near]], axis=1)
    key = np.full(points.shape[:2], table, np.int64)
    for i in range(8):
        key = key * np.int64(0x5851F42D4C957F2D) + (2 * points[:, :, i]).astype(np.int64) + 77
    return key ^ (key >> 29)


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    tables: int = 4,
    probes: int = 4,
    cell: float = 1.2,
    block_rows: int = 2_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and group them.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    its own).

    Equal vectors are first taken as one. Each vector is stored under its own
    lattice cell in every table and looks into the ``probes`` nearest cells
    beside it; whatever meets there is compared by exact cosine. A pair at a
    cosine of 0.98 is missed by all four tables about once in 20,000. A cell
    with more than ``block_rows`` vectors is compared block against block, in
    tasks of bounded size.

    Vectors that are null, empty, all zero or hold a null or non-finite
    component, and vectors without a label or id, have no links and form their
    own component. Vectors of different lengths are never linked. Rows that
    repeat an id and its vector count as vectors of their own.
    """
    value, bad = F.col("vector"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    usable = rows.where("vec_id is not null and label is not null and vector is not null").where(
        ~F.exists(value, bad) & F.exists(value, lambda x: x != 0)
    )
    classes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["vector"].map(len)):
                unit = _unit(part["vector"])
                for table in range(tables):
                    cells = lattice_cells(unit, table, cell, probes)
                    yield pd.DataFrame({
                        "id": np.repeat(part["id"].to_numpy(), probes + 1),
                        "cell": cells.ravel(),
                        "own": np.tile(np.arange(probes + 1) == 0, len(part)),
                    })

    spots = classes.select("id", "vector").mapInPandas(place, "id long, cell long, own boolean")
    spots = stored(spots.join(classes.select("id", "label"), "id").select(
        "id", "own", F.xxhash64("cell", "label").alias("cell")
    ))
    met = spots.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("used")).where("n > 1 and used")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    dealt = spots.join(met.select("cell", blocks.alias("blocks")), "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = dealt.select("id", "own", "cell", "block", other).select(
        "id", "own", (F.col("block") > F.col("other")).alias("second"), (F.col("block") != F.col("other")).alias("crossed"),
        F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
    )
    filled = tasks.join(classes.select("id", "label", "vector"), "id")

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task", 20_000):
            ids, own, label = (frame[c].to_numpy() for c in ("id", "own", "label"))
            second, crossed = frame["second"].to_numpy(), frame["crossed"].to_numpy()
            sizes = frame["vector"].map(len).to_numpy()
            found = []
            for start, end in zip(*runs(frame["task"].to_numpy())):
                at = np.arange(start, end)
                for size in np.unique(sizes[at]) if len(at) > 1 else ():
                    same = at[sizes[at] == size]
                    unit = _unit(frame["vector"].iloc[same])
                    near = (unit @ unit.T >= min_cosine) & (own[same][:, None] | own[same])
                    near &= (label[same][:, None] == label[same]) & (ids[same][:, None] < ids[same])
                    if crossed[start]:
                        near &= second[same][:, None] != second[same]
                    a, b = np.nonzero(near)
                    found.append(np.stack([ids[same[a]], ids[same[b]]], axis=1))
            pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    parted = filled.repartition("task").sortWithinPartitions("task")
    links = stored(parted.mapInPandas(compare, "a long, b long").distinct())
    both = links.union(links.select("b", "a"))
    linked = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    named = (
        classes.join(linked, classes["id"] == linked["a"], "left")
        .join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    joined = rows.where("vec_id is not null").join(named, ["label", "vector"], "left").unionByName(
        rows.where("vec_id is null"), allowMissingColumns=True
    )
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(float)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
