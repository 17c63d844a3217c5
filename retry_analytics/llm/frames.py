"""Small helpers shared by the operators: reliable checkpoints and frames that hold whole groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from retry_analytics.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder, so a lost executor costs nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, for large intermediate results: a compressed table in the shared folder."""
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterable[pd.DataFrame], key: str, rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` into frames of about ``rows`` rows that never cut a key in two."""
    held: list[pd.DataFrame] = []
    size = wanted = 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        size += len(frame)
        if size < max(rows, wanted):
            continue
        joined = pd.concat(held, ignore_index=True)
        keys = joined[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield joined.iloc[:cut].reset_index(drop=True)
        held = [joined.iloc[cut:]]
        size = len(held[0])
        wanted = 2 * size
    if held:
        yield pd.concat(held, ignore_index=True)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal values."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return starts, np.r_[starts[1:], len(keys)].astype(int)
