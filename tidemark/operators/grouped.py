"""Per-group Python logic over hash-partitioned, sorted data, many groups per Arrow batch.

``applyInPandas`` builds one Arrow batch and one pandas frame per group, which costs
milliseconds per group: fine for a few large groups, ruinous for millions of small ones.
These runners instead shuffle by the group columns once, sort within partitions, and let one
Python task stream through consecutive groups of Arrow batches.  Memory holds at most one
group (:func:`apply_sorted_groups`) or only fold state (:func:`fold_sorted_groups`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _sorted(df: DataFrame, groups: Sequence[str], order: Sequence[str],
            num_partitions: int | None) -> DataFrame:
    parts = [num_partitions] if num_partitions else []
    return df.repartition(*parts, *groups).sortWithinPartitions(*groups, *order)


def _frame(rows: list[tuple], names: list[str], schema: StructType) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names)
    return out.astype({f.name: "object" for f in schema.fields if out[f.name].dtype == object})


def apply_sorted_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                        fn: Callable[[tuple, pd.DataFrame], Iterable[tuple]],
                        schema: StructType, num_partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per group with all its rows sorted by ``order``; ``fn``
    returns output tuples matching ``schema``."""
    groups = list(groups)
    names = [f.name for f in schema.fields]

    def apply(frame: pd.DataFrame) -> list[tuple]:
        out: list[tuple] = []
        for key, rows in frame.groupby(groups, sort=False, dropna=False):
            out.extend(fn(key if isinstance(key, tuple) else (key,), rows))
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_group: list[pd.DataFrame] = []  # its parts are put together once, when it ends
        for batch in batches:
            if batch.empty:
                continue
            before = [part[groups].tail(1) for part in open_group[-1:]]
            ids = pd.concat([*before, batch[groups]], ignore_index=True) \
                .groupby(groups, sort=False, dropna=False).ngroup().to_numpy()
            if open_group and ids[0] == ids[-1]:
                open_group.append(batch)
                continue
            ended = ids[len(before):] != ids[-1]
            rows = apply(pd.concat([*open_group, batch[ended]], ignore_index=True))
            open_group = [batch[~ended]]
            if rows:
                yield _frame(rows, names, schema)
        if open_group:
            rows = apply(pd.concat(open_group, ignore_index=True))
            if rows:
                yield _frame(rows, names, schema)

    return _sorted(df, groups, order, num_partitions).mapInPandas(run, schema)


class Fold:
    """A per-group fold: ``start(key)`` on a new group, ``step(row)`` per row in order,
    ``finish()`` at the group's end; each returns output tuples (or None)."""

    def start(self, key: tuple) -> Iterable[tuple] | None:
        return None

    def step(self, row: dict) -> Iterable[tuple] | None:
        raise NotImplementedError

    def finish(self) -> Iterable[tuple] | None:
        return None


def fold_sorted_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                       make_fold: Callable[[], Fold], schema: StructType,
                       num_partitions: int | None = None) -> DataFrame:
    """Run a :class:`Fold` over each group's rows in ``order``, streaming: only the fold's
    state is kept, whatever the group's size."""
    groups = list(groups)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fold = make_fold()
        current: Any = None
        out: list[tuple] = []
        for batch in batches:
            cols = list(batch.columns)
            for values in batch.itertuples(index=False, name=None):
                row = dict(zip(cols, values))
                key = tuple(row[g] for g in groups)
                if key != current:
                    if current is not None:
                        out.extend(fold.finish() or ())
                    current = key
                    out.extend(fold.start(key) or ())
                out.extend(fold.step(row) or ())
            if out:
                yield _frame(out, names, schema)
                out = []
        if current is not None:
            out.extend(fold.finish() or ())
        if out:
            yield _frame(out, names, schema)

    return _sorted(df, groups, order, num_partitions).mapInPandas(run, schema)
