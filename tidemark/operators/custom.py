"""User-supplied functions run the Spark way: per task, per key with state, per window, per sink.

Every runner keeps Spark in charge of partitioning and shuffles; Python sees Arrow batches,
never one whole table.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.grouped import Fold, apply_sorted_groups, fold_sorted_groups


def map_with_setup(df: DataFrame, setup: Callable[[], Any],
                   fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[Any], None], schema: StructType | str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch; ``setup()`` opens the resource once
    per task before the first batch and ``teardown(resource)`` closes it after the last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
             schema: StructType) -> DataFrame:
    """Turn each row (as a dict) into any number of output tuples matching ``schema``.

    Prefer ``explode`` of a built-in array expression when the expansion can be written
    with Spark functions; this runner is for logic that cannot.
    """
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [t for row in batch.to_dict("records") for t in fn(row)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def custom_aggregate(df: DataFrame, keys: Sequence[str], create: Callable[[], Any],
                     add: Callable[[Any, dict], Any], merge: Callable[[Any, Any], Any],
                     result: Callable[[Any], tuple], schema: StructType,
                     max_keys_per_task: int = 100_000) -> DataFrame:
    """Aggregate with a user accumulator: ``create``, ``add(acc, row)``, ``merge(a, b)``,
    ``result(acc) -> tuple`` (the non-key columns of ``schema``).

    Runs like a built-in aggregate: each task folds its rows into per-key accumulators
    (flushing early when it holds more than ``max_keys_per_task`` keys), only those partial
    accumulators are shuffled by key, and each key merges at most a few per task.  A hot key
    therefore never sends its rows to one task.
    """
    keys = list(keys)
    partial_schema = ", ".join([f"{df.schema[k].simpleString().replace(':', ' ', 1)}"
                                for k in keys] + ["__acc binary"])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}

        def flush() -> pd.DataFrame:
            rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
            accs.clear()
            return pd.DataFrame(rows, columns=[*keys, "__acc"])

        for batch in batches:
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in keys)
                acc = accs.get(k)
                accs[k] = add(create() if acc is None else acc, row)
            if len(accs) > max_keys_per_task:
                yield flush()
        if accs:
            yield flush()

    class Merge(Fold):
        """Merges the partial accumulators of one key after another."""

        def start(self, key: tuple) -> None:
            self.key, self.parts = key, 0

        def step(self, row: dict) -> None:
            part = pickle.loads(row["__acc"])
            self.acc = merge(self.acc, part) if self.parts else part
            self.parts += 1

        def finish(self) -> Iterable[tuple]:
            yield (*self.key, *result(self.acc))

    return fold_sorted_groups(df.mapInPandas(fold, partial_schema), keys, [], Merge, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str,
                  fn: Callable[[Any, Any], Any], schema: StructType) -> DataFrame:
    """Pairwise reduce of ``value`` per key (``fn`` associative and commutative)."""
    missing = object()
    return custom_aggregate(
        df, keys, create=lambda: missing,
        add=lambda acc, row: row[value] if acc is missing else fn(acc, row[value]),
        merge=lambda a, b: b if a is missing else (a if b is missing else fn(a, b)),
        result=lambda acc: (None if acc is missing else acc,), schema=schema)


def process_window(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                   fn: Callable[[tuple, pd.DataFrame], Iterable[tuple]],
                   schema: StructType, order: Sequence[str] = ()) -> DataFrame:
    """Run ``fn(key + (window_start, window_end), rows)`` over all rows of each key's
    tumbling window of ``size`` (rows sorted by ``ts`` then ``order``); ``fn`` returns output
    tuples matching ``schema``.

    Windows are grouped by a shuffle on ``(keys, window)`` and handed to Python many per
    Arrow batch (see :mod:`tidemark.operators.grouped`).
    """
    w = F.window(ts, size)
    d = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return apply_sorted_groups(d, [*keys, "window_start", "window_end"], [ts, *order], fn,
                               schema)


class KeyedContext:
    """What a keyed processor sees for the current key: state, timers and output."""

    def __init__(self, key: Any, out: list[tuple]):
        self.key = key
        self.state: dict[str, Any] = {}
        self.timers: set[int] = set()
        self.out = out

    def register_timer(self, t_us: int) -> None:
        self.timers.add(int(t_us))

    def delete_timer(self, t_us: int) -> None:
        self.timers.discard(int(t_us))

    def emit(self, row: tuple) -> None:
        self.out.append(row)


class KeyedProcessor:
    """Base class of a keyed processor: override :meth:`process` and :meth:`on_timer`."""

    def process(self, ctx: KeyedContext, tag: str, row: dict) -> None:
        raise NotImplementedError

    def on_timer(self, ctx: KeyedContext, t_us: int) -> None:
        """Called when a registered timer's time is reached."""


def process_keyed(inputs: dict[str, DataFrame], key: str, ts: str, tie: str,
                  make_processor: Callable[[], KeyedProcessor], schema: StructType,
                  num_partitions: int | None = None) -> DataFrame:
    """Run a keyed processor with state and event-time timers over one or more inputs.

    Inputs are tagged and unioned (columns aligned by name, missing ones null), hash
    partitioned by ``key`` and sorted by ``(key, ts, input order, tie)`` within partitions;
    one Python task then streams through its keys in order.  Memory holds one key's state and
    timers, never a key's rows.  A timer due at ``t`` fires before rows at ``t``; timers left
    when a key's rows end fire in time order.  ``ts`` is compared as epoch microseconds.
    """
    cols: list[str] = []
    for df in inputs.values():
        cols += [c for c in df.columns if c not in cols]
    tagged = []
    for rank, (tag, df) in enumerate(inputs.items()):
        sel = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]
        tagged.append(df.select(*sel, F.lit(tag).alias("__tag"), F.lit(rank).alias("__rank")))
    u = tagged[0]
    for t in tagged[1:]:
        u = u.unionByName(t)
    u = u.withColumn("__t", F.unix_micros(F.col(ts)))
    parts = [num_partitions] if num_partitions else []
    ordered = u.repartition(*parts, key).sortWithinPartitions(key, "__t", "__rank", tie)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = make_processor()
        out: list[tuple] = []
        ctx: KeyedContext | None = None

        def fire_until(limit: int | None) -> None:
            while ctx.timers:
                t = min(ctx.timers)
                if limit is not None and t > limit:
                    return
                ctx.timers.discard(t)
                proc.on_timer(ctx, t)

        for batch in batches:
            for row in batch.to_dict("records"):
                if ctx is None or row[key] != ctx.key:
                    if ctx is not None:
                        fire_until(None)
                    ctx = KeyedContext(row[key], out)
                fire_until(int(row["__t"]))
                proc.process(ctx, row["__tag"], row)
            if out:
                yield pd.DataFrame(out, columns=names)
                out.clear()
        if ctx is not None:
            fire_until(None)
        if out:
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(run, schema)


def hand_to_writer(df: DataFrame, make_writer: Callable[[int], Any]) -> DataFrame:
    """Give every partition's Arrow batches to a user writer and return one receipt per
    partition: ``partition, batches, rows`` plus whatever ``writer.close()`` returns as
    ``receipt`` (text).  ``make_writer(partition_id)`` builds the writer inside the task;
    the writer has ``write(batch)`` and ``close()``.
    """
    from pyspark import TaskContext

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        writer = make_writer(pid)
        n_batches = n_rows = 0
        for batch in batches:
            writer.write(batch)
            n_batches += 1
            n_rows += len(batch)
        receipt = writer.close()
        yield pd.DataFrame({"partition": [pid], "batches": [n_batches], "rows": [n_rows],
                            "receipt": [None if receipt is None else str(receipt)]})

    return df.mapInPandas(run, "partition int, batches long, rows long, receipt string")


def write_custom(df: DataFrame, make_writer: Callable[[int], Any]) -> None:
    """Hand a result to a user writer as :func:`hand_to_writer` does, and drop the receipts (an
    action)."""
    hand_to_writer(df, make_writer).write.format("noop").mode("overwrite").save()
