"""Helpers for the Python side of tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from centrum.session import ship_by_value

ship_by_value()

CACHE = "centrum_worker_cache"


def kept_in_process(key: str, make: Callable[[], object]):
    """``make()``'s value, built once per Python worker and shared by the tasks of a stage that it runs.

    Task functions travel by value, so a module-level variable of this package
    would start empty in every task; a module entry lasts as long as the process.
    A worker outlives its jobs, so what earlier stages kept is dropped when another
    one first asks for something; only the object asked for may be carried over.
    """
    from pyspark import TaskContext

    held = vars(sys.modules.setdefault(CACHE, types.ModuleType(CACHE))).setdefault("held", {})
    task = TaskContext.get()
    stage = task.stageId() if task else None
    for other in [k for k, (_, of) in held.items() if of != stage and k != key]:
        del held[other]
    held[key] = (held[key][0] if key in held else make(), stage)
    return held[key][0]


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key`` values in a stream sorted by ``key``."""
    import numpy as np

    open_rows: list[pa.Table] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for begin, end in zip(edges[:-1], edges[1:]):
            if open_rows and keys[begin] != open_key:
                yield pa.concat_tables(open_rows)
                open_rows = []
            open_key = keys[begin]
            open_rows.append(table.slice(begin, end - begin))
    if open_rows:
        yield pa.concat_tables(open_rows)
