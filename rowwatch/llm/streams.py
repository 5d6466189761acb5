"""Whole groups from a partition that Spark has sorted by a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups and the rows where each group begins, plus the end.

    The batches come sorted by the integer column ``key``.  Only the group that
    the newest batch may continue is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() == keys[0] == keys[-1]:
            held.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held:
            done = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield _with_bounds(done, key)
        held = [batch.slice(last)]
    if held:
        yield _with_bounds(pa.Table.from_batches(held), key)


def _with_bounds(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
