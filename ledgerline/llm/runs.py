"""Work on groups of rows in sorted partitions, many groups at a time.

Millions of small groups are slow to hand to Python one by one. These helpers
let a ``mapInPandas`` step read a partition sorted by its group columns and work
on whole batches of groups with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rebatch rows sorted by `keys` so that no group is cut between two frames.

    Only the last group of a frame is held back, so memory stays within one
    batch plus one group.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = np.ones(len(batch), bool)
        for k in keys:
            last &= (batch[k] == batch[k].iloc[-1]).to_numpy()
        start = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if start == 0 and held and all(held[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys):
            held.append(batch)
            continue
        whole = pd.concat([*held, batch.iloc[:start]], ignore_index=True)
        if not whole.empty:
            yield whole
        held = [batch.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Row numbers at which a group starts, and the number of rows at the end."""
    new = np.zeros(len(frame), bool)
    new[:1] = True
    for k in keys:
        values = frame[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(frame))
