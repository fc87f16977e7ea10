"""Counts and medians around places, computed inside Spark tasks for one part of space at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Pairs of places that are compared at once; a few arrays of this length are held.
PAIRS_AT_ONCE = 1 << 19


def blocks(here: np.ndarray, there: np.ndarray, at: np.ndarray, within: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``here`` in parts that lie close together, each with those of ``there``, in their order, that it may reach."""
    if len(here) == 1 or len(here) * len(there) <= PAIRS_AT_ONCE:
        yield here, there
        return
    widest = np.argmax(np.ptp(at[here], axis=0))
    for half in np.array_split(here[np.argsort(at[here, widest])], 2):
        low, high = at[half].min(axis=0) - within, at[half].max(axis=0) + within
        near = ((at[there] >= low) & (at[there] <= high)).all(axis=1)
        yield from blocks(half, there[near], at, within)


def medians_around(rows: pa.Table, value: str, within: float) -> pa.Table:
    """Rows marked ``lying`` with the number and the median ``value`` of all others at most ``within`` away.

    A row stands for ``n`` equal ones at the point ``x, y, z``. Rows without others around them are left out.
    """
    rows = rows.sort_by(value)
    values, n = rows[value].to_numpy(), rows["n"].to_numpy()
    at = np.stack([rows[axis].to_numpy() for axis in "xyz"], axis=1)
    at -= at[0]  # Small numbers keep the products below exact enough.
    square = (at * at).sum(axis=1)
    counts, medians = np.zeros(len(n), np.int64), np.zeros(len(n))
    for here, there in blocks(np.flatnonzero(rows["lying"].to_numpy()), np.arange(len(n)), at, within * 1.001):
        distance = at[here] @ (-2 * at[there].T)
        distance += square[here, None]
        distance += square[there]
        times = (distance <= within * within) * n[there]
        times[np.arange(len(here)), np.searchsorted(there, here)] -= 1
        upto = times.cumsum(axis=1)
        counts[here] = total = upto[:, -1]
        middle = [values[there[(upto > rank[:, None]).argmax(axis=1)]] for rank in ((total - 1) // 2, total // 2)]
        medians[here] = np.where(middle[0] == middle[1], middle[0], 0.5 * middle[0] + 0.5 * middle[1])
    found = rows.append_column("n_around", pa.array(counts)).append_column("median_around", pa.array(medians))
    return found.filter(pa.array(counts > 0))
