"""Centred moments of column pairs, computed over pairwise-complete rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)

Moments = dict[str, np.ndarray]


def _batch_moments(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> Moments:
    """Compute the moments of each column pair ``(a[i], b[i])``, treating NaN as missing."""
    is_valid = ~np.isnan(values)
    mask = is_valid.astype(float)
    means = np.nansum(values, axis=0) / np.maximum(is_valid.sum(axis=0), 1)
    centred = np.where(is_valid, values - means, 0.0)
    # Entry (i, j) of each matrix aggregates column i over the rows where column j is not missing.
    sums = centred.T @ mask
    sum_squares = (centred**2).T @ mask
    valid_subsets = (values[row_mask] for row_mask in is_valid.T)
    extremes = [
        (
            np.fmin.reduce(subset, initial=np.inf),
            np.fmax.reduce(subset, initial=-np.inf),
        )
        for subset in valid_subsets
    ]
    minima, maxima = np.transpose(extremes, (1, 2, 0))
    n = (mask.T @ mask)[a, b]
    shift_a = sums[a, b] / np.maximum(n, 1)
    shift_b = sums[b, a] / np.maximum(n, 1)
    return {
        "n": n,
        "mean_a": means[a] + shift_a,
        "mean_b": means[b] + shift_b,
        "aa": sum_squares[a, b] - n * shift_a**2,
        "bb": sum_squares[b, a] - n * shift_b**2,
        "ab": (centred.T @ centred)[a, b] - n * shift_a * shift_b,
        "min_a": minima[a, b],
        "max_a": maxima[a, b],
        "min_b": minima[b, a],
        "max_b": maxima[b, a],
    }


def _merge_moments(left: Moments, right: Moments) -> Moments:
    n = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(n, 1)
    delta = {side: right[f"mean_{side}"] - left[f"mean_{side}"] for side in "ab"}
    merged = {"n": n}
    for side in "ab":
        merged[f"mean_{side}"] = left[f"mean_{side}"] + right_weight * delta[side]
        merged[f"min_{side}"] = np.minimum(left[f"min_{side}"], right[f"min_{side}"])
        merged[f"max_{side}"] = np.maximum(left[f"max_{side}"], right[f"max_{side}"])
    for x, y in ("aa", "bb", "ab"):
        merged[x + y] = (
            left[x + y] + right[x + y] + left["n"] * right_weight * delta[x] * delta[y]
        )
    return merged


def pair_moments(
    batches: Iterator[pa.RecordBatch], pairs: Sequence[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's double columns into one row of :data:`MOMENTS` per column pair."""
    a, b = np.array(pairs, np.int32).T
    total = _batch_moments(np.empty((0, np.max(pairs) + 1)), a, b)
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch]
        )
        total = _merge_moments(total, _batch_moments(values, a, b))
    yield pa.record_batch({"a": a, "b": b, **{name: total[name] for name in MOMENTS}})
