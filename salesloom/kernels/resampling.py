"""Per-batch partial sums for the Poisson bootstrap.

A row's weight in a resample depends only on the row's seed and the resample index. Tasks therefore
need no coordination, and task retries are deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROWS_PER_CHUNK = 512

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def resampled_sums(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Sum `profit` and `revenue` by `group_id` and resample within each batch.

    Each input row represents `copies` identical facts. Amounts are integers, so the sums do not
    depend on batch boundaries.
    """
    for batch in batches:
        group_ids = batch["group_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        seeds = batch["seed"].to_numpy().view(np.uint64)
        amounts = np.stack([batch["profit"].to_numpy(), batch["revenue"].to_numpy()])
        groups, group_indices = np.unique(group_ids, return_inverse=True)
        sums = np.zeros((len(groups), 2, resamples))
        for chunk in _iter_chunk_slices(group_indices, copies):
            draws = _poisson_table(copies[chunk.start]).take(
                _random_words(seeds[chunk], resamples)
            )
            sums[group_indices[chunk.start]] += amounts[:, chunk] @ draws
        yield pa.record_batch(
            {
                "group_id": np.repeat(groups, resamples),
                "resample": np.tile(np.arange(resamples), len(groups)),
                "profit": sums[:, 0].ravel(),
                "revenue": sums[:, 1].ravel(),
            }
        )


def _iter_chunk_slices(
    group_indices: np.ndarray, copies: np.ndarray
) -> Iterator[slice]:
    """Iterate over cache-sized slices of consecutive rows with the same group and copy count."""
    is_start = np.arange(len(group_indices)) % _ROWS_PER_CHUNK == 0
    is_start[1:] |= (np.diff(group_indices) != 0) | (np.diff(copies) != 0)
    offsets = [*np.flatnonzero(is_start), len(group_indices)]
    return map(slice, offsets, offsets[1:])


def _random_words(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate the first `count` 16-bit words of each seed's SplitMix64 sequence."""
    steps = np.arange(1, count // 4 + 2, dtype=np.uint64)
    state = seeds[:, None] + steps * np.uint64(_GAMMA)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(_MIX_1)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(_MIX_2)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :count]


def _poisson_table(mean: int) -> np.ndarray:
    """Build a Poisson inverse CDF table indexed by 16-bit word, so each draw is a single lookup."""
    half_width = int(6 * np.sqrt(mean)) + 10
    counts = np.arange(max(mean - half_width, 0), mean + half_width, dtype=np.float64)
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    scaled_cdf = np.rint(cumulative / cumulative[-1] * 2**16).astype(int)
    return np.repeat(counts, np.diff(scaled_cdf, prepend=0))
