"""Numeric helpers for planning a data mix: per-source targets, per-shard quotas and block permutations."""

import numpy as np

# NumPy's hypergeometric sampling requires a population below this limit.
_HYPERGEOMETRIC_POPULATION_LIMIT = 10**9


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float
) -> np.ndarray:
    """Allocate ``total`` by weight, cap each source at ``max_repeats`` times its size, and redistribute the excess."""
    caps = sizes * float(max_repeats)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = (
            (total - caps[is_capped].sum()) * weights / uncapped_weight
            if uncapped_weight
            else np.zeros(len(sizes))
        )
        exceeds_cap = ~is_capped & (targets > caps)
        if not exceeds_cap.any():
            return np.where(is_capped, caps, targets)
        is_capped |= exceeds_cap


def split_quotas(quotas: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """Return block counts per shard (row) and source (column), as if all blocks were shuffled and split evenly.

    The shard range is bisected recursively, sampling the left half's blocks without replacement at each step. The
    columns therefore sum exactly to ``quotas``, and shard sizes differ by at most one.
    """
    total = int(quotas.sum())
    shard_counts = np.zeros((n_shards, len(quotas)), np.int64)

    def split_range(counts: np.ndarray, start: int, end: int) -> None:
        if end - start == 1:
            shard_counts[start] = counts
            return
        middle = (start + end) // 2
        left_size = total * middle // n_shards - total * start // n_shards
        left_counts = _sample_without_replacement(
            np.random.default_rng([seed, start, end]), counts, left_size
        )
        split_range(left_counts, start, middle)
        split_range(counts - left_counts, middle, end)

    split_range(quotas.astype(np.int64), 0, n_shards)
    return shard_counts


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of ``range(size)`` without storing a lookup table.

    Uses a Feistel network over the next power of four, reapplying it until the result is in range (cycle walking).
    """
    values = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = keys.astype(np.uint64)
    half_bits = (np.frexp(sizes.astype(np.float64))[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for round_idx in range(6):
            high, low = low, high ^ (splitmix64_hash(key + round_idx, low) & mask)
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def splitmix64_hash(key: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key and value, using the SplitMix64 mixing constants."""
    bits = key.astype(np.uint64) * 0x9E3779B97F4A7C15 + values.astype(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    For populations too large for NumPy, Bernoulli sampling gives a uniform sample of roughly the requested size.
    Recursively sampling items to remove or add keeps it uniform, and each step reduces the size error to about its
    square root.
    """
    population = int(counts.sum())
    if sample_size == 0:
        return np.zeros_like(counts)
    if population < _HYPERGEOMETRIC_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(counts, sample_size)
    sampled_counts = rng.binomial(counts, sample_size / population)
    surplus = int(sampled_counts.sum()) - sample_size
    if surplus >= 0:
        return sampled_counts - _sample_without_replacement(
            rng, sampled_counts, surplus
        )
    return sampled_counts + _sample_without_replacement(
        rng, counts - sampled_counts, -surplus
    )
