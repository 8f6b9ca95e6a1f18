"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given the new-table weight ``w``, the ``c`` customers of a dish occupy ``t`` tables with probability proportional
to ``S(c, t) * w ** t``, where the generalised Stirling number ``S`` sums over all their seating arrangements.
Predictions depend on the seating arrangement only through ``t``.
"""

from itertools import pairwise

import numpy as np

from reelcare.llm.arrays import mix64
from reelcare.llm.stirling import log_stirling, stirling_table

# Up to this many customers, enumerating every ``t`` is faster than rejection sampling. Both methods are exact.
MAX_ENUMERATED_TABLES = 64
_DISH_BATCH_SIZE = 2_048
# Log odds below this add nothing to a sum that includes 1, and would be slow to exponentiate.
_NEGLIGIBLE_LOG_ODDS = -40


def hash_to_uniform(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Hash each key with the salts to a deterministic uniform value in (0, 1), so all tasks get the same result."""
    salt = np.random.SeedSequence(salts).generate_state(1, np.uint64)
    return ((mix64(keys.view(np.uint64) ^ salt) >> 12) + 0.5) / 2**52


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
    *salts: int,
) -> np.ndarray:
    """Sample the table count of each dish. The result is deterministic for a given key and salts."""
    tables = np.minimum(customers, 1)
    stirling = stirling_table(discount)[
        : MAX_ENUMERATED_TABLES + 1, : MAX_ENUMERATED_TABLES + 1
    ].T.astype(np.float32, order="C")
    for width in 2 ** np.arange(1, MAX_ENUMERATED_TABLES.bit_length()):
        bucket_idx = np.flatnonzero((customers > width // 2) & (customers <= width))
        for batch in np.array_split(
            bucket_idx, len(bucket_idx) // _DISH_BATCH_SIZE + 1
        ):
            log_odds = stirling[1 : width + 1].take(
                customers[batch], axis=1, mode="clip"
            )
            log_odds += np.arange(width, dtype=np.float32)[:, None] * np.log(
                weights[batch], dtype=np.float32
            )
            log_odds -= log_odds.max(axis=0)
            cumulative_odds = np.exp(
                np.maximum(log_odds, _NEGLIGIBLE_LOG_ODDS, out=log_odds), out=log_odds
            )
            for prev_row, row in pairwise(cumulative_odds):
                row += prev_row
            thresholds = (
                hash_to_uniform(keys[batch], *salts).astype(np.float32)
                * cumulative_odds[-1]
            )
            tables[batch] += (cumulative_odds < thresholds).sum(axis=0, dtype=np.uint8)

    large_idx = np.flatnonzero(customers > MAX_ENUMERATED_TABLES)
    tables[large_idx] = _rejection_sample(
        customers[large_idx].astype(np.int64),
        weights[large_idx],
        discount,
        keys[large_idx],
        salts,
    )
    return tables


def _rejection_sample(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
    salts: tuple[int, ...],
) -> np.ndarray:
    """Sample table counts exactly by rejection, in about 1.3 attempts regardless of the customer count.

    The log odds are concave in ``t``, so the line through two adjacent points bounds all others from above. One such
    line on each side of the mean gives an envelope of two geometric series. The moments only position these lines.
    """
    log_weights, (mean, variance) = np.log(weights), _table_count_moments(
        customers, weights, discount
    )
    stddev = np.sqrt(np.maximum(variance, 0))
    left = np.clip(mean - stddev, 1, customers - 2).astype(np.int64)
    right = np.clip(mean + stddev, left + 1, customers - 1).astype(np.int64)
    tangent_points = np.stack([left, right])
    midpoint = (left + right + 1) // 2
    lower = np.stack([np.ones_like(midpoint), midpoint + 1])
    upper = np.stack([midpoint, customers])

    log_s, log_s_next = np.stack(
        [log_stirling(customers, points, discount) for points in tangent_points], axis=1
    )
    slope = log_s_next - log_s + log_weights
    peak = np.where(slope > 0, upper, lower)
    direction = np.where(slope > 0, -1, 1)
    peak_log_odds = (
        log_s + tangent_points * log_weights + (peak - tangent_points) * slope
    )
    decay = np.maximum(np.abs(slope), np.finfo(float).eps)
    truncation_factor = -np.expm1(-decay * (upper - lower + 1))
    log_mass = peak_log_odds + np.log(truncation_factor / -np.expm1(-decay))
    left_prob = np.exp(log_mass[0] - np.logaddexp(*log_mass))

    tables, pending, attempt = np.empty_like(customers), np.arange(len(customers)), 0
    while len(pending):
        attempt += 1
        u_segment, u_offset, u_accept = (
            hash_to_uniform(keys[pending], *salts, attempt, stream)
            for stream in (1, 2, 3)
        )
        segment = (u_segment > left_prob[pending]).astype(np.intp), pending
        offsets = np.minimum(
            -np.log1p(-u_offset * truncation_factor[segment]) / decay[segment],
            upper[segment] - lower[segment],
        ).astype(np.int64)
        tables[pending] = proposed = peak[segment] + direction[segment] * offsets
        log_odds = (
            log_stirling(customers[pending], proposed, discount)[0]
            + proposed * log_weights[pending]
        )
        pending = pending[
            np.log(u_accept)
            > log_odds - (peak_log_odds[segment] - decay[segment] * offsets)
        ]
    return tables


def _table_count_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count from the saddle point of its generating function.

    Tables after the first form a Poisson process over table sizes. Newton's method finds the exponential tilt at
    which the expected total size of all tables, including the first, equals the customer count.
    """
    tilt = (customers - 1) / (1 - discount + weights)
    for _ in range(6):
        damping = (1 + tilt) ** -discount
        first_occupancy = (1 - discount) * tilt
        other_occupancy = weights * tilt * damping
        occupancy_mean = first_occupancy + other_occupancy
        occupancy_variance = first_occupancy * (1 + tilt) + other_occupancy * (
            1 + first_occupancy
        )
        tilt = tilt * ((customers - 1) / occupancy_mean) ** (
            occupancy_mean * (1 + tilt) / occupancy_variance
        )
    extra_tables = weights / discount * (1 - damping)
    return 1 + extra_tables, extra_tables - other_occupancy**2 / occupancy_variance
