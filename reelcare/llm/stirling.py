"""Generalised Stirling numbers for the Chinese restaurant process.

``S(c, t)`` is the total weight of all seating arrangements of ``c`` customers at ``t`` tables. Small ``c`` uses the
recurrence and large ``c`` a contour integral whose cost is independent of ``c``. Both agree up to rounding error.
"""

import math

import numpy as np

MAX_TABULATED_CUSTOMERS = 1_024
# Number of quadrature nodes, and the range they cover in standard deviations of the integrand's peak.
_NODES, _SPAN = 20, 11
_INTEGRAL_BATCH_SIZE = 256

# Use a plain dictionary because a cached function cannot be pickled by value for executors.
_table_cache: dict[float, np.ndarray] = {}


def stirling_table(discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at ``[c, t]`` using ``S(c + 1, t) = S(c, t - 1) + (c - t * discount) * S(c, t)``."""
    if discount in _table_cache:
        return _table_cache[discount]
    log_values = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 2), -np.inf
    )
    log_values[0, 0] = 0
    for c in range(MAX_TABULATED_CUSTOMERS):
        existing_table_terms = log_values[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_values[c + 1, 1 : c + 2] = np.logaddexp(
            log_values[c, : c + 1], np.append(existing_table_terms, -np.inf)
        )
    return _table_cache.setdefault(discount, log_values)


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return ``log S(c, t)`` and ``log S(c, t + 1)`` as two rows, for any ``1 <= t <= c``."""
    log_values = np.empty((2, len(customers)))
    is_tabulated = customers <= MAX_TABULATED_CUSTOMERS
    log_values[:, is_tabulated] = stirling_table(discount)[
        customers[is_tabulated], tables[is_tabulated] + np.arange(2)[:, None]
    ]
    large_indices = np.flatnonzero(~is_tabulated)
    tilt, width = _find_saddle_point(
        customers[large_indices], tables[large_indices], discount
    )
    for start in range(0, len(large_indices), _INTEGRAL_BATCH_SIZE):
        batch = slice(start, start + _INTEGRAL_BATCH_SIZE)
        indices = large_indices[batch]
        log_values[:, indices] = _integrate(
            customers[indices], tables[indices], discount, tilt[batch], width[batch]
        )
    return log_values


def _find_saddle_point(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contour's real-axis crossing, as ``z / (1 - z)``, and the integrand's angular width there.

    Newton's method finds the saddle point, where the expected total table size equals the customer count. The terms
    ``3 * tilt`` and ``0.5`` keep the contour away from the singularities at ``z = 1`` and ``z = 0``.
    """
    other_tables = tables - 1
    excess_customers = customers - tables + 0.5
    tilt = excess_customers / (3 + other_tables * (1 - discount) / 2)
    while True:
        growth = np.expm1(discount * np.log1p(tilt))
        table_size = discount * tilt / growth
        residual = excess_customers - 3 * tilt - other_tables * (table_size - 1)
        curvature = 3 * tilt + other_tables * table_size * (
            1 - table_size * (1 + growth) / (1 + tilt)
        )
        if not (unconverged := 400 * residual**2 > curvature * (1 + tilt)).any():
            return tilt, curvature**-0.5
        tilt = np.where(unconverged, tilt * (1 + residual / curvature), tilt)


def _integrate(
    customers: np.ndarray,
    tables: np.ndarray,
    discount: float,
    tilt: np.ndarray,
    width: np.ndarray,
) -> np.ndarray:
    """Evaluate Cauchy's formula by the midpoint rule on the contour ``z = cosh((radius + i * angle) / 2) ** -2``.

    With ``u = (1 - (1 - z) ** discount) / discount``, the coefficient of ``z ** (c - 1)`` in
    ``u ** (t - 1) * (1 - z) ** (discount - 1)`` is ``S(c, t) * (t - 1)! / (c - 1)!``.
    """
    step = np.minimum(np.pi, _SPAN * width) / _NODES
    half_angle = step * (np.arange(_NODES)[:, None] + 0.5) / 2
    inverse_odds = (
        np.cos(half_angle) + 1j * np.sqrt(1 + tilt) * np.sin(half_angle)
    ) ** 2 / tilt
    log_z = -_log1p(inverse_odds)
    log_one_minus_z = -_log1p(1 / inverse_odds)
    u = -np.expm1(discount * log_one_minus_z) / discount
    log_u = np.log(np.abs(u)) + 1j * np.angle(u)
    log_terms = (
        (tables - 1) * log_u
        + (discount - 0.5) * log_one_minus_z
        - (customers - 1) * log_z
    )
    terms = np.exp(log_terms - log_terms[0].real)
    extra_table_sum = np.where(
        tables < customers, (terms * u).real.sum(axis=0) / tables, 0
    )
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_scale = (
        log_terms[0].real
        + np.log(step / np.pi)
        + log_gamma(customers)
        - log_gamma(tables)
    )
    with np.errstate(divide="ignore"):
        return log_scale + np.log([terms.real.sum(axis=0), extra_table_sum])


def _log1p(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + values)``, preserving the real part that ``np.log1p`` loses for small complex values."""
    real, imaginary = values.real, values.imag
    return np.log1p(real * (2 + real) + imaginary**2) / 2 + 1j * np.arctan2(
        imaginary, 1 + real
    )
