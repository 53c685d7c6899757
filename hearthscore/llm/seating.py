"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts. Given the ``rate`` at
which a dish gets new tables, ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * rate ** t``, where the generalized Stirling number ``S`` sums the weights of all such
arrangements (Teh, 2006). Each dish is therefore resampled in one draw, not customer by customer.
"""

from functools import lru_cache

import numpy as np

from hearthscore.llm.arrays import find_run_offsets

MAX_TABULATED_CUSTOMERS = 256


def sample_table_counts(
    customer_counts: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish.

    Sampling is exact up to ``MAX_TABULATED_CUSTOMERS`` customers. Larger counts use an
    approximation with the saddle-point mean and variance of the exact distribution.
    """
    table_counts = np.empty_like(customer_counts)
    is_large = customer_counts > MAX_TABULATED_CUSTOMERS
    table_counts[is_large] = _sample_approx_table_counts(
        customer_counts[is_large], log_rates[is_large], discount, rng
    )
    sizes = customer_counts.clip(max=MAX_TABULATED_CUSTOMERS + 1).astype(np.uint16)
    order = np.argsort(sizes, kind="stable")[: np.count_nonzero(~is_large)]
    sizes = sizes[order]
    log_rates = log_rates[order]
    stirling_table = _log_stirling_table(discount)
    # Batch dishes of similar size. Table counts above the customer count have zero probability.
    offsets = find_run_offsets(np.floor(4 * np.log2(sizes))).tolist()
    for start, end in zip(offsets, offsets[1:]):
        dish_indices = order[start:end]
        max_size = sizes[end - 1]
        mass = np.arange(1.0, max_size + 1)[:, None] * log_rates[start:end]
        mass += stirling_table[1 : max_size + 1].take(sizes[start:end], axis=1)
        mass -= mass.max(axis=0)
        np.cumsum(np.exp(mass, out=mass), axis=0, out=mass)
        below_draw = mass[:-1] < mass[-1] * rng.random(len(dish_indices))
        table_counts[dish_indices] = 1 + below_draw.sum(axis=0, dtype=np.uint16)
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` by recurrence: each new customer opens a table or joins one."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        join_term = log_s[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        log_s[n_customers + 1, table_counts] = np.logaddexp(
            log_s[n_customers, table_counts - 1], join_term
        )
    return log_s


@lru_cache(maxsize=4)
def _log_stirling_table(discount: float) -> np.ndarray:
    """Return ``log S(c, t)`` with a row for each ``t``."""
    return log_stirling(MAX_TABULATED_CUSTOMERS, discount).T.copy()


def _sample_approx_table_counts(
    customer_counts: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Approximate each table count as 1 plus a Poisson count tilted to match the customer count."""
    rates = np.exp(log_rates)
    log_odds = np.zeros(len(customer_counts))
    for step in 32 * 0.5 ** np.arange(40):
        odds = np.exp(log_odds)
        first_occupancy = (1 - discount) * odds
        other_occupancy = rates * odds * (1 + odds) ** -discount
        log_odds += step * np.sign(
            customer_counts - 1 - first_occupancy - other_occupancy
        )
    mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = other_occupancy * (1 + first_occupancy) + first_occupancy * (
        1 + odds
    )
    # Use a binomial to match the variance conditional on the customer count.
    trials = (
        np.ceil(customer_variance * (mean / other_occupancy) ** 2)
        .clip(1, 2**53)
        .astype(np.int64)
    )
    return np.minimum(
        1 + rng.binomial(trials, np.minimum(mean / trials, 1)), customer_counts
    )
