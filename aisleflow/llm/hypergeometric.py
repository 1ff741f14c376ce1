"""Sample the number of rows sent from each source to each destination in a uniform shuffle (Gustedt, 2008).

The counts form a contingency table with fixed row and column sums. It is sampled by recursively bisecting the sources:
the first half's counts per destination follow a multivariate hypergeometric distribution. Each split has its own seed,
so a task can compute just its own rows, and all tasks agree without materializing or exchanging the full table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from aisleflow.llm.arrays import lengths_to_offsets

# NumPy's hypergeometric sampler requires both ``ngood`` and ``nbad`` to be below this limit.
LARGEST_URN = 10**9


def sample_contingency_rows(
    row_sums: np.ndarray, column_sums: np.ndarray, row_range: range, seed: int
) -> Iterator[np.ndarray]:
    """Yield the rows in ``row_range`` of a random contingency table with the given ``row_sums`` and ``column_sums``."""
    offsets = lengths_to_offsets(row_sums)

    def sample_rows(start: int, end: int, counts: np.ndarray) -> Iterator[np.ndarray]:
        if end <= row_range.start or row_range.stop <= start:
            return
        if end - start == 1:
            yield counts
            return
        middle = (start + end) // 2
        left_counts = sample_multivariate_hypergeometric(
            np.random.default_rng([seed, start, end]),
            counts,
            offsets[middle] - offsets[start],
        )
        yield from sample_rows(start, middle, left_counts)
        yield from sample_rows(middle, end, counts - left_counts)

    return sample_rows(0, len(row_sums), column_sums)


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Return the count per category in a sample of ``n_draws`` items drawn without replacement."""
    if len(category_sizes) == 1:
        return np.array([n_draws])
    even_sizes, odd_sizes = (
        np.pad(category_sizes, (0, len(category_sizes) % 2)).reshape(-1, 2).T
    )
    pair_draws = sample_multivariate_hypergeometric(
        rng, even_sizes + odd_sizes, n_draws
    )
    even_draws = sample_hypergeometric(rng, even_sizes, odd_sizes, pair_draws)
    return np.column_stack([even_draws, pair_draws - even_draws]).ravel()[
        : len(category_sizes)
    ]


def sample_hypergeometric(
    rng: np.random.Generator, n_good: np.ndarray, n_bad: np.ndarray, n_draws: np.ndarray
) -> np.ndarray:
    """Sample from the hypergeometric distribution for populations of any size.

    Sampling is equivalent to selecting the items with the smallest random keys. Each key falls in the lower half of the
    range with probability 0.5, and the sample includes either all of the lower half or none of the upper half. This
    halves the population repeatedly until it is within NumPy's limit.
    """
    good_drawn = np.zeros_like(n_good)
    while max(n_good.max(), n_bad.max()) >= LARGEST_URN:
        lower_good = rng.binomial(n_good, 0.5)
        lower_bad = rng.binomial(n_bad, 0.5)
        covers_lower_half = lower_good + lower_bad < n_draws
        good_drawn = good_drawn + covers_lower_half * lower_good
        n_draws = n_draws - covers_lower_half * (lower_good + lower_bad)
        n_good = np.where(covers_lower_half, n_good - lower_good, lower_good)
        n_bad = np.where(covers_lower_half, n_bad - lower_bad, lower_bad)
    return good_drawn + rng.hypergeometric(n_good, n_bad, n_draws)
