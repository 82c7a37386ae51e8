"""Chinese restaurant franchise sampler for a hierarchical Pitman-Yor language model (Teh, 2006).

In the standard terminology, each context is a restaurant and each word following it is a dish. Training tokens are the
customers of the longest contexts, and each table contributes one customer to the parent restaurant, whose context is
one word shorter. Predictions depend on the seating arrangement only through the table count per dish (n-gram), so a
Gibbs step resamples all customers of an n-gram at once by drawing that count from its conditional distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from fitledger.llm.arrays import distinct, lengths_to_offsets, splitmix_hash

# Corpus-wide totals for each n-gram below the highest order: the customers just contributed by its children's tables,
# its own customer and table counts, and those two counts summed over all n-grams that have it as their context.
N_TOTALS = 5
ARRIVALS, CUSTOMERS, TABLES, ALL_CUSTOMERS, ALL_TABLES = range(N_TOTALS)
EXACT_CUSTOMERS = 64
NEWTON_STEPS = 6


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams sorted by length, starting with the empty n-gram at index 0.

    ``parents`` holds the index of each n-gram's suffix (first word dropped), and ``contexts`` the index of its prefix
    (last word dropped). N-grams of length k occupy the slice from ``bounds[k]`` to ``bounds[k + 1]``.
    """

    keys: np.ndarray
    parents: np.ndarray
    contexts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_keys: np.ndarray, word_ids: np.ndarray, order: int
    ) -> tuple["Ngrams", np.ndarray]:
        """Return the n-grams in a sequence of word ids, and the index of the longest n-gram ending at each position."""
        root = np.zeros(1, np.int64)
        root_indices = np.zeros(len(word_keys), np.int64)
        keys = [root, word_keys]
        parents = [root, root_indices]
        contexts = [root, root_indices]
        ngram_ids = word_ids
        for _ in range(1, order):
            level_offset = sum(map(len, keys[:-1]))
            pairs, positions, next_ngram_ids = distinct(
                np.roll(ngram_ids, 1) * len(word_keys) + word_ids
            )
            context, word = np.divmod(pairs, len(word_keys))
            keys.append(
                splitmix_hash(splitmix_hash(keys[-1])[context] ^ word_keys[word])
            )
            parents.append(level_offset + ngram_ids[positions])
            contexts.append(level_offset + context)
            ngram_ids = next_ngram_ids
        bounds = lengths_to_offsets(list(map(len, keys)))
        return (
            cls(*map(np.concatenate, (keys, parents, contexts)), bounds),
            bounds[-2] + ngram_ids,
        )

    @property
    def levels(self) -> list[slice]:
        return list(map(slice, self.bounds[1:], self.bounds[2:]))

    @property
    def inner_keys(self) -> np.ndarray:
        """Keys of the n-grams below the highest order, which can serve as a context or a parent."""
        return self.keys[: self.bounds[-2]]

    def count(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Count how often each n-gram occurs as a suffix of the given highest-order n-grams."""
        counts = np.bincount(ngram_ids, minlength=len(self.keys))
        for level in self.levels[:0:-1]:
            counts[: level.start] += np.bincount(
                self.parents[level], counts[level], level.start
            ).astype(np.int64)
        return counts

    def around(self, selected: np.ndarray) -> tuple["Ngrams", np.ndarray]:
        """Return the selected n-grams plus their transitive parents and contexts, and the mask of that subset."""
        mask = selected.copy()
        mask[0] = True
        for level in reversed(self.levels):
            mask[self.parents[level][mask[level]]] = mask[
                self.contexts[level][mask[level]]
            ] = True
        new_indices = lengths_to_offsets(mask)
        pointers = new_indices[self.parents[mask]], new_indices[self.contexts[mask]]
        return Ngrams(self.keys[mask], *pointers, new_indices[self.bounds]), mask


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and Gibbs sampler settings. Predictions are averaged over the last ``samples`` sweeps.

    N-grams with more than ``exact_customers`` customers are sampled using a saddle-point approximation. Set it to None
    to always sample exactly, at a cost quadratic in the largest customer count.
    """

    order: int = 2
    discount: float = 0.75
    strength: float = 1.0
    sweeps: int = 6
    samples: int = 3
    seed: int = 0
    exact_customers: int | None = EXACT_CUSTOMERS

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or not 0 < self.discount < 1
            or self.strength <= 0
            or not 0 < self.samples <= self.sweeps
        ):
            raise ValueError(f"{self} is out of range.")

    def predict(
        self,
        ngrams: Ngrams,
        totals: np.ndarray,
        base_prob: float,
        seating: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context, backing off to ``base_prob`` at the root.

        Highest-order n-grams are omitted unless their customer and table counts are passed in ``seating``.
        """
        inner_counts = totals[[CUSTOMERS, TABLES]]
        customers, tables = (
            inner_counts
            if seating is None
            else np.hstack([inner_counts, seating[:, ngrams.levels[-1]]])
        )
        probs = np.full(len(customers), base_prob)
        for level in ngrams.levels[: -1 if seating is None else None]:
            contexts = ngrams.contexts[level]
            backoff_weight = (
                self.strength + self.discount * totals[ALL_TABLES][contexts]
            )
            weight = (
                customers[level]
                - self.discount * tables[level]
                + backoff_weight * probs[ngrams.parents[level]]
            )
            probs[level] = weight / (self.strength + totals[ALL_CUSTOMERS][contexts])
        return probs

    def reseat(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        prev_totals: np.ndarray,
        base_prob: float,
        sweep: int,
    ) -> np.ndarray:
        """Resample the seating (customer and table counts) of observed n-grams, given the previous sweep's totals.

        An auxiliary gamma variable per context makes its n-grams independent, so all are resampled at once. Parent
        probabilities come from the previous sweep, as in other distributed Gibbs samplers (Newman et al., 2009). Random
        draws are hashes of the n-gram and the sweep, so every task computes the same seating for a given n-gram.
        """
        seating = init_seating(ngrams, counts)
        seating[0, : prev_totals.shape[1]] *= np.maximum(prev_totals[ARRIVALS], 1)
        indices = np.flatnonzero(seating[0] > 1)
        salts = splitmix_hash(
            splitmix_hash(np.array([self.seed])) ^ np.array([2 * sweep, 2 * sweep + 1])
        )
        shapes = self.strength / self.discount + np.maximum(prev_totals[ALL_TABLES], 1)
        masses = self.discount * _sample_gamma(shapes, ngrams.inner_keys ^ salts[0])
        weights = (
            masses[ngrams.contexts[indices]]
            * self.predict(ngrams, prev_totals, base_prob)[ngrams.parents[indices]]
        )
        seeds = ngrams.keys[indices] ^ salts[1]
        seating[1, indices] = sample_table_counts(
            seating[0, indices], weights, self.discount, seeds, self.exact_customers
        )
        return seating


def init_seating(ngrams: Ngrams, counts: np.ndarray) -> np.ndarray:
    """Return initial customer counts (row 0) and table counts (row 1), with one table per observed n-gram."""
    tables = np.minimum(counts, 1)
    return np.array(
        [
            np.concatenate([tables[: ngrams.bounds[-2]], counts[ngrams.levels[-1]]]),
            tables,
        ]
    )


def seating_totals(ngrams: Ngrams, seating: np.ndarray) -> np.ndarray:
    """Compute a seating's contribution to the totals of the n-grams below the highest order."""
    (customers, tables), n = seating, len(ngrams.inner_keys)
    context_totals = (np.bincount(ngrams.contexts, row, n) for row in seating)
    return np.array(
        [
            np.bincount(ngrams.parents, tables, n),
            customers[:n],
            tables[:n],
            *context_totals,
        ],
        np.int64,
    )


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    seeds: np.ndarray,
    exact: int | None = EXACT_CUSTOMERS,
) -> np.ndarray:
    """Sample t tables for c customers in proportion to ``weight ** t`` times the generalized Stirling number S(c, t)."""
    tables = np.empty_like(customers)
    log_weights = np.log(weights)
    exact = customers.max(initial=0) if exact is None else exact
    bucket_ids = np.minimum(customers, exact + 1).astype(np.min_scalar_type(exact + 1))
    buckets = np.split(
        np.argsort(bucket_ids, kind="stable"), np.cumsum(np.bincount(bucket_ids))[:-1]
    )
    for indices, log_stirling in zip(buckets[1:], _log_stirling(discount)):
        if len(log_stirling) > exact:
            tables[indices] = _sample_table_counts_approx(
                customers[indices], weights[indices], discount, seeds[indices]
            )
        elif len(indices):
            logits = (
                log_stirling[:, None]
                + np.arange(1, len(log_stirling) + 1)[:, None] * log_weights[indices]
            )
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            tables[indices] = 1 + (
                cumulative[:-1] < _sample_uniform(seeds[indices]) * cumulative[-1]
            ).sum(axis=0)
    return tables


def _log_stirling(discount: float) -> Iterator[np.ndarray]:
    """Yield rows of log generalized Stirling numbers for 1, 2, ... customers.

    In the recurrence, each new customer opens a table or joins one with weight equal to its size minus the discount.
    """
    log_row = np.zeros(1)
    for n in count(1):
        yield log_row
        join_term = log_row + np.log(n - discount * np.arange(1, n + 1))
        log_row = np.logaddexp(
            np.append(-np.inf, log_row), np.append(join_term, -np.inf)
        )


def _sample_table_counts_approx(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Tables form a Poisson process, exponentially tilted by ``z ** size`` so the expected total size is the customer count.
    """
    target = log_odds = np.log(customers / weights)
    for _ in range(NEWTON_STEPS):
        softplus = np.logaddexp(0, log_odds)
        log_odds = log_odds - (log_odds - discount * softplus - target) / (
            1 - discount * np.exp(log_odds - softplus)
        )
    mean = weights * -np.expm1(-discount * np.logaddexp(0, log_odds)) / discount
    variance = np.maximum(mean - customers / (1 + (1 - discount) * np.exp(log_odds)), 0)
    # When few tables are expected, one extra table holds nearly all customers; variance / mean corrects for it.
    return np.clip(
        np.round(mean + variance / mean + np.sqrt(variance) * _sample_normal(seeds)),
        1,
        customers,
    )


def _sample_uniform(seeds: np.ndarray) -> np.ndarray:
    return ((splitmix_hash(seeds) >> 11) + 0.5) / 2**52


def _sample_normal(seeds: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(seeds))) * np.cos(
        2 * np.pi * _sample_uniform(~seeds)
    )


def _sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates with shape > 1 using the cube-root normal approximation (Wilson and Hilferty, 1931)."""
    return (
        shapes
        * np.maximum(
            1 - 1 / (9 * shapes) + _sample_normal(seeds) / np.sqrt(9 * shapes), 0.01
        )
        ** 3
    )
