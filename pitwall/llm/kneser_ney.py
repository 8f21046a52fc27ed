"""An interpolated Kneser-Ney character model, stored as sorted arrays of n-gram hashes.

Each n-gram is a row of code points ending in the predicted character. Code 0 pads the start of a
word and marks its end. Estimation follows Chen and Goodman, "An empirical study of smoothing
techniques for language modeling" (1998), with one discount per order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitwall.llm.arrays import lookup_sorted, mix64

# Unigrams back off to a uniform distribution over 2**UNIFORM_BITS characters.
UNIFORM_BITS = 18.0


@dataclass(frozen=True)
class _NgramTable:
    """The cost in bits of each observed n-gram, and the backoff cost of each observed context."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    backoff_bits: np.ndarray


@dataclass(frozen=True)
class SharedModelParams:
    """Parameters shared by all shards of a model: the unigrams and higher-order discounts."""

    unigrams: CharacterModel
    discounts: dict[int, float]


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate an order's discount from the number of n-grams seen exactly once and twice."""
    return (n1 + 1) / (n1 + 1 + 2 * (n2 + 1))


@dataclass(frozen=True)
class CharacterModel:
    """A character language model with one n-gram table per order, starting with unigrams."""

    orders: tuple[_NgramTable, ...]

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        shared: SharedModelParams | None = None,
    ) -> CharacterModel:
        """Estimate a smoothed model from the counts of distinct highest-order n-grams.

        Lower orders use continuation counts: the number of distinct preceding characters.

        With ``shared``, the input can be a shard holding all n-grams whose context ends in certain
        characters. For those contexts, the resulting costs match the full model.
        """
        hashes = HashedNgrams(ngrams)
        tables = []
        probabilities = np.full(len(ngrams), 2**-UNIFORM_BITS)
        for order, (suffixes, contexts) in enumerate(
            zip(hashes.grams, hashes.contexts, strict=True), 1
        ):
            if shared and order == 1:
                tables.extend(shared.unigrams.orders)
                probabilities = np.exp2(-shared.unigrams.bits(hashes))
                continue
            keys, first_idx, ngram_idx = np.unique(
                suffixes, return_index=True, return_inverse=True
            )
            if order == ngrams.shape[1]:
                order_counts = np.bincount(ngram_idx, counts)
            else:
                order_counts = np.bincount(
                    ngram_idx[np.unique(hashes.grams[order], return_index=True)[1]]
                )
            n1 = np.count_nonzero(order_counts == 1)
            n2 = np.count_nonzero(order_counts == 2)
            discount = shared.discounts[order] if shared else estimate_discount(n1, n2)

            context_keys, context_idx = np.unique(
                contexts[first_idx], return_inverse=True
            )
            totals = np.bincount(context_idx, order_counts)
            backoff = discount * np.bincount(context_idx) / totals
            smoothed = (order_counts - discount) / totals[context_idx]
            smoothed += backoff[context_idx] * probabilities[first_idx]
            tables.append(
                _NgramTable(keys, -np.log2(smoothed), context_keys, -np.log2(backoff))
            )
            probabilities = smoothed[ngram_idx]
        return cls(tuple(tables))

    def bits(self, hashes: HashedNgrams) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character.

        This is the cost of the longest known suffix plus any backoff costs.
        """
        costs = np.zeros(len(hashes.grams[0]))
        pending = np.arange(len(hashes.grams[0]))
        for index, table in reversed(list(enumerate(self.orders))):
            found, positions = lookup_sorted(table.grams, hashes.grams[index][pending])
            costs[pending[found]] += table.gram_bits[positions]
            pending = pending[~found]
            found, positions = lookup_sorted(
                table.contexts, hashes.contexts[index][pending]
            )
            costs[pending[found]] += table.backoff_bits[positions]
        costs[pending] += UNIFORM_BITS
        return costs


class HashedNgrams:
    """Hashes of n-gram suffixes and their contexts for each order, starting with unigrams."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self.contexts = [np.zeros(len(ngrams), np.uint64)]
        for preceding_chars in ngrams.T[-2::-1]:
            self.contexts.append(
                mix64(self.contexts[-1] + preceding_chars + np.uint64(1))
            )
        self.grams = [mix64(context ^ ngrams[:, -1]) for context in self.contexts]
