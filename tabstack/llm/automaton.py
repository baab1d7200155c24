"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each context seen in training is a state, and each n-gram seen in training is an arc. If a word has
no arc, the lookup backs off along the state's failure arc to the context one word shorter.

Unigrams use add-one smoothing, with one extra entry for all out-of-vocabulary words. Higher orders
use a Dirichlet prior (MacKay and Peto, 1995) centred on the next lower order:

    P(w | h) = (c(h w) + m(h) P(w | h without its first word)) / (c(h) + m(h))

A failure arc therefore has weight m(h) / (c(h) + m(h)), and each state's probabilities sum to 1.
The prior m(h) grows with c(h), as a context's number of distinct continuations typically does.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tabstack.llm.batches import Ragged
from tabstack.llm.ngrams import END, NgramLevel

ROOT = 0
PRIOR_SCALE, PRIOR_EXPONENT = 4.0, 0.75

_LANE_LENGTH = 128
_WORD_BITS = 32


class TokenTotals(NamedTuple):
    """Total token count and vocabulary size of the training corpus."""

    n_tokens: int
    n_words: int

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_words + 1)


class BackoffAutomaton(NamedTuple):
    """An n-gram automaton with log10 weights and arcs sorted by packed (state, word) label."""

    order: int
    start: int
    arc_label: np.ndarray
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    @classmethod
    def of(
        cls,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        totals: TokenTotals,
    ) -> "BackoffAutomaton":
        """Build the part of the model a block can reach, using the corpus counts of its n-grams."""
        order = len(levels)
        # State ids for contexts of n words start at state_offsets[n].
        state_offsets = np.cumsum(
            [ROOT, 1, *[len(level.word) for level in levels]]
        ).tolist()
        start = state_offsets[1] + END if order > 1 else ROOT
        arcs = []
        failure_arcs = [(np.array([ROOT], np.int32), np.zeros(1))]
        probability = totals.word_probability(counts[0])
        for n, (level, count) in enumerate(zip(levels, counts), 1):
            if n > 1:
                context_count = counts[n - 2]
                prior = PRIOR_SCALE * np.maximum(context_count, 1) ** PRIOR_EXPONENT
                backoff = prior / (context_count + prior)
                failure_arcs.append(
                    (state_offsets[n - 2] + levels[n - 2].suffix, np.log10(backoff))
                )
                probability = backoff[level.context] * probability[level.suffix]
                probability += count / (context_count + prior)[level.context]

            # The root has an arc for every word; out-of-vocabulary words loop back to the root.
            idx = np.flatnonzero(count) if n > 1 else level.word
            word = level.word[idx]
            state = state_offsets[n - 1] + level.context[idx].astype(np.int64)
            target = (
                state_offsets[n] + idx
                if n < order
                else state_offsets[n - 1] + level.suffix[idx]
            )
            target = np.where(
                word == END, start, np.where(count[idx] > 0, target, ROOT)
            )
            label = state << _WORD_BITS | word
            arcs.append((label, target.astype(np.int32), np.log10(probability[idx])))
        columns = *map(np.concatenate, zip(*arcs)), *map(
            np.concatenate, zip(*failure_arcs)
        )
        return cls(order, start, *columns)

    def advance(
        self, state: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and accumulated arc weights."""
        state, weight, pending = (
            state.astype(np.int64),
            np.zeros(len(state)),
            np.arange(len(state)),
        )
        while len(pending):
            label = state[pending] << _WORD_BITS | word[pending]
            # Sort the labels to improve CPU cache locality in the binary searches.
            sort_order = np.argsort(label)
            label = label[sort_order]
            pending = pending[sort_order]
            arc = np.searchsorted(self.arc_label, label).clip(
                max=len(self.arc_label) - 1
            )
            has_arc = self.arc_label[arc] == label
            current = state[pending]
            weight[pending] += np.where(
                has_arc, self.arc_weight[arc], self.failure_weight[current]
            )
            state[pending] = np.where(
                has_arc, self.arc_target[arc], self.failure_target[current]
            )
            pending = pending[~has_arc]
        return state, weight

    def score(self, texts: Ragged) -> np.ndarray:
        """Return the log10 probability of each text in a single pass over the token stream.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` words, so each lane is initialized by reading that many preceding words.
        """
        words = texts.values
        lanes = np.arange(0, len(words), _LANE_LENGTH)
        state = np.full(len(lanes), ROOT)
        weights = np.zeros((len(lanes), _LANE_LENGTH))
        for step in range(1 - self.order, min(_LANE_LENGTH, len(words))):
            # The stream ends with END, so wrapping around puts the first lane in the start state.
            state, weight = self.advance(state, words[(lanes + step) % len(words)])
            if step >= 0:
                weights[:, step] = weight
        return np.add.reduceat(weights.ravel()[: len(words)], texts.offsets[:-1])
