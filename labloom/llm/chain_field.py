"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of ``transitions[previous tag, tag]`` over its tokens, plus
the emission score of each token tagged 1. Every sequence starts from an implicit tag 0. With two
tags, each forward or backward message is a single ratio, which avoids overflow and underflow at
any sequence length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from labloom.llm.arrays import chunk_slices, scan

_MAX_SCORE = 50
_TOKENS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Posterior:
    """Forward-backward messages for a batch of concatenated sequences.

    For each token, ``before`` holds the odds of the previous tag given all earlier tokens, and
    ``ahead`` holds the factor by which this token and all later ones favour tag 1.
    """

    potentials: np.ndarray
    before: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ) -> "Posterior":
        potentials = np.exp(transitions)
        factors = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
        has_previous = np.ones(len(emissions) + 1, bool)
        has_previous[offsets] = False
        forward = _compute_messages(potentials, factors, has_previous[:-1])
        # The last token has no successor, so cancel the transition to tag 0 the recurrence assumes.
        factors[~has_previous[1:]] *= potentials[0, 0] / potentials[1, 0]
        backward = _compute_messages(potentials.T, factors[::-1], has_previous[:0:-1])[
            ::-1
        ]
        return cls(potentials, np.roll(forward, 1) * has_previous[:-1], backward)

    def pairs(self) -> np.ndarray:
        """Return the (previous tag, tag) marginals at each token, with shape (2, 2, n)."""
        weights = np.repeat(self.potentials[:, :, None], len(self.before), axis=2)
        weights[1, :] *= self.before
        weights[:, 1] *= self.ahead
        return np.divide(weights, weights.sum(axis=(0, 1)), out=weights)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token."""
        return self.pairs()[:, 1].sum(axis=0)


def iter_sequence_batches(offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of complete sequences as (token slice, sequence offsets within the slice)."""
    for batch in chunk_slices(np.diff(offsets), _TOKENS_PER_BATCH):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        yield slice(batch_offsets[0], batch_offsets[-1]), batch_offsets - batch_offsets[
            0
        ]


def fit_crf(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions to ``tags`` by L2-regularised maximum likelihood.

    ``tokens`` indexes the rows of ``features``, which hold feature ids. Id 0 means no feature.
    """
    n_features = features.max(initial=0) + 1
    previous_tags = np.append(False, tags)
    previous_tags[offsets] = False
    transition_ids = 2 * previous_tags[:-1].astype(np.uint8) + tags
    transition_counts = np.array(
        [np.count_nonzero(transition_ids == i) for i in range(4)]
    )
    positive_counts = np.bincount(tokens[tags], minlength=len(features))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        emissions = parameters[features].sum(axis=1)
        transitions = parameters[n_features:].reshape(2, 2)
        emission_grad = -positive_counts.astype(float)
        transition_grad = -transition_counts.astype(float)
        for token_slice, batch_offsets in iter_sequence_batches(offsets):
            batch_tokens = tokens[token_slice]
            pair_marginals = Posterior.of(
                emissions[batch_tokens], batch_offsets, transitions
            ).pairs()
            emission_grad += np.bincount(
                batch_tokens, pair_marginals[:, 1].sum(axis=0), len(features)
            )
            transition_grad += pair_marginals.sum(axis=2).ravel()
        feature_grad = np.bincount(
            features.ravel(), emission_grad.repeat(features.shape[1]), n_features
        )
        return (
            np.concatenate([[0], feature_grad[1:], transition_grad])
            + penalty * parameters
        )

    log_prior = np.log((tags.sum() + 1) / (len(tags) + 1))
    parameters = minimise_rprop(
        compute_gradient,
        np.append(np.zeros(n_features), [0, log_prior, 0, log_prior]),
        steps,
    )
    return parameters[:n_features], parameters[n_features:].reshape(2, 2)


def minimise_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial: np.ndarray, steps: int
) -> np.ndarray:
    """Minimise with Rprop, increasing a parameter's step size while its gradient keeps its sign.

    Only gradient signs are used, so rare and frequent features are learned equally fast (Igel and
    Hüsken, 2000).
    """
    parameters = initial.astype(float)
    step_sizes = np.full(len(initial), 0.1)
    last_signs = np.zeros(len(initial))
    for _ in range(steps):
        signs = np.sign(gradient_fn(parameters))
        agreement = signs * last_signs
        step_sizes *= np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1)
        last_signs = np.where(agreement < 0, 0, signs)
        parameters -= last_signs * np.minimum(step_sizes, 1, out=step_sizes)
    return parameters


def _compute_messages(
    potentials: np.ndarray, factors: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    (trans_00, trans_01), (trans_10, trans_11) = potentials.tolist()

    def update_odds(
        odds: np.ndarray, factor: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        odds = odds * is_continuation
        return factor * (trans_01 + trans_11 * odds) / (trans_00 + trans_10 * odds)

    return scan(update_odds, np.float64(0), factors, has_previous)
