"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated and processed as a single chain. The transition into the first token of
each sequence is independent of the previous tag.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

Featuriser = Callable[[str], Sequence[str]]

_START_STATE = 2
_MAX_SCORE = 40.0
_ITERATIONS = 60
_RIDGE = 0.05


@dataclass(frozen=True)
class Crf:
    """Feature ``weights`` for tag 1, and ``transitions`` from tag 0, tag 1 and the start state."""

    weights: dict[str, float]
    transitions: np.ndarray

    def emission(self, features: Sequence[str]) -> float:
        """Return a token's emission score for tag 1, as log odds."""
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def marginals(self, emissions: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return P(tag = 1) for each token of concatenated sequences with the given lengths."""
        return _pairwise_marginals(
            emissions, _sequence_start_mask(lengths), self.transitions
        )[:, 1].sum(axis=0)


def fit_crf(
    sequences: Sequence[Sequence[str]],
    tags: Sequence[Sequence[int]],
    featurise: Featuriser,
) -> Crf:
    """Fit a CRF to tagged sequences by maximising the L2-regularised log-likelihood with Rprop.

    Only features seen with tag 1 get a weight. If there are none, the model never predicts tag 1.
    """
    word_ids: dict[str, int] = {}
    tokens = [
        word_ids.setdefault(word, len(word_ids))
        for words in sequences
        for word in words
    ]
    tokens, labels = np.array(tokens, int), np.array(
        [tag for seq in tags for tag in seq], int
    )
    words = list(word_ids)
    features = sorted(
        {name for word in set(tokens[labels == 1]) for name in featurise(words[word])}
    )
    if not features:
        return Crf({}, np.array([[0.0, -_MAX_SCORE]] * 3))

    feature_ids = {name: i for i, name in enumerate(features)}
    word_features = (
        (i, name) for word, i in word_ids.items() for name in featurise(word)
    )
    index_pairs = [
        (i, feature_ids[name]) for i, name in word_features if name in feature_ids
    ]
    word_idx, feature_idx = np.array(index_pairs).T
    start_mask = _sequence_start_mask([len(seq) for seq in sequences])
    prev_states = np.where(start_mask, _START_STATE, np.roll(labels, 1))
    observed_counts = np.bincount(2 * prev_states + labels, minlength=6)

    def gradient(params: np.ndarray) -> np.ndarray:
        emissions = np.bincount(word_idx, params[feature_idx], len(words))[tokens]
        marginals = _pairwise_marginals(
            emissions, start_mask, params[-6:].reshape(3, 2)
        )
        residuals = np.bincount(tokens, labels - marginals[:, 1].sum(axis=0))
        start_counts = marginals[..., start_mask].sum(axis=2)
        expected_counts = np.vstack(
            [marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        feature_grad = np.bincount(feature_idx, residuals[word_idx])
        return (
            np.concatenate([feature_grad, observed_counts - expected_counts.ravel()])
            - _RIDGE * params
        )

    fitted = _maximise_with_rprop(gradient, len(features) + 6)
    return Crf(
        dict(zip(features, fitted[:-6].tolist(), strict=True)),
        fitted[-6:].reshape(3, 2),
    )


def _maximise_with_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Run Rprop: grow each step size while its gradient keeps its sign, and halve it on a flip."""
    params = np.zeros(size)
    step_sizes = np.full(size, 0.1)
    prev_signs = np.zeros(size)
    for _ in range(_ITERATIONS):
        signs = np.sign(gradient(params))
        flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(flipped, 0.5, np.where(prev_signs != 0, 1.2, 1)), 1
        )
        prev_signs = np.where(flipped, 0, signs)
        params += prev_signs * step_sizes
    return params


def _sequence_start_mask(lengths: Sequence[int]) -> np.ndarray:
    """Return a boolean mask marking the first token of each sequence."""
    starts = np.cumsum([0, *lengths])
    mask = np.zeros(starts[-1] + 1, bool)
    mask[starts] = True
    return mask[:-1]


def _pairwise_marginals(
    emissions: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute P(previous tag, current tag) at every token using forward-backward."""
    potentials = np.repeat(
        np.exp(transitions[:_START_STATE, :, None]), len(emissions), axis=2
    )
    potentials[..., start_mask] = np.exp(transitions[_START_STATE, :, None])
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    forward = _compute_messages(potentials)
    backward = _compute_messages(potentials.swapaxes(0, 1)[..., ::-1])[:, ::-1]
    potentials *= forward[:, None]
    potentials *= backward
    return potentials / potentials.sum(axis=(0, 1))


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised incoming message at each position in a chain of 2x2 matrices.

    Adjacent matrices are multiplied in pairs and the half-length chain is solved recursively, so
    the total work is linear and takes a logarithmic number of array operations.
    """
    messages = np.full((2, potentials.shape[2]), 0.5)
    if potentials.shape[2] > 1:
        n_pairs = potentials.shape[2] // 2
        even = potentials[..., : 2 * n_pairs : 2]
        reduced = potentials[..., ::2].copy()
        reduced[..., :n_pairs] = np.einsum("ijn,jkn->ikn", even, potentials[..., 1::2])
        messages[:, ::2] = _compute_messages(reduced / reduced.sum(axis=(0, 1)))
        odd_messages = np.einsum("in,ijn->jn", messages[:, : 2 * n_pairs : 2], even)
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages
