"""A binary linear-chain conditional random field (CRF), vectorized over batches of token sequences.

Sequences are concatenated, and ``is_first`` marks the start of each one. With two tags, a forward or
backward message reduces to a scalar: the odds of tag 1 against tag 0.
"""

from dataclasses import dataclass

import numpy as np

from chartroom.llm.arrays import sizes_to_offsets, concat_ranges

_MAX_LOGIT = 30.0
_CONVERGENCE_TOLERANCE = 1e-10
_INITIAL_PENALTY = 0.02


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF in which a token's emission score for tag 1 is ``bias`` plus its feature ``weights``.

    ``transitions[a, b]`` is the score of tag ``b`` following tag ``a``.
    """

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token. ``features`` has one column per token."""
        odds, forward, backward = self._messages(features, is_first)
        odds *= forward * backward
        return odds / (1 + odds)

    def gradients(
        self, features: np.ndarray, is_first: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to the emission and transition scores."""
        odds, forward, backward = self._messages(features, is_first)
        next_idx = np.flatnonzero(~is_first)
        prev_factors, next_factors = (
            np.stack([np.ones(len(next_idx)), x])
            for x in ((odds * forward)[next_idx - 1], (odds * backward)[next_idx])
        )
        pair_potentials = (
            prev_factors[:, None]
            * np.exp(self.transitions)[:, :, None]
            * next_factors[None]
        )
        expected_counts = (pair_potentials / pair_potentials.sum(axis=(0, 1))).sum(
            axis=2
        )
        observed_counts = np.bincount(
            2 * tags[next_idx - 1] + tags[next_idx], minlength=4
        ).reshape(2, 2)
        odds *= forward * backward
        return odds / (1 + odds) - tags, expected_counts - observed_counts

    def _messages(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = self.bias + self.weights.take(features).sum(axis=0, dtype=np.float64)
        odds = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
        factors = np.exp(self.transitions)
        backward = _propagate_messages(
            odds[::-1], np.roll(is_first, -1)[::-1], factors.T
        )[::-1]
        return odds, _propagate_messages(odds, is_first, factors), backward


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    *,
    steps: int = 1000,
    batch_sequences: int = 64,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit a CRF to tagged sequences by maximum likelihood, using minibatch AdaGrad. ``lengths`` must be positive.

    The initial bias is strongly negative so that tokens with unseen features default to tag 0.
    """
    model = LinearChainCRF(
        np.zeros(n_features, np.float32), np.array(-6.0), np.zeros((2, 2))
    )
    squared_grads = LinearChainCRF(
        np.full(n_features, 0.01), np.array(0.01), np.full((2, 2), 0.01)
    )
    offsets = sizes_to_offsets(lengths)
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(lengths) else 0):
        batch_ids = rng.integers(len(lengths), size=batch_sequences)
        token_idx = concat_ranges(offsets[batch_ids], lengths[batch_ids])
        batch = features[:, token_idx]
        token_grad, transition_grad = model.gradients(
            batch, concat_ranges(0, lengths[batch_ids]) == 0, tags[token_idx]
        )
        active_features, inverse_idx = np.unique(batch, return_inverse=True)
        feature_grad = np.bincount(inverse_idx.ravel(), np.tile(token_grad, len(batch)))
        for params, accumulator, idx, gradient in (
            (model.weights, squared_grads.weights, active_features, feature_grad),
            (model.bias, squared_grads.bias, ..., token_grad.sum()),
            (model.transitions, squared_grads.transitions, ..., transition_grad),
        ):
            accumulator[idx] += gradient**2
            params[idx] -= learning_rate * gradient / np.sqrt(accumulator[idx])
    return model


def infer_latent_tag_marginals(
    features: np.ndarray,
    sequence_ids: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    *,
    steps: int = 120,
    penalty: float = 0.3,
    detection_prob: float = 0.6,
    label_noise: float = 0.01,
) -> np.ndarray:
    """Infer the probability of tag 1 for each token from sequence-level labels only.

    ``sequence_ids`` maps tokens to sequences, and ``sample_weights`` has one weight per sequence. Labels follow a
    noisy-OR model: each token with tag 1 is detected with probability ``detection_prob``, any detection makes the
    label true, and the label is flipped with probability ``label_noise``.

    Fits a CRF without transitions by maximising the label likelihood, marginalised over the latent tags. Weights
    are non-negative with an L1 ``penalty``, so features that explain many labels dominate those that merely
    co-occur with them. The penalty is warmed up gradually because each token's initial responsibility is tiny.
    Feature 0 is the null feature and replaces any feature whose weight has dropped to zero.
    """
    weights = np.zeros(features.max(initial=0) + 1)
    token_idx = np.arange(len(sequence_ids))
    result = np.zeros(len(sequence_ids))
    n_tokens = np.bincount(sequence_ids, minlength=len(labels))
    soft_labels = np.where(labels, 1 - label_noise, label_noise)
    bias = np.log((labels.sum() + 1) / (len(sequence_ids) + 2))
    for step in range(steps):
        marginals = _sigmoid(bias + weights.take(features).sum(axis=0))
        base_log_miss, log_miss = (
            np.log1p(-detection_prob * prob) for prob in (_sigmoid(bias), marginals)
        )
        miss_prob = np.exp(
            base_log_miss * n_tokens
            + np.bincount(sequence_ids, log_miss - base_log_miss, len(labels))
        )
        grad_scale = (
            sample_weights
            * miss_prob
            / (soft_labels * (1 - miss_prob) + (1 - soft_labels) * miss_prob)
        )

        # The gradient is pos_grad - neg_grad. Stepping by their log ratio works for both rare and common features.
        token_grad, token_labels = (
            np.expm1(-log_miss) * (1 - marginals) * grad_scale[sequence_ids],
            labels[sequence_ids],
        )
        neg_grad, pos_grad = (
            sum(
                np.bincount(2 * row + token_labels, token_grad, 2 * len(weights))
                for row in features
            )
            .reshape(-1, 2)
            .T
        )
        neg_grad = neg_grad + penalty * min(
            1, _INITIAL_PENALTY ** (1 - 4 * step / steps)
        )
        step_size = 1 / (1 + step / 8)
        weights[1:] = np.maximum(
            weights + step_size * np.log(np.clip(pos_grad / neg_grad, 1 / 8, 4)), 0
        )[1:]
        neg_grad, pos_grad = (
            np.bincount(labels, n_tokens * grad_scale, 2) + _CONVERGENCE_TOLERANCE
        )
        bias += step_size * np.log(np.clip(pos_grad / neg_grad, 1 / 2, 1))
        if step % 5 == 4:
            features = features * (weights.take(features) > 0)
            is_active = features.any(axis=0)
            features, sequence_ids, token_idx = (
                features[:, is_active],
                sequence_ids[is_active],
                token_idx[is_active],
            )
    result[token_idx] = _sigmoid(bias + weights.take(features).sum(axis=0))
    return result


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _propagate_messages(
    odds: np.ndarray, is_first: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the forward message for each token by fixed-point iteration.

    All tokens are updated at once, then recomputed only where the preceding token's message changed. This converges
    to the result of the sequential recursion in a few iterations, because influence decays quickly along the chain.
    """

    def apply_transition(incoming: np.ndarray) -> np.ndarray:
        return (factors[0, 1] + factors[1, 1] * incoming) / (
            factors[0, 0] + factors[1, 0] * incoming
        )

    messages = np.where(
        is_first, 1.0, apply_transition(np.roll(odds, 1) * apply_transition(0.0))
    )
    has_predecessor = np.append(~is_first, False)
    pending = np.flatnonzero(has_predecessor)
    while len(pending):
        updated = apply_transition(odds[pending - 1] * messages[pending - 1])
        changed = np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[has_predecessor[pending]]
    return messages
