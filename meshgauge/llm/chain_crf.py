"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is ``features @ weights`` for each element labelled 1, plus
``transitions[a, b]`` for each transition from label ``a`` to label ``b``. The sequences in a batch
share one feature matrix, delimited by offsets, and are processed together one timestep at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meshgauge.llm import ragged

_TRAINING_STEPS = 60


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels of each sequence as booleans. Ties resolve to 0."""
        scores = self._emissions(features)
        backpointers = np.zeros(scores.shape, np.int8)
        timesteps = _indices_by_timestep(offsets)
        for idx in timesteps:
            path_scores = scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            scores[idx] += path_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for idx in reversed(timesteps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels.astype(bool)

    def fitted(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        stiffness: float,
    ) -> ChainCrf:
        """Return the MAP fit to labelled sequences under a Gaussian prior centred on this model.

        ``stiffness`` is the prior's precision. Empty input leaves the parameters unchanged. The
        optimiser is resilient backpropagation (Rprop), which needs no feature scaling.
        """
        timesteps = _indices_by_timestep(offsets)
        successors = np.concatenate([np.empty(0, np.int64), *timesteps])
        transition_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        prior = np.concatenate([self.weights, self.transitions.ravel()])
        model, parameters = self, prior
        step_size = np.full(len(prior), 0.1)
        prev_sign = np.zeros(len(prior))
        for _ in range(_TRAINING_STEPS):
            expected = model._expected_counts(features, timesteps)
            grad_sign = np.sign(observed - expected - stiffness * (parameters - prior))
            sign_product = grad_sign * prev_sign
            step_size *= np.select(
                [sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0
            )
            prev_sign = np.where(sign_product < 0, 0.0, grad_sign)
            parameters = parameters + prev_sign * step_size
            model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])

    def _expected_counts(
        self, features: np.ndarray, timesteps: list[np.ndarray]
    ) -> np.ndarray:
        """Compute expected feature and transition counts with the forward-backward algorithm."""
        forward = self._emissions(features)
        backward_probs = []
        for idx in timesteps:
            path_scores = forward[idx - 1, :, None] + self.transitions
            log_total = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
            backward_probs.append(np.exp(path_scores - log_total[:, None, :]))
            forward[idx] += log_total
        marginals = np.exp(forward - np.logaddexp(forward[:, :1], forward[:, 1:]))
        transition_counts = np.zeros((2, 2))
        for idx, backward_prob in zip(reversed(timesteps), reversed(backward_probs)):
            joint = backward_prob * marginals[idx, None, :]
            marginals[idx - 1] = joint.sum(axis=2)
            transition_counts += joint.sum(axis=0)
        return np.concatenate([marginals[:, 1] @ features, transition_counts.ravel()])


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group the element indices of all sequences by timestep, skipping the first timestep."""
    position = ragged.concat_ranges(0, np.diff(offsets))
    order = np.argsort(position, kind="stable")
    return np.split(order, ragged.run_offsets(position[order])[1:-1])[1:]
