"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Each token is represented by a *type* ID, and each type by a fixed number of feature IDs. A label's
emission score sums the feature weights of the token and its two neighbours. Label 0 is the
background label, in which every sequence starts and ends. Sequences are concatenated into one array
of type IDs, with type 0 as a separator before, between and after them.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import find_true_runs

_CONTEXT_OFFSETS = (-1, 0, 1)


def _positions_by_timestep(mask: np.ndarray) -> list[np.ndarray]:
    """Group the positions of all True runs by offset within the run, with longer runs first."""
    starts, ends = find_true_runs(mask)
    order = np.argsort(starts - ends)
    starts, lengths = starts[order], (ends - starts)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights[context, feature, label]` and `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        types: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
        l2_penalty: float = 0.05,
        n_steps: int = 80,
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised log-likelihood with Adam."""
        weights = np.zeros((len(_CONTEXT_OFFSETS), features.max() + 1, n_labels))
        model = cls(weights, np.zeros((n_labels, n_labels)))
        params = model.weights, model.transitions
        first_moments, second_moments = (
            [np.zeros_like(p) for p in params] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            gradients = model.gradients(features, types, labels)
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                gradient += l2_penalty * param
                m += 0.2 * (gradient - m)
                v += 0.05 * (gradient**2 - v)
                param -= (
                    0.2 * m / (1 - 0.8**step) / (np.sqrt(v / (1 - 0.95**step)) + 1e-3)
                )
        return model

    def gradients(self, features: np.ndarray, types: np.ndarray, labels: np.ndarray):
        """Compute NLL gradients as expected counts (by forward-backward) minus observed counts."""
        n_labels = len(self.transitions)
        tokens = np.flatnonzero(types)
        scores = self._emissions(self._type_scores(features), types, tokens)
        potentials = np.zeros((len(types), n_labels))
        potentials[:, 0] = 1
        potentials[tokens] = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = potentials.copy()
        backward = potentials.copy()
        timesteps = _positions_by_timestep(types > 0)
        for pos in timesteps:
            forward[pos] = _normalise_rows(
                (forward[pos - 1] @ exp_trans) * potentials[pos]
            )
        for pos in reversed(timesteps):
            backward[pos] = _normalise_rows(
                (backward[pos + 1] @ exp_trans.T) * potentials[pos]
            )

        joint = (forward[:-1] @ exp_trans) * backward[1:]
        totals = joint.sum(axis=1, keepdims=True)
        transition_grad = exp_trans * (forward[:-1].T @ (backward[1:] / totals))
        np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)
        errors = (joint / totals)[tokens - 1] - np.eye(n_labels)[labels[tokens]]
        weight_grad = np.zeros_like(self.weights)
        for context_grad, offset in zip(weight_grad, _CONTEXT_OFFSETS):
            errors_by_type = _sum_rows_by_group(
                errors, types[tokens + offset], len(features)
            )
            for column in features.T:
                context_grad += _sum_rows_by_group(
                    errors_by_type, column, len(context_grad)
                )
        return weight_grad, transition_grad

    def decode(self, features: np.ndarray, types: np.ndarray) -> np.ndarray:
        """Return the most likely labels, running Viterbi decoding on all sequences at once."""
        type_scores = self._type_scores(features)
        timesteps = _positions_by_timestep(
            self._may_leave_background(type_scores, types)
        )
        labels = np.zeros(len(types), np.int64)
        if not timesteps:
            return labels
        best_scores = [
            self.transitions[0] + self._emissions(type_scores, types, timesteps[0])
        ]
        for pos in timesteps[1:]:
            incoming_scores = (
                best_scores[-1][: len(pos), :, None] + self.transitions
            ).max(axis=1)
            best_scores.append(
                incoming_scores + self._emissions(type_scores, types, pos)
            )
        for pos, scores in zip(reversed(timesteps), reversed(best_scores)):
            labels[pos] = (scores + self.transitions.T[labels[pos + 1]]).argmax(axis=1)
        return labels

    def _may_leave_background(
        self, type_scores: np.ndarray, types: np.ndarray
    ) -> np.ndarray:
        """Flag possible non-background tokens, to prune Viterbi without changing its result.

        On the best path, a non-background span scores at least as high as background would. So a
        token is background unless it is in a span where the upper bound on that gain is at least 0.
        """
        transition_gains = self.transitions - self.transitions[0, 0]
        label_gains = type_scores[:, :, 1:] - type_scores[:, :, :1]
        label_gains[_CONTEXT_OFFSETS.index(0)] += transition_gains[:, 1:].max(axis=0)
        prev_gain, current_gain, next_gain = label_gains.max(axis=2)
        gains = np.zeros(len(types) - 1)
        gains[1:] = (
            prev_gain[types[:-2]] + current_gain[types[1:-1]] + next_gain[types[2:]]
        )
        sums = np.cumsum(gains)
        max_gains = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(
            sums[:-1]
        )
        is_candidate = types > 0
        is_candidate[1:-1] &= max_gains + transition_gains[1:, 0].max() >= -1e-6
        return is_candidate

    def _type_scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[:, column] for column in features.T)

    @staticmethod
    def _emissions(
        type_scores: np.ndarray, types: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        return sum(
            scores[types[pos + offset]]
            for scores, offset in zip(type_scores, _CONTEXT_OFFSETS)
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _sum_rows_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in matrix.T]
    )
