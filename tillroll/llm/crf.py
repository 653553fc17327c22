"""A linear-chain conditional random field (CRF) with batched training and decoding.

Each token is the id of a word form, and each form is a list of features (attributes). A label's
emission score at a token is the sum of the feature weights over the token's context window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets

WEIGHT_DECAY = 0.2

_WINDOW = (-2, -1, 0, 1, 2)

# Padding feature for window positions that fall outside the sequence.
_BOUNDARY_FEATURE = "edge"

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Sequences:
    """A batch of token sequences.

    Sequence `i` is `tokens[offsets[i]:offsets[i + 1]]`, and each token is an index into `forms`.
    """

    forms: Sequence[Sequence[str]]
    tokens: np.ndarray
    offsets: np.ndarray

    def neighbours(self) -> Iterator[np.ndarray]:
        """Yield every token's neighbour at each window offset, using `len(forms)` as padding."""
        radius = max(map(abs, _WINDOW))
        positions = np.arange(len(self.tokens)) + radius * (
            offsets_to_segment_ids(self.offsets) + 1
        )
        padded = np.full(len(self.tokens) + radius * len(self.offsets), len(self.forms))
        padded[positions] = self.tokens
        return (padded[positions + shift] for shift in _WINDOW)


@dataclass(frozen=True)
class Crf:
    """A linear-chain CRF model.

    `weights` is indexed by (window position, feature, label), and `transitions` by
    (previous label, next label).
    """

    attributes: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, sequences: Sequences, labels: np.ndarray, label_count: int) -> "Crf":
        """Train with AdaGrad to maximize the regularized likelihood of the per-token `labels`."""
        feature_names = sorted(
            {_BOUNDARY_FEATURE, *(name for form in sequences.forms for name in form)}
        )
        model = cls(
            {name: feature_id for feature_id, name in enumerate(feature_names)},
            np.zeros((len(_WINDOW), len(feature_names), label_count)),
            np.zeros((label_count, label_count)),
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(parameter, 1e-2) for parameter in parameters]
        likelihood = _Likelihood(model, sequences, labels)
        for _ in range(_TRAINING_STEPS):
            for parameter, gradient, accumulator in zip(
                parameters, likelihood.gradients(), accumulators
            ):
                gradient += WEIGHT_DECAY * parameter
                accumulator += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the labels on the highest-scoring path through each sequence.

        If label 0 leads at a token by more than any transition scores could offset, the best path
        must use it. This is true of most tokens, so Viterbi only runs on the remaining spans.
        """
        emissions = self.emissions(sequences)
        transitions = self.transitions.astype(np.float32)
        max_gains = (transitions - transitions[:, :1]).max(0, initial=0) + (
            transitions - transitions[:1]
        ).max(1, initial=0)
        ambiguous = np.flatnonzero((emissions + max_gains).argmax(axis=1))
        seq_ids = np.searchsorted(sequences.offsets, ambiguous, side="right") - 1
        span_offsets = run_offsets(ambiguous - np.arange(len(ambiguous)) + seq_ids)

        scores = emissions[ambiguous]
        starts = span_offsets[:-1]
        ends = span_offsets[1:] - 1
        scores[
            starts[ambiguous[starts] > sequences.offsets[seq_ids[starts]]]
        ] += transitions[0]
        scores[
            ends[ambiguous[ends] + 1 < sequences.offsets[seq_ids[ends] + 1]]
        ] += transitions[:, 0]
        labels = np.zeros(len(sequences.tokens), np.intp)
        labels[ambiguous] = _viterbi(scores, span_offsets, transitions)
        return labels

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Compute the emission score of each label at each token."""
        form_ids, feature_ids = self.attributes_of(sequences)
        scores = np.zeros((len(sequences.tokens), len(self.transitions)), np.float32)
        for weights, neighbours in zip(self.weights, sequences.neighbours()):
            form_scores = _sum_by_group(
                form_ids, weights[feature_ids], len(sequences.forms) + 1
            )
            scores += form_scores.astype(np.float32).take(neighbours, axis=0)
        return scores

    def attributes_of(self, sequences: Sequences) -> np.ndarray:
        """Return a 2 x N array of form ids and their feature ids, skipping unknown features."""
        forms = enumerate([*sequences.forms, [_BOUNDARY_FEATURE]])
        vocab = self.attributes
        pairs = [
            (form_id, vocab[name])
            for form_id, form in forms
            for name in form
            if name in vocab
        ]
        return np.array(pairs).T


class _Likelihood:
    """The likelihood of labelled sequences under a model, with tokens in time-major order."""

    def __init__(self, model: Crf, sequences: Sequences, labels: np.ndarray):
        step_positions = _positions_by_step(sequences.offsets)
        order = np.concatenate([np.empty(0, int), *step_positions])
        step_offsets = lengths_to_offsets(list(map(len, step_positions))).tolist()
        self._steps = [slice(start, stop) for start, stop in pairwise(step_offsets)]
        self._neighbours = [neighbours[order] for neighbours in sequences.neighbours()]
        self._forms, self._attributes = model.attributes_of(sequences)
        self._form_count = len(sequences.forms) + 1
        self._model, self._labels = model, labels[order]
        self._observed_moves = np.zeros_like(model.transitions)
        for positions in step_positions[1:]:
            np.add.at(
                self._observed_moves, (labels[positions - 1], labels[positions]), 1
            )

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the current weight and transition gradients: expected minus observed counts."""
        token_grads, expected_transitions = self._expectations()
        token_grads[self._labels, np.arange(len(self._labels))] -= 1
        form_grads = (
            _sum_by_group(neighbours, token_grads.T, self._form_count)
            for neighbours in self._neighbours
        )
        feature_count = len(self._model.attributes)
        feature_grads = [
            _sum_by_group(self._attributes, grads[self._forms], feature_count)
            for grads in form_grads
        ]
        return np.stack(feature_grads), expected_transitions - self._observed_moves

    def _expectations(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals and expected transition counts using scaled forward-backward."""
        potentials = self._potentials()
        transition_potentials = np.exp(self._model.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev_step, step in pairwise([None, *self._steps]):
            if prev_step:
                forward[:, step] *= (
                    transition_potentials.T
                    @ forward[:, prev_step][:, : step.stop - step.start]
                )
            scale = forward[:, step].sum(axis=0)
            forward[:, step] /= scale
            potentials[:, step] /= scale

        expected_transitions = np.zeros_like(transition_potentials)
        for step, prev_step in pairwise(reversed(self._steps)):
            active = slice(prev_step.start, prev_step.start + step.stop - step.start)
            weighted_backward = potentials[:, step] * backward[:, step]
            backward[:, active] = transition_potentials @ weighted_backward
            expected_transitions += transition_potentials * (
                forward[:, active] @ weighted_backward.T
            )
        forward *= backward
        return forward, expected_transitions

    def _potentials(self) -> np.ndarray:
        scores = np.zeros((len(self._model.transitions), len(self._labels)))
        for weights, neighbours in zip(self._model.weights, self._neighbours):
            form_scores = _sum_by_group(
                self._forms, weights[self._attributes], self._form_count
            )
            for label_scores, label_form_scores in zip(scores, form_scores.T):
                label_scores += label_form_scores.take(neighbours)
        scores -= scores.max(axis=0)
        return np.exp(scores, out=scores)


def _viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Find the best path through each sequence, vectorized across sequences at each time step."""
    step_positions = _positions_by_step(offsets)
    trellis = []
    for positions in step_positions:
        scores = np.ascontiguousarray(emissions.take(positions, axis=0).T)
        if trellis:
            scores += (
                trellis[-1][:, None, : len(positions)] + transitions[:, :, None]
            ).max(axis=0)
        trellis.append(scores)

    labels = np.zeros(len(emissions), np.intp)
    next_labels = np.zeros(0, np.intp)
    for positions, scores in zip(reversed(step_positions), reversed(trellis)):
        scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[positions] = next_labels = scores.argmax(axis=0)
    return labels


def _positions_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token positions for each time step, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + step
        for step, batch_size in enumerate(batch_sizes.tolist())
    ]


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, group_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in rows.T],
        1,
        dtype=float,
    )
