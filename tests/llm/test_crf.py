from itertools import pairwise, product

import numpy as np

from tillroll.llm.crf import WEIGHT_DECAY, Crf, Sequences


def brute_force_loss(crf, batch, labels):
    """Compute the regularized negative log-likelihood by enumerating all label paths."""
    emissions = crf.emissions(batch).astype(float)
    loss = WEIGHT_DECAY / 2 * ((crf.weights**2).sum() + (crf.transitions**2).sum())
    for start, end in pairwise(batch.offsets):
        scores = {
            path: sum(emissions[start + i, label] for i, label in enumerate(path))
            + sum(crf.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        loss += np.logaddexp.reduce([*map(float, scores.values())])
        loss -= scores[tuple(labels[start:end])]
    return loss


def test_training_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 3, 0, 1, 4, 2, 4, 1, 3])
    tokens, labels = rng.integers(0, 3, (2, offsets[-1]))
    batch = Sequences([["p"], ["q"], ["p", "q"]], tokens, offsets)
    crf = Crf.fit(batch, labels, 3)
    fitted_loss = brute_force_loss(crf, batch, labels)
    for parameters in (crf.weights.reshape(-1), crf.transitions.reshape(-1)):
        for i, step in product(range(len(parameters)), (-0.1, 0.1)):
            parameters[i] += step
            assert brute_force_loss(crf, batch, labels) > fitted_loss
            parameters[i] -= step


def test_model_trained_on_empty_input_predicts_no_entities():
    empty_batch = Sequences([], np.empty(0, int), np.zeros(2, int))
    crf = Crf.fit(empty_batch, np.empty(0, int), 3)
    assert not crf.decode(Sequences([["p"]], np.zeros(4, int), np.array([0, 4]))).any()
