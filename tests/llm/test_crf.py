"""Check the CRF's scan-based inference against brute-force enumeration of all labellings."""

from itertools import pairwise, product

import numpy as np
import pytest

from coverstar.llm.crf import FEATURE_BITS, LinearChainCRF, SequenceBatch


def make_random_case(seed):
    rng = np.random.default_rng(seed)
    chain_ids = np.repeat([0, 2, 3, 7], rng.integers(1, 7, 4))
    batch = SequenceBatch.of(
        [rng.integers(0, 5, len(chain_ids)) for _ in range(2)], chain_ids
    )
    return (
        LinearChainCRF(rng.normal(0, 2, 1 << FEATURE_BITS), rng.normal(0, 2, (3, 2))),
        batch,
    )


def enumerate_labellings(model, batch):
    """Yield the item mask, all possible labellings and their probabilities for each chain."""
    for chain_id in np.unique(batch.chain):
        mask = batch.chain == chain_id
        emission_scores = model.weights[batch.features[:, mask]].sum(axis=0)
        labellings = np.array(list(product((0, 1), repeat=len(emission_scores))))
        transition_scores = [
            sum(model.transitions[pair] for pair in pairwise([2, *labels]))
            for labels in labellings
        ]
        weights = np.exp(labellings @ emission_scores + transition_scores)
        yield mask, labellings, weights / weights.sum()


def log_likelihood(model, batch, labels):
    return sum(
        np.log(p[(labellings == labels[mask]).all(axis=1)][0])
        for mask, labellings, p in enumerate_labellings(model, batch)
    )


@pytest.mark.parametrize("seed", range(10))
def test_marginals_and_viterbi_match_brute_force(seed):
    model, batch = make_random_case(seed)
    for mask, labellings, probabilities in enumerate_labellings(model, batch):
        assert model.marginals(batch)[mask] == pytest.approx(probabilities @ labellings)
        assert (
            model.viterbi(batch)[mask].tolist()
            == labellings[probabilities.argmax()].tolist()
        )


def test_gradient_matches_finite_differences():
    model, batch = make_random_case(0)
    labels = np.arange(len(batch.chain)) // 2 % 2
    gradients = model.gradient(batch, labels)
    baseline = log_likelihood(model, batch, labels)
    coordinates = [(0, feature) for feature in np.unique(batch.features)] + [
        (1, cell) for cell in np.ndindex(3, 2)
    ]
    for param_group, index in coordinates:
        perturbed_params = [model.weights.copy(), model.transitions.copy()]
        perturbed_params[param_group][index] += 1e-6
        delta = (
            log_likelihood(LinearChainCRF(*perturbed_params), batch, labels) - baseline
        )
        assert gradients[param_group][index] == pytest.approx(delta / 1e-6, abs=1e-4)


def test_viterbi_does_not_mix_tied_paths():
    alternating_model = LinearChainCRF(
        np.zeros(1 << FEATURE_BITS), np.array([[0.0, 1.0], [1.0, 0.0], [0.0, 0.0]])
    )
    path = alternating_model.viterbi(SequenceBatch.of([np.zeros(9)], np.zeros(9, int)))
    assert (path[1:] != path[:-1]).all()


def test_item_with_uninformative_feature_is_labelled_from_neighbours():
    values = np.tile([1, 1, 0, 1, 1, 2, 2, 0, 2, 2], 20)
    labels = np.tile(np.repeat([True, False], 5), 20)
    batch = SequenceBatch.of([values], np.arange(200) // 10)
    assert (LinearChainCRF.fit([(batch, labels)]).viterbi(batch) == labels).all()


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_scores():
    model, _ = make_random_case(1)
    batch = SequenceBatch.of([np.arange(300_000) // 1000], np.zeros(300_000, int))
    marginals = LinearChainCRF(model.weights * 1000, model.transitions).marginals(batch)
    assert ((marginals >= 0) & (marginals <= 1 + 1e-12)).all()


def test_empty_batch_returns_no_labels():
    model = LinearChainCRF.fit([])
    batch = SequenceBatch.of([np.empty(0)], np.empty(0, int))
    assert len(model.marginals(batch)) == len(model.viterbi(batch)) == 0
