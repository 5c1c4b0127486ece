"""The networks' gradients against finite differences, and the laws of their outputs."""

import numpy as np
import pytest

from cratebook.llm import attention, gru
from cratebook.llm.attention import CONTEXT
from cratebook.llm.learning import RowGradient, fit_logistic, sigmoid

VOCABULARY_SIZE = 40


def perturb_weights(weights: dict, random: np.random.Generator) -> dict:
    return {
        name: array + random.normal(0, 0.2, array.shape)
        for name, array in weights.items()
    }


def assert_gradient_matches(loss, array: np.ndarray, gradient) -> None:
    direction = np.random.default_rng(0).normal(0, 1e-6, array.shape)
    rows, values = gradient if isinstance(gradient, RowGradient) else (..., gradient)
    array += direction
    above = loss()
    array -= 2 * direction
    below = loss()
    array += direction
    assert (above - below) / 2 == pytest.approx(
        (direction[rows] * values).sum(), rel=1e-4
    )


@pytest.fixture
def language_weights() -> dict:
    random = np.random.default_rng(2)
    return perturb_weights(
        attention.init_weights(np.arange(VOCABULARY_SIZE, 0, -1.0), random), random
    )


def test_gradients_of_the_recurrent_network():
    random = np.random.default_rng(1)
    weights = perturb_weights(gru.initial_weights(5, 4, random), random)
    inputs = random.normal(size=(7, 3, 5))
    errors = random.normal(size=3)
    present = np.arange(7)[:, None] < [7, 4, 1]

    def loss() -> float:
        return gru.Pass(weights, inputs, present).logits @ errors

    gradients, d_inputs = gru.Pass(weights, inputs, present).gradients(errors)
    for name, array in weights.items():
        assert_gradient_matches(loss, array, gradients[name])
    assert_gradient_matches(loss, inputs, d_inputs)


def test_gradients_of_the_attention_network(language_weights):
    random = np.random.default_rng(3)
    batch = (
        *random.integers(VOCABULARY_SIZE, size=(2, 3, CONTEXT)),
        random.random((3, CONTEXT)) < 0.7,
    )

    def loss() -> float:
        return -attention.ForwardPass(language_weights, *batch).log_chances.sum()

    gradients = attention.ForwardPass(language_weights, *batch).gradients()
    for name, array in language_weights.items():
        assert_gradient_matches(loss, array, gradients[name])


def reference_log_probability(weights: dict, inputs: np.ndarray, target: int) -> float:
    """The attention model written out for the last place of one window."""
    embedded = weights["embedding"][inputs] + weights["position"][: len(inputs)]
    odds = (
        np.clip(1 + embedded[-1] @ weights["query_key"] @ embedded.T / 64, 0.3, 3) ** 64
    )
    mixed = odds @ embedded / odds.sum() @ weights["value"] + embedded[-1]
    state = np.append(
        np.maximum(mixed @ weights["expand"], 0) @ weights["contract"] + mixed, 1
    )

    def log_share(vectors: np.ndarray, chosen: int) -> float:
        odds = (1 + vectors @ state / 64) ** 64
        return np.log(odds[chosen] / odds.sum())

    bounds, common = attention.class_bounds(len(weights["token"]))
    number = np.searchsorted(bounds, target, "right") - 1
    return (
        log_share(weights["class"], min(number, common))
        + (log_share(weights["rare_class"], number - common) if number >= common else 0)
        + log_share(
            weights["token"][bounds[number] : bounds[number + 1]],
            target - bounds[number],
        )
    )


def test_a_training_step_works_out_each_softmax_once(language_weights, monkeypatch):
    bases, asked = attention._Choice._bases, []
    monkeypatch.setattr(
        attention._Choice, "_bases", lambda own: asked.append(own) or bases(own)
    )
    tokens = np.arange(2 * CONTEXT).reshape(2, CONTEXT) % VOCABULARY_SIZE
    attention.ForwardPass(language_weights, tokens, tokens, tokens >= 0).gradients()
    assert len(asked) == len(set(asked)) > 2


def test_the_odds_of_all_token_classes_are_raised_together(monkeypatch):
    raised, calls = attention._raised, []
    monkeypatch.setattr(
        attention, "_raised", lambda *arrays: calls.append(1) or raised(*arrays)
    )
    weights = attention.init_weights(1 / np.arange(1, 2401), np.random.default_rng(9))
    tokens = np.arange(0, 2400, 10).reshape(-1, CONTEXT)
    attention.ForwardPass(weights, tokens, tokens, tokens >= 0).gradients()
    assert len(calls) == 4 and len(attention.class_bounds(2400)[0]) > 50


@pytest.mark.parametrize("width", [1, 4, 7])
def test_contributions_to_repeated_rows_are_added_up(width):
    random = np.random.default_rng(10)
    rows = random.choice([2, 5, 9], 50)
    values = random.normal(size=(50, 8))[:, :width]
    distinct, totals = RowGradient.summed(rows, values)
    assert distinct.tolist() == [2, 5, 9]
    assert totals.tolist() == [sum(values[rows == row]).tolist() for row in distinct]


def test_a_large_batch_has_the_chances_and_gradients_of_its_single_places():
    random = np.random.default_rng(7)
    weights = perturb_weights(
        attention.init_weights(1 / np.arange(1, 501), random), random
    )
    inputs, targets = random.integers(500, size=(2, 400, CONTEXT))
    scored = np.zeros(inputs.shape, bool)
    scored[:, 4] = scored[::7, -1] = scored[::50, :4] = True

    found = attention.ForwardPass(weights, inputs, targets, scored).log_chances
    places = np.argwhere(scored)
    expected = [
        reference_log_probability(weights, inputs[w, : p + 1], targets[w, p])
        for w, p in places
    ]
    assert found == pytest.approx(expected, rel=1e-9)

    def loss() -> float:
        return -attention.ForwardPass(
            weights, inputs, targets, scored
        ).log_chances.sum()

    gradients = attention.ForwardPass(weights, inputs, targets, scored).gradients()
    for name, array in weights.items():
        assert_gradient_matches(loss, array, gradients[name])


@pytest.mark.parametrize("bias", [-64, 1e4])
def test_odds_of_zero_or_beyond_single_precision_leave_all_results_finite(bias):
    weights = attention.init_weights(
        np.arange(VOCABULARY_SIZE, 0, -1.0), np.random.default_rng(8)
    )
    weights["token"][3, -1] = weights["class"][0, -1] = bias
    tokens = np.arange(2 * CONTEXT).reshape(2, CONTEXT) % VOCABULARY_SIZE
    run = attention.ForwardPass(weights, tokens, tokens, tokens >= 0)
    assert np.isfinite(run.log_chances).all()
    for gradient in run.gradients().values():
        assert np.isfinite(getattr(gradient, "values", gradient)).all()


@pytest.mark.parametrize("scale", [1, 1e9])
def test_chances_add_up_to_one_whatever_follows(language_weights, scale):
    language_weights["token"] *= scale
    inputs = np.random.default_rng(4).integers(
        VOCABULARY_SIZE, size=(VOCABULARY_SIZE, CONTEXT)
    )
    inputs[:, :10] = inputs[0, :10]
    targets, places = np.indices(inputs.shape)
    run = attention.ForwardPass(language_weights, inputs, targets, places == 9)
    assert np.exp(run.log_chances).sum() == pytest.approx(1)


@pytest.mark.parametrize("vocabulary", [1, 10, 11, VOCABULARY_SIZE, 3000])
def test_untrained_weights_predict_the_frequencies(vocabulary):
    frequencies = 1 / np.arange(1, vocabulary + 1)
    weights = attention.init_weights(frequencies, np.random.default_rng(6))
    targets, places = np.indices((vocabulary, CONTEXT))
    run = attention.ForwardPass(weights, targets, targets, places == 3)
    assert np.exp(run.log_chances) == pytest.approx(
        frequencies / frequencies.sum(), rel=1e-4
    )


def test_a_batch_of_common_tokens_leaves_the_rare_classes_alone(language_weights):
    tokens = np.zeros((2, CONTEXT), int)
    gradients = attention.ForwardPass(
        language_weights, tokens, tokens, tokens == 0
    ).gradients()
    assert gradients["class"].any() and not gradients["rare_class"].any()


@pytest.mark.parametrize("vocabulary", [50_257, 200_000])
def test_no_softmax_is_wider_than_the_root_of_the_vocabulary(vocabulary):
    bounds, common = attention.class_bounds(vocabulary)
    sizes = np.diff(bounds)
    assert sizes.min() > 0 and sizes.sum() == vocabulary
    assert max(common + 1, len(sizes) - common, sizes.max()) <= vocabulary**0.5


def test_logistic_regression_finds_the_true_coefficients():
    random = np.random.default_rng(5)
    features = random.normal(size=(20_000, 2))
    labels = random.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    assert fit_logistic(features, labels, np.ones(20_000)) == pytest.approx(
        [2, -1, 0.5], abs=0.1
    )
