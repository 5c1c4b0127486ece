"""A bidirectional GRU with attention pooling over batches of windows.

Both directions are computed in a single loop. The batch is the last axis, so each gate is
contiguous in memory. The gate equations follow Cho et al. (2014).
"""

import numpy as np

from cratebook.llm.learning import Gradients, Weights


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return randomly initialised weights for `hidden_size` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class Pass:
    """A forward pass over `inputs` (step, window, feature), where `mask` marks non-padding steps.

    `logits` holds one value per window, and `gradients` runs the backward pass.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        seq_len, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._gates = np.empty((seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            self._advance(step, hidden_size)

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        self._shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        # The output layer is linear, so it can be applied before pooling.
        self._votes = weights["output"] @ self._outputs + weights["output_bias"]
        self.logits = (self._shares * self._votes).sum(axis=0)

    def _advance(self, step: int, hidden_size: int) -> None:
        prev_state = self._states[step]
        next_state = self._states[step + 1]
        recurrent_proj = self._weights["recurrent"] @ prev_state
        gates = np.matmul(
            self._weights["input"], self._inputs[step].mT, out=self._gates[step]
        )
        gates += self._weights["gate_bias"]
        sigmoid_gates = gates[:, : 2 * hidden_size]
        candidate = gates[:, 2 * hidden_size :]
        sigmoid_gates += recurrent_proj[:, : 2 * hidden_size]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += (
            sigmoid_gates[:, :hidden_size] * recurrent_proj[:, 2 * hidden_size :]
        )
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= sigmoid_gates[:, hidden_size:]
        next_state += candidate

    def gradients(self, d_logits: np.ndarray) -> tuple[Gradients, np.ndarray]:
        """Backpropagate `d_logits` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        d_step_logits = self._shares * d_logits
        d_attn_scores = d_step_logits * (self._votes - self.logits)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_attn_scores[:, None]
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        prev_states = self._states[:-1]
        reset_gate, update_gate, candidate = np.split(self._gates, 3, axis=2)
        candidate_proj = np.split(weights["recurrent"], 3, axis=1)[2] @ prev_states
        candidate_deriv = (1 - update_gate) * (1 - candidate**2)
        reset_deriv = candidate_deriv * candidate_proj * reset_gate * (1 - reset_gate)
        update_deriv = (prev_states - candidate) * update_gate * (1 - update_gate)
        d_gates = np.concatenate([reset_deriv, update_deriv, candidate_deriv], axis=2)
        d_recurrent_proj = np.concatenate(
            [reset_deriv, update_deriv, candidate_deriv * reset_gate], axis=2
        )
        d_state = 0
        for step in reversed(range(len(prev_states))):
            d_state = d_state + d_states[step]
            d_state_tiled = np.concatenate([d_state] * 3, axis=1)
            d_gates[step] *= d_state_tiled
            d_recurrent_proj[step] *= d_state_tiled
            d_state = (
                d_state * update_gate[step]
                + weights["recurrent"].mT @ d_recurrent_proj[step]
            )

        d_inputs = d_gates.mT @ weights["input"]
        gradients = {
            "input": (d_gates @ self._inputs).sum(axis=0),
            "recurrent": (d_recurrent_proj @ prev_states.mT).sum(axis=0),
            "gate_bias": d_gates.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("thw,tw->h", self._outputs, d_attn_scores),
            "output": np.einsum("thw,tw->h", self._outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
