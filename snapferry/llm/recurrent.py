"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation and an optimizer.

Arrays put the feature axis before the window (batch) axis so that every operation runs along long contiguous rows.
The two directions are stacked on one axis, and the backward direction reads each window in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases. Gates are stacked in the order update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over `inputs` of shape (steps, features, windows). `logits` holds one value per window."""

    def __init__(self, weights: Weights, inputs: np.ndarray, *, training: bool = False):
        num_steps, _, num_windows = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), inputs.dtype
        )
        self._gates = []
        for step, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step]
            h_proj = weights["recurrent"] @ state
            x_proj += weights["gate_bias"]
            gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = h_proj[:, 2 * hidden_size :]
            candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * candidate_proj)
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if training:
                self._gates.append((update, reset, candidate_proj, candidate))

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._both)
        attn_scores = weights["query"] @ self._keys
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._both
        self.logits = (self._attention * self._votes).sum(axis=0) + weights[
            "output_bias"
        ]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to the logits and return the weight and input gradients."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (
            self._votes - self.logits + weights["output_bias"]
        )
        d_keys = (
            weights["query"][:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        )
        d_concat_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_forward, d_backward = np.split(d_concat_states, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_state, d_x_proj, d_h_proj = 0, [], []
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        gradients = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "attention": (d_keys @ self._both.mT).sum(axis=0),
            "query": (self._keys * d_attn_scores[:, None]).sum(axis=(0, 2)),
            "output": (self._both * d_step_logits[:, None]).sum(axis=(0, 2)),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_x_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019). Updates the weights in place."""

    weights: Weights
    decay: float
    _steps: int = 0
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            m, v = self._moments.get(name, (0.0, 0.0))
            m, v = self._moments[name] = (
                0.9 * m + 0.1 * gradient,
                0.99 * v + 0.01 * gradient**2,
            )
            direction = (
                m
                / (1 - 0.9**self._steps)
                / (np.sqrt(v / (1 - 0.99**self._steps)) + 1e-4)
            )
            self.weights[name] -= learning_rate * (
                direction + self.decay * self.weights[name]
            )
