"""A bidirectional GRU with attention pooling, its backward pass, and the Adam optimizer.

Inputs are windows with shape ``(step, window, feature)``. Gate weights have shape ``(direction, gate, ...)``, with the
gates ordered update, reset, candidate, so that a single matrix multiplication computes all six.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "input": (2, 3, n_inputs, n_hidden),
        "recurrent": (2, 3, n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, n_hidden**-0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3, 1, n_hidden)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over a batch of windows. Computes ``logits`` and caches the activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)[:, :, None]
        self.states = np.zeros(
            (len(inputs) + 1, 2, inputs.shape[1], weights["recurrent"].shape[-1]),
            inputs.dtype,
        )
        self.steps = []
        for step, state in enumerate(self.states[:-1]):
            x_proj = self.inputs[step] @ weights["input"] + weights["gate_bias"]
            h_proj = state[:, None] @ weights["recurrent"]
            gates = sigmoid(x_proj[:, :2] + h_proj[:, :2])
            candidate = np.tanh(x_proj[:, 2] + gates[:, 1] * h_proj[:, 2])
            self.states[step + 1] = candidate + gates[:, 0] * (state - candidate)
            self.steps.append((gates[:, 0], gates[:, 1], candidate, h_proj[:, 2]))
        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=-1
        )
        attn_scores = self.outputs @ weights["attention"]
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = self.outputs @ weights["output"]
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the gradient of each window's logit and return the weight and input gradients."""
        weights = self.weights
        d_step_logits = self.attention * d_logits
        d_attn_scores = d_step_logits * (self.votes - self.pooled)
        d_outputs = (
            d_step_logits[..., None] * weights["output"]
            + d_attn_scores[..., None] * weights["attention"]
        )
        d_forward, d_backward = np.split(d_outputs, 2, axis=-1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_x_proj = np.empty(
            (len(self.steps), 2, 3, *self.states.shape[2:]), self.states.dtype
        )
        d_h_proj, d_state = np.empty_like(d_x_proj), 0
        for step, (update, reset, candidate, h_proj) in reversed(
            list(enumerate(self.steps))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_x_proj[step, :, 0] = (
                d_state * (self.states[step] - candidate) * update * (1 - update)
            )
            d_x_proj[step, :, 1] = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj[step, :, 2] = d_candidate
            d_h_proj[step, :, :2], d_h_proj[step, :, 2] = (
                d_x_proj[step, :, :2],
                d_candidate * reset,
            )
            d_state = d_state * update + (d_h_proj[step] @ weights["recurrent"].mT).sum(
                axis=1
            )

        d_weights = {
            "input": (self.inputs.mT @ d_x_proj).sum(axis=0),
            "recurrent": (self.states[:-1, :, None].mT @ d_h_proj).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.tensordot(d_attn_scores, self.outputs),
            "output": np.tensordot(d_step_logits, self.outputs),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = (d_x_proj @ weights["input"].mT).sum(axis=2)
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_updates = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def update(self, gradients: Weights, learning_rate: float) -> None:
        self.n_updates += 1
        learning_rate *= (1 - 0.99**self.n_updates) ** 0.5 / (1 - 0.9**self.n_updates)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
