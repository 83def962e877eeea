"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are passed as consecutive rows of one matrix, along with their lengths. They are packed
by time step, longest first, so no padding is needed and a long sequence costs only its own rows.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class BiLstm(NamedTuple):
    """Weights of an input layer, one LSTM per direction (axis 0), and a logistic output layer."""

    embed: np.ndarray
    embed_bias: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        input_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiLstm":
        """Initialize random weights, with the forget gate bias set to 1."""
        gate_bias = np.zeros((2, 1, 4 * hidden_dim))
        gate_bias[..., hidden_dim : 2 * hidden_dim] = 1
        weights = (
            rng.normal(0, 0.1, (input_dim, 2 * hidden_dim)),
            np.zeros(2 * hidden_dim),
            rng.normal(
                0, (2 * hidden_dim) ** -0.5, (2, 2 * hidden_dim, 4 * hidden_dim)
            ),
            rng.normal(0, hidden_dim**-0.5, (2, hidden_dim, 4 * hidden_dim)),
            gate_bias,
            np.zeros((2, hidden_dim, 1)),
            np.zeros(1),
        )
        return cls(*(weight.astype(dtype) for weight in weights))

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row, conditioned on its whole sequence."""
        rows, steps = _build_step_schedule(lengths)
        states = self._run(self._embed(inputs)[rows], steps, trace=None)
        return self._read_out(states, rows)

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the mean cross entropy by backpropagation through time.

        Only rows labelled 0 or 1 contribute to the loss; negative labels are masked out.
        """
        rows, steps = _build_step_schedule(lengths)
        embedded, trace = self._embed(inputs), []
        states = self._run(embedded[rows], steps, trace)
        d_logits = (_sigmoid(self._read_out(states, rows)) - labels) * (labels >= 0)
        d_logits /= max(1, np.count_nonzero(labels >= 0))
        d_states = d_logits[rows][..., None] * self.output.mT
        d_gates = np.empty((*rows.shape, self.gates.shape[-1]), inputs.dtype)
        prev_states = np.empty_like(states)
        d_cells, d_next_states = np.zeros(
            (2, 2, len(lengths), states.shape[-1]), inputs.dtype
        )
        for step, (state, cell, gate_acts, candidate, tanh_c) in zip(
            steps[::-1], trace[::-1]
        ):
            batch_size, (in_gate, forget_gate, out_gate) = state.shape[1], _split_gates(
                gate_acts
            )
            d_state = d_states[:, step] + d_next_states[:, :batch_size]
            d_cell = d_cells[:, :batch_size] + d_state * out_gate * (1 - tanh_c**2)
            d_gate_acts = np.concatenate(
                [d_cell * candidate, d_cell * cell, d_state * tanh_c], -1
            )
            d_candidate = d_cell * in_gate * (1 - candidate**2)
            d_gate_acts *= gate_acts * (1 - gate_acts)
            d_gates[:, step] = np.concatenate([d_gate_acts, d_candidate], -1)
            d_next_states[:, :batch_size] = d_gates[:, step] @ self.recurrent.mT
            d_cells[:, :batch_size], prev_states[:, step] = d_cell * forget_gate, state
        d_embedded = _merge_directions(d_gates @ self.gates.mT, rows) * (embedded > 0)
        return BiLstm(
            inputs.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded[rows].mT @ d_gates,
            prev_states.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            states.mT @ d_logits[rows][..., None],
            d_logits.sum(keepdims=True),
        )

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.embed + self.embed_bias, 0)

    def _run(
        self, embedded: np.ndarray, steps: list[slice], trace: list | None
    ) -> np.ndarray:
        dim = self.recurrent.shape[1]
        input_proj = embedded @ self.gates + self.gate_bias
        states = np.empty((*embedded.shape[:2], dim), embedded.dtype)
        state = cell = np.zeros_like(states[:, steps[0]])
        for step in steps:
            state = state[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            pre_acts = input_proj[:, step] + state @ self.recurrent
            gate_acts = _sigmoid(pre_acts[..., :-dim])
            candidate = np.tanh(pre_acts[..., -dim:])
            in_gate, forget_gate, out_gate = _split_gates(gate_acts)
            new_cell = forget_gate * cell + in_gate * candidate
            tanh_c = np.tanh(new_cell)
            if trace is not None:
                trace.append((state, cell, gate_acts, candidate, tanh_c))
            state, cell = out_gate * tanh_c, new_cell
            states[:, step] = state
        return states

    def _read_out(self, states: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return _merge_directions(states @ self.output, rows)[:, 0] + self.output_bias


def train(
    model: BiLstm,
    batches: Iterable[tuple[np.ndarray, ...]],
    num_steps: int,
    learning_rate: float,
) -> BiLstm:
    """Train with AdamW and learning rate decay on batches of (inputs, lengths, labels)."""
    moments1, moments2 = ([np.zeros_like(weight) for weight in model] for _ in range(2))
    model = BiLstm(*(weight.copy() for weight in model))
    for step, batch in zip(range(1, num_steps + 1), batches):
        lr = learning_rate * min(1, 2 * (1 - (step - 1) / num_steps))
        for weight, gradient, m, v in zip(
            model, model.gradients(*batch), moments1, moments2
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weight -= lr * (update + 0.05 * weight)
    return model


def _build_step_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return each direction's row indices in processing order, and a slice for each time step."""
    ends = np.cumsum(lengths)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.append(0, np.cumsum(batch_sizes))
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    seq_ids = order[np.arange(offsets[-1]) - offsets[timesteps]]
    rows = np.array(
        [ends[seq_ids] - lengths[seq_ids] + timesteps, ends[seq_ids] - 1 - timesteps]
    )
    return rows, list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))


def _merge_directions(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the forward and backward values, restoring the input row order."""
    total = np.empty_like(values[0])
    total[rows[0]] = values[0]
    total[rows[1]] += values[1]
    return total


def _split_gates(values: np.ndarray) -> tuple[np.ndarray, ...]:
    size = values.shape[-1] // 3
    return values[..., :size], values[..., size:-size], values[..., -size:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
