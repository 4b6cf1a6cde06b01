"""A bidirectional LSTM for sequence labeling, implemented in NumPy and trained by backpropagation through time."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from answerloom.llm.arrays import expand_runs

_TRAIN_BATCH_SIZE = 32
_CELLS_PER_PASS = 1 << 14
_LEARNING_RATE = 0.012
_WEIGHT_DECAY = 0.05
_MOMENTUM, _SMOOTHING = 0.9, 0.99


class BiLstm(NamedTuple):
    """An embedding layer, one LSTM in each direction, and a logistic output over all three.

    The first axis of ``gates`` and ``gate_bias`` is the direction, so both directions run in one batched matmul.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_inputs: int,
        embedding_dim: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "BiLstm":
        gate_bias = np.zeros((2, 1, 4 * hidden_size))
        # Initialize the forget gate bias to 1 so gradients reach distant time steps.
        gate_bias[..., hidden_size : 2 * hidden_size] = 1
        weights = (
            rng.normal(0, 0.05, (n_inputs, embedding_dim)),
            np.zeros(embedding_dim),
            rng.normal(
                0,
                (embedding_dim + hidden_size) ** -0.5,
                (2, embedding_dim + hidden_size, 4 * hidden_size),
            ),
            gate_bias,
            rng.normal(0, 0.1, embedding_dim + 2 * hidden_size),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the logit of each element. Sequences are batched by length and never truncated."""
        results = [np.zeros(0, np.float32)] * len(sequences)
        pending = sorted(
            (i for i, sequence in enumerate(sequences) if len(sequence)),
            key=lambda i: len(sequences[i]),
        )
        while pending:
            batch_size = max(_CELLS_PER_PASS // len(sequences[pending[-1]]), 1)
            pending, batch = pending[:-batch_size], pending[-batch_size:]
            forward = _ForwardPass(self, [sequences[i] for i in batch], record=False)
            for i, logits in zip(
                batch,
                np.split(forward.logits, np.cumsum(forward.lengths)[:-1]),
                strict=True,
            ):
                results[i] = logits
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradient of the mean per-element cross-entropy. ``labels`` is concatenated across sequences."""
        forward = _ForwardPass(self, sequences, record=True)
        return forward.backward((_sigmoid(forward.logits) - labels) / len(labels))


def fit(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    *,
    n_epochs: int,
    embedding_dim: int = 32,
    hidden_size: int = 16,
    disturb: Callable[
        [np.ndarray, np.random.Generator], np.ndarray
    ] = lambda sequence, rng: sequence,
) -> BiLstm:
    """Train with AdamW and a learning rate that decays linearly to zero. ``disturb`` applies optional input dropout."""
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(sequences[0].shape[1], embedding_dim, hidden_size, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    batches = [
        batch for _ in range(n_epochs) for batch in _batch_by_length(lengths, rng)
    ]
    for step, batch in enumerate(batches, 1):
        inputs = [disturb(sequences[i], rng) for i in batch]
        gradients = network.gradients(
            inputs, np.concatenate([labels[i] for i in batch])
        )
        learning_rate = _LEARNING_RATE * (1 - step / (len(batches) + 1))
        for weight, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - _MOMENTUM**step)
                / (np.sqrt(exp_avg_sq / (1 - _SMOOTHING**step)) + 1e-6)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return network


class _ForwardPass:
    """A forward pass over a batch of sequences. Padding comes last in both directions, so it affects no output."""

    def __init__(self, network: BiLstm, sequences: Sequence[np.ndarray], record: bool):
        self._network, self._tape = network, []
        self.lengths = np.array([len(sequence) for sequence in sequences])
        self._inputs = np.concatenate(sequences)
        chunks = np.array_split(self._inputs, len(self._inputs) // _CELLS_PER_PASS + 1)
        embedded = np.tanh(
            np.concatenate([chunk @ network.embedding for chunk in chunks])
            + network.embedding_bias
        )

        seq_idx, position = expand_runs(self.lengths)
        self._forwards, self._backwards = (position, 0, seq_idx), (
            self.lengths[seq_idx] - 1 - position,
            1,
            seq_idx,
        )
        lstm_inputs = self._by_time(embedded, embedded)
        hidden_states = np.zeros(
            (*lstm_inputs.shape[:3], network.gates.shape[2] // 4), embedded.dtype
        )
        hidden = cell = np.zeros_like(hidden_states[0])
        for t, step_inputs in enumerate(lstm_inputs):
            hidden, cell = self._advance(
                np.concatenate([step_inputs, hidden], axis=2), cell, record
            )
            hidden_states[t] = hidden
        self._seen = np.concatenate(
            [embedded, hidden_states[self._forwards], hidden_states[self._backwards]],
            axis=1,
        )
        self.logits = self._seen @ network.output + network.output_bias

    def backward(self, d_logits: np.ndarray) -> BiLstm:
        network = self._network
        embedding_dim = self._network.embedding.shape[1]
        d_embedded, d_hidden_states = np.split(
            np.outer(d_logits, network.output), [embedding_dim], axis=1
        )
        d_hidden_states = self._by_time(*np.split(d_hidden_states, 2, axis=1))
        d_lstm_inputs = np.zeros(
            (*d_hidden_states.shape[:3], embedding_dim), d_hidden_states.dtype
        )
        d_gates = np.zeros_like(network.gates)
        d_gate_bias = np.zeros_like(network.gate_bias)
        gates_transposed = network.gates.swapaxes(1, 2).copy()
        d_hidden = 0
        d_cell = 0
        for t in reversed(range(len(self._tape))):
            (
                concat,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                prev_cell,
                tanh_cell,
            ) = self._tape[t]
            d_hidden = d_hidden + d_hidden_states[t]
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
            gate_grads = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_preact = np.concatenate(gate_grads, axis=2)
            d_gates += concat.swapaxes(1, 2) @ d_preact
            d_gate_bias += d_preact.sum(axis=1, keepdims=True)
            d_concat = d_preact @ gates_transposed
            d_lstm_inputs[t], d_hidden, d_cell = (
                d_concat[..., :embedding_dim],
                d_concat[..., embedding_dim:],
                d_cell * forget_gate,
            )
        d_preact = (
            d_embedded + d_lstm_inputs[self._forwards] + d_lstm_inputs[self._backwards]
        ) * (1 - self._seen[:, :embedding_dim] ** 2)
        d_output = d_logits @ self._seen, d_logits.sum(keepdims=True)
        return BiLstm(
            self._inputs.T @ d_preact,
            d_preact.sum(axis=0),
            d_gates,
            d_gate_bias,
            *d_output,
        )

    def _advance(
        self, concat: np.ndarray, prev_cell: np.ndarray, record: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        preact = concat @ self._network.gates + self._network.gate_bias
        n = prev_cell.shape[2]
        gates = _sigmoid(preact[..., : 3 * n])
        candidate = np.tanh(preact[..., 3 * n :])
        input_gate = gates[..., :n]
        forget_gate = gates[..., n : 2 * n]
        output_gate = gates[..., 2 * n :]
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        if record:
            self._tape.append(
                (
                    concat,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell,
                    tanh_cell,
                )
            )
        return output_gate * tanh_cell, cell

    def _by_time(
        self, forward_rows: np.ndarray, backward_rows: np.ndarray
    ) -> np.ndarray:
        """Scatter per-element rows into a zero-padded array indexed by (time step, direction, sequence)."""
        padded = np.zeros(
            (self.lengths.max(), 2, len(self.lengths), forward_rows.shape[1]),
            forward_rows.dtype,
        )
        padded[self._forwards], padded[self._backwards] = forward_rows, backward_rows
        return padded


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _batch_by_length(lengths: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    order = np.argsort(lengths * rng.uniform(0.8, 1.25, len(lengths)), kind="stable")
    batches = np.array_split(order, max(len(order) // _TRAIN_BATCH_SIZE, 1))
    return [batches[i] for i in rng.permutation(len(batches))]
