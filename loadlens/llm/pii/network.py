"""A small character-level bidirectional LSTM with a CRF layer.

The model processes every character in a corpus, so it is optimised for speed. Gates use hard sigmoid
and cells use hard tanh, which are ten times faster than the smooth versions. Both directions share one
matrix multiplication, and the batch dimension comes last so all arithmetic runs on contiguous memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loadlens.llm.common import chains

EMBEDDING_SIZE = 6
HIDDEN_SIZE = 8

# Each time step's input concatenates the character embedding, the previous hidden state and a 1 for the bias.
_CHARACTER = slice(0, EMBEDDING_SIZE)
_HIDDEN = slice(EMBEDDING_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE)
_INPUT_SIZE = EMBEDDING_SIZE + HIDDEN_SIZE + 1
_WRITE, _KEEP, _SHOW, _CONTENT = range(4)
_SHUT, _OPEN = np.float32(0), np.float32(1)


class Network(NamedTuple):
    """BiLSTM-CRF weights. ``gates`` and ``output`` hold one matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(cls, n_symbols: int, n_tags: int, rng: np.random.Generator) -> Network:
        """Initialise random weights, with biases that leave all gates partially open."""
        gates = rng.normal(0, 0.05, (2, 4, HIDDEN_SIZE, _INPUT_SIZE))
        gates[:, _CONTENT] *= 4
        gates[:, :_CONTENT, :, -1] = 0.5
        gates[:, _KEEP, :, -1] = np.linspace(0.3, 0.95, HIDDEN_SIZE)
        weights = (
            rng.normal(0, 0.5, (EMBEDDING_SIZE, n_symbols)),
            gates.reshape(2, -1, _INPUT_SIZE),
            rng.normal(0, 0.5, (2, n_tags, HIDDEN_SIZE)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (steps, tags, windows) from symbols of shape (steps, windows)."""
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.output.dtype
        )
        for step, (_, _, _, hidden) in enumerate(self._unroll(symbols)):
            forward_scores, backward_scores = self.output @ hidden
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Network:
        """Compute gradients of the negative log-likelihood, summed over the batch, by backpropagation."""
        n_steps, batch_size = symbols.shape
        inputs, gate, cell, hidden = map(
            np.stack, zip(*self._unroll(symbols), strict=True)
        )
        scores = self.output @ hidden
        grad_emission, grad_transition = chains.loss_gradients(
            scores[:, 0] + scores[::-1, 1],
            self.transitions,
            tags,
            np.full(batch_size, n_steps),
        )
        grad_emission = np.stack([grad_emission, grad_emission[::-1]], axis=1).astype(
            inputs.dtype
        )
        grad_gate = self._back_through_time(
            self.output.swapaxes(1, 2) @ grad_emission, gate, cell
        )

        grad_embedded = self.gates[:, :, _CHARACTER].swapaxes(1, 2) @ grad_gate
        grad_embedded = (grad_embedded[:, 0] + grad_embedded[::-1, 1]).swapaxes(0, 1)
        n_symbols = self.embedding.shape[1]
        return Network(
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), n_symbols)
                    for row in grad_embedded
                ]
            ),
            (grad_gate @ inputs.swapaxes(2, 3)).sum(axis=0),
            (grad_emission @ hidden.swapaxes(2, 3)).sum(axis=0),
            grad_transition,
        )

    def _unroll(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the input, gates, cell state and hidden state per time step. These arrays fit in the CPU cache."""
        batch_size = symbols.shape[1]
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.zeros((2, _INPUT_SIZE, batch_size), embedded.dtype)
        cell = np.zeros_like(inputs[:, _HIDDEN])
        for step in range(len(symbols)):
            inputs[0, _CHARACTER], inputs[1, _CHARACTER], inputs[:, -1] = (
                embedded[:, step],
                embedded[:, -1 - step],
                1,
            )
            gate = (self.gates @ inputs).reshape(2, 4, HIDDEN_SIZE, batch_size)
            sigmoid_gates = gate[:, :_CONTENT]
            candidate = gate[:, _CONTENT]
            sigmoid_gates.clip(_SHUT, _OPEN, out=sigmoid_gates)
            candidate.clip(-_OPEN, _OPEN, out=candidate)
            cell = gate[:, _KEEP] * cell
            cell += gate[:, _WRITE] * candidate
            cell.clip(-_OPEN, _OPEN, out=cell)
            next_inputs = np.empty_like(inputs)
            yield inputs, gate, cell, np.multiply(
                gate[:, _SHOW], cell, out=next_inputs[:, _HIDDEN]
            )
            inputs = next_inputs

    def _back_through_time(
        self, grad_hidden: np.ndarray, gate: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        """Backpropagate hidden-state gradients through time to get the gate pre-activation gradients."""
        n_steps, _, _, _, batch_size = gate.shape
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gate, 2, 0)
        prev_cell = np.concatenate([np.zeros_like(cell[:1]), cell[:-1]])
        gate_unsaturated = np.abs(gate) < 1
        gate_unsaturated[:, :, :_CONTENT] &= gate[:, :, :_CONTENT] > 0
        grad_gate = (
            np.stack([candidate, prev_cell, cell, input_gate], axis=2)
            * gate_unsaturated
        )
        grad_gate_flat = grad_gate.reshape(n_steps, 2, -1, batch_size)
        cell_unsaturated = np.abs(cell) < 1
        recurrent_weights = np.ascontiguousarray(
            self.gates[:, :, _HIDDEN].swapaxes(1, 2)
        )

        grad_hidden_next = grad_cell_next = np.zeros_like(cell[0])
        for step in reversed(range(n_steps)):
            grad_hidden_total = grad_hidden[step] + grad_hidden_next
            grad_cell = (
                grad_hidden_total * output_gate[step] + grad_cell_next
            ) * cell_unsaturated[step]
            grad_gate[step, :, :_SHOW] *= grad_cell[:, None]
            grad_gate[step, :, _SHOW] *= grad_hidden_total
            grad_gate[step, :, _CONTENT] *= grad_cell
            grad_hidden_next = recurrent_weights @ grad_gate_flat[step]
            grad_cell_next = grad_cell * forget_gate[step]
        return grad_gate_flat
