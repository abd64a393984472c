"""A bidirectional gated recurrent unit (GRU) network that labels every byte of its input.

Sequences are the columns of a ``(time, batch)`` byte array. Each direction has an update gate, a
reset gate and a candidate state, whose inputs come from one byte embedding table. All three use
the softsign activation, which costs a fifth as much as tanh on some processors.
"""

from dataclasses import dataclass

import numpy as np

# Never occurs in UTF-8. Its update gate is saturated, so the hidden state is left unchanged.
PADDING = 0xFF

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply the softsign ``x / (0.5 + |x|)`` in place. The constant 0.5 keeps it close to tanh."""
    scale = np.abs(values)
    scale += 0.5
    values /= scale


def _slope(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of the softsign from its output."""
    return 2 * (1 - np.abs(activation)) ** 2


def _forward_pass(
    table: np.ndarray,
    recurrent: np.ndarray,
    sequences: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return one direction's hidden states, recording values for backpropagation on ``tape``."""
    states = np.empty((*sequences.shape, recurrent.shape[-1]), table.dtype)
    state = np.zeros_like(states[0])
    for t, inputs in enumerate(sequences):
        activations = table.take(inputs, axis=1)
        hidden_proj = state @ recurrent
        gates, (update, reset, candidate) = activations[:2], activations
        gates += hidden_proj[:2]
        _softsign_inplace(gates)
        gates *= 0.5
        gates += 0.5
        candidate += reset * hidden_proj[2]
        _softsign_inplace(candidate)
        if tape is not None:
            tape.append((state, activations, hidden_proj[2]))
        state = np.add(candidate, update * (state - candidate), out=states[t])
    return states


def _backpropagate(
    recurrent: np.ndarray, sequences: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the embedding and recurrent weight gradients."""
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_next = 0
    transposed = recurrent.transpose(0, 2, 1).copy()
    for t in reversed(range(len(sequences))):
        prev_state, (update, reset, candidate), hidden_proj = tape[t]
        grad_total = grad_states[t] + grad_next
        grad_step = grad_inputs[:, t]
        grad_step[2] = grad_total * (1 - update) * _slope(candidate)
        grad_step[1] = grad_step[2] * hidden_proj * _slope(2 * reset - 1) / 2
        grad_step[0] = (
            grad_total * (prev_state - candidate) * _slope(2 * update - 1) / 2
        )
        grad_hidden_proj = grad_step.copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_next = grad_total * update + (grad_hidden_proj @ transposed).sum(axis=0)
    one_hot = (np.arange(256, dtype=np.uint8)[:, None] == sequences.ravel()).astype(
        grad_inputs.dtype
    )
    return one_hot @ grad_inputs.reshape(3, sequences.size, -1), grad_recurrent


@dataclass(frozen=True)
class ByteTagger:
    """A byte-level GRU tagger. All weights except ``bias`` have direction as their first axis."""

    table: np.ndarray  # (2, 3, 256, hidden)
    recurrent: np.ndarray  # (2, 3, hidden, hidden)
    output: np.ndarray  # (2, labels, hidden)
    bias: np.ndarray  # (labels, 1)

    @classmethod
    def untrained(
        cls,
        n_labels: int,
        n_hidden: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteTagger":
        """Initialize random weights, with update gates biased to retain most of the state."""
        table = rng.normal(0, 0.3, (2, 3, 256, n_hidden))
        table[:, 0] += 0.75
        table[:, 0, PADDING] = 1e20
        recurrent = rng.normal(0, 0.5 / n_hidden**0.5, (2, 3, n_hidden, n_hidden))
        output = rng.normal(0, 1 / n_hidden**0.5, (2, n_labels, n_hidden))
        return cls(
            *(
                x.astype(dtype)
                for x in (table, recurrent, output, np.zeros((n_labels, 1)))
            )
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the weights in the same order as ``gradients``."""
        return [self.table, self.recurrent, self.output, self.bias]

    def _forward(
        self, sequences: np.ndarray, tapes: tuple
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        logits = np.zeros((len(self.bias), *sequences.shape), self.bias.dtype)
        states = []
        for direction, order in enumerate(_DIRECTION_SLICES):
            hidden = _forward_pass(
                self.table[direction],
                self.recurrent[direction],
                sequences[order],
                tapes[direction],
            )
            states.append(hidden.reshape(sequences.size, -1))
            logits[:, order] += (self.output[direction] @ states[direction].T).reshape(
                logits.shape
            )
        logits += self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0), states

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape ``(labels, time, batch)``."""
        return self._forward(sequences, (None, None))[0]

    def gradients(self, sequences: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, ignoring targets of -1."""
        tapes = ([], [])
        probabilities, states = self._forward(sequences, tapes)
        is_target = np.arange(len(self.bias))[:, None, None] == targets
        grad_logits = (probabilities - is_target) * (targets >= 0)
        direction_grads = []
        for direction, order in enumerate(_DIRECTION_SLICES):
            errors = grad_logits[:, order].reshape(len(self.bias), -1)
            grad_states = (errors.T @ self.output[direction]).reshape(
                *sequences.shape, -1
            )
            gru_grads = _backpropagate(
                self.recurrent[direction],
                sequences[order],
                tapes[direction],
                grad_states,
            )
            direction_grads.append((*gru_grads, errors @ states[direction]))
        return [
            *map(np.stack, zip(*direction_grads)),
            grad_logits.sum(axis=(1, 2))[:, None],
        ]
