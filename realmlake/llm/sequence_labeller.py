"""A small bidirectional LSTM in NumPy that predicts a probability for each element of a sequence."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from realmlake.llm.batches import counts_to_offsets

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SequenceLabeller:
    """A ReLU embedding layer, forward and backward LSTMs, and a sigmoid layer over their concatenated outputs.

    A batch consists of one matrix of concatenated sequences and an array of their lengths. No padding is used: each
    time step processes only the sequences that are still active.
    """

    weights: Weights

    @classmethod
    def initial(
        cls,
        input_size: int,
        rng: np.random.Generator,
        width: int = 48,
        memory: int = 16,
    ) -> "SequenceLabeller":
        shapes = {
            "embed": (input_size, width),
            "forward": (width + memory, 4 * memory),
            "backward": (width + memory, 4 * memory),
            "output": (width + 2 * memory, 1),
        }
        weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        return cls(
            weights
            | {
                f"{name}_bias": np.zeros(shape[1], np.float32)
                for name, shape in shapes.items()
            }
        )

    def probabilities(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._run(inputs, lengths, lambda *_: None)[1]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        tape = {"forward": [], "backward": []}
        states, probabilities = self._run(
            inputs, lengths, lambda direction, *step: tape[direction].append(step)
        )
        d_logits = ((probabilities - labels) / len(labels))[:, None]
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output"], grads["output_bias"] = states.T @ d_logits, d_logits.sum(
            axis=0
        )
        width = weights["embed"].shape[1]
        hidden_size = weights["forward"].shape[1] // 4
        d_embedded, *d_outputs = np.split(
            d_logits @ weights["output"].T, [width, width + hidden_size], axis=1
        )
        for (direction, steps), d_output in zip(tape.items(), d_outputs):
            d_hidden, d_cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
            for rows, step_input, gates, candidate, prev_cell, cell_tanh in reversed(
                steps
            ):
                input_gate = gates[:, :hidden_size]
                forget_gate = gates[:, hidden_size:-hidden_size]
                output_gate = gates[:, -hidden_size:]
                d_out = d_hidden[: len(rows)] + d_output[rows]
                d_new_cell = d_cell[: len(rows)] + d_out * output_gate * (
                    1 - cell_tanh**2
                )
                d_gates = (
                    np.hstack(
                        [
                            d_new_cell * candidate,
                            d_new_cell * prev_cell,
                            d_out * cell_tanh,
                        ]
                    )
                    * gates
                    * (1 - gates)
                )
                d_preactivations = np.hstack(
                    [d_gates, d_new_cell * input_gate * (1 - candidate**2)]
                )
                grads[direction] += step_input.T @ d_preactivations
                grads[f"{direction}_bias"] += d_preactivations.sum(axis=0)
                d_step_input = d_preactivations @ weights[direction].T
                d_embedded[rows] += d_step_input[:, :width]
                d_hidden[: len(rows)], d_cell[: len(rows)] = (
                    d_step_input[:, width:],
                    d_new_cell * forget_gate,
                )
        d_embedded *= states[:, :width] > 0
        return grads | {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def _run(
        self, inputs: np.ndarray, lengths: np.ndarray, record_step: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights
        hidden_size = self.weights["forward"].shape[1] // 4
        embedded = np.maximum(inputs @ weights["embed"] + weights["embed_bias"], 0)
        order = np.argsort(-lengths)
        offsets = counts_to_offsets(lengths)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        states = [embedded]
        for direction, start_rows, stride in (
            ("forward", offsets[order], 1),
            ("backward", offsets[order + 1] - 1, -1),
        ):
            hidden, cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
            states.append(np.empty((len(inputs), hidden_size), inputs.dtype))
            for step, count in enumerate(active_counts):
                rows = start_rows[:count] + stride * step
                prev_cell = cell[:count]
                step_input = np.hstack([embedded[rows], hidden[:count]])
                preactivations = (
                    step_input @ weights[direction] + weights[f"{direction}_bias"]
                )
                gates = _sigmoid(preactivations[:, :-hidden_size])
                candidate = np.tanh(preactivations[:, -hidden_size:])
                cell = (
                    gates[:, :hidden_size] * candidate
                    + gates[:, hidden_size:-hidden_size] * prev_cell
                )
                cell_tanh = np.tanh(cell)
                hidden = states[-1][rows] = gates[:, -hidden_size:] * cell_tanh
                record_step(
                    direction, rows, step_input, gates, candidate, prev_cell, cell_tanh
                )
        states = np.hstack(states)
        return (
            states,
            _sigmoid(states @ weights["output"] + weights["output_bias"])[:, 0],
        )


def train_labeller(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    rng: np.random.Generator,
    batch_size: int = 32,
) -> SequenceLabeller:
    """Train on (inputs, labels) sequences with Adam, batching by length to reduce the number of time steps."""
    labeller = SequenceLabeller.initial(examples[0][0].shape[1], rng)
    by_length = sorted(examples, key=lambda example: len(example[1]))
    batches = [
        by_length[start : start + batch_size]
        for start in range(0, len(by_length), batch_size)
    ]
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    first_moments = dict.fromkeys(labeller.weights, 0.0)
    second_moments = dict.fromkeys(labeller.weights, 0.0)
    for step, batch_index in enumerate(batch_order, 1):
        inputs, labels = zip(*batches[batch_index])
        lengths = np.array([len(sequence_labels) for sequence_labels in labels])
        gradients = labeller.gradients(
            np.concatenate(inputs, dtype=np.float32), lengths, np.concatenate(labels)
        )
        learning_rate = (
            0.02
            * (1 - step / (len(batch_order) + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name], second_moments[name] = (
                0.9 * first_moments[name] + 0.1 * gradient,
                0.99 * second_moments[name] + 0.01 * gradient**2,
            )
            labeller.weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return labeller


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
