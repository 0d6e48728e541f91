"""A small neural network that predicts a masked token from a bidirectional context window.

The context embeddings feed one tanh hidden layer. The output is a two-level hierarchical softmax
(token class, then token within the class), whose cost scales with the square root of the
vocabulary size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PAD_ID = 0
TOKENS_PER_BATCH = 2048
MAX_LOGIT = 60


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: ``radius`` context tokens per side, vocabulary size ``classes * class_size``."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 16
    classes: int = 64
    class_size: int = 64

    @property
    def tokens(self) -> int:
        return self.classes * self.class_size

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight array, in flat parameter vector order."""
        return {
            "embed": (self.tokens, self.embedding),
            "mix": (2 * self.radius * self.embedding, self.hidden),
            "mix_bias": (self.hidden,),
            "group": (self.hidden + 1, self.classes),
            "member": (self.classes, self.hidden + 1, self.class_size),
        }

    def views(self, params: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named views. Each output layer stores its bias in the last row."""
        shapes = self.shapes()
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict the smoothed unigram distribution regardless of context."""
        params = np.zeros(sum(map(math.prod, self.shapes().values())), np.float32)
        weights = self.views(params)
        rng = np.random.default_rng(seed)
        for name in ("embed", "mix"):
            weights[name][:] = rng.normal(0, 0.15, weights[name].shape)
        smoothed = (token_counts + 0.5).reshape(self.classes, self.class_size)
        weights["group"][-1] = np.log(smoothed.sum(1) / smoothed.sum())
        weights["member"][:, -1] = np.log(smoothed / smoothed.sum(1, keepdims=True))
        return params


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a row-wise softmax in place."""
    np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), logits.dtype))
    return logits


class _BatchPass:
    """Forward and backward pass for one batch. Tokens are sorted so each class is a contiguous slice."""

    def __init__(
        self, arch: Architecture, weights: dict, padded: np.ndarray, at: np.ndarray
    ):
        self.weights = weights
        self.at = at[np.argsort(padded[at], kind="stable")]
        class_ids, member_ids = np.divmod(padded[self.at], arch.class_size)
        self.targets = (np.arange(len(at)), class_ids), (np.arange(len(at)), member_ids)
        class_offsets = np.searchsorted(class_ids, np.arange(arch.classes + 1)).tolist()
        self.slices = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(pairwise(class_offsets))
            if a < b
        ]

        context_offsets = np.array(
            [*range(-arch.radius, 0), *range(1, arch.radius + 1)]
        )
        self.window = padded.take(context_offsets[:, None] + self.at).T.astype(
            np.intp, order="C"
        )
        self.inputs = weights["embed"].take(self.window, axis=0).reshape(len(at), -1)
        self.active = np.tanh(self.inputs @ weights["mix"] + weights["mix_bias"])
        self.hidden = np.column_stack(
            [self.active, np.ones(len(at), self.active.dtype)]
        )
        member_logits = np.empty((len(at), arch.class_size), self.active.dtype)
        for class_id, rows in self.slices:
            np.dot(
                self.hidden[rows], weights["member"][class_id], out=member_logits[rows]
            )
        self.outputs = _softmax(self.hidden @ weights["group"]), _softmax(member_logits)

    def log_probabilities(self) -> np.ndarray:
        target_probs = (
            output[target] for output, target in zip(self.outputs, self.targets)
        )
        return sum(np.log(np.maximum(prob, 1e-30)) for prob in target_probs)

    def fill_gradient(self, gradient: dict) -> None:
        """Write the gradient of the summed negative log-likelihood into pre-zeroed arrays."""
        for output, target in zip(self.outputs, self.targets):
            output[target] -= 1
        class_grad, member_grad = self.outputs
        hidden_grad = np.empty_like(self.active)
        for class_id, rows in self.slices:
            np.dot(
                self.hidden[rows].T, member_grad[rows], out=gradient["member"][class_id]
            )
            np.dot(
                member_grad[rows],
                self.weights["member"][class_id, :-1].T,
                out=hidden_grad[rows],
            )
        hidden_grad = (hidden_grad + class_grad @ self.weights["group"][:-1].T) * (
            1 - self.active**2
        )
        gradient["group"][:] = self.hidden.T @ class_grad
        gradient["mix"][:] = self.inputs.T @ hidden_grad
        gradient["mix_bias"][:] = (
            np.ones(len(hidden_grad), hidden_grad.dtype) @ hidden_grad
        )
        flat_indices = np.arange(gradient["embed"].size).reshape(
            gradient["embed"].shape
        )
        input_grad = hidden_grad @ self.weights["mix"].T
        np.add.at(
            gradient["embed"].ravel(),
            flat_indices.take(self.window, axis=0).ravel(),
            input_grad.ravel(),
        )


def _pad_sequences(
    tokens: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each sequence with ``radius`` pad tokens; return the result and each token's position."""
    sequence_ids = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    positions = np.arange(len(tokens)) + radius * sequence_ids
    padded = np.full(len(tokens) + radius * len(offsets), PAD_ID, np.uint16)
    padded[positions] = tokens
    return padded, positions


def log_probabilities(
    arch: Architecture, params: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's log-probability given its context within the same sequence."""
    padded, positions = _pad_sequences(tokens, offsets, arch.radius)
    weights = arch.views(params)
    log_probs = np.zeros(len(padded))
    for start in range(0, len(positions), TOKENS_PER_BATCH):
        batch = _BatchPass(
            arch, weights, padded, positions[start : start + TOKENS_PER_BATCH]
        )
        log_probs[batch.at] = batch.log_probabilities()
    return log_probs[positions]


def train_epoch(
    arch: Architecture,
    params: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one AdaGrad epoch, masking and predicting every token once, and return the new weights."""
    padded, positions = _pad_sequences(tokens, offsets, arch.radius)
    rng.shuffle(positions)
    params, gradient, sum_sq_grad = (
        params.copy(),
        np.zeros_like(params),
        np.full_like(params, 100),
    )
    weights = arch.views(params)
    gradient_views = arch.views(gradient)
    for start in range(0, len(positions), TOKENS_PER_BATCH):
        batch = _BatchPass(
            arch, weights, padded, positions[start : start + TOKENS_PER_BATCH]
        )
        gradient[:] = 0
        batch.fill_gradient(gradient_views)
        sum_sq_grad += gradient * gradient
        params -= learning_rate * gradient / np.sqrt(sum_sq_grad)
    return params
