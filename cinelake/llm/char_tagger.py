"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Labels every character of short windows. Training maximises the CRF likelihood of labelled
windows with Adam. Everything is computed for a batch of windows at once, one time step after
the other. Decoding is Viterbi, over stretches of any length.
"""

from __future__ import annotations

import numpy as np

VOCABULARY = 99
_ids = np.full(0x110000, 98, np.uint8)          # other signs
_ids[:32] = 0
_ids[32:127] = np.arange(1, 96)


def character_ids(codes: np.ndarray) -> np.ndarray:
    """Input numbers of code points: one each for ASCII, one for letters beyond."""
    ids = _ids[codes]
    return np.where((codes >= 0xC0) & (codes < 0x2000), np.uint8(97), ids)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class CharTagger:
    """``weights`` holds, for each direction, input table, recurrence and bias of the four
    gates, and then the label projection and the transitions."""

    def __init__(self, labels: int, hidden: int, seed: int):
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden, self.labels = hidden, labels
        self.weights: dict[str, np.ndarray] = {}
        for way in "fb":
            self.weights[f"x{way}"] = random.normal(0, 0.3, (VOCABULARY, 4 * hidden)).astype(np.float32)
            self.weights[f"h{way}"] = random.normal(0, scale, (hidden, 4 * hidden)).astype(np.float32)
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden:2 * hidden] = 1      # forget gates start open
            self.weights[f"g{way}"] = bias
        self.weights["out"] = random.normal(0, scale, (2 * hidden, labels)).astype(np.float32)
        self.weights["bias"] = np.zeros(labels, np.float32)
        self.weights["next"] = np.zeros((labels, labels), np.float32)

    def _run(self, ids: np.ndarray, way: str) -> list[tuple[np.ndarray, ...]]:
        """States of one direction, by time step in its own order."""
        n = self.hidden
        table, recurrent, bias = (self.weights[k + way] for k in "xhg")
        h = c = np.zeros((ids.shape[1], n), np.float32)
        steps = []
        for column in ids if way == "f" else ids[::-1]:
            gates = table[column] + h @ recurrent + bias
            open_gates = _sigmoid(gates[:, :3 * n])
            i, f, o, g = open_gates[:, :n], open_gates[:, n:2 * n], open_gates[:, 2 * n:], np.tanh(gates[:, 3 * n:])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            steps.append((column, last, before, i, f, o, g, squashed, h))
        return steps

    def _emissions(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, back = self._run(ids, "f"), self._run(ids, "b")
        states = np.concatenate([np.stack([s[-1] for s in ahead]), np.stack([s[-1] for s in back[::-1]])], 2)
        return states @ self.weights["out"] + self.weights["bias"], states, ahead, back

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """Scores of windows' labels, without the transitions: (window, character, label)."""
        return self._emissions(ids.T)[0].transpose(1, 0, 2)

    def decode(self, scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Best labels of pieces of text, as (piece, character).

        A piece whose ``follows`` is true goes on where the one before ends, and the labels of
        all such pieces together are the best ones. First, the best way through each piece is
        found for every pair of labels at its ends, for all pieces at once; then the pieces are
        joined in order.
        """
        move, each = self.weights["next"], np.arange(self.labels)
        best = np.full((len(scores), self.labels, self.labels), -np.inf, np.float32)     # piece, first label, last label
        best[:, each, each] = scores[:, 0]
        came = []
        for emission in scores.transpose(1, 0, 2)[1:]:
            ways = best[..., None] + move
            came.append(ways.argmax(2).astype(np.uint8))
            best = ways.max(2) + emission[:, None]
        first, last = np.zeros(len(scores), np.intp), np.zeros(len(scores), np.intp)
        origins, start = [], 0
        total = np.zeros(self.labels, np.float32)
        for piece, ways in enumerate(best):
            if follows[piece]:
                joined = total[:, None] + move
                before = joined.argmax(0)
                ways = joined.max(0)[:, None] + ways
            else:
                before = each
            origins.append((before, ways.argmax(0)))
            total = ways.max(0)
            if piece + 1 == len(best) or not follows[piece + 1]:
                label = total.argmax()
                for at in range(piece, start - 1, -1):
                    before, entry = origins[at]
                    last[at], first[at] = label, entry[label]
                    label = before[first[at]]
                start = piece + 1
        labels, every = [last], np.arange(len(scores))
        for step in reversed(came):
            labels.append(step[every, first, labels[-1]])
        return np.stack(labels[::-1], 1)

    def _gradients(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        ids, labels = ids.T, labels.T
        steps, batch = ids.shape
        scores, states, ahead, back = self._emissions(ids)
        move = self.weights["next"]
        # Forward and backward sums of the CRF give each label's and move's probability.
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for emission in scores[1:]:
            alpha.append(_log_sum(alpha[-1][:, :, None] + move, 1) + emission)
        for emission in scores[:0:-1]:
            beta.append(_log_sum(move + (emission + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha), np.stack(beta[::-1])
        total = _log_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores + beta)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
        error[np.arange(steps)[:, None], np.arange(batch), labels] -= 1
        error /= batch
        grads = {"next": pairs / batch, "bias": error.sum((0, 1)),
                 "out": np.einsum("tbs,tbl->sl", states, error, optimize=True)}
        into = error @ self.weights["out"].T
        n = self.hidden
        for way, run, errors in (("f", ahead, into[:, :, :n]), ("b", back, into[::-1, :, n:])):
            recurrent = self.weights["h" + way]
            table, loop, bias = (np.zeros_like(self.weights[k + way]) for k in "xhg")
            dh = dc = np.zeros((batch, n), np.float32)
            for (column, last, before, i, f, o, g, squashed, _), e in zip(reversed(run), errors[::-1]):
                dh = dh + e
                dc = dc + dh * o * (1 - squashed * squashed)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                        dh * squashed * o * (1 - o), dc * i * (1 - g * g)], 1)
                hot = np.zeros((VOCABULARY, batch), np.float32)
                hot[column, np.arange(batch)] = 1
                table += hot @ gates
                loop += last.T @ gates
                bias += gates.sum(0)
                dh, dc = gates @ recurrent.T, dc * f
            grads |= {"x" + way: table, "h" + way: loop, "g" + way: bias}
        return grads

    def train(self, ids: np.ndarray, labels: np.ndarray, steps: int, batch: int, rate: float, seed: int) -> None:
        """Fit to labelled windows (both arrays are (window, character))."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(ids), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            grads = self._gradients(ids[rows], labels[rows])
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for key, grad in grads.items():
                grad = grad * min(1.0, 5 / norm)
                mean[key] += 0.1 * (grad - mean[key])
                square[key] += 0.01 * (grad * grad - square[key])
                self.weights[key] -= (pace * (mean[key] / (1 - 0.9 ** step))
                                      / (np.sqrt(square[key] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
