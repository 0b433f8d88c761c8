"""A character tagger: bidirectional LSTM emissions and a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np


def char_ids(text: str) -> np.ndarray:
    """ASCII code of each character; all others share one id."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags every character of equally long windows; see ``fit``, ``emissions`` and ``decode``."""

    def __init__(self, n_tags: int, embed: int = 12, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"embed": rng.normal(0, 0.5, (129, embed)), "moves": np.zeros((n_tags, n_tags))}
        for side in ("left", "right"):
            self.weights[side] = rng.normal(0, 0.25, (embed + hidden + 1, 4 * hidden))
        self.weights["out"] = rng.normal(0, 0.1, (2 * hidden + 1, n_tags))

    def _run(self, x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """LSTM states over (time, window, embedding), and what the backward pass needs."""
        size = self.hidden
        h = c = np.zeros((x.shape[1], size))
        ones, states, saved = np.ones((x.shape[1], 1)), [], []
        for step in x:
            joined = np.concatenate([step, h, ones], 1)
            gates = joined @ weights
            i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
            g = np.tanh(gates[:, 3 * size :])
            before, c = c, f * c + i * g
            h = o * np.tanh(c)
            states.append(h)
            saved.append((joined, i, f, o, g, before, c))
        return np.stack(states), saved

    def _back(self, grad: np.ndarray, saved: list[tuple], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients for the weights and the inputs, from those for the states."""
        size, embed = self.hidden, weights.shape[0] - self.hidden - 1
        d_weights, d_x = np.zeros_like(weights), np.zeros((*grad.shape[:2], embed))
        dh = dc = np.zeros(grad.shape[1:])
        for t in range(len(saved) - 1, -1, -1):
            joined, i, f, o, g, before, c = saved[t]
            dh, squashed = dh + grad[t], np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            d_gates = np.concatenate(
                [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1
            )
            d_weights += joined.T @ d_gates
            d_joined = d_gates @ weights.T
            d_x[t], dh, dc = d_joined[:, :embed], d_joined[:, embed:-1], dc * f
        return d_weights, d_x

    def _forward(self, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.weights["embed"][ids.T]
        left, saved_left = self._run(x, self.weights["left"])
        right, saved_right = self._run(x[::-1], self.weights["right"])
        states = np.concatenate([left, right[::-1], np.ones((*left.shape[:2], 1))], 2)
        return states @ self.weights["out"], (states, saved_left, saved_right)

    def emissions(self, ids: np.ndarray) -> np.ndarray:
        """(window, position, tag) scores for windows of character ids."""
        return self._forward(ids)[0].transpose(1, 0, 2)

    def _gradients(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log-likelihood, by forward and backward sums."""
        scores, (states, saved_left, saved_right) = self._forward(ids)
        moves, (length, n, k) = self.weights["moves"], scores.shape
        ahead, behind = [scores[0]], [np.zeros((n, k))]
        for t in range(1, length):
            ahead.append(scores[t] + _logsumexp(ahead[-1][:, :, None] + moves, 1))
            behind.append(_logsumexp(moves + (scores[-t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _logsumexp(ahead[-1], 1)
        gold = np.eye(k)[tags.T]
        d_scores = (np.exp(ahead + behind - total[:, None]) - gold) / n
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        d_moves = (pairs.sum((0, 1)) - np.einsum("tni,tnj->ij", gold[:-1], gold[1:])) / n
        d_states = d_scores @ self.weights["out"].T
        d_left, x_left = self._back(d_states[:, :, : self.hidden], saved_left, self.weights["left"])
        d_right, x_right = self._back(d_states[::-1, :, self.hidden : -1], saved_right, self.weights["right"])
        d_embed = np.zeros_like(self.weights["embed"])
        np.add.at(d_embed, ids.T, x_left + x_right[::-1])
        d_out = np.einsum("tnh,tnk->hk", states, d_scores)
        return {"embed": d_embed, "moves": d_moves, "left": d_left, "right": d_right, "out": d_out}

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> CharTagger:
        """Train with Adam on windows of character ids and their tags."""
        rng, steps = np.random.default_rng(1), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(ids))
            for start in range(0, len(ids), batch):
                chosen, steps = order[start : start + batch], steps + 1
                for name, grad in self._gradients(ids[chosen], tags[chosen]).items():
                    grad = np.clip(grad, -1, 1)
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad**2
                    scaled = first[name] / (1 - 0.9**steps) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-6)
                    self.weights[name] = self.weights[name] - rate * scaled
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence for (position, tag) scores of any length."""
        moves, best, back = self.weights["moves"], scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + moves
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        tags = [int(best.argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return np.array(tags[::-1])
