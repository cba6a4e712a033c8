"""A gated recurrent language model in numpy.

The model reads one token at a time and keeps a state per text. The next token's probability is
factored: a softmax over classes of words, then one over the words of the class. Many texts run side
by side in lanes; a text that is longer than a window hands its state on to the next window, so the
log-likelihood covers the whole text, while gradients stop at the window's start.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np


@dataclass
class Weights:
    inputs: np.ndarray  # what each token adds to the gates (tokens, 3 * state)
    gates: np.ndarray  # what the state adds to them (state, 3 * state)
    classes: np.ndarray  # (state + 1, classes); the last row is the bias
    words: np.ndarray  # (tokens, state + 1)

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)])

    def like(self, flat: np.ndarray) -> Weights:
        parts, at = [], 0
        for f in fields(self):
            shape = getattr(self, f.name)
            parts.append(flat[at : at + shape.size].reshape(shape.shape).astype(np.float32))
            at += shape.size
        return Weights(*parts)


class Lanes:
    """Texts dealt to lanes, longest first, each to the lane with the fewest tokens so far.

    ``tokens`` (step, lane) holds the texts one after the other; ``owner`` tells whose token it is
    (-1 behind the last one), ``first`` where a text starts. Lanes are sorted by length, so that the
    lanes still running are always the first ones."""

    def __init__(self, texts: list[np.ndarray], width: int):
        lengths = np.array([len(t) for t in texts])
        width = max(1, min(width, len(texts)))
        lanes: list[list[int]] = [[] for _ in range(width)]
        filled = np.zeros(width, np.int64)
        for i in np.argsort(-lengths, kind="stable"):
            lane = int(filled.argmin())
            lanes[lane].append(int(i))
            filled[lane] += lengths[i]
        order = np.argsort(-filled, kind="stable")
        self.running = filled[order]
        steps = int(self.running[0]) if len(texts) else 0
        self.tokens = np.zeros((steps, width), np.int32)
        self.owner = np.full((steps, width), -1, np.int32)
        self.first = np.zeros((steps, width), bool)
        for column, lane in enumerate(order):
            at = 0
            for i in lanes[lane]:
                end = at + len(texts[i])
                self.tokens[at:end, column], self.owner[at:end, column], self.first[at, column] = texts[i], i, True
                at = end


class RecurrentModel:
    """Tokens ``0 .. n - 1`` sorted by falling count, in classes of ``class_size`` neighbours; the
    token that ends a text also stands before its first one."""

    def __init__(self, counts: np.ndarray, end: int, state: int = 12, class_size: int = 32, seed: int = 0):
        n, rng = len(counts), np.random.default_rng(seed)
        self.end, self.state, self.class_size = end, state, class_size
        self.moments, self.steps = [], 0  # of the optimiser, carried over from call to call
        n_classes = -(-n // class_size)
        share = np.log(np.maximum(counts, 0.5) / max(counts.sum(), 1)).astype(np.float32)
        mass = np.add.reduceat(np.maximum(counts, 0.5), np.arange(0, n, class_size))
        self.weights = Weights(
            rng.normal(0, 0.3, (n, 3 * state)).astype(np.float32),
            rng.normal(0, state**-0.5, (state, 3 * state)).astype(np.float32),
            np.concatenate([np.zeros((state, n_classes)), np.log(mass / mass.sum())[None]]).astype(np.float32),
            np.concatenate([np.zeros((n, state)), share[:, None]], axis=1).astype(np.float32),
        )

    def _run(self, before: np.ndarray, first: np.ndarray, h: np.ndarray):
        """States after each step of a window, and what the backward pass needs."""
        s, w = self.state, self.weights
        added = w.inputs[before]
        states, kept = np.empty((len(before), *h.shape), np.float32), []
        for t in range(len(before)):
            h = h * ~first[t][:, None]
            own = h @ w.gates
            zr = 0.5 * np.tanh(0.5 * (added[t, :, : 2 * s] + own[:, : 2 * s])) + 0.5
            n = np.tanh(added[t, :, 2 * s :] + zr[:, s:] * own[:, 2 * s :])
            kept.append((h, own[:, 2 * s :], zr, n))
            h = n + zr[:, :s] * (h - n)
            states[t] = h
        return states, kept

    def _outputs(self, h: np.ndarray, target: np.ndarray, gradient: Weights | None = None):
        """Natural log-probabilities of the targets, and the states' gradient if one is wanted."""
        w, size, rows = self.weights, self.class_size, np.arange(len(target))
        of_class = target // size
        logits = h @ w.classes[:-1] + w.classes[-1]
        odds = np.exp(logits)  # logits stay near the log-frequencies, far from overflow
        total = odds @ np.ones(odds.shape[1], np.float32)
        found = logits[rows, of_class] - np.log(total)
        d_h = None
        if gradient is not None:
            odds /= total[:, None]
            odds[rows, of_class] -= 1
            gradient.classes[:-1] += h.T @ odds
            gradient.classes[-1] += odds.sum(axis=0)
            d_h = odds @ w.classes[:-1].T
        order = np.argsort(of_class, kind="stable")
        edges = np.searchsorted(of_class[order], np.arange(w.classes.shape[1] + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at, words = order[edges[c] : edges[c + 1]], w.words[c * size : (c + 1) * size]
            own, inside, place = h[at], np.arange(len(at)), target[at] - c * size
            logits = own @ words[:, :-1].T + words[:, -1]
            odds = np.exp(logits)
            total = odds @ np.ones(odds.shape[1], np.float32)
            found[at] += logits[inside, place] - np.log(total)
            if gradient is not None:
                odds /= total[:, None]
                odds[inside, place] -= 1
                part = gradient.words[c * size : (c + 1) * size]
                part[:, :-1] += odds.T @ own
                part[:, -1] += odds.sum(axis=0)
                d_h[at] += odds @ words[:, :-1]
        return found, d_h

    def _windows(self, texts: list[np.ndarray], width: int, window: int):
        """Windows of all lanes in order: previous tokens, starts, targets, owners, lanes running."""
        lanes = Lanes(texts, width)
        before = np.full(lanes.tokens.shape[1], self.end, np.int32)
        for at in range(0, len(lanes.tokens), window):
            running = int(np.searchsorted(-lanes.running, -at, side="left"))
            part = slice(at, at + window)
            target, first = lanes.tokens[part, :running], lanes.first[part, :running]
            previous = np.concatenate([before[None, :running], target[:-1]])
            yield np.where(first, self.end, previous), first, target, lanes.owner[part, :running]
            before = target[-1]

    def score(self, texts: list[np.ndarray], width: int = 1024, window: int = 32) -> np.ndarray:
        """Log-probability (base 10) of each text, a sequence of token numbers."""
        scores, h = np.zeros(len(texts)), None
        for before, first, target, owner in self._windows(texts, width, window):
            h = np.zeros((target.shape[1], self.state), np.float32) if h is None else h[: target.shape[1]]
            states, _ = self._run(before, first, h)
            h, real = states[-1], owner >= 0
            found, _ = self._outputs(states[real], target[real])
            scores += np.bincount(owner[real], found, minlength=len(texts))
        return scores / np.log(10)

    def train(self, texts: list[np.ndarray], width: int = 512, window: int = 16, rate: float = 0.01) -> None:
        """One pass of truncated backpropagation over the texts, with Adam steps; further calls go on."""
        s, w, h = self.state, self.weights, None
        names = [f.name for f in fields(Weights)]
        if not self.moments:
            self.moments = [{k: np.zeros_like(getattr(w, k)) for k in names} for _ in range(2)]
        for before, first, target, owner in self._windows(texts, width, window):
            self.steps += 1
            h = np.zeros((target.shape[1], s), np.float32) if h is None else h[: target.shape[1]]
            states, kept = self._run(before, first, h)
            h, real = states[-1], owner >= 0
            gradient = Weights(*(np.zeros_like(getattr(w, k)) for k in names))
            d_states = np.zeros_like(states)
            _, d_states[real] = self._outputs(states[real], target[real], gradient)
            d_added, d_next = np.zeros((*before.shape, 3 * s), np.float32), 0.0
            for t in range(len(before) - 1, -1, -1):
                h_in, own, zr, n = kept[t]
                d = d_states[t] + d_next
                z, r = zr[:, :s], zr[:, s:]
                d_n = d * (1 - z) * (1 - n * n)
                d_zr = np.concatenate([d * (h_in - n), d_n * own], axis=1) * zr * (1 - zr)
                d_added[t, :, : 2 * s], d_added[t, :, 2 * s :] = d_zr, d_n
                d_own = np.concatenate([d_zr, d_n * r], axis=1)
                gradient.gates += h_in.T @ d_own
                d_next = (d * z + d_own @ w.gates.T) * ~first[t][:, None]
            order = np.argsort(before[real], kind="stable")
            tokens, starts = np.unique(before[real][order], return_index=True)
            gradient.inputs[tokens] = np.add.reduceat(d_added[real][order], starts)
            for k in names:
                g, m, v = getattr(gradient, k) / max(1, real.sum()), self.moments[0][k], self.moments[1][k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                getattr(w, k)[...] -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-6)
