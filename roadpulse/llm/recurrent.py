"""A gated recurrent language model in numpy, with a class-factored softmax.

Words are numbered by frequency, and each class holds ``per_class`` words of
similar frequency: a word's probability is that of its class times its own
within the class, so one word costs two short softmaxes. The last class stands
for all words without a number. The biases start from the word counts, so an
untrained network equals the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


# Rows whose probabilities are worked out together when nothing is learned, so that they stay in the processor's cache.
ROWS_TOGETHER = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Overwrites ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _with_bias(weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``weights`` with ``bias`` as one more row, and whether exponentials of all logits stay in range: no part of a state exceeds 1."""
    reach = np.abs(weights).sum(axis=-2)
    return (np.concatenate([weights, bias[..., None, :]], axis=-2),
            ((bias + reach).max(axis=-1) < 80) & ((bias - reach).max(axis=-1) > -60))


def _chosen(states: np.ndarray, weights: np.ndarray, in_range: bool, places: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-softmax of each row's logits at its place, and with ``slopes`` what it changes by with each logit.

    The last column of ``states`` is 1, for the biases.
    """
    if not slopes and len(states) > ROWS_TOGETHER:
        parts = [slice(at, at + ROWS_TOGETHER) for at in range(0, len(states), ROWS_TOGETHER)]
        return np.concatenate([_chosen(states[part], weights, in_range, places[part], False)[0] for part in parts]), None
    logits = states @ weights
    if not in_range:
        logits -= logits.max(axis=1, keepdims=True)
    width = logits.shape[1]
    flat, at = logits.reshape(-1), np.arange(0, logits.size, width) + places
    found = flat[at]
    np.exp(logits, out=logits)
    total = logits @ np.ones(width, logits.dtype)
    found -= np.log(total)
    if not slopes:
        return found, None
    logits *= (-1 / total)[:, None]
    flat[at] += 1
    return found, logits


class Network:
    """Parameters by name; word number ``words`` is any word outside the vocabulary."""

    def __init__(self, counts: np.ndarray, outside: float, size: int = 16, per_class: int = 128, seed: int = 1):
        random = np.random.default_rng(seed)
        self.words, self.size, self.per_class = len(counts), size, per_class
        self.classes = -(-len(counts) // per_class)
        shape = lambda *s: (random.normal(size=s) * 0.1).astype(np.float32)
        within = np.full(self.classes * per_class, 1e-30)
        within[:len(counts)] = counts
        mass = np.append(within.reshape(self.classes, per_class).sum(axis=1), max(outside, 1e-3))
        self.values = {
            "embedding": shape(self.words + 1, size), "input": shape(size, 3 * size) * 3, "state": shape(size, 3 * size) * 2,
            "gates": np.zeros(3 * size, np.float32),
            "class": np.zeros((size, self.classes + 1), np.float32), "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "word": np.zeros((self.classes, size, per_class), np.float32),
            "word_bias": np.log(within.reshape(self.classes, per_class)).astype(np.float32)}

    def inputs(self) -> np.ndarray:
        """What each word adds to the gates when it is read."""
        return self.values["embedding"] @ self.values["input"] + self.values["gates"]

    def step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that made it."""
        n = self.size
        inner = state @ self.values["state"]
        gates = _sigmoid(inputs[:, :2 * n] + inner[:, :2 * n])
        fresh = np.tanh(inputs[:, 2 * n:] + gates[:, n:] * inner[:, 2 * n:])
        return fresh + gates[:, :n] * (state - fresh), gates, fresh, inner

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target after its state; with ``slopes``, adds those of the total to it."""
        v, learns = self.values, slopes is not None
        classes = targets // self.per_class
        classes[targets == self.words] = self.classes
        # Rows of the same class lie together.
        order = np.argsort(classes, kind="stable")
        classes, places = classes[order], targets[order] % self.per_class
        held = np.ones((len(order), self.size + 1), states.dtype)
        held[:, :-1] = states[order]
        found, error = _chosen(held, *_with_bias(v["class"], v["class_bias"]), classes, learns)
        if learns:
            slope = held.T @ error
            slopes["class"] += slope[:-1]
            slopes["class_bias"] += slope[-1]
            back = error @ v["class"].T
        weights, in_range = _with_bias(v["word"], v["word_bias"])
        ends = np.searchsorted(classes, np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(ends)):
            own = slice(ends[k], ends[k + 1])
            more, error = _chosen(held[own], weights[k], in_range[k], places[own], learns)
            found[own] += more
            if learns:
                slope = held[own].T @ error
                slopes["word"][k] += slope[:-1]
                slopes["word_bias"][k] += slope[-1]
                back[own] += error @ v["word"][k].T
        before = np.empty_like(order)
        before[order] = np.arange(len(order))
        return found[before], back[before] if learns else None

    def learn_window(self, read: np.ndarray, targets: np.ndarray, state: np.ndarray, slopes: dict,
                     start: int | None = None) -> tuple[np.ndarray, float]:
        """Back-propagate through one window (steps by lanes) from the state carried into it.

        Targets below 0 don't count. The state begins anew where ``start`` is read.
        """
        n, v = self.size, self.values
        read_from = v["embedding"][read.ravel()]
        inputs, kept = (read_from @ v["input"] + v["gates"]).reshape(*read.shape, 3 * n), []
        carried = (read != start)[:, :, None] if start is not None else np.ones((len(read), 1, 1), bool)
        for t in range(len(read)):
            before = state * carried[t]
            state, *made = self.step(inputs[t], before)
            kept.append((state, before, *made))
        after, before, gates, fresh, inner = map(np.stack, zip(*kept, strict=True))
        # The state after reading a word predicts the next one.
        counted = targets.ravel() >= 0
        found, error = self.log_probabilities(after.reshape(-1, n)[counted], targets.ravel()[counted], slopes)
        outer = np.zeros_like(after)
        outer.reshape(-1, n)[counted] = error
        # What the state's slope is multiplied by on its way to the fresh part and to what the three gates get from the state before.
        keep, reset = gates[:, :, :n], gates[:, :, n:]
        to_fresh = (1 - keep) * (1 - fresh * fresh)
        factors = np.stack([(before - fresh) * keep * (1 - keep), to_fresh * inner[:, :, 2 * n:] * reset * (1 - reset), to_fresh * reset], axis=2)
        d_inner, d_state, back = np.empty_like(factors), np.zeros_like(state), np.ascontiguousarray(v["state"].T)
        for t in range(len(read) - 1, -1, -1):
            outer[t] += d_state
            np.multiply(outer[t][:, None], factors[t], out=d_inner[t])
            d_state = (outer[t] * keep[t] + d_inner[t].reshape(-1, 3 * n) @ back) * carried[t]
        slopes["state"] += before.reshape(-1, n).T @ d_inner.reshape(-1, 3 * n)
        # The words read add to the fresh part as they are, not by the gate.
        d_inner[:, :, 2] = outer * to_fresh
        d_read = d_inner.reshape(-1, 3 * n)
        slopes["gates"] += d_read.sum(axis=0)
        slopes["input"] += read_from.T @ d_read
        for i, slope in enumerate(v["input"] @ d_read.T):
            slopes["embedding"][:, i] += np.bincount(read.ravel(), weights=slope, minlength=self.words + 1)
        return state, float(found.sum())

    def train(self, parts: Iterable[np.ndarray], start: int, window: int = 32, together: int = 256, rate: float = 0.01) -> int:
        """One pass by Adam over every word of ``parts``; returns how many there were.

        A part is a sequence of whole texts with ``start`` before, between and after
        them. It is cut into lanes that run side by side, each from window to
        window; where a lane begins within a text, the words before it give its state.
        """
        first = {k: np.zeros_like(x) for k, x in self.values.items()}
        second = {k: np.zeros_like(x) for k, x in self.values.items()}
        turn = total = 0
        for part in parts:
            count = len(part) - 1
            # Short parts have fewer lanes, so that there are some steps to learn in.
            lanes = max(1, min(together, count // (32 * window)))
            length = -(-count // lanes)
            padded = np.full(lanes * length + 1, -1, np.int64)
            padded[:count + 1] = part
            begins = np.arange(lanes) * length
            words = padded[begins + np.arange(length + 1)[:, None]]
            state, inputs = np.zeros((lanes, self.size), np.float32), self.inputs()
            for back in range(window, 0, -1):
                before = padded[np.maximum(begins - back, 0)]
                state = self.step(inputs[before], state * (before != start)[:, None])[0]
            for at in range(0, length, window):
                read, targets = words[at:at + window][:length - at], words[at + 1:at + 1 + window]
                slopes = {k: np.zeros_like(x) for k, x in self.values.items()}
                state, _ = self.learn_window(np.where(read < 0, self.words, read), targets, state, slopes, start)
                turn += 1
                size = max(1, (targets >= 0).sum())
                for k, value in self.values.items():
                    slope = slopes[k] / np.float32(size)
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope * slope - second[k])
                    value += rate * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.99 ** turn)) + 1e-6)
            total += count
        return total

    def score(self, texts: list[np.ndarray], start: int, window: int = 64) -> np.ndarray:
        """Natural log-probability of each whole text, read after the word ``start``.

        Texts run side by side, longest first, and leave when they end; the
        state is carried from each window to the next.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        totals, inputs = np.zeros(len(texts)), self.inputs()
        state = np.zeros((len(texts), self.size), np.float32)
        last = np.full(len(texts), start)
        # How many texts are longer than each number of words.
        longer = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist()
        for at in range(0, len(longer), window):
            open_texts = longer[at]
            words = np.zeros((open_texts, window + 1), np.int64)
            words[:, 0] = last[:open_texts]
            for lane in range(open_texts):
                part = texts[order[lane]][at:at + window]
                words[lane, 1:len(part) + 1] = part
            last = words[:, -1].copy()
            state = state[:open_texts]
            states, targets, lanes = [], [], []
            for t, running in enumerate(longer[at:at + window]):
                state = self.step(inputs[words[:running, t]], state[:running])[0]
                states.append(state)
                targets.append(words[:running, t + 1])
                lanes.append(np.arange(running))
                if sum(map(len, targets)) > 200_000:
                    self._add(totals, order, states, targets, lanes)
            self._add(totals, order, states, targets, lanes)
        return totals

    def _add(self, totals: np.ndarray, order: np.ndarray, states: list, targets: list, lanes: list) -> None:
        if states:
            found, _ = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(order[np.concatenate(lanes)], weights=found, minlength=len(totals))
            for held in (states, targets, lanes):
                held.clear()
