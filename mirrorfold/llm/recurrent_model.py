"""A small gated recurrent language model over words, in numpy.

Frequent words have an id. The output is factored: first the class of the next
word, then the word in its class, so a step costs two small softmaxes. All other
words are one id, beside a model of how words are spelled. Training propagates errors back through windows of fixed length; the
hidden state is carried from one window to the next, and so it is when scoring,
where a text of any length is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mirrorfold.llm.words import word_hashes

END, OTHER = 0, 1
_GAP = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


class Spelling:
    """Probability of a word's bytes, each given the three before it; frequent bytes are told apart."""

    def __init__(self, often: np.ndarray, kinds: int = 40):
        """``often`` has the number of times each byte occurs."""
        often = np.where(_GAP, 0, often)
        self.kinds = kinds
        self.kind = np.full(256, kinds - 1)  # 0 ends a word, the last is any rare byte
        self.kind[np.argsort(-often, kind="stable")[:kinds - 2]] = np.arange(1, kinds - 1)
        self.kind[_GAP] = 0
        self.table = np.zeros(0, np.float32)

    def count(self, texts: list[bytes], most: int = 2 << 20) -> np.ndarray:
        """How often each kind follows each three others; about ``most`` bytes are read at once."""
        total = np.zeros(self.kinds ** 4, np.int64)
        part = np.cumsum([len(t) for t in texts]) // most
        for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
            codes, counted, _ = self._runs(np.frombuffer(b" ".join([b"", *[texts[i] for i in at], b""]), np.uint8))
            total += np.bincount(codes[counted], minlength=len(total))
        return total

    def learn(self, counts: np.ndarray) -> None:
        """Set the probabilities from the sum of all ``count`` results."""
        kinds = self.kinds
        p = np.ones(kinds) / kinds
        for order in range(1, 5):  # each order leans on the one below
            n = counts.reshape(-1, kinds ** order).sum(0).reshape([kinds] * order)
            p = (n + 3 * p) / (n.sum(-1, keepdims=True) + 3)
        p[..., -1] /= 256 - 6 - (kinds - 2)
        self.table = np.log10(p).astype(np.float32).ravel()

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each byte's kind with the three before it in its word, whether it is in a word or ends one, and where words start."""
        now = self.kind[data]
        codes, before, scale = now.copy(), now, 1
        inside = np.ones(len(now), bool)
        for _ in range(3):
            scale *= self.kinds
            before = np.append(0, before[:-1])[:len(now)]
            inside &= before != 0
            codes += np.where(inside, before, 0) * scale
        first = np.append(0, now[:-1])[:len(now)] == 0
        return codes, (now != 0) | ~first, np.flatnonzero((now != 0) & first)

    def words(self, text: bytes) -> np.ndarray:
        """log10 probability of each word's spelling."""
        codes, counted, starts = self._runs(np.frombuffer(text + b" ", np.uint8))
        return np.add.reduceat(np.where(counted, self.table[codes], 0), starts) if len(starts) else np.zeros(0, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


@dataclass
class RecurrentModel:
    """``hashes`` are the sorted hashes of words with an id, ``ids`` their ids."""
    hashes: np.ndarray
    ids: np.ndarray
    width: int  # ids in a class
    weights: dict[str, np.ndarray]
    spelling: Spelling

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Word ids of a text, then END."""
        out = np.full(len(hashes) + 1, OTHER, np.int32)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            out[:-1] = np.where(self.hashes[at] == hashes, self.ids[at], OTHER)
        out[-1] = END
        return out

    def step(self, h: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next hidden state, and what its gradient needs."""
        size = h.shape[1]
        x, g = self.weights["in"][previous], h @ self.weights["state"]
        gates = _sigmoid(x[:, :2 * size] + g[:, :2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size:] + reset * g[:, 2 * size:])
        return new + keep * (h - new), keep, reset, new, g[:, 2 * size:]

    def log_probabilities(self, h: np.ndarray, words: np.ndarray, gradient: dict | None = None):
        """ln P(word) for each row; with ``gradient`` also adds to it and returns the rows' error."""
        w, rows = self.weights, np.arange(len(words))
        group, place = np.divmod(words, self.width)
        logs = _log_softmax(h @ w["class"] + w["class_bias"])
        out = logs[rows, group]
        if gradient is not None:
            error = np.exp(logs)
            error[rows, group] -= 1
            gradient["class"] += h.T @ error
            gradient["class_bias"] += error.sum(0)
            back = error @ w["class"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(len(w["word"]) + 1))
        for c in np.flatnonzero(np.diff(edges)):
            some = order[edges[c]:edges[c + 1]]
            state = h[some]
            logs = _log_softmax(state @ w["word"][c] + w["word_bias"][c])
            out[some] += logs[rows[:len(some)], place[some]]
            if gradient is not None:
                error = np.exp(logs)
                error[rows[:len(some)], place[some]] -= 1
                gradient["word"][c] += state.T @ error
                gradient["word_bias"][c] += error.sum(0)
                back[some] += error @ w["word"][c].T
        return out if gradient is None else (out, back)

    def score(self, texts: list[np.ndarray], window_rows: int = 100_000) -> np.ndarray:
        """log10 probability of each encoded text's ids; texts advance side by side."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        flat = np.concatenate([texts[i] for i in order])
        h = np.zeros((len(texts), len(self.weights["state"])), np.float32)
        previous = np.full(len(texts), END)
        total = np.zeros(len(texts))
        states, words, owners, waiting = [], [], [], 0
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 2), side="right")
        for t in range(sizes[0]):
            k = active[t]
            h = self.step(h[:k], previous[:k])[0]
            previous = flat[starts[:k] + t]
            states.append(h)
            words.append(previous)
            owners.append(k)
            waiting += k
            if waiting >= window_rows or t == sizes[0] - 1:
                logs = self.log_probabilities(np.concatenate(states), np.concatenate(words))
                rows = np.concatenate([np.arange(n) for n in owners])
                total += np.bincount(rows, logs, len(texts))
                states, words, owners, waiting = [], [], [], 0
        out = np.empty(len(texts))
        out[order] = total / np.log(10)
        return out


def count_bytes(texts: list[bytes]) -> np.ndarray:
    return sum((np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts), np.zeros(256, np.int64))


def train_recurrent_model(texts: list[bytes], words: int = 1024, classes: int = 32, hidden: int = 16, streams: int = 64,
                          window: int = 16, epochs: int = 3, rate: float = 0.01, seed: int = 1, often: np.ndarray | None = None,
                          spelling: Spelling | None = None) -> RecurrentModel:
    """Learn from lower-case ``texts`` by backpropagation through windows of ``window`` words.

    ``often`` has the hashes of the words that get an id, the most frequent first.
    Without it and ``spelling``, both are learned from ``texts``.
    """
    rng = np.random.default_rng(seed)
    hashed = word_hashes(texts)
    if often is None:
        found, counts = np.unique(np.concatenate([*hashed, np.zeros(0, np.uint64)]), return_counts=True)
        often = found[np.argsort(-counts, kind="stable")]
    if spelling is None:
        spelling = Spelling(count_bytes(texts))
        spelling.learn(spelling.count(texts))
    often = often[:words - 2]
    order = np.argsort(often)
    width = -(-words // classes)

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    model = RecurrentModel(often[order], (order + 2).astype(np.int32), width, {
        "in": normal(words, 3 * hidden), "state": normal(hidden, 3 * hidden), "class": normal(hidden, classes),
        "class_bias": np.zeros(classes, np.float32), "word": normal(classes, hidden, width),
        "word_bias": np.zeros((classes, width), np.float32)}, spelling)
    coded = [model.encode(h) for h in hashed]
    training = Training(model)
    for epoch in range(epochs if coded else 0):
        training.read([coded[i] for i in rng.permutation(len(coded))], streams, window, rate / (1 + epoch))
    return model


class Training:
    """Changes the weights of ``model`` with every text it reads."""

    def __init__(self, model: RecurrentModel):
        self.model, self.steps = model, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}

    def read(self, coded: list[np.ndarray], streams: int, window: int, rate: float) -> None:
        """Learn from encoded texts, laid end to end and read at ``streams`` places side by side."""
        line = np.concatenate([np.array([END], np.int32), *coded])
        count = len(line) - 1
        streams = max(1, min(streams, count // window))
        length = -(-count // streams)
        starts = np.arange(streams) * (count - length) // max(1, streams - 1)  # they overlap a little, so no word is left out
        h = np.zeros((streams, len(self.model.weights["state"])), np.float32)
        for at in range(0, length, window):
            self.steps += 1
            places = starts[:, None] + np.arange(at, min(at + window, length))
            h = _train_window(self.model, h, line[places], line[places + 1], self.moments, self.steps, rate)


def _train_window(model: RecurrentModel, h: np.ndarray, behind: np.ndarray, ahead: np.ndarray, moments: dict, step: int,
                  rate: float) -> np.ndarray:
    """One window of all streams: forward, backward and an Adam step. A text's end clears the state."""
    w, size, trace = model.weights, h.shape[1], []
    for t in range(behind.shape[1]):
        live = (behind[:, t] != END)[:, None].astype(np.float32)
        before = h * live
        h, *rest = model.step(before, behind[:, t])
        trace.append((before, live, h, *rest))
    gradient = {k: np.zeros_like(v) for k, v in w.items()}
    states = np.concatenate([s[2] for s in trace])
    _, errors = model.log_probabilities(states, ahead.T.ravel(), gradient)
    errors = errors.reshape(len(trace), len(h), size)
    back, inputs = np.zeros_like(h), []
    for t in range(len(trace) - 1, -1, -1):
        before, live, _, keep, reset, new, inner = trace[t]
        d = errors[t] + back
        d_new = d * (1 - keep) * (1 - new ** 2)
        d_keep = d * (before - new) * keep * (1 - keep)
        d_reset = d_new * inner * reset * (1 - reset)
        inputs.append(np.concatenate([d_keep, d_reset, d_new], 1))
        d_state = np.concatenate([d_keep, d_reset, d_new * reset], 1)
        gradient["state"] += before.T @ d_state
        back = (d * keep + d_state @ w["state"].T) * live
    words = behind.T.ravel()
    order = np.argsort(words, kind="stable")
    found, first = np.unique(words[order], return_index=True)
    gradient["in"][found] = np.add.reduceat(np.concatenate(inputs[::-1])[order], first)
    for k, g in gradient.items():
        g /= behind.size
        first, second = moments[k]
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        w[k] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return h
