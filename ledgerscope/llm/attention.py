"""A small causal self-attention model over token classes, in numpy.

One attention layer looks back over a window. What it predicts is the class of the
next token: frequent tokens are classes of their own, rarer ones share some. A token's
probability is that of its class times its share of the class in the corpus.
"""

from __future__ import annotations

import numpy as np

#: Tokens that a prediction can look back on at least, and predictions in a window.
CONTEXT, STRIDE = 16, 32
WINDOW = CONTEXT + STRIDE
#: Tokens with an embedding of their own, and classes to predict; the last ones of each are shared.
EMBEDDED, CLASSES, SHARED = 1024, 64, 16
WIDTH, HIDDEN = 12, 24
#: Windows scored together.
AT_ONCE = 64
#: Windows per step of training, and the step's size.
BATCH, RATE = 32, 0.01


class Vocabulary:
    """Embedding, class and share of the class of each token id, from the ids' counts in a corpus.

    ``starts`` tells which tokens begin a word; rare tokens share classes by that and by
    frequency. The last id ends texts. Every id is taken to occur once more than counted.
    """

    def __init__(self, counts: np.ndarray, starts: np.ndarray):
        often = counts.astype(float) + 1
        rank = np.empty(len(often), np.int64)
        rank[np.lexsort((np.arange(len(often)), -often, np.arange(len(often)) < len(often) - 1))] = np.arange(len(often))
        band = np.minimum(np.log2(1 + rank / CLASSES).astype(int), SHARED // 2 - 1) * 2 + starts
        self.embedding = np.where(rank < EMBEDDED - 2, rank, EMBEDDED - 2 + starts)
        self.label = np.where(rank < CLASSES - SHARED, rank, CLASSES - SHARED + band)
        self.class_share = np.bincount(self.label, often, CLASSES) / often.sum()
        self.share = np.log(often / often.sum() / self.class_share[self.label]).astype(np.float32)


def first_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Weights that predict each class by its frequency alone."""
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    return {"embed": draw(EMBEDDED, WIDTH) * EMBEDDED ** 0.5 * 0.3, "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH),
            "distance": np.zeros(WINDOW, np.float32), "own": draw(WIDTH, HIDDEN), "seen": draw(WIDTH, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
            "out": np.zeros((HIDDEN, CLASSES), np.float32), "prior": np.log(np.maximum(vocabulary.class_share, 1e-12)).astype(np.float32)}


#: How far back each token of the window lies from each predicting place; negative ones lie ahead.
BACK = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
#: The pairs of places that do not lie ahead, and how far back they lie.
PAST = np.flatnonzero(BACK >= 0)
FAR = BACK.ravel()[PAST]
#: Where each embedding's numbers stand when all are laid in a row.
PLACE = np.arange(EMBEDDED * WIDTH).reshape(EMBEDDED, WIDTH)
#: Largest weight of a hidden value for a class, and of a class alone; sums of exponentials stay finite in 32 bits.
MOST_OUT, MOST_PRIOR = 2, 20


def _reach(w: dict) -> np.ndarray:
    """What distance contributes to attention; what lies ahead is masked."""
    reach = np.zeros(BACK.shape, w["distance"].dtype)
    reach.ravel()[PAST] = np.exp(w["distance"])[FAR]
    return reach


def _turned(a: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed. Small products are twice as fast when it is also copied."""
    return np.ascontiguousarray(a.transpose(0, 2, 1))


class Scorer:
    """Log probabilities under fixed weights. What follows from a token alone is worked out once for each embedding."""

    def __init__(self, w: dict[str, np.ndarray]):
        e = w["embed"]
        # One look-up for what a token gives where it is read, one for where it stands last.
        self.read = np.c_[np.tanh(e @ w["key"]), e @ w["value"], np.ones(len(e), e.dtype)]
        self.last = np.c_[np.tanh(e @ w["query"]), e @ w["own"] + w["shift"]]
        self.reach, self.seen, self.out = _reach(w), w["seen"], np.r_[w["out"], w["prior"][None]]
        # Memory that is used again costs less than new arrays.
        self.weight, self.z = np.empty((AT_ONCE, STRIDE, WINDOW), e.dtype), np.ones((AT_ONCE * STRIDE, HIDDEN + 1), e.dtype)
        self.likely, self.ones = np.empty((AT_ONCE * STRIDE, CLASSES), e.dtype), np.ones(CLASSES, e.dtype)

    def classes(self, x: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each target class, given up to ``AT_ONCE`` windows of embedded tokens up to the one before it."""
        read, last = self.read.take(x, 0), self.last.take(x[:, CONTEXT:], 0)
        weight, z, likely = self.weight[:len(x)], self.z[:target.size], self.likely[:target.size]
        np.matmul(last[:, :, :WIDTH], _turned(read[:, :, :WIDTH]), out=weight)
        np.exp(weight, out=weight)
        weight *= self.reach
        seen = (weight @ read[:, :, WIDTH:]).reshape(-1, WIDTH + 1)
        hidden = (seen[:, :-1] / seen[:, -1:]) @ self.seen
        hidden += last.reshape(-1, WIDTH + HIDDEN)[:, WIDTH:]
        np.tanh(hidden, out=z[:, :-1])
        np.matmul(z, self.out, out=likely)
        np.exp(likely, out=likely)
        return np.log(likely[np.arange(len(likely)), target.ravel()] / (likely @ self.ones)).reshape(target.shape)


class Memory:
    """Room for the largest arrays of a step, which costs less when it is used again."""

    def __init__(self, windows: int, dtype: np.dtype):
        self.weight, self.score = np.empty((2, windows, STRIDE, WINDOW), dtype)
        self.likely = np.empty((windows, STRIDE, CLASSES), dtype)


def gradient(w: dict, x: np.ndarray, target: np.ndarray, counts: np.ndarray, memory: Memory | None = None) -> dict[str, np.ndarray]:
    """Of the mean negative log probability of those targets that ``counts`` marks; ``memory`` has room for as many windows at least."""
    n, dtype = len(x), w["embed"].dtype
    memory = memory or Memory(n, dtype)
    weight, score, likely = memory.weight[:n], memory.score[:n], memory.likely[:n].reshape(-1, CLASSES)
    by_window = lambda a: a.reshape(n, -1, a.shape[-1])
    flat = lambda a: a.reshape(-1, a.shape[-1])

    # All windows' tokens are rows of one matrix, except where they attend to each other.
    h, own = w["embed"].take(x.ravel(), 0), w["embed"].take(x[:, CONTEXT:].ravel(), 0)
    q, k = np.tanh(own @ w["query"]), np.tanh(h @ w["key"])
    v = np.ones((len(h), WIDTH + 1), dtype)
    v[:, :-1] = h @ w["value"]
    np.matmul(by_window(q), _turned(by_window(k)), out=weight)
    np.exp(weight, out=weight)
    weight *= _reach(w)
    seen = flat(weight @ by_window(v))
    total, seen = seen[:, -1:], seen[:, :-1] / seen[:, -1:]
    z = own @ w["own"]
    z += seen @ w["seen"]
    z += w["shift"]
    np.tanh(z, out=z)
    np.matmul(z, w["out"], out=likely)
    likely += w["prior"]
    np.exp(likely, out=likely)

    # The logits' gradient is ``likely``, less each row's sum at its target, times ``part``.
    sums = likely @ np.ones(CLASSES, dtype)
    likely[np.arange(len(likely)), target.ravel()] -= sums
    part = (counts.ravel() / max(1, counts.sum()) / sums).astype(dtype)
    # Summed by window first: one product over so many rows is slower.
    d_out = (by_window(z * part[:, None]).transpose(0, 2, 1) @ by_window(likely)).sum(0)
    d_z = likely @ w["out"].T
    d_z *= (1 - z * z) * part[:, None]
    d_seen = d_z @ w["seen"].T
    d_sum = np.empty((len(z), WIDTH + 1), dtype)
    np.divide(d_seen, total, out=d_sum[:, :-1])
    d_sum[:, -1] = -np.einsum("ij,ij->i", d_sum[:, :-1], seen)
    np.matmul(by_window(d_sum), _turned(by_window(v)), out=score)
    score *= weight
    d_q, d_k = flat(score @ by_window(k)), flat(score.transpose(0, 2, 1) @ by_window(q))
    d_q *= 1 - q * q
    d_k *= 1 - k * k
    d_v = flat(weight.transpose(0, 2, 1) @ by_window(d_sum)[:, :, :-1])
    d_h = d_k @ w["key"].T
    d_h += d_v @ w["value"].T
    by_window(d_h)[:, CONTEXT:] += by_window(d_q @ w["query"].T + d_z @ w["own"].T)
    return {"embed": np.bincount(PLACE.take(x, 0).ravel(), d_h.ravel(), PLACE.size).reshape(PLACE.shape), "query": own.T @ d_q, "key": h.T @ d_k, "value": h.T @ d_v,
            "distance": np.bincount(FAR, score.sum(0).ravel()[PAST], WINDOW), "own": own.T @ d_z, "seen": seen.T @ d_z,
            "shift": d_z.sum(0), "out": d_out, "prior": part @ likely}


def shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weights laid in a row, as views with the names and shapes of others."""
    ends = np.cumsum([w.size for w in like.values()])
    return {name: part.reshape(w.shape) for (name, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


class Trainer:
    """Improves a copy of the weights step by step (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = RATE):
        self.flat, self.rate, self.steps = np.concatenate([v.ravel() for v in weights.values()]), rate, 0
        self.weights, self.memory = shaped(self.flat, weights), Memory(BATCH, self.flat.dtype)
        self.mean, self.square = np.zeros((2, len(self.flat)))

    def step(self, x: np.ndarray, target: np.ndarray, counts: np.ndarray) -> None:
        """Learn from ``BATCH`` windows at most."""
        self.steps += 1
        found = gradient(self.weights, x, target, counts, self.memory)
        g = np.concatenate([found[name].ravel() for name in self.weights], dtype=float)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.02 * (g * g - self.square)
        unbiased = (1 - 0.98 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        self.flat -= (self.rate * unbiased * self.mean / (np.sqrt(self.square) + 1e-8)).astype(np.float32)
        for name, most in (("out", MOST_OUT), ("prior", MOST_PRIOR)):
            np.clip(self.weights[name], -most, most, out=self.weights[name])
