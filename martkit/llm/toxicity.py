"""Score texts for toxicity with a small recurrent network over overlapping windows.

A word enters the network as the mean of learned vectors: one for the word
itself and one for each of its character sequences, so that unknown forms of
known words are recognised. A gated recurrent network reads each window in both
directions, and attention decides which words count. A text's score is that of
its most toxic window.

Training runs on the driver, in numpy, on a bounded sample of labelled texts. A
label says nothing about where in a text the toxic words are. So each pass over
the sample first scores all windows, then trains on the highest of every text and,
for harmless texts, on a random other one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martkit.llm.columns import add_columns, persist
from martkit.llm.expressions import BLANK
from martkit.llm.words import Words, hash_words, mix, runs, spread

#: Words in a window, and words from one window's start to the next: each passage of up to 32 words lies whole in one.
WINDOW, STRIDE = 64, 32
#: Size of the word vectors and of the network's state in each direction; buckets of hashed words and sequences.
WIDTH, STATE, BUCKETS = 12, 8, 1 << 16
#: Lengths of the character sequences, in bytes.
GRAMS = (3, 4, 5)
#: The sample for training: so many texts with each label, none with more characters than this.
SAMPLE, LONGEST = 2000, 8000
#: Training passes, at least; small samples take more, until there have been so many steps.
EPOCHS, STEPS, BATCH, RATE = 10, 240, 256, 0.015
THRESHOLD = 0.7

#: Told apart from its other occurrences is a sequence with which a word begins.
_PLACE = mix(np.arange(1, 1 + 2 * max(GRAMS), dtype=np.uint64))


def _parts(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the given words and of their character sequences, and where each word's buckets begin."""
    start, length = words.starts[at], words.ends[at] - words.starts[at]
    owner, codes = [np.arange(len(at))], [words.hashes[at]]
    for n in GRAMS:
        count = np.maximum(length - n + 1, 0)
        place = spread(start, count)
        word = np.repeat(np.arange(len(at)), count)
        first = (place == start[word]).astype(np.int64)
        codes.append(mix(words.hash_bytes(place, n) ^ _PLACE[2 * n - 2 + first]))
        owner.append(word)
    owner, codes = np.concatenate(owner), np.concatenate(codes)
    order = np.argsort(owner, kind="stable")
    return (codes[order] >> np.uint64(48)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(at) + 1))


def _vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of all distinct words, as ``_parts`` gives them, the number of each word, and where each text begins.

    Texts are taken in runs, as finding words takes many times the memory of the texts.
    """
    hashes, counts, found, parts, sizes = [], [np.zeros(1, np.int64)], [], [], []
    for at, to in runs(texts):
        words = hash_words(texts.slice(at, to - at))
        distinct, sample = np.unique(words.hashes, return_index=True)
        buckets, first = _parts(words, sample)
        for held, new in zip((hashes, counts, found, parts, sizes), (words.hashes, words.counts, distinct, buckets, np.diff(first))):
            held.append(new)
    sizes, parts = np.concatenate(sizes), np.concatenate(parts)
    chosen = np.unique(np.concatenate(found), return_index=True)[1]
    buckets = parts[spread((np.cumsum(sizes) - sizes)[chosen], sizes[chosen])]
    word_of = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    return buckets, np.concatenate([[0], np.cumsum(sizes[chosen])]), word_of, np.cumsum(np.concatenate(counts))


def _cut(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of overlapping windows that cover all words of all texts."""
    counts = np.diff(first)
    n = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    start = first[:-1][text] + spread(np.zeros(len(n), np.int64), n) * STRIDE
    return start, np.minimum(first[1:][text] - start, WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _squash(x: np.ndarray) -> np.ndarray:
    """Maps numbers to -1 to 1 as tanh does, several times as fast."""
    return x / (1 + np.abs(x))


@dataclass
class Network:
    """Weights of the network and of the line from a text's highest window to its score."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fresh(cls, seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls({"vectors": draw(BUCKETS, WIDTH), "into": draw(2, WIDTH, 3 * STATE), "bias": np.zeros((2, 3 * STATE), np.float32),
                    "back": draw(2, STATE, 3 * STATE), "look": draw(2 * STATE), "out": draw(2 * STATE), "base": np.zeros(1, np.float32)})

    def embed(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean vectors of words, some thousands at a time."""
        made = np.empty((len(first) - 1, WIDTH), np.float32)
        for at in range(0, len(made), 1 << 14):
            part = first[at : at + (1 << 14) + 1]
            sums = np.add.reduceat(self.weights["vectors"][buckets[part[0] : part[-1]]], part[:-1] - part[0])
            made[at : at + (1 << 14)] = sums / np.diff(part)[:, None].astype(np.float32)
        return made

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions."""
        return np.stack([vectors @ self.weights["into"][d] + self.weights["bias"][d] for d in (0, 1)])

    def run(self, inputs: np.ndarray, word: np.ndarray, real: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of windows. ``word`` numbers the words of each step, ``real`` is 0 where a window is over."""
        steps, lanes = word.shape
        states = np.zeros((steps, lanes, 2 * STATE), np.float32)
        for d in (0, 1):
            state = np.zeros((lanes, STATE), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, g = inputs[d][word[t]], state @ self.weights["back"][d]
                gates = 0.5 * _squash(x[:, : 2 * STATE] + g[:, : 2 * STATE]) + 0.5
                keep, reset = gates[:, :STATE], gates[:, STATE:]
                new = _squash(x[:, 2 * STATE :] + reset * g[:, 2 * STATE :])
                if trace is not None:
                    trace.append((d, t, state, keep, reset, new, g[:, 2 * STATE :]))
                state = (new + keep * (state - new)) * real[t][:, None]
                states[t, :, d * STATE : (d + 1) * STATE] = state
        focus = states @ self.weights["look"] - 1e4 * (1 - real)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tl,tls->ls", focus, states)
        return pooled @ self.weights["out"] + self.weights["base"][0], states, focus

    def slopes(self, vectors: np.ndarray, word: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss for the weights and for the words' vectors."""
        w, trace = self.weights, []
        logit, states, focus = self.run(self.inputs(vectors), word, real, trace)
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        made = {k: np.zeros_like(v) for k, v in w.items() if k != "vectors"}
        pooled = np.einsum("tl,tls->ls", focus, states)
        made["out"], made["base"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        to_focus = focus * (np.einsum("tls,ls->tl", states, to_pooled) - (pooled * to_pooled).sum(1))
        made["look"] = np.einsum("tl,tls->s", to_focus, states)
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * w["look"]
        to_vectors = np.zeros_like(vectors)
        flow = np.zeros((len(label), STATE), np.float32)
        ahead = 1
        for d, t, state, keep, reset, new, g in reversed(trace):
            if d != ahead:
                flow, ahead = np.zeros_like(flow), d
            flow = (flow + to_states[t, :, d * STATE : (d + 1) * STATE]) * real[t][:, None]
            to_new = flow * (1 - keep) * (1 - np.abs(new)) ** 2
            to_keep = flow * (state - new) * (1 - np.abs(2 * keep - 1)) ** 2 / 2
            to_reset = to_new * g * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            to_back = np.concatenate([to_keep, to_reset, to_new * reset], 1)
            to_input = np.concatenate([to_keep, to_reset, to_new], 1)
            made["back"][d] += state.T @ to_back
            made["into"][d] += vectors[word[t]].T @ to_input
            made["bias"][d] += to_input.sum(0)
            np.add.at(to_vectors, word[t], to_input @ w["into"][d].T)
            flow = flow * keep + to_back @ w["back"][d].T
        return made, to_vectors


def _layout(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each window's word at each step, and whether there is one."""
    step = np.arange(int(length.max()))[:, None]
    return start + np.minimum(step, length - 1), (step < length).astype(np.float32)


def _window_scores(net: Network, inputs: np.ndarray, word_of: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    logits = np.zeros(len(start), np.float32)
    order = np.argsort(length, kind="stable")  # short windows together take fewer steps
    for at in range(0, len(order), 1024):
        part = order[at : at + 1024]
        place, real = _layout(start[part], length[part])
        logits[part] = net.run(inputs, word_of[place], real)[0]
    return logits


def _highest(logits: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    best = np.full(texts, -30.0)
    np.maximum.at(best, text, logits)
    return best


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> Network:
    """Train on texts with labels 0 and 1; texts without words are left out."""
    buckets, first, word_of, begins = _vocabulary(texts)
    start, length, text = _cut(begins)
    net, rng = Network.fresh(), np.random.default_rng(seed)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    used, step = np.unique(text), 0
    epochs = max(epochs, STEPS * BATCH // max(BATCH, len(used) + int((labels[used] == 0).sum())))
    order = rng.permutation(len(start))
    chosen = order[np.unique(text[order], return_index=True)[1]]
    for epoch in range(epochs):
        if epoch > 1:
            logits = _window_scores(net, net.inputs(net.embed(buckets, first)), word_of, start, length)
            order = np.lexsort((-logits, text))
            top = order[np.unique(text[order], return_index=True)[1]]
            order = rng.permutation(len(start))
            other = order[np.unique(text[order], return_index=True)[1]]
            chosen = np.concatenate([top, other[labels[used] == 0]])
        chosen = rng.permutation(chosen)
        for at in range(0, len(chosen), BATCH):
            part = chosen[at : at + BATCH]
            place, real = _layout(start[part], length[part])
            own, word = np.unique(word_of[place], return_inverse=True)
            n = np.diff(first)[own]
            parts = buckets[spread(first[:-1][own], n)]
            vectors = net.embed(parts, np.concatenate([[0], np.cumsum(n)]))
            slopes, to_vectors = net.slopes(vectors, word.reshape(place.shape), real, labels[text[part]].astype(np.float32))
            share = np.repeat(to_vectors / n[:, None].astype(np.float32), n, axis=0)
            slopes["vectors"] = np.stack([np.bincount(parts, share[:, k], BUCKETS) for k in range(WIDTH)], 1).astype(np.float32)
            step += 1
            rate = RATE * (1 - 0.8 * epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, slope in slopes.items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                net.weights[k] -= rate * m / (np.sqrt(v) + 1e-8)
    best = _highest(_window_scores(net, net.inputs(net.embed(buckets, first)), word_of, start, length), text, len(texts))[used]
    return _calibrate(net, best, labels[used])


def _calibrate(net: Network, best: np.ndarray, labels: np.ndarray) -> Network:
    """Put the threshold between the classes where it makes the fewest errors on the sample, nearer to the toxic texts."""
    order = np.argsort(best)
    x, y = best[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((y == 0)[::-1])[::-1], [0]])
    cuts = np.flatnonzero(errors == errors.min())
    low, high = x[max(cuts[0] - 1, 0)], x[min(cuts[-1], len(x) - 1)]
    net.slope, net.shift = 1.0, float(np.log(THRESHOLD / (1 - THRESHOLD)) - (0.35 * low + 0.65 * high))
    return net


class _Scorer:
    """Scores runs of texts; what a word adds to the gates is remembered in a table of fixed size."""

    BITS = 19

    def __init__(self, net: Network):
        self.net = net
        self.keys = np.zeros(1 << self.BITS, np.uint64)
        self.known = np.zeros((2, 1 << self.BITS, 3 * STATE), np.float32)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts)
        best = np.full(len(texts), -30.0)
        if len(words.hashes):
            slot = (words.hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
            missing = np.flatnonzero(self.keys[slot] != words.hashes)
            extra = np.zeros((2, 0, 3 * STATE), np.float32)
            if len(missing):
                hashes, sample, same = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
                extra = self.net.inputs(self.net.embed(*_parts(words, missing[sample])))
            word_of, inputs = slot.copy(), self.known
            if len(missing):
                word_of[missing] = len(self.keys) + same
                inputs = [np.concatenate([self.known[d], extra[d]]) for d in (0, 1)]
            start, length, text = _cut(words.first)
            best = _highest(_window_scores(self.net, inputs, word_of, start, length), text, len(texts))
            if len(missing):
                place, last = np.unique((hashes >> np.uint64(64 - self.BITS)).astype(np.int64), return_index=True)
                self.keys[place], self.known[:, place] = hashes[last], extra[:, last]
        return [pa.array(_sigmoid(self.net.slope * best + self.net.shift))]


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", size: int = SAMPLE, longest: int = LONGEST) -> tuple[pa.Array, np.ndarray]:
    """Up to ``size`` texts with words for each label, in a random but repeatable order, of at most ``longest`` characters.

    The sample is drawn from ids alone; only the texts drawn are then fetched.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    short = documents.where(F.length(text_col).between(1, longest) & F.col(text_col).rlike("[^" + BLANK[1:]))
    ids = short.select(id_col).distinct().join(known, id_col)
    drawn = [ids.where(F.col("_label") == k).orderBy(F.xxhash64(id_col), id_col).limit(size) for k in (0, 1)]
    sample = F.broadcast(persist(drawn[0].union(drawn[1]), "labelled"))  # 2 * size rows at most
    table = short.select(id_col, text_col).join(sample, id_col).orderBy(F.xxhash64(id_col), id_col, text_col).select(text_col, "_label").toArrow().combine_chunks()
    texts = table[text_col].cast(pa.large_string())
    return pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string()), table["_label"].to_numpy().astype(np.int64)


def score_toxicity(documents: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7) to every row, from the text alone.

    Null and empty texts get a score near 0. Without a network, which takes
    labelled texts of both kinds, every score is 0. Columns of these names are
    replaced; repeated rows stay.
    """
    if net is None:
        scored = documents.withColumn("score", F.lit(0.0))
    else:
        scored = add_columns(documents, [text_col], StructType([StructField("score", DoubleType())]), lambda: _Scorer(net))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Network | None:
    """Train on a bounded sample of labelled documents; None unless there are texts with words for both labels."""
    texts, known = labelled_sample(documents, labels)
    return train(texts, known) if len(np.unique(known)) == 2 else None


def toxicity_report(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every document; labels of one fold, told by a checksum of the id, are never used."""
    folded = documents.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"), "text")
    net = fit_toxicity(folded.where("not held_out"), labels)
    return score_toxicity(folded, net).select("doc_id", "held_out", "score", "predicted")
