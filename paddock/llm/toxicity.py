"""Score whole texts for toxicity with a small recurrent network.

A text is read in overlapping windows of words.  Each word enters as the sum of
an embedding of its own and one of its characters' n-grams, so that words never
seen before still say something.  A bidirectional gated recurrent network reads
a window, attention pools its states into one vector, and a logistic unit scores
that.  The score of a text is that of its highest window.

The network is trained here, in numpy, on labelled texts.  A label belongs to a
whole text: after a first pass over all windows, training goes on with the
window of each text that scores highest, which is where a toxic text is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WORD = re.compile(r"[^\W\d_]+")
WINDOW, STEP = 40, 20  # words of a window, and from one window to the next
UNITS, WIDTH = 8, 16  # states of each direction, and size of an embedding
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 15  # embeddings; words and n-grams share them by hash
CACHE_WORDS, BLOCK_WORDS = 400_000, 8_000
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 4_000, 100_000


def hashed(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of words; rows of their n-grams, one after the other; where each word's begin.

    The n-grams are those of three and five characters of the word between two marks.
    """
    codes = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    power = np.uint64(0x9E3779B97F4A7C15) ** np.arange(5, dtype=np.uint64)
    mixed = (codes + np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    padded = np.concatenate([mixed, np.zeros(4, dtype=np.uint64)])
    three = sum(padded[i : i + len(codes)] * power[i] for i in range(3))
    five = three + padded[3 : 3 + len(codes)] * power[3] + padded[4 : 4 + len(codes)] * power[4]
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))  # characters up to the word's end
    five = np.where(left >= 5, five, three)
    three = np.where(left >= 3, three, mixed)
    spread = np.uint64(0xD6E8FEB86659FD93)
    grams = np.stack([(three * spread) >> np.uint64(49), (five * spread) >> np.uint64(49)], axis=1).ravel().astype(np.int32)
    places = np.arange(len(codes), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    whole = np.add.reduceat(mixed * (places * np.uint64(2) + np.uint64(1)) * spread, starts)
    return ((whole ^ (whole >> np.uint64(29))) * spread >> np.uint64(50)).astype(np.int64), grams, starts * 2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name, with the forward pass and its gradients."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {
            "words": (WORD_ROWS, WIDTH), "grams": (GRAM_ROWS, WIDTH), "into": (WIDTH, 6 * UNITS), "shift": (6 * UNITS,),
            "again": (2, UNITS, 3 * UNITS), "look": (2 * UNITS,), "out": (2 * UNITS,), "bias": (1,),
        }
        scale = {"words": 0.1, "grams": 0.1, "into": 0.3, "again": 0.3, "look": 0.3, "out": 0.3}
        self.values = {k: (rng.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()}

    def embedded(self, rows: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(grams)))
        return self.values["words"][rows] + np.add.reduceat(self.values["grams"][grams], starts) / counts[:, None]

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What a word adds to the gates of both directions."""
        return vectors @ self.values["into"] + self.values["shift"]

    def forward(self, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows; ``x`` is (WINDOW, windows, 6 * UNITS), ``real`` tells words from padding."""
        n, again = x.shape[1], self.values["again"]
        h = np.zeros((2, n, UNITS), dtype=np.float32)
        states = np.empty((WINDOW, n, 2 * UNITS), dtype=np.float32)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            inner = np.stack([x[t, :, : 3 * UNITS], x[back, :, 3 * UNITS :]])
            own = h @ again
            gates = sigmoid(inner[..., : 2 * UNITS] + own[..., : 2 * UNITS])
            hold, reset = gates[..., :UNITS], gates[..., UNITS:]
            new = np.tanh(inner[..., 2 * UNITS :] + reset * own[..., 2 * UNITS :])
            mask = np.stack([real[t], real[back]])[..., None]
            after = np.where(mask, new + hold * (h - new), h)
            if keep is not None:
                keep.append((h, hold, reset, new, own[..., 2 * UNITS :], mask))
            h = after
            states[t, :, :UNITS], states[back, :, UNITS:] = h
        weight = np.where(real, states @ self.values["look"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight *= real
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.values["out"] + self.values["bias"]

    def gradients(self, keep: list, real: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Of the loss whose slope by each logit is given: by ``x``, and by the parameters behind it."""
        states, weight, pooled = keep.pop()
        look, out, again = (self.values[k] for k in ("look", "out", "again"))
        by_pooled = slope[:, None] * out
        by_weight = np.einsum("nu,tnu->tn", by_pooled, states)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        by_state = weight[..., None] * by_pooled + by_score[..., None] * look
        found = {"out": slope @ pooled, "bias": slope.sum(keepdims=True), "look": np.einsum("tn,tnu->u", by_score, states),
                 "again": np.zeros_like(again)}
        by_x = np.zeros((WINDOW, len(slope), 6 * UNITS), dtype=np.float32)
        by_h = np.zeros((2, len(slope), UNITS), dtype=np.float32)
        for t in reversed(range(WINDOW)):
            back = WINDOW - 1 - t
            h, hold, reset, new, own, mask = keep.pop()
            by_h += np.stack([by_state[t, :, :UNITS], by_state[back, :, UNITS:]])
            here = by_h * mask
            by_new = here * (1 - hold) * (1 - new**2)
            by_hold = here * (h - new) * hold * (1 - hold)
            by_reset = by_new * own * reset * (1 - reset)
            inner = np.concatenate([by_hold, by_reset, by_new], axis=-1)
            by_x[t, :, : 3 * UNITS] += inner[0]
            by_x[back, :, 3 * UNITS :] += inner[1]
            outer = np.concatenate([by_hold, by_reset, by_new * reset], axis=-1)
            found["again"] += h.transpose(0, 2, 1) @ outer
            by_h = by_h * ~mask + here * hold + outer @ again.transpose(0, 2, 1)
        return by_x, found


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and first words of all windows, for texts of so many words; a text has one at least."""
    counts = np.maximum(1, -(-(lengths - STEP) // STEP))
    text = np.repeat(np.arange(len(lengths)), counts)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP


class Scorer:
    """A trained network that remembers what each word adds to the gates."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.table = np.zeros((1024, 6 * UNITS), dtype=np.float32)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all words of the texts, and how many each text has."""
        if len(self.place) > CACHE_WORDS:
            self.forget()
        words = [WORD.findall(text.lower()) for text in texts]
        new = list({w for some in words for w in some if w not in self.place})
        if new:
            first = len(self.place)
            while len(self.table) < first + len(new):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first : first + len(new)] = self.network.inputs(self.network.embedded(*hashed(new)))
            self.place.update(zip(new, range(first, first + len(new))))
        lengths = np.array([len(some) for some in words])
        place = self.place
        return np.fromiter((place[w] for some in words for w in some), np.int64, int(lengths.sum())), lengths

    def window_logits(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts, first words and logits of all windows."""
        text, first = windows(lengths)
        begin = np.cumsum(lengths) - lengths
        logits = np.empty(len(text), dtype=np.float32)
        span = np.arange(WINDOW)[:, None]
        for low in range(0, len(text), 1_000):
            t, f = text[low : low + 1_000], first[low : low + 1_000]
            real = span + f < lengths[t]
            at = np.minimum(begin[t] + f + span, max(0, len(ids) - 1))
            x = self.table[ids[at]] if len(ids) else np.zeros((*at.shape, 6 * UNITS), dtype=np.float32)
            logits[low : low + 1_000] = self.network.forward(x, real)
        return text, first, logits

    def scores(self, texts: list[str]) -> np.ndarray:
        """The score of each text's highest window, between 0 and 1."""
        ids, lengths = self.ids(texts)
        text, _, logits = self.window_logits(ids, lengths)
        return 1 / (1 + np.exp(-np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64)))


def train(texts: list[str], labels: Sequence[int], readings: int = 12_000, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Network:
    """A network fitted to texts with labels 1 (toxic) and 0, over at least three passes and ``readings`` texts."""
    rng, network = np.random.default_rng(seed), Network(seed)
    wanted = np.asarray(labels, dtype=np.float32)
    place: dict[str, int] = {}
    numbered = [np.array([place.setdefault(w, len(place)) for w in WORD.findall(text.lower())], dtype=np.int32) for text in texts]
    if not place or wanted.min() == wanted.max():
        network.values["bias"][:] = np.log((wanted.sum() + 0.5) / (len(wanted) - wanted.sum() + 0.5))
        network.values["out"][:] = 0
        return network
    lengths, ids = np.array([len(some) for some in numbered]), np.concatenate(numbered)
    begin = np.cumsum(lengths) - lengths
    # Some thousand words at a time: hashing and embedding take far more memory than what they give.
    known = list(place)
    blocks = [hashed(known[i : i + BLOCK_WORDS]) for i in range(0, len(known), BLOCK_WORDS)]
    rows, grams = (np.concatenate([b[i] for b in blocks]) for i in range(2))
    before = np.cumsum([0, *(len(b[1]) for b in blocks)])
    starts = np.concatenate([b[2] + n for b, n in zip(blocks, before)])
    ends = np.append(starts, len(grams))
    text, first = windows(lengths)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.values.items()}
    step = 0
    for turn in range(max(3, -(-readings // len(texts)))):
        if turn:  # the highest window of each text
            scorer = Scorer(network)
            scorer.table = np.concatenate([network.inputs(network.embedded(*b)) for b in blocks])
            logits = scorer.window_logits(ids, lengths)[2]
            order = np.lexsort((logits, text))
            chosen = order[np.searchsorted(text, np.arange(len(texts)), "right") - 1]
        else:  # up to four windows of each text
            chosen = np.unique(np.searchsorted(text, np.repeat(np.arange(len(texts)), 4)) + rng.integers(0, 1 << 30, 4 * len(texts)) % np.repeat(np.bincount(text), 4))
        rng.shuffle(chosen)
        for low in range(0, len(chosen), batch):
            some = chosen[low : low + batch]
            of, at = text[some], first[some]
            span = np.arange(WINDOW)[:, None] + at
            real = span < lengths[of]
            used, inverse = np.unique(ids[np.minimum(begin[of] + span, len(ids) - 1)], return_inverse=True)
            counts = ends[used + 1] - ends[used]
            own = np.cumsum(counts) - counts
            their = grams[np.repeat(ends[used] - own, counts) + np.arange(counts.sum())]
            vectors = network.embedded(rows[used], their, own)
            keep: list = []
            x = network.inputs(vectors)[inverse.reshape(real.shape)]
            slope = (sigmoid(network.forward(x, real, keep)) - wanted[of]) / len(some)
            by_x, found = network.gradients(keep, real, slope.astype(np.float32))
            by_input = np.zeros((len(used), 6 * UNITS), dtype=np.float32)
            np.add.at(by_input, inverse.ravel(), by_x.reshape(-1, 6 * UNITS))
            found["into"], found["shift"] = vectors.T @ by_input, by_input.sum(axis=0)
            by_vector = by_input @ network.values["into"].T
            step += 1
            for name, where, slopes in (
                ("words", rows[used], by_vector), ("grams", their, np.repeat(by_vector / counts[:, None], counts, axis=0)),
                *((k, None, v) for k, v in found.items()),
            ):
                value, (mean, square) = network.values[name], moments[name]
                if where is not None:  # rows of an embedding move only when they are used
                    where, back = np.unique(where, return_inverse=True)
                    total = np.zeros((len(where), WIDTH), dtype=np.float32)
                    np.add.at(total, back, slopes)
                    slopes = total
                at_rows = slice(None) if where is None else where
                mean[at_rows] = 0.9 * mean[at_rows] + 0.1 * slopes
                square[at_rows] = 0.99 * square[at_rows] + 0.01 * slopes**2
                value[at_rows] -= rate * (mean[at_rows] / (1 - 0.9**step)) / (np.sqrt(square[at_rows] / (1 - 0.99**step)) + 1e-6)
    return network


def fitted(docs: DataFrame, labels: DataFrame, held_out: int = 5) -> Network:
    """A network fitted to at most ``SAMPLE_TEXTS`` labelled texts of at most ``SAMPLE_CHARACTERS``.

    ``labels`` has (doc_id, toxic).  Rows whose crc32 of the id, as text, is a multiple of
    ``held_out`` are never learnt from; the sample goes by hash of the id.
    """
    known = labels.where("toxic IN (0, 1)").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % held_out != 0)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()  # bounded by both limits
    return train([r.text for r in rows], [r.toxic for r in rows]) if rows else train([""], [0])


#: The scorer of the network last used: a Python worker keeps the words it has met for its next task.
_scorers: dict[bytes, Scorer] = {}


def toxicity(network: Network):
    """A column function from texts to scores between 0 and 1; null counts as empty."""
    digest = sha256(b"".join(v.tobytes() for v in network.values.values())).digest()

    @F.arrow_udf(DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if digest not in _scorers:
            _scorers.clear()
            _scorers[digest] = Scorer(network)
        scorer = _scorers[digest]
        for column in columns:
            out, some, length = [], [], 0
            for text in column:
                some.append(text.as_py() or "")
                length += len(some[-1])
                if length > 1 << 20:
                    out.append(scorer.scores(some))
                    some, length = [], 0
            if some:
                out.append(scorer.scores(some))
            yield pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return score


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns."""
    return docs.where(toxicity(fitted(docs, labels))("text") < least)
