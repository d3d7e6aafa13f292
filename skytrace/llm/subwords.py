"""Text classifier: averaged vectors of hashed n-grams under a softmax, trained in numpy.

Every n-gram of characters (and, if asked for, every word and pair of words)
hashes to a learned vector.  A text is the mean of its vectors, and a linear
layer with a softmax gives the labels' probabilities.  As the layer is linear,
scoring needs only each n-gram's share in each label: one table of
``2 ** bits`` rows, small whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.textbytes import SPACED_WORDS, Texts, mix, slices


@dataclass(frozen=True)
class Features:
    """Which n-grams make up a text."""

    grams: tuple[int, ...] = (3, 4)
    words: bool = False
    lower: bool = True
    bits: int = 16

    def places(self, texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per kind of n-gram: table rows, and the range of them that each text has."""
        texts = texts.lowered() if self.lower else texts
        shift, out = np.uint64(64 - self.bits), []
        data, starts = texts.data, texts.starts
        for size in self.grams:
            count = max(len(data) - size + 1, 0)
            value = np.full(count, size, dtype=np.uint64)
            for step in range(size):
                value = value << np.uint64(8) | data[step : step + count]
            ends = np.clip(starts[1:] - size + 1, 0, count)
            out.append(((mix(value) >> shift).astype(np.int32), np.minimum(starts[:-1], ends), ends))
        if self.words:
            words = texts.words(SPACED_WORDS)
            # a pair is hashed by its difference, so any doubled word is one feature
            pairs = mix(words.hash[1:] - words.hash[:-1])
            first, end = words.first[:-1], words.first[1:]
            out.append(((words.hash >> shift).astype(np.int32), first, end))
            ends = np.clip(end - 1, 0, len(pairs))
            out.append(((pairs >> shift).astype(np.int32), np.minimum(first, ends), ends))
        return out


@dataclass(frozen=True)
class Training:
    """How the model is fitted."""

    size: int = 16
    epochs: int = 6
    rate: float = 0.5
    #: every fifth text is kept back to calibrate the probabilities
    held_back: int = 5
    #: accepted predictions should be right this often
    precision: float = 0.99
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """Shares of each n-gram in each label, and the calibration of the result."""

    labels: tuple
    features: Features
    shares: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    #: below this probability a prediction is rejected
    threshold: float = 0.0

    def logits(self, texts: Texts) -> np.ndarray:
        total = np.zeros((len(texts), len(self.labels)))
        count = np.zeros(len(texts))
        for rows, begin, end in self.features.places(texts):
            count += end - begin
            for label in range(len(self.labels)):
                sums = np.zeros(len(rows) + 1)
                np.cumsum(self.shares[label][rows], out=sums[1:])
                total[:, label] += sums[end] - sums[begin]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Calibrated probability of each label; a text without n-grams gets the bias alone."""
        return softmax(self.logits(texts) * self.sharpness)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def bags(texts: pa.Array, features: Features) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its table rows and the share of each."""
    out = []
    for _, _, part in slices(texts):
        kinds = features.places(part)
        for i in range(len(part)):
            rows = np.concatenate([rows[begin[i] : end[i]] for rows, begin, end in kinds])
            rows, counts = np.unique(rows, return_counts=True)
            out.append((rows, (counts / max(counts.sum(), 1)).astype(np.float32)))
    return out


def train(texts: pa.Array, labels: list, features: Features, how: Training = Training()) -> Model:
    """Fit a model by stochastic gradient descent, one text at a time.

    Without any text the model has the single label None.
    """
    names = tuple(sorted(set(labels), key=str)) or (None,)
    target = np.array([names.index(label) for label in labels], dtype=np.int64)
    dice = np.random.default_rng(how.seed)
    vectors = dice.normal(0, 0.1, (1 << features.bits, how.size)).astype(np.float32)
    layer = dice.normal(0, 0.3, (how.size, len(names))).astype(np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    texts_bags = bags(texts, features) if len(texts) else []
    order = dice.permutation(len(target))
    held, learned = order[:: how.held_back], np.delete(order, np.s_[:: how.held_back])
    if len(names) < 2 or not len(learned):
        held, learned = held[:0], learned[:0]
    for epoch in range(how.epochs):
        rate = how.rate * (1 - epoch / how.epochs)
        for i in dice.permutation(learned):
            rows, shares = texts_bags[i]
            if not len(rows):
                continue
            mean = shares @ vectors[rows]
            error = softmax(mean @ layer + bias)
            error[target[i]] -= 1
            # scaled so that the text's own mean moves by the whole step
            back = rate * (layer @ error) / (shares @ shares)
            vectors[rows] -= shares[:, None] * back
            layer -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
    model = Model(names, features, np.ascontiguousarray((vectors @ layer).T), bias)
    return calibrated(model, texts.take(pa.array(held)), target[held], how) if len(held) else model


def calibrated(model: Model, texts: pa.Array, target: np.ndarray, how: Training) -> Model:
    """Sharpness by the likelihood of texts kept back; the threshold by their precision."""
    logits = np.concatenate([model.logits(part) for _, _, part in slices(texts)])

    def loss(sharpness: float) -> float:
        return -np.log(softmax(logits * sharpness)[np.arange(len(target)), target] + 1e-9).mean()

    sharpness = min(np.geomspace(0.05, 20, 60), key=loss)
    found = softmax(logits * sharpness)
    best, right = found.max(axis=1), found.argmax(axis=1) == target
    order = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[order]) >= how.precision * np.arange(1, len(order) + 1))
    threshold = float(best[order[precise[-1]]]) if len(precise) else 1.0
    return replace(model, sharpness=float(sharpness), threshold=threshold)


def labelled_sample(rows: DataFrame, key: str, most: int) -> pa.Table:
    """About ``most`` of the rows, chosen by a hash of ``key``; all if there are fewer."""
    total = rows.count()
    share = min(1.0, most / max(total, 1))
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    return (rows.where(chosen) if share < 1 else rows).toArrow()
