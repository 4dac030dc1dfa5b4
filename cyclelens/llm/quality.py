"""Score text quality with supervised subword embeddings.

A document is the average of learned vectors of its words and their character n-grams, all
hashed into one table, followed by a softmax. The model is trained by stochastic gradient
descent on a bounded sample and applied to whole texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
CACHED_WORDS = 100_000
REPEAT = "\n"  # stands for a pair of equal words; no word can hold a line break


def subwords(word: str) -> list[str]:
    """The word and its character trigrams, with marks at both ends."""
    marked = f"<{word}>"
    return [marked, *[marked[i : i + 3] for i in range(len(marked) - 2)]]


def bucket(subword: str) -> int:
    return zlib.crc32(subword.encode("utf-8", "replace")) % BUCKETS


def repeats(words: list[str]) -> int:
    """How many words equal the one before: the word pairs that tell a text stuck in a loop."""
    return sum(map(eq, words, islice(words, 1, None)))


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets and their shares, which sum to one; both empty for a text without words."""
    buckets: list[int] = []
    copies: list[int] = []
    words = (text or "").split()
    for word, n in [*Counter(words).items(), (REPEAT, repeats(words))]:
        own = [bucket(x) for x in subwords(word)] if word != REPEAT else [bucket(REPEAT)]
        buckets += own
        copies += [n] * len(own)
    ids, at = np.unique(np.array(buckets, dtype=np.int32), return_inverse=True)
    shares = np.bincount(at, weights=copies, minlength=len(ids))
    return ids, (shares / max(shares.sum(), 1)).astype(np.float32)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 8, rate: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax by SGD; returns each bucket's effect on the log-odds, and the bias.

    The output layer is linear in the average, so a bucket's vector acts on the score only through
    its product with the difference of the two classes' weights. Keeping that product is exact.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    weights, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            ids, shares, label = samples[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[ids]
            z = weights @ mean + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ weights
            weights -= now * np.outer(error, mean)
            bias -= now * 0.1 * error
            # Shares are tiny; scaling by the largest keeps common features learning at the given rate.
            vectors[ids] -= now * np.outer(shares / max(shares.max(initial=0), 1e-9), back) * 0.1
    return vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, key: str = "doc_id", text: str = "text", label: str = "label") -> tuple[np.ndarray, float]:
    """Train on ``labels`` (key, label 0 or 1) and the texts they belong to.

    At most ``max_rows`` labelled rows are used, picked by a hash of their key; their whole texts
    are turned into features on the executors, and one task trains on these. Rows without a label
    or a text are not used. Without any rows the model is neutral and scores 0.5.
    """
    picked = (
        labels.where(F.col(label).isin(0, 1))
        .select(key, F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
    )
    texts = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("_text")).join(F.broadcast(picked), key)

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            pairs = [document_features(t) for t in rows["_text"]]
            yield pd.DataFrame({
                "key": rows[key].astype(str),
                "label": rows["_label"],
                "ids": [ids.tobytes() for ids, _ in pairs],
                "shares": [shares.tobytes() for _, shares in pairs],
            })

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        samples = [(np.frombuffer(i, np.int32), np.frombuffer(s, np.float32), int(y)) for i, s, y in zip(rows["ids"], rows["shares"], rows["label"])]
        effects, bias = train([x for x in samples if len(x[0])])
        return pd.DataFrame({"effects": [effects.astype(np.float32).tobytes()], "bias": [bias]})

    features = texts.mapInPandas(featurise, "key string, label int, ids binary, shares binary")
    fitted = features.groupBy().applyInPandas(fit, "effects binary, bias double").collect()
    if not fitted:
        return np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(fitted[0]["effects"], np.float32), fitted[0]["bias"]


class _Effects(dict):
    """Subword -> its bucket's effect; bounded in size."""

    def __init__(self, effects: np.ndarray):
        super().__init__()
        self.effects = effects.tolist()

    def __missing__(self, subword: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[subword] = effect = self.effects[bucket(subword)]
        return effect


class _WordEffects(dict):
    """Word -> its subwords' summed effect and, as the imaginary part, their number; bounded in size."""

    def __init__(self, effects: np.ndarray):
        super().__init__()
        self.subwords = _Effects(effects)

    def __missing__(self, word: str) -> complex:
        if len(self) >= CACHED_WORDS:
            self.clear()
        own = subwords(word)
        whole = self.subwords.effects[bucket(own[0])]
        self[word] = value = complex(whole + sum(map(self.subwords.__getitem__, own[1:])), len(own))
        return value

    def total(self, words: list[str]) -> complex:
        """The same sums over all words of a text and its repeated pairs."""
        return sum(map(self.__getitem__, words), repeats(words) * complex(self.subwords[REPEAT], 1))


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is of good quality, from the whole text.

    A null, empty or blank text has no features; it gets the score of the bias alone.
    """
    effects, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordEffects(effects)
        for texts in batches:
            sums = np.array([known.total((t or "").split()) for t in texts], dtype=complex)
            yield pd.Series(1 / (1 + np.exp(-(sums.real / np.maximum(sums.imag, 1) + bias))))

    return score(text)


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float], min_score: float = 0.3, text: str = "text") -> DataFrame:
    """The rows whose text scores ``min_score`` or more, unchanged."""
    return docs.where(quality_score(F.col(text), model) >= min_score)
