"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its byte n-grams, and a linear
softmax on that mean names the language. Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample. As everything
up to the softmax is linear, prediction needs one table with a weight for
each n-gram bucket and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from tessera.llm import text as tx

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
BUCKET_BITS = 13
DIMENSIONS = 16
TRAINING_TEXTS = 3000

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Weight of each bucket for each language, and what calibration found."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    accept_from: float


def _buckets(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every byte for each width, and where each text starts and ends."""
    gap = b" " * max(WIDTHS)
    data = _LETTERS[np.frombuffer(gap.join([*texts, b""]), np.uint8)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]]).astype(np.int64)
    rolling = tx.RollingHash(data)
    shift = np.uint64(64 - BUCKET_BITS)
    return [(rolling.of_all(w) >> shift).astype(np.int32) for w in WIDTHS], starts, starts + lengths


@pandas_udf(ArrayType(IntegerType()))
def _bucket_counts(texts: pd.Series) -> pd.Series:
    """Occurrences of every bucket in each text."""
    out = []
    for body in tx.encoded(texts.tolist()):
        grams, starts, ends = _buckets([body])
        out.append(sum(np.bincount(g[starts[0]:ends[0]], minlength=1 << BUCKET_BITS) for g in grams).astype(np.int32))
    return pd.Series(out)


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          sample: int = TRAINING_TEXTS, epochs: int = 12, seed: int = 7) -> LanguageModel | None:
    """Fits the model to about ``sample`` texts with a language; None when there are none.

    A fifth of the sample isn't learned from. It sets the temperature of the
    scores and the score from which 99 % of the predictions are right.
    """
    known = labelled.filter(F.col(language).isNotNull() & (F.length(text) > 0))
    rows = (tx.training_sample(known, sample)
            .select(F.col(language).alias("lang"), _bucket_counts(text).alias("counts")).toArrow())
    if not rows.num_rows:
        return None
    names = np.array(rows.column("lang").to_pylist(), dtype=str)
    languages, target = np.unique(names, return_inverse=True)
    counts = rows.column("counts").combine_chunks().flatten().to_numpy().reshape(len(names), -1).astype(np.float32)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, learned = order[:len(rows) // 5], order[len(rows) // 5:]
    embedding = rng.normal(0, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 32)):
            x = counts[batch]
            hidden = x @ embedding
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = error @ softmax.T
            softmax -= rate * 0.1 * hidden.T @ error
            bias -= 0.01 * rate * error.sum(axis=0)
            embedding -= rate * x.T @ back
    weights = embedding @ softmax
    check = held if len(held) else learned
    logits, truth = counts[check] @ weights + bias, target[check]
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(
        _softmax(logits / t)[np.arange(len(check)), truth] + 1e-9).mean())
    scores = _softmax(logits / temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    by_score = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[by_score]) >= 0.99 * np.arange(1, len(check) + 1))
    accept_from = float(best[by_score][precise[-1]]) if len(precise) else 1.0
    return LanguageModel(languages.tolist(), weights.astype(np.float32), bias, float(temperature), accept_from)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _scores(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    grams, starts, ends = _buckets(texts)
    n = np.maximum((ends - starts) * len(WIDTHS), 1)
    logits = np.empty((len(texts), len(model.languages)))
    sums = np.zeros(len(grams[-1]) + 1)
    for i in range(len(model.languages)):
        weight = np.ascontiguousarray(model.weights[:, i])
        total = sum(weight[g[:len(grams[-1])]] for g in grams)
        np.cumsum(total, dtype=np.float64, out=sums[1:])
        logits[:, i] = (sums[ends] - sums[starts]) / n + model.bias[i]
    return _softmax(logits / model.temperature)


def _has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def predicted_language(text: Column | str, model: LanguageModel | None) -> Column:
    """Struct of the most likely language, its probability and whether that is too low to be relied on.

    A text that is null or has no letter gets ``und`` with score 0, and so
    does every text when there was nothing to learn from.
    """
    @pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        names, best = [UNKNOWN] * len(values), np.zeros(len(values))
        if model is not None:
            data = tx.encoded(values)
            for part in tx.blocks(data):
                scores = _scores(data[part], model)
                for i, row in enumerate(scores, part.start):
                    if _has_letter(values[i]):
                        names[i], best[i] = model.languages[int(row.argmax())], row.max()
        accept_from = model.accept_from if model else 1.0
        return pd.DataFrame({"lang_pred": names, "score": best, "rejected": best < accept_from})

    return predicted(text)
