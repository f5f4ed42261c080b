"""Scores texts with a hidden Markov model over their words.

Baum-Welch training starts from a bounded sample and then takes expected
counts over the whole training corpus, summed by Spark. The latent states
emit frequent words directly. Other words are emitted through their ending:
a state gives the probability of the ending, and the corpus counts that of
the word among all words with this ending. The scaled forward recursion
gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm import text as tx

STATES = 8
#: Words that states emit directly, and words whose counts every task holds; the counts of all others are joined.
SYMBOLS = 16_384
HEAD_WORDS = 100_000
ENDINGS = 256
SAMPLE_TEXTS = 300
SAMPLE_ROUNDS = 25
CORPUS_ROUNDS = 2
SMOOTHING = 0.1
BLOCK_BYTES = 4 << 20
END = np.uint64(1)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in order of their hashes, with counts and symbols, and sums over all words."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_symbols: int
    ending_mass: np.ndarray
    tokens: int
    distinct: int


@dataclass(frozen=True)
class MarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the ending class of each, and where each text begins."""
    words = tx.hashed_words(texts, fold_case=True)
    data, _ = tx.joined(texts)
    last, before = data[words.end - 1], data[np.maximum(words.end - 2, words.begin)]
    ending = (tx.mix((last | np.uint8(32)).astype(np.uint64) * np.uint64(256) + (before | np.uint8(32))) % np.uint64(ENDINGS)).astype(np.int64)
    first = words.first + np.arange(len(words.first))
    return (np.insert(words.hashes, words.first[1:], END), np.insert(ending, words.first[1:], 0), first)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every word hash, with the ending class of the word; summed in each task first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ending = [], []
            data = tx.encoded(batch.column(0).to_pylist())
            for part in tx.blocks(data):
                hashes, endings, _ = _tokens(data[part])
                tokens.append(hashes)
                ending.append(endings.astype(np.int16))
            if tokens:
                words, at, n = np.unique(np.concatenate(tokens), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(np.concatenate(ending)[at]), pa.array(n)], ["word", "ending", "n"])

    return (docs.select(text).mapInArrow(counted, "word long, ending short, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    words, n = head.column("word").to_numpy().view(np.uint64), head.column("n").to_numpy()
    ending = head.column("ending").to_numpy().astype(np.int64)
    direct = min(SYMBOLS, len(words))
    symbols = np.concatenate([np.arange(direct), direct + ending[direct:]])
    mass = np.full(ENDINGS, SMOOTHING)
    tokens = distinct = 0
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[r.ending] += r.n + SMOOTHING * r.words
        tokens, distinct = tokens + r.n, distinct + r.words
    mass -= np.bincount(ending[:direct], weights=n[:direct] + SMOOTHING, minlength=ENDINGS)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], symbols[order], direct, np.maximum(mass, SMOOTHING), tokens, distinct)


def _looked_up(tokens: np.ndarray, ending: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each token, and its count or 0 where the vocabulary's head lacks it."""
    if not len(known.words):
        return known.n_symbols + ending, np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(known.words, tokens), len(known.words) - 1)
    found = known.words[at] == tokens
    return np.where(found, known.symbols[at], known.n_symbols + ending), np.where(found, known.counts[at], 0)


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts from the longest to the shortest, and how many of them have a token at each step."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    reached = np.cumsum(np.bincount(sizes)[::-1])[::-1][1:]
    return order, reached


def log_likelihood(symbols: np.ndarray, first: np.ndarray, model: MarkovModel) -> np.ndarray:
    """Natural logarithm of the probability of each sequence, by the scaled forward recursion."""
    order, reached = _steps(first)
    begin, total = first[:-1][order], np.zeros(len(order))
    alpha = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(reached):
        alpha = (alpha[:n] @ model.moves if t else alpha[:n]) * model.emits[symbols[begin[:n] + t]]
        scale = alpha.sum(axis=1)
        alpha /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(symbols: np.ndarray, first: np.ndarray, model: MarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences (forward and backward recursion)."""
    order, reached = _steps(first)
    begin, states = first[:-1][order], len(model.start)
    forward = np.empty((len(symbols), states), np.float32)
    alpha = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(reached):
        at = begin[:n] + t
        alpha = (alpha[:n] @ model.moves if t else alpha[:n]) * model.emits[symbols[at]]
        alpha /= alpha.sum(axis=1, keepdims=True)
        forward[at] = alpha
    moves, beta = np.zeros((states, states)), np.ones((0, states))
    for t in range(len(reached) - 1, 0, -1):
        n = reached[t]
        beta = np.concatenate([beta, np.ones((n - len(beta), states))])
        ahead = beta * model.emits[symbols[begin[:n] + t]]
        before = forward[begin[:n] + t - 1]
        back = ahead @ model.moves.T
        scale = (before * back).sum(axis=1, keepdims=True)
        moves += before.T @ (ahead / scale)
        beta = back / scale
        forward[begin[:n] + t - 1] = before * beta
    moves *= model.moves
    starts = forward[first[:-1]].sum(axis=0)
    emissions = np.stack([np.bincount(symbols, weights=forward[:, s], minlength=len(model.emits)) for s in range(states)], axis=1)
    return starts, moves, emissions


def _fitted(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, prior: np.ndarray) -> MarkovModel:
    """Probabilities from expected counts, smoothed towards equal moves and the words' overall shares."""
    emits = emissions + 50 * prior[:, None]
    return MarkovModel((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
                       emits / emits.sum(axis=0))


def train(docs: DataFrame, known: Vocabulary, text: str = "text", seed: int = 5) -> MarkovModel:
    """Baum-Welch: some rounds on a bounded sample, then rounds over all texts with the counts summed by Spark."""
    size = known.n_symbols + ENDINGS
    prior = np.full(size, SMOOTHING)
    direct = known.symbols < known.n_symbols
    prior[known.symbols[direct]] += known.counts[direct]
    prior[known.n_symbols:] += known.ending_mass
    prior /= prior.sum()
    rng = np.random.default_rng(seed)
    emits = prior[:, None] * rng.uniform(0.5, 1.5, (size, STATES))
    model = MarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                        emits / emits.sum(axis=0))
    sample = tx.encoded(tx.training_sample(docs.select(text), SAMPLE_TEXTS).toArrow().column(0).to_pylist())
    if sample:
        tokens, ending, first = _tokens(sample)
        symbols, _ = _looked_up(tokens, ending, known)
        for _ in range(SAMPLE_ROUNDS):
            model = _fitted(*expected_counts(symbols, first, model), prior)
    for _ in range(CORPUS_ROUNDS):
        model = _corpus_round(docs, text, known, model, prior)
    return model


def _corpus_round(docs: DataFrame, text: str, known: Vocabulary, model: MarkovModel, prior: np.ndarray) -> MarkovModel:
    size = len(prior)
    shared = docs.sparkSession.sparkContext.broadcast((known, model))

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        total = np.zeros((size + STATES + 1, STATES))
        for batch in batches:
            data = tx.encoded(batch.column(0).to_pylist())
            for part in tx.blocks(data, BLOCK_BYTES):
                tokens, ending, first = _tokens(data[part])
                starts, moves, emissions = expected_counts(_looked_up(tokens, ending, known)[0], first, model)
                total += np.concatenate([emissions, moves, starts[None]])
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, s]) for s in range(STATES))],
                                         ["place", *(f"s{s}" for s in range(STATES))])

    columns = [f"s{s}" for s in range(STATES)]
    summed = (docs.select(text).mapInArrow(expected, "place long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
    total = np.zeros((size + STATES + 1, STATES))
    total[summed.column("place").to_numpy()] = np.stack([summed.column(c).to_numpy() for c in columns], axis=1)
    return _fitted(total[-1], total[size:-1], total[:size], prior)


def score_texts(docs: DataFrame, learned: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row of ``docs``.

    ``learned`` holds the texts to learn from. ``base_score`` is the log10
    probability under smoothed word frequencies, ``score`` that of the
    hidden Markov model. A null or empty text consists of its end alone.
    Words beyond the most frequent ones get their counts by a join.
    """
    counts = tx.cut_lineage(word_counts(learned, text))
    known = vocabulary(counts)
    model = train(learned, known, text)
    shared = docs.sparkSession.sparkContext.broadcast((known, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        for batch in batches:
            data = tx.encoded(batch.column(batch.schema.get_field_index(text)).to_pylist())
            columns: list[list] = [[], [], [], [], []]
            for part in tx.blocks(data, BLOCK_BYTES):
                tokens, ending, first = _tokens(data[part])
                symbols, n = _looked_up(tokens, ending, known)
                log_count = np.where(n > 0, np.log10(n + SMOOTHING), 0)
                indirect = symbols >= known.n_symbols
                within = np.where(indirect, log_count - np.log10(known.ending_mass[ending]), 0)
                columns[0] += np.diff(first).tolist()
                columns[1] += np.add.reduceat((n > 0).astype(np.int64), first[:-1]).tolist()
                columns[2] += np.add.reduceat(log_count, first[:-1]).tolist()
                columns[3] += (log_likelihood(symbols, first, model) / np.log(10) + np.add.reduceat(within, first[:-1])).tolist()
                rare = tokens.view(np.int64)
                columns[4] += [rare[a:b][n[a:b] == 0] for a, b in zip(first[:-1], first[1:], strict=True)]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            others = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != text]
            yield pa.RecordBatch.from_arrays(others + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    others = docs.drop(text)
    names = [*others.columns, "n_tokens", "n_head", "head_score", "head_model", "rare"]
    schema = ", ".join([f"`{c}` {t}" for c, t in others.dtypes]
                       + ["n_tokens long, n_head long, head_score double, head_model double, rare array<long>"])
    rows = tx.cut_lineage(docs.mapInArrow(scored, schema).withColumn("_row", F.monotonically_increasing_id()))
    log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rare = (rows.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("_row").agg(F.count("n").alias("n_rare"), F.sum(log_count).alias("rare_score")))
    rest = F.coalesce("rare_score", F.lit(0.0))
    per_token = float(np.log10(known.tokens + SMOOTHING * (known.distinct + 1)))
    return rows.drop("rare").join(rare, "_row", "left").select(
        *others.columns, "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("head_score") + rest - per_token * F.col("n_tokens")).alias("base_score"),
        (F.col("head_model") + rest).alias("score"))
