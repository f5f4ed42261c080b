"""Toxicity scores from a learned lexicon that also matches misspelled terms.

The lexicon holds words, and beginnings of words, that mark texts labelled
toxic. Its trie is intersected with a Levenshtein automaton of distance 1,
which gives one finite automaton over bytes; all words of many texts run
through it side by side. Words of clean texts that only look misspelled
are exceptions in it. Each match is weighed by its context: within quotes
or after a reporting word it counts less. A logistic regression on the
weighed matches gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm import text as tx

TRAINING_TEXTS = 8000
#: A term marks toxic texts when this share of the texts that hold it is toxic, and so many texts hold it.
TERM_PURITY = 0.95
TERM_TEXTS = 8
SHORTEST_TERM = 3
LONGEST_PREFIX = 10
#: Whole words from this length on also match with one letter wrong, missing or added.
MISSPELLED_FROM = 5
MISSPELLED_WEIGHT = 0.8
REPORTED_WEIGHT = 0.25
CONTEXT_BYTES = 60
#: Quotation marks, and words that report what somebody said.
QUOTES = ('"', "“", "”", "„", "«", "»")
REPORTING = ("said", "says", "wrote", "quote", "quoted", "called", "word", "term")

EXACT, MISSPELLED = 2, 1
_FOLDED = np.zeros(256, np.uint8)
_FOLDED[48:58] = np.arange(48, 58)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)
_QUOTES = tuple(q.encode() for q in QUOTES)
_REPORTING = tuple(w.encode() for w in REPORTING)


@dataclass(frozen=True)
class Lexicon:
    """Whole words, beginnings of words, and clean words that must not count as misspelled."""

    words: tuple[str, ...]
    prefixes: tuple[str, ...]
    clean: tuple[str, ...] = ()


@dataclass(frozen=True)
class ToxicityModel:
    table: np.ndarray
    accepts: np.ndarray
    bias: float
    weights: np.ndarray


def automaton(lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Transition table (state, byte) and what each state accepts; state 0 rejects, state 1 starts."""
    children, ends = [{}], [set()]
    for kind, terms in (("word", lexicon.words), ("prefix", lexicon.prefixes), ("clean", lexicon.clean)):
        for term in terms:
            node = 0
            for byte in term.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(set())
                node = children[node][byte]
            ends[node].add(kind if kind != "word" or len(term) < MISSPELLED_FROM else "loose")
    loose = [("loose" in e) for e in ends]
    for node in range(len(children) - 1, -1, -1):
        loose[node] = loose[node] or any(loose[c] for c in children[node].values())

    def closed(states: set[tuple[int, int]]) -> frozenset:
        missing = {(c, 1) for n, e in states if e == 0 for c in children[n].values() if loose[c]}
        return frozenset(s for s in states | missing if s[1] == 0 or (s[0], 0) not in states)

    def step(states: frozenset, byte: int) -> frozenset | None:
        after = set()
        for node, edits in states:
            child = children[node].get(byte)
            if child is not None and (edits == 0 or loose[child]):
                after.add((child, edits))
                if edits == 0 and "prefix" in ends[child]:
                    return None
            if edits == 0:
                after |= {(c, 1) for b, c in children[node].items() if b != byte and loose[c]}
                if loose[node]:
                    after.add((node, 1))
        return closed(after)

    def accepted(states: frozenset) -> int:
        if any(e == 0 and ends[n] & {"word", "loose"} for n, e in states):
            return EXACT
        if any(e == 0 and "clean" in ends[n] for n, e in states):
            return 0
        return MISSPELLED if any("loose" in ends[n] for n, _ in states) else 0

    known = sorted({b for c in children for b in c})
    start, absorbing = closed({(0, 0)}), 2
    numbers, order = {frozenset(): 0, start: 1}, [frozenset(), start, None]
    rows, at = [], 0
    while at < len(order):
        states, row = order[at], np.zeros(256, np.int32)
        at += 1
        if states is None:
            row[:] = absorbing
        elif states:
            for byte in [0, *known]:
                target = step(states, byte)
                if target is None:
                    number = absorbing
                elif (number := numbers.get(target)) is None:
                    number = numbers[target] = len(order)
                    order.append(target)
                if byte:
                    row[byte] = number
                else:
                    row[:] = number
        rows.append(row)
    return np.stack(rows), np.array([EXACT if s is None else accepted(s) for s in order], np.int8)


def _matches(texts: list[bytes], table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All matches: text, start and end in the joined bytes, kind; and those bytes."""
    data, starts = tx.joined(texts)
    folded = _FOLDED[data]
    inside = folded > 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edge = np.concatenate([[0], edge])
    begin, end = edge[0::2], edge[1::2]
    state, at, place = np.ones(len(begin), np.int32), np.arange(len(begin)), begin.copy()
    while len(at):
        state[at] = moved = table[state[at], folded[place]]
        place = place + 1
        going = (moved != 0) & (place < end[at])
        at, place = at[going], place[going]
    hit = np.flatnonzero(accepts[state])
    text = np.searchsorted(starts, begin[hit], side="right") - 1
    return text, begin[hit], end[hit], accepts[state[hit]], data


def _reported(context: bytes, at: int, end: int) -> bool:
    """Whether the place is between quotation marks or follows a reporting word."""
    before, after = context[:at], context[end:]
    if any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES):
        return True
    words = before.lower().split()[-4:]
    return any(w.strip(b".,:;") in _REPORTING for w in words)


def _features(texts: list[bytes], table: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """For each text the logarithm of its weighed matches, and of their number for 1000 bytes."""
    weights = np.zeros(len(texts))
    for part in tx.blocks(texts):
        text, begin, end, kind, data = _matches(texts[part], table, accepts)
        lines = np.cumsum([0, *(len(t) + 1 for t in texts[part])])
        for t, b, e, k in zip(text.tolist(), begin.tolist(), end.tolist(), kind.tolist(), strict=True):
            low, high = max(lines[t], b - CONTEXT_BYTES), min(lines[t + 1], e + CONTEXT_BYTES)
            weight = 1.0 if k == EXACT else MISSPELLED_WEIGHT
            if _reported(data[low:high].tobytes(), b - low, e - low):
                weight *= REPORTED_WEIGHT
            weights[t + part.start] += weight
    sizes = np.fromiter(map(len, texts), float, len(texts))
    return np.stack([np.log1p(weights), np.log1p(1000 * weights / (sizes + 200))], axis=1)


def learn_lexicon(labelled: DataFrame, text: str, toxic: str) -> Lexicon:
    """Terms that occur almost only in texts labelled toxic.

    Where most texts with a beginning have one longer term in common, the
    longer one is taken.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    terms = F.transform(words, lambda w: F.concat(F.array(F.concat(w, F.lit(" "))), F.transform(
        F.sequence(F.lit(SHORTEST_TERM), F.greatest(F.lit(SHORTEST_TERM), F.least(F.length(w), F.lit(LONGEST_PREFIX)))),
        lambda n: F.substr(w, F.lit(1), n))))
    counted = (labelled.select(F.col(toxic).alias("toxic"), F.explode(F.array_distinct(F.flatten(terms))).alias("term"))
               .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("texts"))
               .filter((F.col("bad") >= TERM_TEXTS) & (F.col("bad") >= TERM_PURITY * F.col("texts"))
                       & (F.length(F.trim("term")) >= SHORTEST_TERM)))
    found = {r.term: r.bad for r in counted.collect()}
    chosen: list[str] = []
    for term in sorted(found, key=len):
        if any(term.startswith(c) for c in chosen):
            continue
        best = term
        while longer := [t for t in found if len(t) == len(best) + 1 and t.startswith(best) and found[t] >= 0.8 * found[term]]:
            best = max(longer, key=found.get)
        chosen.append(best)
    return Lexicon(tuple(sorted(t.strip() for t in chosen if t.endswith(" "))),
                   tuple(sorted(t for t in chosen if not t.endswith(" "))))


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Learns from texts labelled 1 (toxic) or 0; None when there is no text of both kinds.

    ``labelled`` is read several times and should be a bounded, stored sample.
    """
    lexicon = learn_lexicon(labelled, text, toxic)
    table, accepts = automaton(lexicon)

    @pandas_udf("array<string>")
    def misspelled(texts: pd.Series) -> pd.Series:
        out = []
        for body in tx.encoded(texts.tolist()):
            _, begin, end, kind, data = _matches([body], table, accepts)
            out.append(sorted({_FOLDED[data[b:e]].tobytes().decode("utf-8", "ignore")
                               for b, e, k in zip(begin, end, kind, strict=True) if k == MISSPELLED}))
        return pd.Series(out)

    clean = labelled.filter(F.col(toxic) == 0).select(F.explode(misspelled(text)).alias("word")).distinct()
    lexicon = Lexicon(lexicon.words, lexicon.prefixes, tuple(sorted(r.word for r in clean.collect() if r.word)))
    table, accepts = automaton(lexicon)
    rows = labelled.filter(F.col(toxic).isNotNull()).select(
        F.col(toxic).cast("double").alias("toxic"), _measured(text, table, accepts).alias("x")).select("toxic", "x.*").toArrow()
    target, x = rows.column(0).to_numpy(), np.stack([rows.column(1).to_numpy(), rows.column(2).to_numpy()], axis=1)
    if len(set(target.tolist())) < 2:
        return None
    x1 = np.concatenate([np.ones((len(x), 1)), x], axis=1)
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x1 @ beta, -30, 30)))
        slope = x1.T @ (target - p) - 0.1 * beta
        curve = (x1 * (p * (1 - p))[:, None]).T @ x1 + 0.1 * np.eye(3)
        beta += np.clip(np.linalg.solve(curve, slope), -3, 3)
    return ToxicityModel(table, accepts, float(beta[0]), beta[1:])


def _measured(text: Column | str, table: np.ndarray, accepts: np.ndarray) -> Column:
    @pandas_udf("matches double, density double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_features(tx.encoded(texts.tolist()), table, accepts), columns=["matches", "density"])

    return measured(text)


def toxicity_score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic. Null and empty texts score as texts without a match; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    x = _measured(text, model.table, model.accepts)
    logit = model.bias + model.weights[0].item() * x["matches"] + model.weights[1].item() * x["density"]
    return 1 / (1 + F.exp(-logit))
