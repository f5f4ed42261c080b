"""Quality rules on repetition, from a suffix array over each text's words.

The suffix array is built by prefix doubling for a block of texts at once;
words of different texts never compare equal. The longest common prefixes
of neighbours in it are the maximal repeated passages. A text is dropped
when repeats cover too much of it or one repeat makes up too much of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tessera.llm import text as tx

PROFILE_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "covered_words long, longest_repeat long, base_failed boolean, kept boolean")
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the quality rules.

    ``min_words``: shorter texts fail. ``window`` and ``max_window_share``:
    the share of words in repeated windows of that many words.
    ``min_repeat``: words from which a repeated passage counts;
    ``max_covered``: share of the text that such passages may cover;
    ``max_longest``: share of the text that one of them may have, once it
    has over ``long_repeat`` words.
    """

    min_words: int = 20
    window: int = 8
    max_window_share: float = 0.30
    min_repeat: int = 5
    max_covered: float = 0.40
    long_repeat: int = 30
    max_longest: float = 0.25


def longest_repeats(words: tx.Words) -> np.ndarray:
    """For each word, the length of the longest passage from it on that its text holds elsewhere too."""
    n = len(words.hashes)
    found = np.zeros(n, np.int64)
    if n < 2:
        return found
    stop = words.first[words.text + 1]
    keys = tx.mix(words.hashes + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    sorted_keys, at = keys[order], np.arange(n)
    first = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, at, 0))
    levels, width = [rank], 1
    tied = ~(first & np.concatenate([first[1:], [True]]))
    active = order[tied]
    while active.size:
        after = active + width
        second = np.where(after < stop[active], rank[np.minimum(after, n - 1)], -1) + 1
        key = rank[active] << 32 | second
        by = np.argsort(key)
        active, key = active[by], key[by]
        at = np.arange(len(active))
        group = key >> 32
        opens = np.concatenate([[True], group[1:] != group[:-1]])
        place = group + at - np.maximum.accumulate(np.where(opens, at, 0))
        order[place] = active
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[active] = np.maximum.accumulate(np.where(first, place, 0))
        levels.append(rank)
        active = active[~(first & np.concatenate([first[1:], [True]]))]
        width *= 2
    a, b = order[:-1], order[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < stop[a]) & (j < stop[b])
        level = levels[k]
        common += (inside & (level[np.minimum(i, n - 1)] == level[np.minimum(j, n - 1)])).astype(np.int64) << k
    np.maximum.at(found, a, common)
    np.maximum.at(found, b, common)
    return found


def _covered(repeats: np.ndarray, least: int, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words of each text inside a repeated passage of ``least`` words or more."""
    at = np.arange(len(repeats))
    reach = np.maximum.accumulate(np.where(repeats >= least, at + repeats, 0)) if len(at) else at
    return np.bincount(text[reach > at], minlength=n_texts)


def profile(texts: list[str | None], rules: RepetitionRules = RepetitionRules()) -> pd.DataFrame:
    """Word, symbol, line and repetition counts of each text, and the verdict."""
    parts = []
    data = tx.encoded(texts)
    for part in tx.blocks(data):
        block = data[part]
        words = tx.hashed_words(block)
        n_words = np.diff(words.first)
        repeats = longest_repeats(words)
        longest = np.zeros(len(block), np.int64)
        np.maximum.at(longest, words.text, repeats)
        lines = [[line for line in t.split(b"\n") if line.strip(tx.WHITESPACE)] for t in block]
        parts.append(pd.DataFrame({
            "n_words": n_words,
            "word_chars": [len(t.translate(None, tx.WHITESPACE + _CONTINUATION)) for t in block],
            "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in block],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": _covered(repeats, rules.window, words.text, len(block)),
            "covered_words": _covered(repeats, rules.min_repeat, words.text, len(block)),
            "longest_repeat": longest,
        }))
    if not parts:
        return pd.DataFrame({c.split()[0]: [] for c in PROFILE_SCHEMA.split(", ")})
    out = pd.concat(parts, ignore_index=True)
    n = out.n_words
    out["base_failed"] = (n < rules.min_words) | (100 * out.n_repeat_words > round(100 * rules.max_window_share) * n)
    repetitive = (out.covered_words > rules.max_covered * n) | (
        (out.longest_repeat > rules.long_repeat) & (out.longest_repeat > rules.max_longest * n))
    out["kept"] = ~out.base_failed & ~repetitive
    return out


_CONTINUATION = bytes(range(0x80, 0xC0))


def quality_profile(text: Column | str, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Struct column with the counts and the verdict ``kept`` for each text.

    Null and empty texts have no words: all counts are 0 and they aren't kept.
    """
    @pandas_udf(PROFILE_SCHEMA)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return profile(texts.tolist(), rules)

    return measured(text)
