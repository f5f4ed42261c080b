"""Finds the licence of every file: from its own text, or from the nearest directory above with a licence file.

Each line of a file, each run of up to eight lines, and each file as a whole
is compared with notice templates by the cosine of sparse TF-IDF vectors. Document frequencies are
counted over all lines of the corpus. A file without a notice of its own
inherits the licence of the nearest directory that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm import text as tx

SIMILARITY = 0.6
#: Most lines that a wrapped notice is looked for in.
RUN_LINES = 8
#: Many licences come with these words too, so they only count where no licence is stated.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"

#: Wordings of common notices, by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-only": ["This program is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0-only": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released to the public domain under CC0 1.0."],
    RESERVED: ["All rights reserved."],
}


@dataclass(frozen=True)
class Templates:
    """TF-IDF vectors of the notices over their own words, of unit length."""

    names: list[str]
    words: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    unknown: float


_PLAIN = bytes(c if chr(c).isalnum() or c > 127 or c == 10 else 32 for c in range(256))


def _lines(texts: list[bytes]) -> tuple[tx.Words, np.ndarray]:
    """Words of all lines, and the text that each line is from; punctuation separates words."""
    lines = [t.translate(_PLAIN).split(b"\n") for t in texts]
    flat = [line for own in lines for line in own]
    return tx.hashed_words(flat, fold_case=True), np.repeat(np.arange(len(texts)), [len(x) for x in lines])


def _known(words: tx.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words the templates have, and their numbers there."""
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    return vocabulary[at] == words.hashes, at


def templates(docs: DataFrame, text: str = "text", notices: dict[str, list[str]] = NOTICES) -> Templates:
    """Weighs the words of the notices by how few lines of the corpus have them."""
    names = [name for name, own in notices.items() for _ in own]
    words, _ = _lines([n.encode() for own in notices.values() for n in own])
    vocabulary = np.unique(words.hashes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            data = tx.encoded(batch.column(0).to_pylist())
            for part in tx.blocks(data):
                own, text_of = _lines(data[part])
                found, at = _known(own, vocabulary)
                pairs = np.unique(own.text[found] * len(vocabulary) + at[found])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-1] += len(text_of)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "lines"])

    lines = np.zeros(len(vocabulary) + 1)
    for r in docs.select(text).mapInArrow(counted, "word long, lines long").groupBy("word").agg(F.sum("lines").alias("n")).collect():
        lines[r.word] = r.n
    weights = np.log((lines[-1] + 1) / (lines[:-1] + 1)) + 1
    vectors = np.zeros((len(names), len(vocabulary)))
    np.add.at(vectors, (words.text, np.searchsorted(vocabulary, words.hashes)), 1)
    vectors *= weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Templates(names, vocabulary, weights, vectors, float(np.log(lines[-1] + 1) + 1))


def _best(text_of: np.ndarray, words: tx.Words, n_texts: int, known: Templates) -> tuple[np.ndarray, np.ndarray]:
    """Cosine and number of the template closest to any part of each text; ``text_of`` is the text of each part."""
    best, which = np.zeros(n_texts), np.full(n_texts, -1)
    found, at = _known(words, known.words)
    size = len(known.words)
    sparse, counts = np.unique(words.text[found] * size + at[found], return_counts=True)
    part, word = sparse // size, sparse % size
    value = counts * known.weights[word]
    others = np.bincount(words.text[~found], minlength=len(text_of)) * known.unknown**2
    norm = np.sqrt(np.bincount(part, weights=value**2, minlength=len(text_of)) + others)
    for i, vector in enumerate(known.vectors):
        cosine = np.bincount(part, weights=value * vector[word], minlength=len(text_of)) / np.maximum(norm, 1e-9)
        top = np.zeros(n_texts)
        np.maximum.at(top, text_of, cosine)
        which = np.where(top > best, i, which)
        best = np.maximum(best, top)
    return best, which


def _runs(text_of: np.ndarray, words: tx.Words, known: Templates, least: float) -> tuple[np.ndarray, tx.Words]:
    """Runs of neighbouring lines as parts of their own, without those whose other words rule out a cosine of ``least``."""
    n = len(text_of)
    found, at = _known(words, known.words)
    weight = np.bincount(words.text[found], weights=known.weights[at[found]], minlength=n)
    others = np.bincount(words.text[~found], minlength=n) * known.unknown**2
    weight, others = (np.concatenate([[0], np.cumsum(x)]) for x in (weight, others))
    starts, widths = [], []
    for width in range(2, min(RUN_LINES, n) + 1):
        start = np.arange(n - width + 1)
        most = weight[start + width] - weight[start]
        able = (most > 0) & (most**2 * (1 - least**2) >= least**2 * (others[start + width] - others[start]) - 1e-6)
        start = start[able & (text_of[start] == text_of[start + width - 1])]
        starts.append(start)
        widths.append(np.full(len(start), width))
    start, width = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, widths))
    begin, counts = words.first[start], words.first[start + width] - words.first[start]
    part = np.repeat(np.arange(len(start)), counts)
    place = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[part]
    return text_of[start], words._replace(hashes=words.hashes[place], text=part)


def own_licence(text: Column | str, known: Templates, least: float = SIMILARITY) -> Column:
    """Struct of the licence that a text states (null: none) and the cosine of the closest notice."""
    reserved = np.array([name == RESERVED for name in known.names], bool)
    kinds = [replace(known, names=[n for n, k in zip(known.names, kind, strict=True) if k], vectors=known.vectors[kind])
             for kind in (~reserved, reserved)]

    @pandas_udf("licence string, cosine double")
    def matched(texts: pd.Series) -> pd.DataFrame:
        names, cosines = [], []
        data = tx.encoded(texts.tolist())
        for part in tx.blocks(data):
            n = part.stop - part.start
            words, text_of = _lines(data[part])
            whole = words._replace(text=text_of[words.text])
            parts = [(text_of, words), _runs(text_of, words, known, least), (np.arange(n), whole)]
            name, cosine = np.full(n, None, object), np.zeros(n)
            for kind in kinds:
                stated = cosine >= least
                for part_of, own in parts:
                    best, which = _best(part_of, own, n, kind)
                    better = ~stated & (best > cosine)
                    name[better] = np.array([*kind.names, None], object)[which[better]]
                    cosine[better] = best[better]
            names += np.where(cosine >= least, name, None).tolist()
            cosines += cosine.tolist()
        return pd.DataFrame({"licence": names, "cosine": cosines})

    return matched(text)


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The rows of ``files`` without their text, with ``licence``, ``cosine`` and ``licensed_by``.

    ``licensed_by`` is the file's own path, the directory whose licence file
    applies, or null when there is no licence. A null path has no directory
    and inherits nothing. Of several licence files in a directory the one
    with the highest cosine counts.
    """
    known = templates(files, text)
    found = tx.cut_lineage(files.withColumn("_own", own_licence(text, known)).drop(text))
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    placed = found.withColumn("_folder", F.when(F.col(path).isNotNull(), folder))
    stated = (placed.filter(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE) & F.col("_own.licence").isNotNull())
              .groupBy(F.col("_folder").alias("above")).agg(F.max(F.struct("_own.cosine", "_own.licence")).alias("stated")))
    levels = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda i: F.array_join(F.slice(levels, 1, i), "/"))
    folders = placed.filter("_folder is not null").select("_folder").distinct()
    nearest = (folders.withColumn("above", F.explode(F.array_distinct(above))).join(stated, "above")
               .groupBy("_folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "stated.licence")).alias("_near")))
    own = F.col("_own.licence")
    return placed.join(nearest, "_folder", "left").select(
        *found.drop("_own").columns, F.coalesce(own, F.col("_near.licence")).alias("licence"), F.col("_own.cosine").alias("cosine"),
        F.when(own.isNotNull(), F.col(path)).otherwise(F.col("_near.above")).alias("licensed_by"))
