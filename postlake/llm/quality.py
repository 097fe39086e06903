"""Document quality from naive Bayes features and a support vector machine.

Junk shows less in its words than in how they are written: shouting, strewn
symbols, table cells, a word said over and over. So besides words the n-grams
are built from word shapes ("Xx," for "Well,"), with a sign for a word that
repeats the one before. An n-gram counts once a text, scaled by the log ratio of
how often it occurs in good and in bad documents, and a linear model with hinge
loss weighs the scaled indicators.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from postlake.llm.linear_svm import FixedScore, chance, fit_chance, fit_hinge, labelled_sample, score_texts
from postlake.llm.memo import Memo

#: n-grams are hashed to this many features.
FEATURE_BITS = 20
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 8_000

_REPEAT = np.uint64(0x5851F42D4C957F2D)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shape(word: str) -> str:
    """How a word is written: runs of capitals, small letters, digits and of the
    same other character each become one sign."""
    signs = ("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    out = ""
    for sign in signs:
        if not out.endswith(sign):
            out += sign
    return out


class QualityModel:
    """Feature weights and the scale that turns a margin into a score."""

    def __init__(self, texts: list[str], good: np.ndarray):
        self._prepare()
        rows = [self.ngrams(text) for text in texts]
        counts = np.ones((2, 1 << FEATURE_BITS))
        for row, label in zip(rows, good):
            counts[int(label), row] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        scaled = [(row, ratio[row] / np.sqrt(max(1, len(row)))) for row in rows]
        half = np.arange(len(rows)) % 2 == 0  # margins of unseen texts set the scale
        margins = np.zeros(len(rows))
        for part in (half, ~half):
            weights = self._fit(scaled, good, part)
            for row in np.flatnonzero(~part):
                margins[row] = weights[scaled[row][0]] @ scaled[row][1]
        self.a, self.b = fit_chance(margins, good)
        self.weights = self._fit(scaled, good, half | True) * ratio

    def _fit(self, scaled, good, part):
        return fit_hinge([scaled[k] for k in np.flatnonzero(part)], good[part], 1 << FEATURE_BITS)

    def _prepare(self) -> None:
        self.words = Memo(lambda word: xxhash.xxh3_64_intdigest(word.lower()), 300_000)
        self.shapes = Memo(lambda word: xxhash.xxh3_64_intdigest(shape(word), 1), 300_000)

    def __getstate__(self):
        return {"weights": self.weights.astype(np.float32), "a": self.a, "b": self.b}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def ngrams(self, text: str) -> np.ndarray:
        """The distinct features of a text: words, and runs of one to three shapes."""
        parts = text.split()
        words = np.fromiter(map(self.words.__getitem__, parts), np.uint64, len(parts))
        one = np.fromiter(map(self.shapes.__getitem__, parts), np.uint64, len(parts))
        one[1:][words[1:] == words[:-1]] = _REPEAT
        two = one[:-1] * _MIX + one[1:]
        three = two[:-1] * _MIX + one[2:]
        cells = np.concatenate([words, one, two, three]) * _MIX >> np.uint64(64 - FEATURE_BITS)
        return np.unique(cells.astype(np.int64))

    def score(self, texts: list[str]) -> np.ndarray:
        margins = np.zeros(len(texts))
        for k, text in enumerate(texts):
            row = self.ngrams(text)
            margins[k] = self.weights[row].sum() / np.sqrt(max(1, len(row)))
        return chance(self.a * margins + self.b)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: str, sample: int = SAMPLE,
                   threshold: float = 0.5) -> DataFrame:
    """Score every whole text from 0 (junk) to 1 (good).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored. ``learn_from`` is an SQL
    condition on ``doc_id``: only labels of such documents are learnt from, at
    most ``sample`` of them. Returns one row per input row: ``doc_id``, ``score``
    and ``predicted``, 1 from ``threshold`` on. Null and empty texts get the
    score of a text without features. Unless both classes have a labelled text, every
    text gets the share of good ones among the labelled, 0 if there are none.
    """
    texts, y = labelled_sample(docs, labels.where(learn_from), "quality", sample)
    model = QualityModel(texts, y == 1) if len(set(y)) == 2 else FixedScore(y == 1)
    return score_texts(docs, model, threshold)
