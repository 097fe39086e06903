"""Toxic texts, by a subsequence string kernel that forgives gaps.

Two strings are alike under this kernel when they share short sequences of
letters in the same order, not necessarily side by side: each shared sequence
counts less the wider it is spread. So "idxiot", "i.d.i.o.t" and "i d i o t"
stay close to the insult they hide, and an insult's unseen forms close to those
seen in training.

A support vector machine on this kernel is trained on sentences. Documents carry
the labels, so the toxic sentence of a toxic document is first taken to be the
ones with the most telling words, then those that the machine itself finds bad.
Copies of the bad words with a letter put in teach it to expect such disguise, and
set the chance that goes with a margin.
The kernel is reduced to its values at a few landmark words (Nystroem's method).
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.llm.linear_svm import FixedScore, chance, fit_chance, fit_hinge, labelled_sample, score_texts
from postlake.llm.memo import Memo, release_memory

#: Letters in a sequence, the most letters it may span, and what each letter of span costs.
LETTERS, SPAN, DECAY = 4, 7, 0.7
#: Sequences are hashed to this many cells.
CELL_BITS = 20
LANDMARKS = 256
#: Longer words are read in overlapping pieces.
PIECE = 16
#: Labelled documents that the machine is trained on, at most.
SAMPLE = 4_000
#: Distinct words whose margins a worker remembers.
MEMO_LIMIT = 300_000

_STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), LETTERS - 1)]
_WEIGHTS = np.array([DECAY ** (steps[-1] + 1 - LETTERS) for steps in _STEPS], np.float32)
_spelled = re.compile(r"(?<!\w)(?:\w[\W_]{1,3}){3,}\w(?!\w)")
_sentence_end = re.compile(r"(?<=[.!?\n])\s+")


def letters(word: str) -> str:
    """The letters and digits of a word, without regard to case."""
    return "".join(filter(str.isalnum, word.lower()))


def pieces(word: str) -> list[str]:
    """The letters of a word in pieces of up to ``PIECE`` that overlap by half."""
    plain = letters(word)
    return [plain[start:start + PIECE] for start in range(0, max(1, len(plain) - PIECE // 2), PIECE // 2)]


def words_of(text: str) -> set[str]:
    """The distinct words; letters spelled out one by one also make a word."""
    found = set(text.split())
    found.update(map(letters, _spelled.findall(text)))
    return found


def disguises(word: str) -> list[str]:
    """Copies of a word with a letter put in, one for each place between the
    first two and the last two letters."""
    return [word[:k] + "xeta"[k % 4] + word[k:] for k in range(2, len(word) - 1)]


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter sequences of each word and their weights, of unit
    length a word. Words have up to ``PIECE`` letters; shorter ones are framed."""
    framed = [f"^{word}$" for word in words]
    width = max(map(len, framed), default=0)
    codes = np.zeros((len(words), width + SPAN), np.uint64)
    flat = np.frombuffer("".join(w.ljust(width, "\0") for w in framed).encode("utf-32-le"), np.uint32)
    codes[:, :width] = flat.reshape(len(words), width)
    cells = np.zeros((len(words), width, len(_STEPS)), np.uint64)
    real = np.ones(cells.shape, bool)
    for k, steps in enumerate(_STEPS):
        for step in steps:
            part = codes[:, step:step + width]
            cells[:, :, k] = cells[:, :, k] * np.uint64(0x9E3779B97F4A7C15) + part
            real[:, :, k] &= part > 0
    cells = (cells * np.uint64(0xD1342543DE82EF95) >> np.uint64(64 - CELL_BITS)).astype(np.int32)
    weights = np.where(real, _WEIGHTS, np.float32(0)).reshape(len(words), -1)
    norms = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return cells.reshape(len(words), -1), weights / np.maximum(norms, 1e-9)


class ToxicityModel:
    """Margins of words under the trained machine, and scores of texts: the kernel
    is linear in the sequences, so the landmarks fold into one weight for each."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.seen: dict[str, float] = {}
        parts = Memo(lambda word: list(map(sys.intern, pieces(word))), MEMO_LIMIT)
        found = [[sorted({part for w in words_of(sentence) for part in parts[w]} - {""})
                  for sentence in _sentence_end.split(text)] for text in texts]
        telling = self._telling(found, toxic)
        ranked = sorted(telling, key=lambda word: (-telling[word], word))
        clean = sorted({w for doc, y in zip(found, toxic) if not y for s in doc for w in s},
                       key=lambda word: (-telling.get(word, 0), word))
        landmarks = list(dict.fromkeys(ranked[:LANDMARKS * 3 // 4] + clean[:LANDMARKS // 4]))
        cells, values = sequences(landmarks)
        used = np.unique(cells[values > 0])  # the first row of the table is for all other cells
        row = np.zeros(1 << CELL_BITS, np.int32)
        row[used] = np.arange(1, len(used) + 1)
        table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
        for k in range(len(landmarks)):
            np.add.at(table[:, k], row[cells[k]], values[k])
        table[0] = 0
        self._table = row, table
        size, axes = np.linalg.eigh(self._kernel(landmarks))
        keep = size > 1e-4 * size.max()
        nystroem = axes[:, keep] / np.sqrt(size[keep])

        margin = telling
        held, calm = (Counter(w for doc, y in zip(found, toxic) if y == side for w in set().union(*doc))
                      for side in (True, False))
        spread, known = set(clean[::max(1, len(clean) // 3000)]), set(clean)
        for share in (0.5, 1.0, 1.0):
            # a sentence stands for its worst word
            worst = [[max(s, key=lambda w: (margin.get(w, 0), w)) for s in doc if s] for doc in found]
            best = [max((margin.get(w, 0) for w in doc), default=0) for doc in worst]
            bad = {w for doc, top, y in zip(worst, best, toxic) for w in doc if y and margin.get(w, 0) >= share * top > 0}
            bad = {w for w in bad if held[w] > calm[w]}
            hard = sorted(clean, key=lambda w: (-margin.get(w, 0), w))[:3000]
            good = (spread | set(hard)) - bad
            # a word of a single toxic document may be there by chance
            disguised = {copy for w in bad if held[w] > 1 for copy in disguises(w)} - bad - known
            words = sorted(bad | disguised) + sorted(good)
            y = np.arange(len(words)) < len(bad | disguised)
            rows = self._kernel(words) @ nystroem
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            places = np.arange(rows.shape[1])
            # a false alarm costs as much as there are clean documents with the word
            cost = np.where(y, 10.0, [10.0 * max(calm[w], 1) for w in words])
            fit = fit_hinge([(places, row) for row in rows], y, len(places), cost)
            self.weights, self.offset = np.zeros(1 << CELL_BITS, np.float32), float(fit[-1])
            self.weights[used] = table[1:] @ (nystroem @ fit[:-1])
            every = sorted({w for doc in found for s in doc for w in s})
            margin = dict(zip(every, self._margins(every)))
        worst = np.array([max((margin[w] for s in doc for w in s), default=self.offset) for doc in found])
        # toxic documents count once more with their worst word disguised, so that the
        # chance is high for such words too
        tops = [max((w for s in doc for w in s), key=lambda w: (margin[w], w), default="")
                for doc, y in zip(found, toxic) if y]
        copies = [disguises(w)[k % (len(w) - 3)] for k, w in enumerate(tops) if len(w) > 3 and held[w] > 1]
        self.a, self.b = fit_chance(np.concatenate([worst, self._margins(copies)]),
                                    np.concatenate([toxic, np.ones(len(copies), bool)]))

    @staticmethod
    def _telling(found: list, toxic: np.ndarray) -> dict[str, float]:
        """How much more often toxic than clean documents hold a word or, so that
        rare forms count, any word with the same five letters in a row."""
        share = toxic.mean()
        counts = (Counter(), Counter())
        parts = lambda w: {w[k:k + 5] for k in range(max(1, len(w) - 4))}
        for doc, y in zip(found, toxic):
            counts[int(y)].update({p for s in doc for w in s for p in parts(f"^{w}")})
        def weigh(part):
            n, k = counts[0][part] + counts[1][part], counts[1][part]
            return k * np.log(max(k, 1e-9) / (n * share)) + (n - k) * np.log(max(n - k, 1e-9) / (n * (1 - share))) \
                if k > n * share else 0.0
        weight = {part: weigh(part) for part in counts[1]}
        words = {w for doc, y in zip(found, toxic) if y for s in doc for w in s}
        return {w: max(weight.get(p, 0.0) for p in parts(f"^{w}")) for w in words}

    def _kernel(self, words: list[str]) -> np.ndarray:
        """The kernel of each word with each landmark."""
        row, table = self._table
        out = np.zeros((len(words), table.shape[1]), np.float32)
        for start in range(0, len(words), 1000):
            cells, values = sequences(words[start:start + 1000])
            rows = row[cells]
            for k in range(len(rows)):
                used = np.flatnonzero(rows[k])
                out[start + k] = values[k][used] @ table[rows[k][used]]
        return out

    def _margins(self, words: list[str]) -> np.ndarray:
        out = np.empty(len(words))
        for start in range(0, len(words), 2000):
            cells, values = sequences(words[start:start + 2000])
            out[start:start + 2000] = (self.weights[cells] * values).sum(axis=1) + self.offset
        return out

    def __getstate__(self):
        return self.__dict__ | {"seen": {}, "_table": None}

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance that a text is toxic, from its worst word."""
        scores = np.empty(len(texts))
        for start in range(0, len(texts), 500):
            found = [words_of(text) for text in texts[start:start + 500]]
            self._remember(set().union(*found))
            margin = self.seen.__getitem__
            scores[start:start + 500] = [max(map(margin, words), default=self.offset) for words in found]
        return chance(self.a * scores + self.b)

    def _remember(self, words: set[str]) -> None:
        new = words.difference(self.seen)
        if len(self.seen) + len(new) > MEMO_LIMIT:
            self.seen, new = {}, words
        if not new:
            return
        new = list(new)
        owner, parts = zip(*((k, part) for k, word in enumerate(new) for part in pieces(word)))
        order = sorted(range(len(parts)), key=lambda k: len(parts[k]))  # like lengths together
        best = np.full(len(new), -np.inf)
        np.maximum.at(best, np.array(owner)[order], self._margins([parts[k] for k in order]))
        self.seen.update(zip(new, best.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | FixedScore:
    """Learn from at most ``sample`` labelled documents."""
    texts, y = labelled_sample(docs, labels, "toxic", sample)
    return ToxicityModel(texts, y == 1) if len(set(y)) == 2 else FixedScore(y == 1)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: str, sample: int = SAMPLE,
                    threshold: float = 0.3) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (0 or 1); other columns are ignored. ``learn_from`` is an SQL condition on
    ``doc_id``: only labels of such documents are learnt from, at most
    ``sample`` of them. Returns one row per input row: ``doc_id``, ``score`` and
    ``predicted``, 1 from ``threshold`` on. Null and empty texts have no words
    and get the score of one. Unless both classes have a labelled text, every text gets the
    share of toxic ones among the labelled, 0 if there are none.
    """
    return score_texts(docs, fit_toxicity(docs, labels.where(learn_from), sample), threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, sample))
    release_memory()

    def keep(batches):
        for batch in batches:
            scores = model.value.score([text or "" for text in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
