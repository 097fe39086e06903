"""Which language a text is in, from averaged subword embeddings.

Every run of two to five letters of a word, its ends marked, has a short vector;
runs are hashed to a fixed number of vectors. A text is the average of the vectors
of all its runs, and a linear softmax turns that into a chance for each language.
Vectors and softmax are learnt together by stochastic gradient descent on passages
of many lengths, so that a few words are enough to go by.

Texts that were not learnt from set the temperature of the softmax, so that a score
is the chance of being right, and the least score at which a prediction is trusted.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.numbered import LOWER, Numbers, numbered_blocks
from postlake.llm.words import mix

SUBWORDS = (2, 3, 4, 5)
#: Subwords are hashed to this many vectors of so many numbers.
VECTOR_BITS, WIDTH = 18, 16
#: Documents that the model learns from, at most.
SAMPLE = 2_000
#: Words of one block of documents, about, and letters looked up at once.
BLOCK_WORDS, BLOCK_LETTERS = 1_000_000, 500_000
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Words are runs of ASCII letters and of all that is beyond ASCII.
_WORDS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in LOWER)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Subwords:
    """The hashed subwords of some words, in the order of the words; a word without
    a letter has none."""

    def __init__(self, words: list[bytes]):
        texts = [word.decode("utf-8", "replace").lower() for word in words]
        framed = [f"<{text}>" if any(map(str.isalpha, text)) else "" for text in texts]
        self.codes = np.frombuffer("".join(framed).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        lengths = np.array([len(text) for text in framed], np.int64)
        self.owner = np.repeat(np.arange(len(words)), lengths)
        self.counts = sum(np.maximum(lengths - n + 1, 0) for n in SUBWORDS)

    def parts(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Pieces of bounded size: for each letter its word, and the subwords that start
        with it, -1 where the word ends too soon."""
        longest = max(SUBWORDS)
        for start in range(0, len(self.codes), BLOCK_LETTERS):
            codes, owner = (np.pad(part[start:start + BLOCK_LETTERS + longest - 1], (0, longest), constant_values=end)
                            for part, end in ((self.codes, 0), (self.owner, -1)))
            size = min(BLOCK_LETTERS, len(self.codes) - start)
            hashes, found = codes[:size], np.full((size, len(SUBWORDS)), -1)
            for n in range(2, longest + 1):
                hashes = hashes * _MIX + codes[n - 1:size + n - 1]
                if n in SUBWORDS:
                    inside = owner[:size] == owner[n - 1:size + n - 1]
                    found[inside, SUBWORDS.index(n)] = mix(hashes[inside], VECTOR_BITS)
            yield owner[:size], found


class LanguageModel:
    """Subword vectors, a softmax over languages, and how far to trust it.

    ``trust`` is the least score from which on at most ``error`` of the held-back
    texts were wrong."""

    def __init__(self, texts: list[str], langs: list[str], error: float = 0.01, rounds: int = 3, seed: int = 0):
        self.langs = sorted(set(langs))
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (1 << VECTOR_BITS, WIDTH)).astype(np.float32)
        self.softmax = np.zeros((WIDTH, len(self.langs)), np.float32)
        self.scale, self.trust = 1.0, 0.0
        words = Numbers()
        numbers = [np.array([words[w] for w in split_words(text.encode("utf-8", "replace"))], np.int64)
                   for text in texts]
        if not words:
            return
        subwords = Subwords(list(words))
        found = np.concatenate([ids.ravel() for _, ids in subwords.parts()] or [np.zeros(0, np.int64)])
        found = found[found >= 0]
        ends = np.cumsum(subwords.counts)
        passages = [(self.langs.index(lang), piece, k % 5 == 0) for k, (text, lang) in enumerate(zip(numbers, langs))
                    for piece in self._passages(text, random) if subwords.counts[piece].any()]
        passages = [(lang, np.concatenate([found[ends[w] - subwords.counts[w]:ends[w]] for w in piece]), held)
                    for lang, piece, held in passages]
        learnt = [(lang, ids) for lang, ids, held in passages if not held]
        steps = rounds * len(learnt)
        for step, k in enumerate(k for _ in range(rounds) for k in random.permutation(len(learnt))):
            lang, ids = learnt[k]
            rate = 0.5 * (1 - step / steps)
            hidden = self.vectors[ids].mean(axis=0)
            slope = -chances(hidden @ self.softmax)
            slope[lang] += 1
            back = self.softmax @ slope
            self.softmax += rate * np.outer(hidden, slope)
            self.vectors[ids] += rate * back
        margin = lambda ids: self.vectors[ids].mean(axis=0) @ self.softmax
        held = [(lang, margin(ids)) for lang, ids, held in passages if held]
        if held:
            truth, margins = map(np.array, zip(*held))
            loss = lambda scale: -np.log(chances(margins * scale)[np.arange(len(truth)), truth] + 1e-12).mean()
            self.scale = float(min(2.0 ** np.arange(-5, 3, 0.25), key=loss))
            found, scores = self.predict(list(words), numbers[::5])
            self.trust = least_trusted(scores, np.array(found) != np.array(langs[::5]), error)

    @staticmethod
    def _passages(text: np.ndarray, random) -> list[np.ndarray]:
        """The whole text in passages of 2 to 128 words."""
        cuts, at = [], 0
        while at < len(text):
            cuts.append(text[at:at + int(2 ** random.uniform(1, 7))])
            at += len(cuts[-1])
        return cuts

    def word_sums(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the sum of its subwords' vectors, and their number."""
        subwords, sums = Subwords(words), np.zeros((len(words), WIDTH), np.float32)
        for owner, found in subwords.parts():
            letters = np.zeros((len(owner), WIDTH), np.float32)
            for ids in found.T:
                inside = ids >= 0
                letters[inside] += self.vectors[ids[inside]]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[first]] += np.add.reduceat(letters, first, axis=0)
        return sums, subwords.counts

    def predict(self, words: list[bytes], texts: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, given as word numbers, and its chance."""
        sums, counts = self.word_sums(words)
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for k, text in enumerate(texts):
            n = counts[text].sum()
            if n and self.langs:
                score = chances(sums[text].sum(axis=0) / n @ self.softmax * self.scale)
                langs[k], scores[k] = self.langs[score.argmax()], score.max()
        return langs, scores


def chances(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def least_trusted(scores: np.ndarray, wrong: np.ndarray, error: float) -> float:
    """The least score from which on at most a share of ``error`` is wrong; above all
    scores if even the best ones are."""
    order = np.argsort(-scores, kind="stable")
    good = np.flatnonzero(np.cumsum(wrong[order]) <= error * np.arange(1, len(order) + 1))
    return float(scores[order[good[-1]]]) if len(good) else 2.0


def language_sample(docs: DataFrame, most: int) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``most`` documents, evenly from all languages as
    far as each has enough. They are drawn by a hash of their id."""
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
              .distinct().withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= most)
              .orderBy("turn", "lang").limit(most).select("doc_id", "lang"))
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])  # at most ``most`` rows
            .where("text IS NOT NULL").select("text", "lang").distinct().toPandas().sort_values(["lang", "text"]))
    return rows["text"].tolist(), rows["lang"].tolist()


def languages(docs: DataFrame, learn_from: str = "true", sample: int = SAMPLE, error: float = 0.01) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``learn_from`` is an SQL condition on ``doc_id``: the model learns from the text
    and ``lang`` of at most ``sample`` such documents where both are set, and from
    nothing else. Returns one row per input row: ``doc_id``, ``lang_pred``, ``score``
    from 0 to 1, and ``trusted``: whether the score is one at which at most ``error``
    of the predictions are expected to be wrong. Where the text is null or has no
    letter, or there was nothing to learn from, the language is ``und``, the score 0
    and the prediction not trusted.
    """
    texts, langs = language_sample(docs.where(learn_from), sample)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(texts, langs, error))  # of a fixed size

    def run(batches):
        for block in numbered_blocks(batches, ("doc_id",), split_words, BLOCK_WORDS):
            found, scores = model.value.predict(block.words, block.texts)
            trusted = (scores >= model.value.trust) & (scores > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id for doc_id, in block.keys], pa.int64()), pa.array(found, pa.string()),
                 pa.array(scores), pa.array(trusted)], ["doc_id", "lang_pred", "score", "trusted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, trusted boolean")
