"""Languages, collocations and the source audit, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postlake.llm import collocations, language_id, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"  # the last two names clash on purpose
SYLLABLES = {"aa": "ka to mi re su no hi", "bb": "schu gen ber auf zei tig", "cc": "eau oux ère ment ion ch"}


def _prose(rnd, lang, n):
    make = lambda: "".join(rnd.choices(SYLLABLES[lang].split(), k=rnd.randint(1, 3)))
    common = [make() for _ in range(12)]
    return " ".join(rnd.choice(common) if rnd.random() < 0.7 else make() + rnd.choice(["", "", ",", ".", "\n"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    found = [(k, _prose(rnd, lang, rnd.randint(1, 200)), lang, rnd.choice(["s1", "s2", "s3", None]), "x", 1)
             for k, lang in enumerate(rnd.choices(["aa", "bb", "cc"], k=300))]
    odd = [None, "", " \t\n", "...", "1 2 3", "—", "New\tYork City " * 300, "z" * 5000, "漢字" * 900, "\x00 a\x00b \x1f"]
    found += [(1000 + k, text, [None, "aa"][k % 2], "s1", "x", 1) for k, text in enumerate(odd)]
    found += [found[3], found[3], (None, "ka to", "aa", "s9", None, None), (2000, "", "dd", "s1", "x", 1),
              (2001, None, "dd", "s2", "x", 1)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _best_phrases(rows, least, top):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    want = []
    for lang, f in counts.items():
        frequent, around, scored = [p for p in f if len(p) > 1 and f[p] >= least], Counter(), []
        for p in frequent:
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    around[p[k:k + n]] = max(around[p[k:k + n]], f[p])
        for p in frequent:
            score, cut = min((1000 * f[p] * words_of[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if around[p] < f[p]:
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        want += [(lang, k + 1, phrase.decode(), -a, left, right, words_of[lang], -score)
                 for k, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top])]
    return want


@pytest.mark.parametrize("tile, block", [(1024, 1_000_000), (4, 500)])
def test_collocations(spark, docs, rows, monkeypatch, tile, block):
    monkeypatch.setattr(collocations, "TILE", tile)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    want = _best_phrases(rows, 5, 40)
    assert any(len(phrase.split(" ")) == 5 for _, _, phrase, *_ in want)
    assert sorted(map(tuple, collocations.collocations(docs, least=5, top=40).collect())) == sorted(want)


def test_pairs_in_and_outside_the_tile():
    random_numbers = np.random.default_rng(2).zipf(1.3, (2, 5000)) % 100_000
    a, b, n = collocations.count_pairs(*random_numbers)
    assert Counter(dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))) == Counter(zip(*random_numbers.tolist()))


def _differences(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", _lower(text))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    differ, want = (lambda p, q: (p - q) ** 2 // (p + q)), []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda count: {t: 1 + 10**9 * (count[t] + 2) // (sum(count[k] for k in kept) + 2 * len(kept)) for t in kept}
        whole, shares = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for s, p in shares.items():
            pairs = sorted((-sum(differ(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s)
            terms = sorted((-differ(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t])[:top]
            want += [(lang, s, part, item.decode(), -value, k + 1) for part, found in (("pair", pairs), ("term", terms))
                     for k, (value, item) in enumerate(found)]
    return want


@pytest.mark.parametrize("block, table", [(3_000_000, 2_000_000), (500, 40)])
def test_source_divergence(docs, rows, monkeypatch, block, table):
    monkeypatch.setattr(source_audit, "BLOCK_WORDS", block)
    monkeypatch.setattr(source_audit, "TABLE_COUNTS", table)
    got = source_audit.source_divergence(docs, least_docs=3, top=5).collect()
    assert sorted(map(tuple, got)) == sorted(_differences(rows, 3, 5))


def test_shares_beyond_64_bits():
    counts, size = np.array([0, 7, 10**12, 9 * 10**14]), 9 * 10**14
    assert source_audit.shares(counts, np.int64(size)).tolist() == [1 + 10**9 * int(c) // size for c in counts]


def test_languages_of_held_out_texts(docs, rows):
    found = language_id.languages(docs, "doc_id % 3 <> 0").collect()
    assert len(found) == len(rows)
    truth = {doc_id: lang for doc_id, _, lang, *_ in rows}
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 300]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) >= 0.97
    assert np.mean([r.trusted for r in held_out]) >= 0.8
    without_letters = {r.doc_id for r in found if r.lang_pred == "und"}
    assert without_letters == {1000, 1001, 1002, 1003, 1004, 1005, 2000, 2001}
    assert all(0 <= r.score <= 1 and (r.score > 0 or not r.trusted) for r in found)


def test_long_words_are_read_whole(monkeypatch):
    """Lookups in small pieces give the same sums as one large one."""
    texts, langs = ["ka to mi " * 20, "schu gen ber " * 20] * 6, ["aa", "bb"] * 6
    model = language_id.LanguageModel(texts, langs)
    words = [b"kato" * 50 + b"schu", b"a", b"genber", "漢字".encode()]
    whole = model.word_sums(words)
    monkeypatch.setattr(language_id, "BLOCK_LETTERS", 7)
    for one, other in zip(whole, model.word_sums(words)):
        np.testing.assert_allclose(one, other, rtol=1e-4, atol=1e-4)


def test_predictions_are_refused_until_few_are_wrong():
    scores, wrong = np.array([0.9, 0.8, 0.7, 0.6]), np.array([False, False, True, False])
    assert language_id.least_trusted(scores, wrong, 0.0) == 0.8
    assert language_id.least_trusted(scores, wrong, 0.25) == 0.6
    assert language_id.least_trusted(scores, ~wrong, 0.1) > 1


def test_empty_tables(docs):
    none = docs.limit(0)
    assert collocations.collocations(none).count() == 0
    assert source_audit.source_divergence(none).count() == 0
    assert language_id.languages(none).count() == 0
    assert {r.lang_pred for r in language_id.languages(docs, "false").collect()} == {"und"}
