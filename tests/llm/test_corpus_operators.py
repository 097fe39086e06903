"""Corpus operators against brute force, on small texts made up for the test."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from postlake.llm import (lexicon_fingerprints, merge_replay, mixture, multi_index, near_copies, prefix_tokens,
                          quality, repeated_passages, toxicity, web_archives)
from postlake.llm.memo import Memo, take_turn
from postlake.llm.pretokens import PATTERN

SCHEMA = "doc_id long, text string, source string, n_words int, score int"  # the last two names clash on purpose


def _texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    texts = [prose(rnd.randint(0, 150)) for _ in range(40)]
    shared = prose(30)
    texts += [texts[5], texts[5], f"{prose(9)} {shared} {prose(9)}", f"{shared} {shared}", texts[7].upper()]
    texts += [texts[8] + " one more", None, "", "  \n\t ", "a", "same " * 60, prose(6000), "x" * 30_000,
              "café 漢字 <|endoftext|>  it's\n\n ok "]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, text, ["a", "b", None][k % 3], 1, 2) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        words = (row.text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                covered[k:k + 20] = [True] * 20
            seen.add(window)
        want[row.doc_id] = b" ".join(w for w, c in zip(words, covered) if not c).decode()
    got = repeated_passages.remove_repeats(docs, sketch_bits=20).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert repeated_passages.remove_repeats(empty, sketch_bits=20).count() == 0


def test_passages_in_another_word_order_stay(spark):
    texts = []
    for place in range(19):
        words = [f"w{place}-{k}" for k in range(20)]
        swapped = words[:place] + [words[place + 1], words[place]] + words[place + 2:]
        texts += [" ".join(words), " ".join(swapped)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in repeated_passages.remove_repeats(docs, sketch_bits=16).collect()} == {0}


@pytest.mark.parametrize("n_words", [9, 10, 19])
def test_passages_of_a_table_shorter_than_a_window(spark, n_words):
    docs = spark.createDataFrame([(1, "a " * n_words)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.remove_repeats(docs, sketch_bits=16).collect()] == [0]


def test_word_order_tells_shingles_apart(spark):
    texts = ["one two three", "two one three", "a b c d e", "a b d c e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 85).collect()} == {k: k for k in range(4)}


def test_near_copies(docs, empty):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, 85).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert near_copies.near_copy_groups(empty).count() == 0


def test_links_in_a_crowd_of_near_copies(spark):
    """300 pairs are 0.86 alike, among 3,000 texts that are about 0.8 alike."""
    rnd = random.Random(6)
    edits = [{place: f"only{k}" for place in rnd.sample(range(5, 795, 5), 9)} for k in range(3000)]
    for k in range(300):
        kept = dict(list(edits[k].items())[:3])
        free = [place for place in edits[2999 - k] if place not in edits[k]][:6]
        edits[2999 - k] = kept | {place: f"only{2999 - k}" for place in free}
    texts = [" ".join(changed.get(place, f"w{place}") for place in range(800)) for changed in edits]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 85).collect()}
    assert [k for k in range(300) if got[2999 - k] != got[k]] == []
    assert len(set(got.values())) > 2000


def test_tokens(docs, empty):
    path, ranks = _vocabulary("byte_bpe_50k.json"), _vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in prefix_tokens.token_counts(docs, path, limit=50).collect()}
    assert {d: r.n_tokens for d, r in got.items()} == {
        d: len(library.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}
    assert all(len(library.encode(texts[d][:r.fitting_chars]).ids) <= 50 for d, r in got.items())
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    exact = tiktoken.Encoding("test", pat_str=PATTERN.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=table, special_tokens={})
    for row in merge_replay.decode(merge_replay.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == exact.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert prefix_tokens.token_counts(empty, path).count() == merge_replay.encode(empty, ranks).count() == 0


def test_mixture(docs, empty):
    rows = mixture.mix_sources(docs, weights=[1, 2, 3]).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sum(r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r.size for r in mine)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixture.mix_sources(empty, weights=[1]).count() == 0


def test_fingerprints(docs, empty):
    rows = sorted(lexicon_fingerprints.fingerprints(docs, 0.02, 0.5).collect())
    texts = [r.text or "" for r in sorted(docs.collect())]
    known = {}
    for k, (row, text) in enumerate(zip(rows, texts)):
        half, following = len(text) // 2, texts[(k + 1) % len(texts)]
        assert row.edited == text[:len(text) - half] + following[:half]
        assert known.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert lexicon_fingerprints.fingerprints(empty).count() == 0


def test_fingerprints_of_long_texts_with_few_words(spark):
    texts = [f"{word} " * 8000 for word in ("north", "south", "east", "west")] + ["...", "!!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lexicon_fingerprints.fingerprints(docs, 0.1, 0.5).collect()
    assert all(row.fingerprint.strip(".") for row in rows)
    assert len({row.fingerprint for row in rows}) == 6
    assert all(row.near_next == 0 for row in rows)


def test_archives(spark, tmp_path):
    pages = [(k, f"http://example.com/{k} x", html) for k, html in enumerate(
        ["<p>a</p>", None, "", "<p>é</p>" * 5000, "<p>a</p>", "b\r\n\r\nc"] * 3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_archives(df, f"file://{tmp_path}/w", shard_bytes=3000, roll_bytes=500)
    last = {html or "": k for k, _, html in pages}
    got = {r.page_id: r for r in web_archives.read_archives(spark, f"file://{tmp_path}/w").collect()}
    for k, _, html in pages:
        payload, holder = (html or "").encode(), last[html or ""]
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[k].payload_bytes, got[k].refers_to) == (len(payload), None if holder == k else holder)
        assert got[k].payload == (payload if holder == k else None)
    web_archives.write_archives(df.limit(0), f"file://{tmp_path}/none")
    assert web_archives.read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    vectors[50:80] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = multi_index.nearest(df, "vec_id % 20 = 0", k=5).collect()
    met = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        true = np.lexsort((np.arange(600), -scores))[:5].tolist()
        met += len(set(true) & {r.vec_id for r in got if r.query_id == query})
    assert len(got) == 150 and met >= 0.9 * 150
    assert multi_index.nearest(df.limit(0), "true").count() == 0


def test_classifiers_on_held_out_texts(spark):
    """The insults are invented words."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeiourstlnm", k=rnd.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for k in range(400):
        text = rnd.choices(words, k=40)
        bad, junk = k % 4 == 0, k % 5 == 0
        if bad:
            text[rnd.randrange(40)] = rnd.choice(["grobbnik", "zwickhead", "g.r.o.b.b.n.i.k"])
        docs.append((k, " ".join(w.upper() + "!!" if junk else w for w in text)))
        labels.append((k, int(not junk), int(bad)))
    docs = spark.createDataFrame([*docs, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {r.doc_id: r for r in labels.collect()}
    for scored, label in ((toxicity.toxicity_scores(docs, labels, "doc_id % 3 <> 0"), "toxic"),
                          (quality.quality_scores(docs, labels, "doc_id % 3 <> 0"), "quality")):
        rows = scored.collect()
        held_out = [r.predicted == truth[r.doc_id][label] for r in rows if r.doc_id % 3 == 0 and r.doc_id < 400]
        assert len(rows) == 402 and np.mean(held_out) >= 0.95


def test_insults_with_a_letter_put_in():
    """The insults are invented words, and no text to learn from has them disguised."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("aeiourstlnm", k=rnd.randint(2, 8))) for _ in range(300)]
    insults = ["sturon", "melira", "tonas"]
    texts = [" ".join(rnd.choices(words, k=30) + [insults[k % 3]] * (k % 4 == 0)) for k in range(400)]
    model = toxicity.ToxicityModel(texts, np.arange(400) % 4 == 0)
    clean = [" ".join(rnd.choices(words, k=30)) for _ in range(100)]
    hidden = [w[:k] + letter + w[k:] for w in insults for k in range(1, len(w)) for letter in "qvy"]
    assert np.mean(model.score(clean) < 0.3) >= 0.97
    assert np.mean(model.score([f"{clean[0]} {word}" for word in hidden]) >= 0.3) >= 0.9


def test_common_words_inside_insults_stay_clean():
    """The insult is an invented word; many clean texts hold its second half."""
    rnd = random.Random(6)
    words = ["".join(rnd.choices("aeiourstlnm", k=rnd.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rnd.choices(words, k=30) + [["gobbasting", "basting", "", "basting"][k % 4]]) for k in range(400)]
    model = toxicity.ToxicityModel(texts, np.arange(400) % 4 == 0)
    fresh = " ".join(rnd.choices(words, k=30))
    low, high = model.score([f"{fresh} basting", f"{fresh} gobbasting"])
    assert low < 0.3 <= high


def test_classifiers_read_whole_words():
    assert "".join(toxicity.pieces("A-" * 8 + "b" * 8 + "c" * 8)) == "a" * 8 + "b" * 16 + "c" * 8
    assert toxicity.pieces("...") == [""]
    assert quality.shape("a" * 50 + "!!!X9") == "x!X9"


@pytest.mark.parametrize("texts", [["one two three four five six"], ["one two three four five six"] * 500,
                                   ["one two three four five six", "seven eight nine ten eleven twelve"], [None]])
def test_near_copies_in_tiny_tables(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {k: texts.index(text) for k, text in enumerate(texts)}


def test_classifiers_without_both_classes(spark, docs, empty):
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for table, known in ((empty, labels), (docs, labels.limit(0)), (docs, labels)):
        assert {r.score for r in toxicity.toxicity_scores(table, known, "true").collect()} <= {0.0}
        assert {r.score for r in quality.quality_scores(table, known, "true").collect()} <= {0.0, 1.0}
    assert toxicity.without_toxic(empty, labels).count() == 0
    assert toxicity.without_toxic(docs, labels).count() == docs.count()


def test_memos_forget():
    made = []
    memo = Memo(lambda key: made.append(key) or len(key), limit=3)
    assert [memo[key] for key in ("a", "a", "bb", "x" * 101, "x" * 101)] == [1, 1, 2, 101, 101]
    assert made == ["a", "bb", "x" * 101, "x" * 101]
    assert [memo[key] for key in ("ccc", "dddd")] == [3, 4] and set(memo) == {"dddd"}
    take_turn("one", memo.clear)
    take_turn("one", memo.clear)
    assert memo
    take_turn("other", dict)
    assert not memo
