"""Shareable copies hide ids and handles and keep every count."""

import re

import pytest
from postlake.plans import share

SECRET = b"made up for the test"
PSEUDONYM = re.compile("[0-9a-f]{32}")


def test_mentions_in_texts(spark):
    texts = ["@Ann, (@ann) a@ann @@bob_1@ann @\u00e9 \u00e9@bob @", "@", "", None, "@bob"]
    posts = spark.createDataFrame([(t, None, "7", "7") for t in texts],
                                  "text string, author_id string, id string, conversation_id string")
    rows = share.share_posts(posts, SECRET).collect()
    users = spark.createDataFrame([("7", "Ann", "ANN"), (None, None, None), ("8", "Bob", "bob")],
                                  "id string, name string, username string")
    (seven, ann), nobody, (_, bob) = share.share_users(users, SECRET).collect()
    one = rows[0].text[rows[0].text.index("@@") + 2:][:32]
    assert [r.text for r in rows] == [
        f"@{ann}, (@{ann}) a@ann @@{one}@ann @\u00e9 \u00e9@bob @", "@", "", None, f"@{bob}"]
    assert PSEUDONYM.fullmatch(one) and len({ann, bob, one, seven}) == 4 and tuple(nobody) == (None, None)
    assert {(r.author_id, r.id, r.conversation_id) for r in rows} == {(None, seven, seven)}


def test_secrets(spark):
    posts = spark.createDataFrame([("@ann", "1", "2", "3")],
                                  "text string, author_id string, id string, conversation_id string")
    copy = share.share_posts(posts, SECRET)
    assert SECRET.decode() not in copy._jdf.queryExecution().toString()
    other = share.share_posts(posts, SECRET + b"!").first()
    assert all(a != b for a, b in zip(copy.first(), other))
    with pytest.raises(ValueError):
        share.share_posts(posts, b"short")
