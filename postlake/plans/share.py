"""A copy of posts and users that can leave the team.

Accounts, handles and post ids are replaced by pseudonyms that only the holder of a secret
can link to the originals. Equal ids get equal pseudonyms in every column, table and run
with the same secret, so all counts and joins come out as on the originals.
"""

from __future__ import annotations

import hmac
import os
import re
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import HANDLE_START
from postlake.session import fresh_dir
from postlake.sources.tables import read_table

#: Holds the secret of copies that must match earlier ones. Without it each copy has its own.
SECRET_VARIABLE = "POSTLAKE_SHARE_SECRET"
#: A shorter secret could be found by trying.
LEAST_SECRET = 16

_handle = re.compile(r"[A-Za-z0-9_]+")


class Pseudonyms:
    """Keyed digests of ids and handles: 32 characters from 0-9 and a-f.

    The secret travels to the executors inside the pickled functions, and so shows in no
    row, plan or log.
    """

    def __init__(self, secret: bytes):
        if len(secret) < LEAST_SECRET:
            raise ValueError(f"the secret needs at least {LEAST_SECRET} bytes")

        def hide(kind: str, value: str) -> str:
            return hmac.digest(secret, f"{kind}:{value}".encode(), "sha256").hex()[:32]

        def hide_each(kind: str, values: pa.Array) -> pa.Array:
            coded = values.dictionary_encode()  # each distinct value of a batch once
            return pa.array([hide(kind, v) for v in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

        @F.arrow_udf("string")
        def hidden_id(ids: pa.Array) -> pa.Array:
            return hide_each("id", ids)

        @F.arrow_udf("string")
        def hidden_handle(handles: pa.Array) -> pa.Array:
            return hide_each("handle", handles)

        @F.arrow_udf("string")
        def hidden_mentions(parts: pa.Array) -> pa.Array:
            cover = lambda part: _handle.sub(lambda found: hide("handle", found[0].lower()), part, count=1)
            return pa.array([texts and texts[0] + "".join(map(cover, texts[1:])) for texts in parts.to_pylist()],
                            pa.string())

        self.id, self.handle, self.mentions = hidden_id, hidden_handle, hidden_mentions


def share_posts(posts: DataFrame, secret: bytes) -> DataFrame:
    """Posts with ids, accounts and mentioned handles hidden; all else, nulls too, stays as it is."""
    hidden = Pseudonyms(secret)
    return posts.withColumns({
        **{name: hidden.id(name) for name in ("author_id", "id", "conversation_id")},
        "text": hidden.mentions(F.split("text", HANDLE_START, -1))})


def share_users(users: DataFrame, secret: bytes) -> DataFrame:
    """Profiles under the same pseudonyms, without display names."""
    hidden = Pseudonyms(secret)
    return users.drop("name").withColumns({"id": hidden.id("id"), "username": hidden.handle(F.lower("username"))})


def write_shareable_copy(posts: DataFrame, users: DataFrame, folder: str, secret: bytes) -> None:
    """Write ``<folder>/posts.parquet`` and ``<folder>/post_users.parquet``; neither may exist."""
    share_posts(posts, secret).write.parquet(f"{folder}/posts.parquet")
    share_users(users, secret).write.parquet(f"{folder}/post_users.parquet")


def shareable_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write a shareable copy of all posts and users in the shared folder; return its posts."""
    folder = fresh_dir(spark, "shareable")
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    write_shareable_copy(read_table(spark, root, "posts"), read_table(spark, root, "post_users"), folder, secret)
    return read_table(spark, folder, "posts")
