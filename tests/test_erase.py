"""Erasing accounts from a lake."""

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlake.operators.engagement import GOLD_JOB_SQL
from postlake.plans import erase
from postlake.session import fresh_dir
from postlake.sources.lake import Lake
from tests.helpers import assert_same, normalise, spark_rows


def _texts_with(lake, account):
    """Files of bronze that hold the account's posts or profile, read as plain text."""
    found = []
    for folder, _, names in os.walk(lake.bronze.removeprefix("file:")):
        for name in names:
            with open(f"{folder}/{name}", errors="replace") as file:
                found += [name for line in file if f'"author_id": "{account}"' in line or f'"author_id":"{account}"' in line]
    return found


def test_every_layer(spark, tables):
    folder, con = tables
    lake = Lake(spark, fresh_dir(spark, "lake"))
    erase.lay_out(lake, folder)
    bronze_before = lake.read_bronze().count()
    report = erase.erase_accounts(lake, [erase.ACCOUNT])
    assert_same(report, con, erase.ERASED_ACCOUNT_SQL)
    assert lake.read_bronze().count() <= bronze_before
    assert _texts_with(lake, erase.ACCOUNT) == []
    others = lake.read_posts()
    assert others.where(F.col("author_id") == erase.ACCOUNT).isEmpty()
    assert others.count() == con.execute(f"SELECT count(*) FROM posts WHERE author_id IS DISTINCT FROM '{erase.ACCOUNT}'").fetchone()[0]
    con.execute(f"CREATE OR REPLACE TEMP VIEW kept AS SELECT * FROM posts WHERE author_id IS DISTINCT FROM '{erase.ACCOUNT}'")
    changed = {(r.topic, r.process_data) for r in report.where("layer = 'posts'").collect()}
    gold = [r for r in spark_rows(lake.read_gold()) if r[:2] in changed]
    columns = ", ".join(lake.read_gold().columns)
    want = normalise(con.execute(f"SELECT {columns} FROM ({GOLD_JOB_SQL.replace('FROM posts', 'FROM kept')})").fetchall())
    assert gold == [r for r in want if r[:2] in changed]
    assert erase.erase_accounts(lake, [erase.ACCOUNT]).count() == 0


@pytest.mark.parametrize("body, want", [
    ('{"data": [{"author_id": "7", "x": 1}, {"author_id": "8", "text": "é 7"}, null], "new": [7]}',
     ({"data": [{"author_id": "8", "text": "é 7"}, None], "new": [7]}, 1)),
    ('{"includes": {"users": [{"id": "7"}, {"id": "77"}]}, "data": null}', ({"includes": {"users": [{"id": "77"}]}, "data": None}, 1)),
    ('{"data": [{"author_id": "8", "in_reply_to_user_id": "7"}]}', ({"data": [{"author_id": "8", "in_reply_to_user_id": "7"}]}, 0)),
    ('{"data": [{"author_id": "7"', (None, 1)),
    ('["7"]', (None, 1)),
    ('{"id": "7", "x": NaN}', (None, 1)),
    ('{"data": [{"author_id": "8"', ('{"data": [{"author_id": "8"', 0)),
])
def test_pages_made_up_for_the_test(body, want):
    kept, removed = erase.erase_from_page(body, {"7"})
    assert removed == want[1]
    assert (json.loads(kept) if isinstance(want[0], dict) else kept) == want[0]


def test_lines_are_edited_a_few_at_a_time():
    n = 1000  # made-up pages of two accounts
    bodies = [json.dumps({"data": [{"id": str(i), "author_id": a} for a in ("1234", "5678")]}) for i in range(n)]
    batch = pa.RecordBatch.from_pydict({"topic": ["t"] * n, "extract_data": ["d"] * n, "place": list(range(n)), "body": bodies})
    edited = list(erase.edit_batches(iter([batch]), {"1234"}))
    assert max(part.num_rows for part in edited) <= 100
    rows = [row for part in edited for row in part.to_pylist()]
    assert [row["place"] for row in rows] == list(range(n))
    assert all(row["removed"] == 1 and "1234" not in row["body"] and "5678" in row["body"] for row in rows)
