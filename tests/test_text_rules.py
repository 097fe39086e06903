"""Edge cases of page detection and text matching; all texts are made up for the test."""

import pytest

from postlake.functions.pages import with_page

BODIES = {
    '{"data":[]}': True,
    ' {"meta":{"result_count":0}} ': True,
    '{"data":5}': True,
    '{"data":[]} junk': False,
    '{"data":[]}{"data":[]}': False,
    '{"data":[]}]': False,
    "{'data':[]}": False,
    '{"data":NaN}': False,
    '[{"data":[]}]': False,
    "": False,
}


def test_only_one_json_object_is_a_page(spark):
    rows = with_page(spark.createDataFrame([(b,) for b in BODIES], "body string")).select("body", "is_page").collect()
    assert {r.body: r.is_page for r in rows} == BODIES
