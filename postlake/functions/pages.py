"""Decoding and encoding page bodies with the declared page schema.

A body is parsed once with ``from_json`` in permissive mode. Spark keeps the
fields it could read and flags the line in a corrupt-record column; only a
flagged line is checked a second time (``json_object_keys``) to tell a JSON
object with an unexpected field type from text that is not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import PAGE_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType([*PAGE_SCHEMA.fields, T.StructField(_CORRUPT, T.StringType())])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
            "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_page(body) -> Column:
    """Struct ``<data, includes, meta, _corrupt_record>`` of a body; never raises."""
    return F.from_json(_col(body), _PARSE_SCHEMA, _OPTIONS)


def is_json_object(body, parsed) -> Column:
    """True when ``body`` is one JSON object, whatever its white space.

    The parser stops after the first value, so the body is also read as the
    first of two elements of an array: anything behind the object shows there.
    """
    parsed, body = _col(parsed), _col(body)
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))
    return (F.when(parsed.isNull(), F.lit(False))
            .when(parsed[_CORRUPT].isNull(), alone)
            .otherwise(alone & F.try_parse_json(body).isNotNull() & F.json_object_keys(body).isNotNull()))


def with_page(df, body: str = "body", into: str = "page", flag: str = "is_page"):
    """Add the parsed page (null unless the body is a JSON object) and the flag."""
    parsed = df.withColumn("_parsed", parse_page(body))
    ok = is_json_object(F.col(body), F.col("_parsed"))
    return (parsed.withColumn(flag, ok)
            .withColumn(into, F.when(F.col(flag), F.col("_parsed")))
            .drop("_parsed"))


def one_line(body) -> Column:
    """A JSON body on one line. Raw line breaks can only sit between tokens of
    valid JSON, so replacing them by spaces keeps the value, unknown fields
    and non-ASCII text as they are."""
    return F.regexp_replace(_col(body), "[\\r\\n]+", " ")
