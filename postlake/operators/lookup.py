"""Looking rows up in a table with one row for each key, however uneven the keys are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it has at least one in so many of all rows; so there are no more heavy keys than this.
HEAVY_KEYS = 2000


def look_up(rows: DataFrame, counts: DataFrame, found: str, keys: list[str]) -> DataFrame:
    """``rows`` with the struct ``found`` of their key, null where there is none.

    ``counts`` has one row for each key: the key's string columns, ``n_rows`` (how
    many of ``rows`` have it) and ``found``. It is read twice and should be
    checkpointed. The few heavy keys are broadcast, so their rows stay where they are;
    the rest is joined by key. Rows of heavy keys and those with a null in their key
    go through that join under a key of their own, evenly spread, and match nothing.
    """
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    is_heavy = F.col("n_rows") * HEAVY_KEYS >= F.lit(total)
    heavy = counts.where(is_heavy).select(*keys, F.struct(F.col(found).alias("value")).alias("_heavy"))
    names = [f"_{key}" for key in keys]
    light = counts.where(~is_heavy).select(*keys, F.col(found).alias("_light")).toDF(*names, "_light")
    marked = rows.join(F.broadcast(heavy), keys, "left")
    plain = F.col("_heavy").isNull()
    for key in keys:
        plain = plain & F.col(key).isNotNull()
    marked = marked.withColumns({"_plain": plain, "_key": F.when(plain, F.col(keys[0])).otherwise(
        F.xxhash64(*rows.columns).cast("string"))})
    match = F.col("_plain") & (F.col("_key") == F.col(names[0]))
    for key, name in zip(keys[1:], names[1:]):
        match = match & (F.coalesce(key, F.lit("")) == F.col(name))
    return marked.join(light, match, "left").select(
        *(F.col(column) for column in rows.columns), F.coalesce("_light", "_heavy.value").alias(found))
