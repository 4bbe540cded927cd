"""Release quarantined repeats from the audit body into a silver table.

A row delivered twice is quarantined as a duplicate key in all its copies, so the clean filter loses
the key altogether. Where all copies agree there is nothing to decide, and the row can be released.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.text import quoted
from lakeaudit.operators import cdc
from lakeaudit.operators import quality as q
from lakeaudit.operators import silver as sv
from lakeaudit.plans.silver_buckets import merge_into_buckets
from lakeaudit.session import saved


def agreed_repeats(body: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``body`` flagged as duplicate keys whose change is told in one way only, in the columns of ``source``.

    All rows of one key, version and change type, clean ones included, must agree in every business
    column, NULL equal to NULL. The flag is read without case and outer blanks. Only source rows of
    the changes in question are compared, as the lowest and highest row of each, so a change that was
    delivered very often is reduced before the shuffle.
    """
    change = [*keys, cdc.VERSION, cdc.CHANGE_TYPE]
    business = [c for c in source.columns if c not in sv.BRONZE_ONLY]
    flagged = body.where(F.lower(F.trim(q.FLAG)) == q.DUPLICATE_KEY)
    repeats = saved(q.body_restore(flagged, source.schema), "repeats")
    names = [f"_c{i}" for i in range(len(change))]
    same_change = [quoted(c).eqNullSafe(F.col(n)) for c, n in zip(change, names, strict=True)]
    in_question = repeats.select(*[quoted(c).alias(n) for c, n in zip(change, names, strict=True)]).distinct()
    row = F.struct(*[quoted(c) for c in business])
    disputed = (
        source.join(in_question, same_change, "left_semi")
        .unionByName(repeats)
        .groupBy(*[quoted(c).alias(n) for c, n in zip(change, names, strict=True)])
        .agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
        .where(F.col("_low") != F.col("_high"))
        .select(*names)
    )
    return repeats.join(disputed, same_change, "left_anti")


def replay_repeats(
    spark: SparkSession, silver_table: str, body: DataFrame, source: DataFrame, spec: sv.SilverSpec
) -> DataFrame:
    """Merge the agreed repeats of ``body`` into the bucketed ``silver_table`` and return the table.

    ``body`` holds the audit rows of ``source`` and stays as it is. The latest change of a key wins, so a
    released row never revives a key that was deleted later, and replaying again changes nothing.
    """
    return merge_into_buckets(spark, silver_table, agreed_repeats(body, source, spec.keys), spec)
