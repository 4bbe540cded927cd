"""Change-data-capture (CDC) logs: reduce to current state and measure the change stream.

A CDC table holds one row per change of a key plus ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``), ``_commit_version``,
``_commit_timestamp`` and ``_dt_ingest``. Keys compare exactly (case and blanks matter, NULL
equals NULL), which is how ``groupBy`` treats them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions.text import quoted

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"
INGEST = "_dt_ingest"
CDC_COLUMNS = (CHANGE_TYPE, VERSION, COMMIT_TS, INGEST)


def change_rank() -> Column:
    """Tie-break between changes of one commit: delete over post-image over insert."""
    return (
        F.when(F.col(CHANGE_TYPE) == "delete", 3)
        .when(F.col(CHANGE_TYPE) == "update_postimage", 2)
        .when(F.col(CHANGE_TYPE) == "insert", 1)
        .otherwise(0)
    )


def latest_changes(df: DataFrame, keys: Sequence[str], keep_deletes: bool = False) -> DataFrame:
    """The winning change per key: highest version, then later commit time, then change type.

    Pre-images are ignored. Keys whose winner is a delete are dropped unless ``keep_deletes``.
    The winner is ``max(struct(order, row))``: a partial aggregate, so every map task keeps one
    candidate per key and a hot key never travels whole through the shuffle; rows still tied
    on the order (exact repeats) resolve deterministically.
    """
    cols = list(df.columns)
    order = F.struct(F.col(VERSION), F.col(COMMIT_TS), change_rank())
    winners = (
        df.where(F.col(CHANGE_TYPE) != "update_preimage")
        .groupBy(*[quoted(k).alias(k) for k in keys])
        .agg(F.max(F.struct(order.alias("o"), F.struct(*[quoted(c) for c in cols]).alias("r"))).alias("_w"))
        .select("_w.r.*")
    )
    if not keep_deletes:
        winners = winners.where(F.col(CHANGE_TYPE) != "delete")
    return winners


def snapshot_as_of(df: DataFrame, keys: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """State of the table at ``as_of``: only changes committed at or before it count."""
    return latest_changes(df.where(F.col(COMMIT_TS) <= F.lit(as_of).cast("timestamp_ntz")), keys)


def states_at(df: DataFrame, keys: Sequence[str], moments: dict[str, Column], columns: Sequence[str]) -> DataFrame:
    """State of each key at several moments, from one scan and one shuffle.

    ``moments`` maps a name to the condition that admits the changes known then. The result has the
    keys and, under each name, a struct of ``columns`` from the winning change (see
    :func:`latest_changes`), NULL where the key did not exist.
    """
    order = F.struct(F.col(VERSION), F.col(COMMIT_TS), change_rank().alias("rank"), F.col(CHANGE_TYPE).alias("type"))
    change = F.struct(order.alias("o"), F.struct(*[quoted(c) for c in columns]).alias("r"))
    return (
        df.where(F.col(CHANGE_TYPE) != "update_preimage")
        .groupBy(*[quoted(k) for k in keys])
        .agg(*[F.max(F.when(known, change)).alias(name) for name, known in moments.items()])
        .select(*[quoted(k) for k in keys], *[F.when(F.col(f"{n}.o.type") != "delete", F.col(f"{n}.r")).alias(n) for n in moments])
    )


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change feed between two full extracts of a table: their columns and ``_change_type``.

    A key of ``new`` only is an ``insert``, one of ``old`` only a ``delete`` with its old values, and
    one whose values differ an ``update_preimage`` and an ``update_postimage``. Keys and values
    compare exactly, NULL equal to NULL; columns are matched by name, and those of ``old`` must be
    those of ``new``. The job fails when an extract holds a key twice, as it then has no single state.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"the extracts differ in their columns: {sorted(set(old.columns) ^ set(new.columns))}")
    row = F.struct(*[quoted(c) for c in new.columns])
    sides = [df.select(*[quoted(k).alias(f"_k{i}") for i, k in enumerate(keys)], row.alias("_row"), F.lit(is_new).alias("_new"))
             for df, is_new in ((old, False), (new, True))]
    before, after = F.col("_before"), F.col("_after")
    repeated = F.raise_error(F.concat(F.lit("an extract repeats the key "), F.to_json(F.coalesce(after, before))))
    changed = F.when((F.col("_old_rows") > 1) | (F.col("_new_rows") > 1), repeated.cast("boolean")).otherwise(~before.eqNullSafe(after))

    def change(values: Column, kind: str) -> Column:
        return F.struct(values.alias("r"), F.lit(kind).alias("t"))

    feed = (
        F.when(before.isNull(), F.array(change(after, "insert")))
        .when(after.isNull(), F.array(change(before, "delete")))
        .otherwise(F.array(change(before, "update_preimage"), change(after, "update_postimage")))
    )
    return (
        sides[0].unionByName(sides[1])
        .groupBy(*[f"_k{i}" for i in range(len(keys))])
        .agg(
            F.max(F.when(~F.col("_new"), F.col("_row"))).alias("_before"),
            F.max(F.when(F.col("_new"), F.col("_row"))).alias("_after"),
            F.count_if(~F.col("_new")).alias("_old_rows"),
            F.count_if(F.col("_new")).alias("_new_rows"),
        )
        .where(changed)
        .select(F.explode(feed).alias("_c"))
        .select("_c.r.*", F.col("_c.t").alias(CHANGE_TYPE))
    )


def history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every state of each key with the period in which it held: ``valid_from`` is its commit time,
    ``valid_to`` that of the key's next change, a delete included, or NULL.

    One change counts per key and version; late rows take their place by version. The window
    streams over sorted rows that are already reduced.
    """
    changes = latest_changes(df, [*keys, VERSION], keep_deletes=True)
    following = F.lead(COMMIT_TS).over(Window.partitionBy(*[quoted(k) for k in keys]).orderBy(VERSION))
    business = [quoted(c) for c in df.columns if c not in CDC_COLUMNS]
    return (
        changes.select(*business, VERSION, CHANGE_TYPE, F.col(COMMIT_TS).alias("valid_from"), following.alias("valid_to"))
        .where(F.col(CHANGE_TYPE) != "delete")
        .drop(CHANGE_TYPE)
    )


def deleted_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose winning change is a delete, with its version and commit time."""
    return (
        latest_changes(df.select(*[quoted(k) for k in keys], CHANGE_TYPE, VERSION, COMMIT_TS), keys, keep_deletes=True)
        .where(F.col(CHANGE_TYPE) == "delete")
        .select(
            *[quoted(k) for k in keys],
            F.col(VERSION).alias("deleted_version"),
            F.col(COMMIT_TS).alias("deleted_at"),
        )
    )


def change_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per ingest date and change type of one CDC table."""
    return df.groupBy(INGEST, CHANGE_TYPE).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), INGEST, CHANGE_TYPE, "rows"
    )


def late_changes(df: DataFrame, table_name: str) -> DataFrame:
    """Per ingest date: rows, rows ingested more than a day after their commit date, and the
    greatest lag in days."""
    lag = F.datediff(F.try_to_date(F.col(INGEST), "yyyy-MM-dd"), F.to_date(F.col(COMMIT_TS)))
    return df.groupBy(INGEST).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    ).select(F.lit(table_name).alias("table_name"), INGEST, "rows", "late_rows", "max_lag_days")


def key_version_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: rows, distinct (version, change type) pairs, first and last version.

    One aggregate with a single distinct count; Spark splits it into a partial aggregation per
    key and change followed by one per key, so a hot key is reduced map-side before it is
    shuffled.
    """
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(VERSION, CHANGE_TYPE)).alias("changes"),
        F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("last_version"),
    )


def unpaired_images(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update images without their partner: a pre-image with no post-image of the same key and
    version, or a post-image with no pre-image. Counted per key and version in one partial
    aggregation, so no row is joined back."""
    pre = F.col(CHANGE_TYPE) == "update_preimage"
    post = F.col(CHANGE_TYPE) == "update_postimage"
    per_version = (
        df.where(pre | post)
        .groupBy(*[quoted(k) for k in keys], VERSION)
        .agg(F.count_if(pre).alias("preimages"), F.count_if(post).alias("postimages"))
    )
    issue = (
        F.when(F.col("postimages") == 0, F.lit("missing_postimage"))
        .when(F.col("preimages") == 0, F.lit("missing_preimage"))
    )
    return per_version.select("*", issue.alias("issue")).where(F.col("issue").isNotNull())
