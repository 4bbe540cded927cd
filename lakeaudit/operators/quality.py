"""Data-quality quarantine: flag rows by their alternate key, split clean from quarantined rows,
and reshape quarantined rows into table-independent audit rows.

Control columns of a flagged table:

* ``_quality_ak`` - ``''`` marks a clean row; anything else, NULL included, is an issue.
* ``_dt_ingest``  - ingest date of the batch that delivered the row.
* ``row_sha2``, ``ak_sha2`` - digests of the whole row and of its alternate key (AK).

The audit *body* holds one row per quarantined row with its values packed as text, so bad rows
of every table fit one table; the *header* counts issues per run, ingest date and flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions.text import (
    digest,
    from_text,
    name_array,
    packed_values,
    quoted,
)
from lakeaudit.session import saved

FLAG = "_quality_ak"
INGEST = "_dt_ingest"
ROW_DIGEST = "row_sha2"
KEY_DIGEST = "ak_sha2"
CONTROL_COLUMNS = (INGEST, FLAG, ROW_DIGEST, KEY_DIGEST)
RUN_COLUMNS = ("schema", "from_table", "job_id", "run_id", "environment")
BODY_COLUMNS = RUN_COLUMNS + CONTROL_COLUMNS + (
    "ak_keys_values",
    "ak_keys",
    "column_values",
    "column_names",
)
HEADER_COLUMNS = RUN_COLUMNS + (INGEST, FLAG, "counted_ak_issues")

# Labels written by flag_rows.
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class RunInfo:
    """Constant metadata stamped on every audit row of one run."""

    schema: str
    from_table: str
    job_id: str
    run_id: str
    environment: str = "dev"

    def columns(self) -> dict[str, Column]:
        return {n: F.lit(getattr(self, n)).cast("string") for n in RUN_COLUMNS}


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming missing and available columns (names are case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(
            f"{what} lacks required columns {missing}; available columns: {list(df.columns)}"
        )


def is_clean(flag: str = FLAG) -> Column:
    """True exactly when the flag equals ``''``; NULL flags are not clean."""
    return F.col(flag).eqNullSafe(F.lit(""))


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows whose flag is exactly ``''``, all columns unchanged, repeats kept."""
    return df.where(is_clean())


def quarantined_rows(df: DataFrame) -> DataFrame:
    """All other rows, NULL and blank flags included; the same bag as ``df.exceptAll(clean)``
    but computed as one filter over one scan, without a shuffle."""
    return df.where(~is_clean())


def rows_beyond(df: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of ``df`` that a clean set supplied by the caller leaves out, as a bag difference.

    Each distinct row is returned as often as ``df`` holds it beyond its copies in ``clean``; rows compare
    in all columns, NULL equal to NULL. Columns are matched by name; flags are not read. Use
    :func:`quarantined_rows` where the flag alone decides: it needs no shuffle.
    """
    return df.exceptAll(clean.select(*(quoted(c) for c in df.columns)))


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | quoted(c).isNull()
    return cond


def flag_rows(df: DataFrame, ak: Sequence[str]) -> DataFrame:
    """Add ``_quality_ak``, ``row_sha2`` and ``ak_sha2`` to a raw table by its alternate key.

    ``null_key`` when any AK column is NULL, else ``duplicate_key`` when the AK tuple occurs in
    more than one row, else ``''``. The repeated keys are counted with partial aggregation and
    saved first: the join back then has a plain shuffle on either side, which adaptive execution
    splits when a key is hot.
    """
    require_columns(df, ak, "table to flag")
    cols = list(df.columns)
    key_alias = [f"_ak{i}" for i in range(len(ak))]
    counts = (
        df.where(~any_null(ak))
        .groupBy(*[quoted(k).alias(a) for k, a in zip(ak, key_alias)])
        .agg(F.count(F.lit(1)).alias("_ak_rows"))
        .where(F.col("_ak_rows") > 1)
    )
    cond = [quoted(k) == F.col(a) for k, a in zip(ak, key_alias)]
    joined = df.join(saved(counts, "repeated-keys"), cond, "left")
    flag = (
        F.when(any_null(ak), F.lit(NULL_KEY))
        .when(F.col("_ak_rows").isNotNull(), F.lit(DUPLICATE_KEY))
        .otherwise(F.lit(""))
    )
    return joined.select(
        *[quoted(c) for c in cols],
        flag.alias(FLAG),
        digest(df, cols).alias(ROW_DIGEST),
        digest(df, ak).alias(KEY_DIGEST),
    )


def key_violations_by_month(df: DataFrame, ak: Sequence[str]) -> DataFrame:
    """Rows breaking the AK rule per ingest month (``yyyy-MM``) and issue; clean rows omitted.

    Rows are first counted per (AK, month) with partial aggregation, so even a key holding a
    large share of the table shrinks to one row per month before any key-wide step.
    """
    require_columns(df, list(ak) + [INGEST], "table to check")
    per_month = df.groupBy(*[quoted(k) for k in ak], F.substring(INGEST, 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy(*[quoted(k) for k in ak]))
    issue = F.when(any_null(ak), F.lit(NULL_KEY)).when(total > 1, F.lit(DUPLICATE_KEY))
    return (
        per_month.select("month", "n", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("month", "issue")
        .agg(F.sum("n").alias("rows"))
    )


def pack_row(df: DataFrame) -> DataFrame:
    """``row_sha2`` plus every column as parallel ``column_names`` / ``column_values`` arrays."""
    cols = list(df.columns)
    return df.select(
        quoted(ROW_DIGEST),
        name_array(cols).alias("column_names"),
        packed_values(df, cols).alias("column_values"),
    )


def pack_keys(df: DataFrame, ak: Sequence[str]) -> DataFrame:
    """``row_sha2`` plus the AK as parallel ``ak_keys`` / ``ak_keys_values`` arrays."""
    require_columns(df, ak, "quarantined rows")
    return df.select(
        quoted(ROW_DIGEST),
        name_array(ak).alias("ak_keys"),
        packed_values(df, ak).alias("ak_keys_values"),
    )


def stamp_run(df: DataFrame, run: RunInfo) -> DataFrame:
    """Add the five run columns as strings, replacing input columns of the same name."""
    return df.withColumns(run.columns())


def body(df: DataFrame, ak: Sequence[str], run: RunInfo) -> DataFrame:
    """The 13-column audit body: one row per input row (it never filters).

    Values are packed from the input before stamping, so a payload column named like a run
    column keeps its own value inside ``column_values``.
    """
    require_columns(df, list(ak) + list(CONTROL_COLUMNS), "quarantined rows")
    cols = list(df.columns)
    stamps = run.columns()
    return df.select(
        *[stamps[n].alias(n) for n in RUN_COLUMNS],
        *[quoted(c) for c in CONTROL_COLUMNS],
        packed_values(df, ak).alias("ak_keys_values"),
        name_array(ak).alias("ak_keys"),
        packed_values(df, cols).alias("column_values"),
        name_array(cols).alias("column_names"),
    )


def header(stamped: DataFrame) -> DataFrame:
    """One row per run, ingest date and flag; counts rows with a non-NULL flag, so the NULL-flag
    group reports 0. Works on stamped rows or on body rows."""
    require_columns(stamped, list(RUN_COLUMNS) + [INGEST, FLAG], "stamped rows")
    return stamped.groupBy(*RUN_COLUMNS, INGEST, FLAG).agg(
        F.count(FLAG).alias("counted_ak_issues")
    )


def body_long(body_df: DataFrame) -> DataFrame:
    """One row per body row and packed column: ``run_id, row_sha2, _quality_ak, pos,
    column_name, column_value``."""
    pairs = F.arrays_zip(F.col("column_names").alias("n"), F.col("column_values").alias("v"))
    return body_df.select("run_id", ROW_DIGEST, FLAG, F.posexplode(pairs).alias("p", "cv")).select(
        "run_id",
        ROW_DIGEST,
        FLAG,
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("cv.n").alias("column_name"),
        F.col("cv.v").alias("column_value"),
    )


def body_restore(body_df: DataFrame, schema) -> DataFrame:
    """Typed rows rebuilt from body rows: each field of ``schema`` parsed from the element
    whose name matches in ``column_names``; a NULL element gives NULL."""
    out = []
    for f in schema.fields:
        idx = F.array_position("column_names", f.name).cast("int")
        value = F.when(idx > 0, F.element_at("column_values", idx))
        out.append(from_text(value, f.dataType).alias(f.name))
    return body_df.select(*out)


def split_counts(df: DataFrame) -> DataFrame:
    """``clean_rows, quarantined_rows, total_rows`` of one flagged table in one pass."""
    return df.agg(
        F.count_if(is_clean()).alias("clean_rows"),
        F.count_if(~is_clean()).alias("quarantined_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def flag_histogram(df: DataFrame) -> DataFrame:
    """Rows per ingest date and exact flag value, clean and NULL included."""
    return df.groupBy(INGEST, FLAG).agg(F.count(F.lit(1)).alias("rows"))


def issue_rate_by_day(df: DataFrame) -> DataFrame:
    """Per ingest date: total, clean and quarantined rows and the quarantined share."""
    return (
        df.groupBy(INGEST)
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(is_clean()).alias("clean_rows"),
            F.count_if(~is_clean()).alias("quarantined_rows"),
        )
        .withColumn(
            "quarantined_share",
            (F.col("quarantined_rows") / F.col("total_rows")).cast("double"),
        )
    )


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once (all columns, NULLs equal) with ``copies``.

    The whole row is grouped as one struct key, which keeps the generated aggregation code
    small for wide tables; the count is partially aggregated, so a row repeated many times is
    collapsed on the map side.
    """
    row = F.struct(*[quoted(c) for c in df.columns]).alias("_r")
    return (
        df.groupBy(row)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("_r.*", "copies")
    )


def duplicate_key_groups(df: DataFrame, ak: Sequence[str], ts: str = "_commit_timestamp") -> DataFrame:
    """AK tuples without NULL parts that occur in more than one row.

    ``rows`` counts the rows, ``distinct_rows`` the distinct full rows among them (NULLs equal),
    and ``first_commit`` / ``last_commit`` bound their commit times. The distinct count is one
    distinct aggregate over the struct of the other columns, which Spark evaluates in two partial
    aggregation steps.
    """
    require_columns(df, list(ak) + [ts], "table")
    rest = [c for c in df.columns if c not in ak]
    return (
        df.where(~any_null(ak))
        .groupBy(*[quoted(k) for k in ak])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[quoted(c) for c in rest])).alias("distinct_rows"),
            F.min(quoted(ts)).alias("first_commit"),
            F.max(quoted(ts)).alias("last_commit"),
        )
        .where(F.col("rows") > 1)
    )


def open_issues(df: DataFrame, ak: Sequence[str]) -> DataFrame:
    """Keys of a flagged CDC table whose newest change is still quarantined, with the number of
    their quarantined rows and the first and last ingest date of these.

    A later clean change, a delete included, closes a key; pre-images count for nothing. One
    partial aggregate per key, so a hot key is reduced before the shuffle.
    """
    require_columns(df, [*ak, FLAG, INGEST, "_change_type", "_commit_version"], "flagged table")
    issue = ~is_clean()
    return (
        df.where(F.col("_change_type") != "update_preimage")
        .groupBy(*[quoted(k) for k in ak])
        .agg(
            F.max("_commit_version").alias("_newest"),
            F.max(F.when(issue, F.col("_commit_version"))).alias("_newest_issue"),
            F.count_if(issue).alias("issue_rows"),
            F.min(F.when(issue, F.col(INGEST))).alias("first_ingest"),
            F.max(F.when(issue, F.col(INGEST))).alias("last_ingest"),
        )
        .where(F.col("_newest") == F.col("_newest_issue"))
        .drop("_newest", "_newest_issue")
    )


def key_digest_consistency(df: DataFrame, ak: Sequence[str]) -> DataFrame:
    """Disagreements between ``ak_sha2`` and the AK values.

    ``shared_digest``: one digest carried by several distinct tuples (``n`` tuples).
    ``unstable_digest``: one tuple carrying several digests (``n`` digests). Both come from the
    distinct (tuple, digest) pairs, so each side is a partial aggregation.
    """
    require_columns(df, list(ak) + [KEY_DIGEST], "table")
    pairs = df.select(*[quoted(k) for k in ak], quoted(KEY_DIGEST)).distinct()
    shared = (
        pairs.groupBy(KEY_DIGEST)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("shared_digest").alias("issue"),
            quoted(KEY_DIGEST),
            F.lit(None).cast("array<string>").alias("ak_keys_values"),
            "n",
        )
    )
    by_key = pairs.groupBy(*[quoted(k) for k in ak]).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    unstable = by_key.select(
        F.lit("unstable_digest").alias("issue"),
        F.lit(None).cast("string").alias(KEY_DIGEST),
        packed_values(by_key, ak).alias("ak_keys_values"),
        "n",
    )
    return shared.unionByName(unstable)
