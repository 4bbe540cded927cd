"""Audited quarantine runs: split a flagged table, append body and header rows to audit tables.

A run scans its source once for the body (the clean and quarantined counts are observed on
that same scan) and once more, pruned to two columns, for the header. Both audit tables are
append-only: a rerun appends again and nothing is replaced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators import quality as q
from lakeaudit.plans.quality_reports import DEFAULT_RUN, JOURNAL
from lakeaudit.session import checkpoint_root, unique_name
from lakeaudit.sources import tables
from lakeaudit.sources.lake import KeyRegistry, Lake, TableNotFound

AUDIT_DB = "audit"
log = logging.getLogger(__name__)


@dataclass
class RunResult:
    header: DataFrame
    clean_rows: int
    quarantined_rows: int


def run_quarantine(
    spark: SparkSession,
    df: DataFrame,
    ak: list[str],
    run: q.RunInfo,
    body_table: str,
    header_table: str,
) -> RunResult:
    """Quarantine ``df`` (already flagged) into ``body_table`` and ``header_table``.

    Fails before writing anything when an AK or control column is missing.
    """
    q.require_columns(df, list(ak) + list(q.CONTROL_COLUMNS), f"quarantine of {run.from_table}")
    checkpoint_root(spark)  # the header is checkpointed after the body is written
    obs = Observation(f"split_{unique_name('run')}")
    observed = df.observe(
        obs,
        F.count_if(q.is_clean()).alias("clean_rows"),
        F.count_if(~q.is_clean()).alias("quarantined_rows"),
    )
    body = q.body(q.quarantined_rows(observed), ak, run)
    tables.append_evolve(spark, body_table, body)
    counts = obs.get
    header = q.header(q.stamp_run(q.quarantined_rows(df).select(q.INGEST, q.FLAG), run)).checkpoint()
    tables.append_evolve(spark, header_table, header)
    result = RunResult(header, int(counts.get("clean_rows", 0)), int(counts.get("quarantined_rows", 0)))
    log.info(
        "quarantine of %s (run %s): %d clean rows, %d quarantined rows appended to %s",
        run.from_table, run.run_id, result.clean_rows, result.quarantined_rows, body_table,
    )
    return result


def quarantine_journal(
    spark: SparkSession,
    lake_dir: str,
    run: q.RunInfo = DEFAULT_RUN,
    body_table: str | None = None,
    header_table: str | None = None,
) -> DataFrame:
    """Quarantine run of the journal feed; returns the header rows the run appended."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table("key_registry")).entry(JOURNAL)
    body_table = body_table or f"{AUDIT_DB}.{unique_name('dq_body')}"
    header_table = header_table or f"{AUDIT_DB}.{unique_name('dq_header')}"
    result = run_quarantine(
        spark, lake.table(entry.source_table), list(entry.primary_key), run, body_table, header_table
    )
    return result.header


def sweep_registry(
    spark: SparkSession,
    lake_dir: str,
    schema: str = "bronze",
    job_id: str = DEFAULT_RUN.job_id,
    run_id: str = DEFAULT_RUN.run_id,
    environment: str = DEFAULT_RUN.environment,
    body_table: str | None = None,
    header_table: str | None = None,
) -> DataFrame:
    """Quarantine every table of the key registry in one job.

    Tables without a flag column are flagged on their primary key first. A missing table or
    key column is reported as that entry's status and the sweep carries on with the others.
    One row per entry: ``table_name, source_table, status, total_rows, clean_rows,
    quarantined_rows`` (counts only when the status is ``ok``).
    """
    lake = Lake(spark, lake_dir)
    body_table = body_table or f"{AUDIT_DB}.{unique_name('dq_body')}"
    header_table = header_table or f"{AUDIT_DB}.{unique_name('dq_header')}"
    rows = []
    for e in KeyRegistry(lake.table("key_registry")).entries():
        status, counts = "ok", (None, None, None)
        try:
            df = lake.table(e.source_table)
        except TableNotFound:
            rows.append((e.table_name, e.source_table, "missing_table", None, None, None))
            continue
        if any(k not in df.columns for k in e.primary_key):
            rows.append((e.table_name, e.source_table, "missing_columns", None, None, None))
            continue
        flagged = None
        try:
            if q.FLAG not in df.columns:
                # flagged once, then read by both the body and the header step
                flagged = df = q.flag_rows(df, list(e.primary_key)).persist(StorageLevel.MEMORY_AND_DISK)
            run = q.RunInfo(schema, e.source_table, job_id, run_id, environment)
            r = run_quarantine(spark, df, list(e.primary_key), run, body_table, header_table)
            counts = (r.clean_rows + r.quarantined_rows, r.clean_rows, r.quarantined_rows)
        except Exception as exc:  # one failing table must not stop the sweep
            status = f"error: {type(exc).__name__}: {exc}"
        finally:
            if flagged is not None:
                flagged.unpersist()
        rows.append((e.table_name, e.source_table, status, *counts))
    return spark.createDataFrame(
        rows,
        "table_name string, source_table string, status string, total_rows bigint, "
        "clean_rows bigint, quarantined_rows bigint",
    )
