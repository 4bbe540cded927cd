"""Silver tables in hash buckets of their key: a merge rewrites only the buckets whose keys changed.

The rows of each bucket lie in a folder of their own. The table itself is a catalog view over the
current folders, and its properties record them. A merge writes new folders for the buckets it
touches and then replaces the view, which is one catalog operation: readers see the table before
or after the merge, never a mix, and the files of all other buckets stay as they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators import silver as sv
from lakeaudit.operators.quality import clean_rows
from lakeaudit.session import new_work_dir, unique_name
from lakeaudit.sources import tables
from lakeaudit.sources.lake import KeyRegistry, Lake

BUCKET = "_bucket"
#: View property with the number of buckets and the folder of each.
LAYOUT = "lakeaudit.buckets"
#: Ingest dates at which the standard run cuts the journal: an initial load, then two merges.
JOURNAL_CUTS = ("2026-10-15", "2026-12-01")


def layout(spark: SparkSession, table: str) -> dict:
    """``buckets`` (their number), and ``folders`` (relative to the table's root) and ``bytes`` by bucket."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {tables.quote_name(table)}").collect()
    recorded = next((r["value"] for r in properties if r["key"] == LAYOUT), None)
    if recorded is None:
        raise ValueError(f"{table} is not a table in buckets")
    return json.loads(recorded)


def _folder_bytes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Bytes in each folder or file of ``folder``, asked from its file system without a job."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = (f.getPath() for f in files.listStatus(path))
    return {p.getName(): files.getContentSummary(p).getLength() for p in found}


def merge_into_buckets(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    spec: sv.SilverSpec,
    buckets: int = 64,
    bucket_bytes: int = 256 << 20,
) -> DataFrame:
    """Merge ``changes`` into silver ``table``, which is created on first use; return the table.

    The latest change of each key wins, so changes may come late, repeatedly and in any order.
    A new table has ``buckets`` buckets, or more if its first rows need them. Once buckets would hold more than
    ``bucket_bytes`` on average, the merge deals the whole table to four times as many, so that a
    bucket stays small enough for one task and each row is moved a few times at most as the table grows.
    Replaced files are recorded for :func:`lakeaudit.plans.table_jobs.vacuum_report`.
    """
    root = f"{tables.table_root(spark)}/{table}"
    version = f"v-{uuid.uuid4().hex[:16]}"
    exists = tables.table_exists(spark, table)
    known = layout(spark, table) if exists else {"buckets": buckets, "folders": {}, "bytes": {}}
    folders, sizes = known["folders"], known["bytes"]
    changes_dir = new_work_dir(spark, "bucket-changes")
    latest = sv.changes_to_silver(changes, spec)
    latest.write.parquet(changes_dir)
    rows = spark.read.schema(latest.schema).parquet(changes_dir)
    if not exists:  # a file without rows, so that an empty table has its columns too
        rows.limit(0).write.parquet(f"{root}/{version}/columns")
        folders["columns"] = f"{version}/columns"
    total, number = sum(sizes.values()) + sum(_folder_bytes(spark, changes_dir).values()), known["buckets"]
    while total > number * bucket_bytes:
        number *= 4
    bucket = F.pmod(F.xxhash64(sv.KEY_DIGEST), F.lit(number)).cast("int")
    incoming = rows.withColumn(BUCKET, bucket)
    if number == known["buckets"]:
        replaced = [str(r[0]) for r in incoming.select(BUCKET).distinct().collect() if str(r[0]) in sizes]
    else:
        replaced = [*sizes]
    before = [f"{root}/{folders.pop(b)}" for b in replaced]
    for b in replaced:
        del sizes[b]
    both, left = incoming, []
    if before:
        stored = spark.read.schema(rows.schema).parquet(*before)
        left = stored.inputFiles()
        both = incoming.unionByName(stored.withColumn(BUCKET, bucket))
    written = f"{root}/{version}/rows"
    sv.newest_rows(both.repartition(BUCKET), BUCKET).write.partitionBy(BUCKET).parquet(written)
    for folder, size in _folder_bytes(spark, written).items():
        if folder.startswith(f"{BUCKET}="):
            b = folder.removeprefix(f"{BUCKET}=")
            folders[b], sizes[b] = f"{version}/rows/{folder}", size
    recorded = json.dumps(known | {"buckets": number})
    shown = ", ".join(tables.quote_name(c) for c in rows.columns if c not in sv.BOOKKEEPING)
    tables.ensure_database(spark, table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {tables.quote_name(table)} TBLPROPERTIES ('{LAYOUT}' = '{recorded}') AS "
        f"SELECT {shown} FROM parquet.`{root}/{{{','.join(folders.values())}}}` WHERE NOT _deleted"
    )
    tables.record_left_files(spark, table, left)
    return spark.table(tables.quote_name(table))


def merge_journal(spark: SparkSession, lake_dir: str, table: str | None = None) -> DataFrame:
    """Load the clean journal lines into a bucketed silver table, then merge two later batches."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table("key_registry")).entry("journalentry")
    journal = clean_rows(lake.table(entry.source_table))
    spec = sv.SilverSpec(keys=entry.primary_key, blank_to_null=False)
    table = table or f"silver.{unique_name('journal_entry')}"
    first, second = JOURNAL_CUTS
    day = F.col("_dt_ingest")
    for batch in (day < first, (day >= first) & (day < second), day >= second):
        merge_into_buckets(spark, table, journal.where(batch), spec)
    return spark.table(table)


# The journal after all merges: the current clean line of each key.
SILVER_JOURNAL_SQL = """
SELECT CompanyCode AS company_code, FiscalYear AS fiscal_year, AccountingDocument AS accounting_document,
       LedgerGLLineItem AS ledger_gl_line_item, GLAccount AS gl_account, CostCenter AS cost_center,
       WBSElement AS wbs_element, FundsCenter AS funds_center, CommitmentItem AS commitment_item,
       PostingDate AS posting_date, AmountInCompanyCodeCurrency AS amount_in_company_code_currency,
       CompanyCodeCurrency AS company_code_currency, DebitCreditCode AS debit_credit_code,
       DocumentItemText AS document_item_text
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem
    ORDER BY _commit_version DESC, _commit_timestamp DESC,
             CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END DESC) AS rn
  FROM journal_entry_cdc WHERE _quality_ak = '' AND _change_type <> 'update_preimage')
WHERE rn = 1 AND _change_type <> 'delete'
"""
