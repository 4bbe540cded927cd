"""Catalog writes (append with evolution, external tables, compaction, atomic replacement) and
streaming jobs with a restart in the middle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from table_rows import bag
from lakeaudit.operators import quality as q
from lakeaudit.plans import quality_runs, table_jobs
from lakeaudit.session import unique_name
from lakeaudit.sources import tables
from lakeaudit.sources.lake import Lake


def test_append_evolve_batches(spark):
    name = f"bronze.{unique_name('appends')}"
    a = spark.createDataFrame([(1, "a")], "id bigint, v string")
    tables.append_evolve(spark, name, a)
    tables.append_evolve(spark, name, a)  # same schema, appended again
    wider = spark.createDataFrame([("b", 2, 1.5)], "v string, id bigint, extra double")
    tables.append_evolve(spark, name, wider)  # reordered and wider
    narrower = spark.createDataFrame([(3,)], "id bigint")
    tables.append_evolve(spark, name, narrower)
    before = bag(spark.table(name).collect())
    with pytest.raises(tables.SchemaConflict, match="id"):
        tables.append_evolve(spark, name, spark.createDataFrame([("x", "y")], "id string, v string"))
    assert spark.table(name).columns == ["id", "v", "extra"]
    assert before == bag([(1, "a", None), (1, "a", None), (2, "b", 1.5), (3, None, None)])
    assert bag(spark.table(name).collect()) == before


def test_external_table_reads_files_in_place(spark, sf0001):
    df = table_jobs.register_journal(spark, sf0001)
    src = Lake(spark, sf0001).table("journal_entry_cdc")
    assert df.schema == src.schema
    assert df.count() == src.count()


def test_compaction_keeps_rows_and_leaves_few_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="frag-")
    src = Lake(spark, sf0001).table("journal_entry_cdc")
    src.repartition(40).write.mode("overwrite").parquet(f"{folder}/t")
    name = f"bronze.{unique_name('frag')}"
    tables.register_external(spark, name, f"{folder}/t")
    out = table_jobs.compact_table(spark, name)
    assert bag(out.collect()) == bag(src.collect())
    files = [f for f in out.inputFiles()]
    assert len(files) <= 2


def parted_table(spark) -> str:
    """A table with three files in partition ``a'/b c``, two for rows without a value, and one in ``x``."""
    name = f"{unique_name('parted')}.t"
    tables.ensure_database(spark, name)
    for values in (["a'/b c", None, "x"], ["a'/b c", None], ["a'/b c"]):
        rows = spark.createDataFrame([(i, v) for v in values for i in range(5)], "id int, p string")
        rows.coalesce(1).write.mode("append").partitionBy("p").saveAsTable(name)
    return name


def test_compaction_touches_partitions_with_small_files_only(spark):
    name = parted_table(spark)
    before, files = bag(spark.table(name).collect()), {*tables.table_files(spark, name)}
    found = {r["partition"]: tuple(r)[1:] for r in table_jobs.compact_partitions(spark, name).collect()}
    assert sorted(found.values()) == [(1, 1, 5, None), (2, 1, 10, None), (3, 1, 15, None)]
    assert found["p=x"] == (1, 1, 5, None)
    assert bag(spark.table(name).collect()) == before
    after = {*tables.table_files(spark, name)}
    assert len(after) == 3 and len(after & files) == 1
    left = table_jobs.vacuum_report(spark, name, dt.datetime(2999, 1, 1))
    assert {r["path"] for r in left.collect()} == files - after
    assert table_jobs.compact_table(spark, name).count() == 30  # nothing left to do
    assert {*tables.table_files(spark, name)} == after


def test_large_files_beside_small_ones_stay_apart(spark, monkeypatch):
    name = parted_table(spark)
    spark.range(5000).selectExpr("cast(id as int) id", "'x' p").coalesce(1).write.mode("append").partitionBy("p").saveAsTable(name)
    spark.createDataFrame([(1, "x")], "id int, p string").write.mode("append").partitionBy("p").saveAsTable(name)
    monkeypatch.setattr(table_jobs, "SMALL_FILE_BYTES", 5000)
    before = bag(spark.table(name).collect())
    found = {r["partition"]: tuple(r)[1:] for r in table_jobs.compact_partitions(spark, name).collect()}
    assert found["p=x"] == (3, 2, 5006, None) and bag(spark.table(name).collect()) == before


def test_failed_partition_keeps_its_files(spark):
    name = parted_table(spark)
    files = tables.table_files(spark, name)
    broken = next(f for f in files if "HIVE_DEFAULT" in f)
    with open(broken.removeprefix("file://"), "wb") as file:  # made-up damage
        file.write(b"no parquet")
    found = {r["partition"]: r for r in table_jobs.compact_partitions(spark, name).collect()}
    failed = found.pop("p=__HIVE_DEFAULT_PARTITION__")
    assert failed["error"] and failed["files_after"] is None
    assert all(r["error"] is None and r["files_after"] == 1 for r in found.values())
    assert {f for f in files if "HIVE_DEFAULT" in f} <= {*tables.table_files(spark, name)}
    with pytest.raises(RuntimeError, match="1 partitions"):
        table_jobs.compact_table(spark, name)


def test_replace_keeps_old_version_when_check_fails(spark):
    name = f"silver.{unique_name('swap')}"
    tables.replace_table(spark, name, spark.createDataFrame([(1,)], "id int"))

    def reject(_):
        raise ValueError("not unique")

    with pytest.raises(ValueError):
        tables.replace_table(spark, name, spark.createDataFrame([(2,)], "id int"), check=reject)
    assert [r[0] for r in spark.table(name).collect()] == [1]


def test_quarantine_run_appends_body_then_header(spark, odd_dir):
    body, header = f"audit.{unique_name('b')}", f"audit.{unique_name('h')}"
    out = quality_runs.quarantine_journal(spark, odd_dir, body_table=body, header_table=header)
    src = Lake(spark, odd_dir).table("journal_entry_cdc")
    assert spark.table(body).count() == q.quarantined_rows(src).count()
    assert bag(spark.table(header).collect()) == bag(out.collect())
    quality_runs.quarantine_journal(spark, odd_dir, body_table=body, header_table=header)
    assert spark.table(body).count() == 2 * q.quarantined_rows(src).count()


def test_registry_sweep_statuses(spark, odd_dir):
    rows = {r["table_name"]: r for r in quality_runs.sweep_registry(spark, odd_dir).collect()}
    assert rows["fundscenter"]["status"] == "missing_table"
    assert rows["fundscenter"]["total_rows"] is None
    ci = rows["commitmentitem"]
    assert ci["status"] == "ok"
    assert ci["clean_rows"] + ci["quarantined_rows"] == ci["total_rows"] == Lake(spark, odd_dir).table("commitment_item_cdc").count()


def _land(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_maintenance_carries_on_and_reports_replaced_files(spark, tmp_path):
    db = unique_name("upkeep")
    spark.sql(f"CREATE DATABASE {db}")
    rows = spark.range(0, 5000).selectExpr("id", "cast(id % 7 as string) as v")
    tables.replace_table(spark, f"{db}.facts", rows.repartition(20))
    tables.replace_table(spark, f"{db}.facts", rows.repartition(30))  # leaves an older version
    spark.sql(f"CREATE VIEW {db}.facts_view AS SELECT * FROM {db}.facts")
    (tmp_path / "broken").mkdir()
    for part in ("a", "b"):
        (tmp_path / "broken" / f"{part}.parquet").write_bytes(b"made-up damage")
    spark.sql(f"CREATE TABLE {db}.broken (id int) USING parquet LOCATION '{tmp_path}/broken'")
    out = table_jobs.maintain_databases(spark, [db], as_of=dt.datetime.now() + dt.timedelta(days=8))
    got = {(r["table_name"], r["step"]): (r["status"], r["files"], r["row_count"]) for r in out.collect()}
    assert got == {
        ("facts", "compact"): ("ok", 30, 5000), ("facts", "vacuum"): ("ok", 50, None),
        ("broken", "compact"): ("error", None, None), ("broken", "vacuum"): ("ok", 0, None),
    }
    assert bag(spark.table(f"{db}.facts").collect()) == bag(rows.collect())


def test_vacuum_counts_from_replacement_and_spares_files_in_use(spark, tmp_path):
    db = unique_name("vacuum")
    lake = f"file:{tmp_path}/lake"
    spark.range(100).repartition(4).write.parquet(f"{lake}/v-archive")
    for name in ("one", "two"):
        tables.register_external(spark, f"{db}.{name}", f"{lake}/v-archive")
    late, now = dt.datetime(2999, 1, 1), dt.datetime.now()
    assert table_jobs.vacuum_report(spark, f"{db}.one", late).isEmpty()
    table_jobs.compact_table(spark, f"{db}.one")
    assert table_jobs.vacuum_report(spark, f"{db}.one", late).isEmpty()  # the other table reads them
    spark.sql(f"CREATE VIEW {db}.direct AS SELECT * FROM parquet.`{lake}/v-archive`")
    spark.sql(f"DROP TABLE {db}.two")
    assert table_jobs.vacuum_report(spark, f"{db}.one", late).isEmpty()  # and so does a view
    spark.sql(f"DROP VIEW {db}.direct")
    old = [r["path"] for r in table_jobs.vacuum_report(spark, f"{db}.one", late).collect()]
    assert len(old) == 4 and all("/lake/v-archive/" in p for p in old)
    assert table_jobs.vacuum_report(spark, f"{db}.one", now + dt.timedelta(days=6)).isEmpty()


def test_partitioned_folder_is_registered_whole(spark, tmp_path):
    spark.range(10).selectExpr("id", "id % 3 as part").write.partitionBy("part").parquet(f"{tmp_path}/t")
    assert tables.register_external(spark, f"{unique_name('parts')}.t", f"{tmp_path}/t").count() == 10
