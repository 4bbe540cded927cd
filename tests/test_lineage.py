"""Column lineage: example vectors, a template corpus with known answers, never failing on text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_rows import bag
from lakeaudit.operators import lineage as L
from lakeaudit.sources.lake import Lake
from lakeaudit.sources.sql_corpus import scripts_table


def scripts(spark, texts):
    return spark.createDataFrame(
        [(i, t, f"/sql/s{i}.sql") for i, t in enumerate(texts)], "query_id bigint, sql_text string, script_path string"
    )


def by_id(df, col):
    return {r["query_id"]: r[col] for r in df.collect()}


def test_cast_item(spark):
    df = scripts(spark, ["SELECT cast(j.Amount as decimal(18,2)) as amount_eur FROM j", "select CAST(FiscalYear AS int) from j"])
    assert bag(L.cast_lineage(df).collect()) == bag([(0, 1, "Amount", "amount_eur"), (1, 1, "FiscalYear", None)])


def test_case_source_and_null_guard_renames(spark):
    texts = [
        "select CASE WHEN j.PostingDate IS NULL THEN NULL ELSE 1 END AS posted from j",
        "select case\n  when PostingDate is null then null when PostingDate = '' then null else PostingDate end as posted, Account from j",
        "select case when j.Account = '0' then 'none' else j.Account end as account_no from j",
    ]
    df = scripts(spark, texts)
    assert by_id(L.case_sources(df).where("pos = 1"), "source_column") == {0: "PostingDate", 1: "PostingDate", 2: "Account"}
    got = bag(L.case_renames(df).select("query_id", "source_column", "alias").collect())
    assert got == bag([(0, "PostingDate", "posted"), (1, "PostingDate", "posted")])


def test_names_in_any_alphabet_and_numbers(spark):
    df = scripts(spark, ["select größe, t.straße as weg, 1e5 as x, 2.5e-3 * menge, 1E+3, 7 as y, 2024_plan, round(1e2, Δx) from t"])
    found = [r["source_column"] for r in L.plain_sources(df).orderBy("pos").collect()]
    assert found == ["größe", "straße", None, "menge", None, None, "2024_plan", "Δx"]
    assert bag(L.as_renames(df).select("source_column", "alias").collect()) == [("straße", "weg")]


def test_plain_sources(spark):
    df = scripts(spark, ["select db.t.c, sum(x), t.a as b, coalesce(t.a, trim(t.b)) as c, 'x,y' as label, t.*, * from t"])
    assert [r["source_column"] for r in L.plain_sources(df).orderBy("pos").collect()] == ["c", "x", "a", "a", None, "*", "*"]


def test_as_renames_and_alias_map(spark):
    texts = [
        "select j.GLAccount as account, j.CostCenter as center from journal as j",
        "select case when Fund is null then null end as fund_code, Debit + Credit as total, Plan AS Plan from t",
        "select Amount as raw, cast(Amount as int) as whole from t",
    ]
    df = scripts(spark, texts)
    assert bag(L.as_renames(df).select("query_id", "source_column", "alias").collect()) == bag(
        [(0, "GLAccount", "account"), (0, "CostCenter", "center"), (2, "Amount", "raw")]
    )
    maps = by_id(L.alias_map(df), "aliases")
    assert maps[0] == {"GLAccount": "account", "CostCenter": "center"}
    assert maps[1] == {"Fund": "fund_code"}
    assert maps[2] == {"Amount": "whole"}  # the later item wins


def test_selected_columns(spark):
    texts = [
        "select Fund, j.Account, Plan as p from j",
        # Made up: brackets that close too late, and a CASE that never ends.
        "select upper(Fund, cast(Plan as int), Year1 from j",
        "select Account, case when Plan > 0 then from j",
        "WITH w AS (select q from z) SELECT DISTINCT a, extract(year from d) AS y, coalesce(b, 'p,q') FROM w; select zz from y",
        "select 1 from dual",
    ]
    cols = by_id(L.selected_columns(scripts(spark, texts)), "columns")
    assert cols == {0: ["Fund", "Account", "Plan"], 1: ["Fund"], 2: ["Account", "Plan"], 3: ["a", "d", "b"], 4: []}


def test_comments_quotes_and_brackets(spark):
    text = "-- head, with comma\nselect /* a, b */ t.x, 'it''s, quoted' as q, f(a, g(b, c)) as z -- tail\n from t"
    items = [r["item"] for r in L.select_items(scripts(spark, [text])).orderBy("pos").collect()]
    assert items == ["t.x", "'it''s, quoted' as q", "f(a, g(b, c)) as z"]


def test_unparsed_reasons_and_table_lineage(spark):
    texts = [None, "-- only a comment\n  ", "DROP VIEW x", "CREATE OR REPLACE MATERIALIZED VIEW silver.`budget-plan 2026` AS\nselect a from bronze.`src_t` s",
             "WITH latest AS (select *, row_number() over (order by v) rn from bronze.funds_cdc) select a from latest",
             "select a from t; select b from u", "select a"]
    df = scripts(spark, texts)
    assert by_id(L.unparsed_scripts(df), "reason") == {0: "null_text", 1: "blank", 2: "no_select_list"}
    lineage = {r["query_id"]: (r["target_object"], r["source_table"]) for r in L.table_lineage(df).collect()}
    assert lineage[3] == ("budget-plan 2026", "src_t")
    assert lineage[4] == (None, "funds_cdc")
    assert lineage[5] == (None, "t")
    assert lineage[6] == (None, None)
    assert lineage[2] == (None, None)


def test_template_corpus(spark, sf001):
    part = spark.read.parquet(f"{sf001}/part.parquet")
    template = F.when(F.col("p_partkey") % 5 == 0, "select t.Col#, t.Key# as key_# from src t").when(
        F.col("p_partkey") % 5 == 1, "SELECT CAST(t.Amt# AS DECIMAL(18,2)) AS amount_#, Id# AS Id# FROM src t"
    ).when(
        F.col("p_partkey") % 5 == 2,
        "select case when t.Dt# is null then null when t.Dt# = 0 then null else t.Dt# end as date_# from src t",
    ).when(F.col("p_partkey") % 5 == 3, "select * from src").otherwise("not a query")
    df = part.select(
        F.col("p_partkey").alias("query_id"),
        F.replace(template, F.lit("#"), F.col("p_size").cast("string")).alias("sql_text"),
        F.lit("p").alias("script_path"),
    )
    got = {r["query_id"]: r["columns"] for r in L.selected_columns(df).collect()}
    maps = {r["query_id"]: r["aliases"] for r in L.alias_map(df).collect()}
    for row in part.select("p_partkey", "p_size").collect():
        k, n = row["p_partkey"], str(row["p_size"])
        shape = k % 5
        expected_cols = {0: [f"Col{n}", f"Key{n}"], 1: [f"Amt{n}", f"Id{n}"], 2: [f"Dt{n}"], 3: ["*"]}.get(shape)
        expected_map = {0: {f"Key{n}": f"key_{n}"}, 1: {f"Amt{n}": f"amount_{n}"}, 2: {f"Dt{n}": f"date_{n}"}}.get(shape)
        assert got.get(k) == expected_cols
        assert maps.get(k) == expected_map


def test_output_name_collisions(spark):
    df = scripts(spark, ["select camelCase, CamelCase as camel_case, a.b as B, x from t"])
    got = [(r["snake_name"], r["names"]) for r in L.snake_case_collisions(df).collect()]
    assert got == [("camel_case", ["camelCase", "camel_case"])]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="selctfromSELCT ,()'\"`-*/;\n.ab_12", max_size=60), min_size=1, max_size=5))
def test_lineage_never_fails_on_arbitrary_text(spark, texts):
    df = scripts(spark, texts)
    L.selected_columns(df).collect()
    L.alias_map(df).collect()
    L.table_lineage(df).collect()


def test_column_impact_composes_table_and_column_lineage(spark, sf001):
    df = scripts_table(Lake(spark, sf001).table("sql_scripts"))
    tables = {r["query_id"]: (r["target_object"], r["source_table"]) for r in L.table_lineage(df).collect()}
    expected = {}
    for r in L.selected_columns(df).collect():
        target, source = tables[r["query_id"]]
        for c in set(r["columns"]) - {"*"}:
            entry = expected.setdefault((source, c), [set(), 0])
            if target is not None:
                entry[0].add(target)
            entry[1] += 1
    got = {(r["source_table"], r["source_column"]): [set(r["targets"]), r["scripts"]] for r in L.column_impact(df).collect()}
    assert got == expected


def test_view_changes_between_scripts_of_one_object(spark):
    """Scripts made up for the test; the third has unknown columns, the last belongs to another object."""
    texts = ["create view silver.plan as select a, b as Total from t", "create or replace view PLAN as select A, t.c, cast(b as int) from t",
             "create view plan as select t.* from t", "create view plan as select c, sum(x) as `Net Amount`, `t`.`d` from t",
             "create view other as select z from t", "select a from t", None]
    df = scripts(spark, texts).withColumn("modified_ts", F.lit("2026-01-01").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in L.view_changes(df).collect())
    assert got == [
        (1, 0, "plan", "c", "added"), (1, 0, "plan", "total", "dropped"),
        (3, 1, "plan", "a", "dropped"), (3, 1, "plan", "d", "added"), (3, 1, "plan", "net amount", "added"),
    ]
