"""Mirror guards, exact copies, resume, and CSV round trips."""

from __future__ import annotations

import uuid

import pytest

from twinscope.operators import mirror
from twinscope.sources import export
from twinscope.sources.tableset import TableSet


def odd_tables(spark):
    data = spark.createDataFrame(
        [(1, "a", float("nan"), [1, None]), (1, "a", float("nan"), [1, None]), (2, None, None, None)],
        "k int, v string, d double, arr array<int>",
    )
    rules = spark.createDataFrame([(1, "SELECT 1")], "kpi_id bigint, kpi_value string")
    return {"order_data": data, "order_kpis": rules}


def name(prefix="m"):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_guards_refuse_before_writing(spark, tmp_path):
    source = TableSet("src", odd_tables(spark), location=str(tmp_path / "source"))
    target = name()
    mirror.mirror_schema(spark, source, target, location=str(tmp_path / "t"))
    with pytest.raises(mirror.MirrorRefused):
        mirror.mirror_schema(spark, source, target)
    with pytest.raises(mirror.MirrorRefused):
        mirror.mirror_schema(spark, source, name(), location=str(tmp_path / "source" / "inside"))
    ns = TableSet.from_namespace(spark, target)
    with pytest.raises(mirror.MirrorRefused):
        mirror.mirror_schema(spark, ns, target, overwrite=True)
    with pytest.raises(ValueError):
        TableSet.from_namespace(spark, name("missing"))
    assert not spark.catalog.databaseExists(f"{target}_x")


def test_overwrite_drops_stale_tables(spark, tmp_path):
    source = TableSet("src", odd_tables(spark))
    target = name()
    stale = TableSet("other", {"stale": spark.createDataFrame([(1,)], "x int")})
    mirror.mirror_schema(spark, stale, target, location=str(tmp_path / "t"))
    mirror.mirror_schema(spark, source, target, overwrite=True)
    assert sorted(t.name for t in spark.catalog.listTables(target)) == ["order_data", "order_kpis"]


def test_resume_discards_partial_tables(spark, tmp_path):
    tables = odd_tables(spark)
    source = TableSet("src", tables)
    target = name()
    mirror.mirror_schema(spark, source.only(["order_kpis"]), target, location=str(tmp_path / "t"))
    half = tables["order_data"].limit(1)
    half.write.format("parquet").saveAsTable(f"{target}.{mirror.STAGING_PREFIX}order_data")
    result = mirror.mirror_schema(spark, source, target, resume=True).collect()
    assert {(r.table_name, r.copied_rows, r.status) for r in result} == {
        ("order_data", 3, "Success"), ("order_kpis", 1, "Success")}
    assert sorted(t.name for t in spark.catalog.listTables(target)) == ["order_data", "order_kpis"]
    assert spark.table(f"{target}.order_data").count() == 3


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up report values with quotes, commas, line breaks, NULLs and padding.
    values = [("a\"b", "x,y", "two\nlines", None), ("  padded  ", "", "cr\rx", "z")]
    report = spark.createDataFrame(values, "a string, b string, c string, d string").coalesce(1)
    path = export.export_report(report, str(tmp_path), export.TEST_RESULTS)
    assert path.rsplit("/", 1)[-1].startswith("test_results_")
    back = export.read_back(spark, path, report.columns).collect()
    assert sorted(tuple(r) for r in back) == sorted(
        [("a\"b", "x,y", "two\nlines", None), ("  padded  ", None, "cr\rx", "z")]
    )
    (part,) = [p for p in (tmp_path / path.rsplit("/", 1)[-1]).glob("part-*.csv")]
    with open(part, newline="") as f:
        raw = f.read()
    assert raw == (
        '"a","b","c","d"\n'
        '"a""b","x,y","two\nlines",""\n'
        '"  padded  ","","cr\rx","z"\n'
    )


def test_catalog_table_details_survive_the_mirror(spark, tmp_path):
    src = name("detailed")
    spark.sql(f"CREATE NAMESPACE {src} LOCATION '{tmp_path / 'src'}'")
    spark.sql(
        f"CREATE TABLE {src}.t (id INT, code VARCHAR(10) DEFAULT 'x' COMMENT 'the code', p INT) "
        "USING parquet PARTITIONED BY (p) COMMENT 'orders by code' TBLPROPERTIES ('owner.team' = 'it''s ours')"
    )
    spark.sql(f"INSERT INTO {src}.t (id, p) VALUES (1, 7)")
    target = name()
    result = mirror.mirror_schema(spark, TableSet.from_namespace(spark, src), target, location=str(tmp_path / "t"))
    assert result.first().status == "Success"
    copy = spark.table(f"{target}.t")
    code = copy.schema["code"].metadata
    assert (code.get("comment"), code.get("CURRENT_DEFAULT")) == ("the code", "'x'")
    assert spark.catalog.getTable(f"{target}.t").description == "orders by code"
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}.t").collect()}
    assert properties["owner.team"] == "it's ours"
    partitions = [c.name for c in spark.catalog.listColumns(f"{target}.t") if c.isPartition]
    assert partitions == ["p"]
    assert copy.collect()[0].code == "x"


def test_validate_deployment_writes_every_report(spark, tmp_path):
    from twinscope.plans import workflows

    data = odd_tables(spark)
    source = TableSet("src", data)
    clone = TableSet("cln", {**data, "order_data": data["order_data"].limit(1)})
    kpi_table = spark.createDataFrame(
        [(1, "rows", "SELECT COUNT(*) FROM order_data")], "kpi_id bigint, kpi_name string, kpi_value string"
    )
    result = workflows.validate_deployment(
        spark, source, clone, kpi_table=kpi_table, report_folder=str(tmp_path / "reports")
    )
    assert set(result.paths) == {"schema_drift", "table_counts", "source_quality", "clone_quality", "kpi_results"}
    assert result.reports["schema_drift"].count() == 0
    counts = {r.table_name: r.status for r in result.reports["table_counts"].collect()}
    assert counts == {"order_data": "Mismatch", "order_kpis": "Match"}
    assert result.reports["kpi_results"].first().status == "Mismatch"
    back = export.read_report(spark, result.paths["clone_quality"]).collect()
    assert sorted(r.check_name for r in back) == ["Duplicates", "Row Count"]


def test_a_named_catalog_equals_the_current_one(spark, tmp_path):
    from twinscope.sources.catalog import catalog_snapshot

    source, target = TableSet("src", odd_tables(spark)), name("2024")
    first = mirror.mirror_schema(spark, source, target, location=str(tmp_path / "t"), catalog="spark_catalog").collect()
    again = mirror.mirror_schema(spark, source, target, overwrite=True).collect()
    assert first == again and {r.status for r in first} == {"Success"}
    plain = TableSet.from_namespace(spark, target)
    named = TableSet.from_namespace(spark, target, catalog="spark_catalog")
    assert plain.namespace == named.namespace
    assert {t: df.count() for t, df in plain.tables.items()} == {t: df.count() for t, df in named.tables.items()}
    with pytest.raises(mirror.MirrorRefused):
        mirror.mirror_schema(spark, named, target, overwrite=True)
    for relation, same in zip(catalog_snapshot(spark), catalog_snapshot(spark, catalog="spark_catalog"), strict=True):
        mine = relation.where(f"table_schema = '{target}'").collect()
        assert mine and mine == same.where(f"table_schema = '{target}'").collect()


def files(spark, table):
    return sorted(spark.table(table).inputFiles())


def test_refresh_writes_only_what_changed(spark, tmp_path):
    schema = "k int, v string, d double, arr array<int>, m map<string,int>"
    rows = [(1, "a", float("nan"), [1, None], {"x": 1, "y": 2}), (1, "a", float("nan"), [1, None], {"y": 2, "x": 1}), (2, None, None, None, None)]
    more = [(1, "a", float("nan"), [1, None], {"x": 1, "y": 2})] * 3 + [(3, "", 0.5, [], {})]
    first = {n: spark.createDataFrame(rows, schema) for n in ("grown", "same", "changed")}
    target = name()
    mirror.mirror_schema(spark, TableSet("src", first), target, location=str(tmp_path / "t"))
    spark.range(2).write.saveAsTable(f"{target}.own")
    before = {n: files(spark, f"{target}.{n}") for n in first}
    now = TableSet("src", {
        "grown": spark.createDataFrame(rows + more, schema),
        "same": spark.createDataFrame(rows[::-1], schema),
        "changed": spark.createDataFrame(rows[1:] + more, schema).where("k <> 2"),
        "new": spark.range(5),
    })
    got = {r[0]: tuple(r)[1:] for r in mirror.refresh_mirror(spark, now, target).collect()}
    assert got == {"grown": (3, 4, 0, 7, "Success"), "same": (3, 0, 0, 3, "Success"), "changed": (2, 3, 1, 5, "Success"), "new": (0, 5, 0, 5, "Success")}
    after = {n: files(spark, f"{target}.{n}") for n in first}
    assert after["same"] == before["same"] and set(before["grown"]) < set(after["grown"])
    again = mirror.refresh_mirror(spark, now, target).collect()
    assert all((r.added_rows, r.removed_rows, r.status) == (0, 0, "Success") for r in again)
    assert {n: files(spark, f"{target}.{n}") for n in first} == after
    assert spark.table(f"{target}.own").count() == 2


def test_refresh_copies_a_table_with_other_columns_and_finishes_an_interrupted_run(spark, tmp_path):
    target = name()
    mirror.mirror_schema(spark, TableSet("src", {"t": spark.range(3)}), target, location=str(tmp_path / "t"))
    spark.range(1).write.saveAsTable(f"{target}.{mirror.STAGING_PREFIX}t")
    now = TableSet("src", {"t": spark.range(3).withColumnRenamed("id", "key")})
    assert tuple(mirror.refresh_mirror(spark, now, target).first()) == ("t", 0, 3, 3, 3, "Success")
    assert spark.table(f"{target}.t").columns == ["key"]
    assert [t.name for t in spark.catalog.listTables(target)] == ["t"]


def test_refresh_needs_a_mirror(spark):
    with pytest.raises(mirror.MirrorRefused):
        mirror.refresh_mirror(spark, TableSet("src", {"t": spark.range(3)}), name("missing"))
