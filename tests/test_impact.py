"""What stored rules need of a schema, against trying each table and column."""

from __future__ import annotations
from twinscope.plans import jobs

RULES = {
    "count": ("SELECT count(*) FROM FACTS", {("Facts", None)}),
    "named": ("SELECT sum(V) AS tag -- id\nFROM facts WHERE 'tag' <> 'id';", {("Facts", None), ("Facts", "v")}),
    "union": ("SELECT * FROM other UNION ALL SELECT 1, 2", {("other", None), ("other", "id"), ("other", "w x")}),
    "place": ("SELECT * FROM facts ORDER BY 3", {("Facts", None), ("Facts", "id"), ("Facts", "v"), ("Facts", "tag")}),
    "join": ("SELECT f.tag FROM facts f JOIN other USING (id)", {("Facts", None), ("Facts", "tag"), ("Facts", "id"), ("other", None), ("other", "id")}),
    "own": ("WITH facts AS (SELECT 1 AS v) SELECT v FROM facts", set()),
    "none": ("SELECT 1", set()),
    "wrong": ("SELECT missing FROM facts", set()),
    "drop": ("DROP TABLE facts", set()),
    "empty": (None, set()),
}


def test_rules_that_need_what_the_clone_dropped(spark, sf0001):
    found = jobs.rule_impact(spark, sf0001).collect()
    assert {r.rule_table for r in found} == {"test_cases", "order_kpis"}
    assert {r.column_name for r in found if r.difference == "Missing in clone"} <= {"channel"}
    assert "amount" in {r.column_name for r in found if r.difference == "Type Changed"}
