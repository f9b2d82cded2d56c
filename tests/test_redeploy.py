"""Lost loads, written into a copy of the clone's table."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from twinscope.operators import redeploy
from twinscope.plans import jobs
from twinscope.sources import layout

SOURCE = "order_id long, loaded_at int, channel string, amount decimal(9,2), quantity int"
CLONE = "order_id long, loaded_at int, quantity long, amount double, batch_id string, extra int"
PLAN = "order_id long, loaded_at int, batch_id string"


@pytest.fixture
def tables(spark):
    source = [(1, 1, "web", None, 1), (1, 2, "web", None, 2), (1, 2, "app", None, 2), (2, 1, None, None, 3), (None, 1, "", None, 4), (3, 1, "", None, 5)]
    clone = [(1, 1, 9, float("nan"), "x", 7), (8, 8, None, 1.0, None, None), (8, 8, None, 1.0, None, None)]
    plan = [(1, 2, " b"), (1, 2, " b"), (2, 1, None), (None, 1, "c"), (1, 1, "d")]
    return spark.createDataFrame(source, SOURCE), spark.createDataFrame(clone, CLONE), spark.createDataFrame(plan, PLAN)


@pytest.fixture
def namespace(spark):
    name = f"copies_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {name}")
    yield name
    spark.sql(f"DROP NAMESPACE {name} CASCADE")


def rows(df):
    return Counter(map(repr, df.collect()))


def test_lost_loads_are_added_once(spark, tables, namespace):
    source, clone, plan = tables
    added = redeploy.redeploy(source, clone, plan, namespace, "orders")
    assert added.dtypes == clone.dtypes
    want = [(1, 2, 2, None, " b", None), (1, 2, 2, None, " b", None), (2, 1, 3, None, None, None), (None, 1, 4, None, "c", None), (3, 1, 5, None, None, None)]
    assert Counter(tuple(r) for r in added.collect()) == Counter(want)
    copy = spark.table(f"{namespace}.orders")
    assert rows(copy) == rows(clone) + rows(added)
    assert redeploy.redeploy(source, copy, plan, namespace, "again").count() == 0
    assert rows(spark.table(f"{namespace}.again")) == rows(copy)
    with pytest.raises(ValueError, match="exists"):
        redeploy.redeploy(source, clone, plan, namespace, "orders")


def test_a_stopped_run_is_started_afresh(spark, tables, namespace, monkeypatch):
    source, clone, plan = tables
    with monkeypatch.context() as patched:
        patched.setattr(redeploy, "load_key", stopping(redeploy.load_key, calls=2))  # once the copy is written
        with pytest.raises(InterruptedError):
            redeploy.redeploy(source, clone, plan, namespace, "orders")
    assert [t.name.startswith("_") for t in spark.catalog.listTables(namespace)] == [True]
    added = redeploy.redeploy(source, clone, plan, namespace, "orders")
    assert added.count() == 5 and spark.table(f"{namespace}.orders").count() == 8


def stopping(function, calls):
    """The function, which fails once it was called so often."""
    left = iter(range(calls - 1))

    def wrapped(*args):
        if next(left, None) is None:
            raise InterruptedError
        return function(*args)

    return wrapped


def test_every_load_of_the_orders_arrives(spark, sf0001):
    source, clone = (layout.read_table(spark, sf0001, name) for name in ("order_data", "order_data_clone"))
    held = {tuple(r) for r in clone.select("order_id", "loaded_at").collect()}
    lost = Counter(tuple(r) for r in source.select("order_id", "loaded_at").collect() if tuple(r) not in held)
    added = jobs.batch_redeploy(spark, sf0001)
    assert added.dtypes == clone.dtypes
    assert Counter(tuple(r) for r in added.select("order_id", "loaded_at").collect()) == lost
