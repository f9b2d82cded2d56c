"""Masked tables: what is replaced, and what tests and joins still find."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from twinscope.operators import masking
from twinscope.plans import jobs
from twinscope.sources import layout

KEY = "a key made up for tests"
HALF = 2**32


def digest(key: str, message: str) -> str:
    return hashlib.sha256((key + hashlib.sha256((key + message).encode()).hexdigest()).encode()).hexdigest()


def plain_number(value: int, column: str) -> int:
    """The replacement of a number, without Spark."""
    key = hashlib.sha256(f"{KEY}:{column}".encode()).hexdigest()

    def rounds(a: int, b: int, order) -> tuple[int, int]:
        for i in order:
            a, b = b, a ^ int(digest(key, f"{i}:{b}")[:8], 16)
        return a, b

    a, b = rounds(value % 2**64 // HALF, value % HALF, range(masking.ROUNDS))
    b, a = rounds((b + 1) % HALF, a, reversed(range(masking.ROUNDS)))
    found = a * HALF + b
    return found - 2**64 if found >= 2**63 else found


def test_numbers_get_replacements_of_their_own(spark):
    values = [0, 1, -1, 2**63 - 1, -(2**63), 6200000000000000001, *range(1000, 1500)]
    rows = spark.createDataFrame([(v, v) for v in [*values, None, 1]], "id long, customer long")
    got = masking.mask_columns(rows, {"CUSTOMER": masking.REPLACED}, KEY).collect()
    assert all(r.customer == (None if r.id is None else plain_number(r.id, "customer")) for r in got)
    assert all(r.id != r.customer for r in got if r.id is not None)
    assert len({r.customer for r in got}) == len(values) + 1


def test_texts_and_fields(spark):
    schema = "note string, `to` struct<city: string, land: string>"
    rows = spark.createDataFrame([("Ärger, 3½ Дом\n!", ("Bonn", "DE")), (None, (None, "DE")), ("", None), ("𝒳 _", ("bonn ", None))], schema)
    masks = {"note": masking.BLANKED, "to.city": masking.REPLACED}
    masked = masking.mask_columns(rows, masks, KEY)
    assert masked.dtypes == rows.dtypes
    got = masked.collect()
    assert [r.note for r in got] == ["xxxxx, xx xxx\n!", None, "", "x _"]
    key = hashlib.sha256(f"{KEY}:city".encode()).hexdigest()
    assert [r.to and tuple(r.to) for r in got] == [(digest(key, "Bonn"), "DE"), (None, "DE"), None, (digest(key, "bonn "), None)]
    assert got != masking.mask_columns(rows, masks, KEY + "!").collect()


def test_what_cannot_be_masked_is_refused(spark):
    rows = spark.createDataFrame([(1.5, "a")], "v double, s string")
    for masks in ({"v": masking.REPLACED}, {"missing": masking.REPLACED}, {"s.city": masking.BLANKED}):
        with pytest.raises(ValueError):
            masking.mask_columns(rows, masks, KEY)
    with pytest.raises(ValueError, match="16 characters"):
        masking.masking_key(spark, "short")


def test_plans_do_not_show_the_key(spark, capsys):
    masked = masking.mask_columns(spark.range(3), {"id": masking.REPLACED}, KEY)
    masked.explain(True)
    own = hashlib.sha256(f"{KEY}:id".encode()).hexdigest()
    shown = capsys.readouterr().out
    assert "Project" in shown and KEY not in shown and own not in shown


def test_masked_mirror_keeps_all_else(spark, sf0001):
    source, masked = layout.read_table(spark, sf0001, "order_data"), jobs.masked_mirror(spark, sf0001, KEY)
    assert masked.dtypes == source.dtypes
    kept = [c for c in source.columns if c not in ("customer_id", "ship_to", "note")] + ["ship_to.country"]
    before, after = source.collect(), masked.collect()
    assert Counter(map(repr, source.select(kept).collect())) == Counter(map(repr, masked.select(kept).collect()))
    for value in (lambda r: r.customer_id, lambda r: r.ship_to and r.ship_to.city, lambda r: r.ship_to and r.ship_to.postcode):
        old, new = Counter(map(value, before)), Counter(map(value, after))
        assert old[None] == new[None] and sorted(old.values()) == sorted(new.values())
        assert not (set(old) & set(new)) - {None}
