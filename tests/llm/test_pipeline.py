"""The stages of the corpus pipeline over small rows: nulls, repeated keys and rows, and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

VOWELS = {"north": "aeo", "south": "iuy"}
SCHEMA = "doc_id long, text string, lang string, document string, row int, leaks string, score string, rejected string, key string"


def prose(seed: int, length: int, lang: str = "north") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdklmnrst") + draw.choice(VOWELS[lang]) for _ in range(3)) for _ in range(length))


@pytest.fixture(scope="module")
def documents(spark):
    def row(key, text, lang="north"):
        return (key, text, lang, "own document", 1, "own leaks", "own score", "own rejected", None)

    base = prose(1, 90)
    near = base + " added"
    rows = [row(1, base), row(2, base), row(3, near), row(3, prose(2, 80)), row(None, near + " more"), row(None, prose(3, 80))]
    rows += [row(4, prose(4, 80, "south"), "south")] * 3 + [row(5, None), row(6, ""), row(7, "12 34"), row(8, prose(5, 70), None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(5, 70)[40:300]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(found, documents) -> list:
    assert found.schema == documents.schema
    rows = found.collect()
    assert all(row.leaks == "own leaks" and row.score == "own score" and row.document == "own document" for row in rows)
    return sorted(((row.doc_id, row.text) for row in rows), key=str)


def test_texts_without_letters_go(spark, documents, folder):
    got = kept(pipeline.known_language(spark, documents, folder), documents)
    assert got == sorted(((row.doc_id, row.text) for row in documents.collect() if row.doc_id not in (5, 6, 7)), key=str)


def test_one_near_duplicate_of_each_group_stays(spark, documents, folder):
    got = kept(pipeline.without_near_duplicates(spark, documents, folder), documents)
    want = [(1, prose(1, 90)), (3, prose(2, 80)), (None, prose(3, 80)), (4, prose(4, 80, "south")), (5, None), (6, ""), (7, "12 34"), (8, prose(5, 70))]
    assert got == sorted(want, key=str)


def test_only_documents_with_benchmark_items_go(spark, documents, folder):
    got = kept(pipeline.without_benchmark(spark, documents, folder), documents)
    assert got == sorted(((row.doc_id, row.text) for row in documents.collect() if row.doc_id != 8), key=str)


def test_whole_run_and_empty_tables(spark, documents, folder):
    documents.write.parquet(f"{folder}/documents.parquet")
    packed = {key for row in pipeline.run(spark, folder).collect() for key in row.doc_ids}
    assert packed == {1, 3, 4, None}
    none = documents.limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
