"""Ranked search returns what scoring every document by hand returns."""

from __future__ import annotations

import math
import re
from collections import Counter

from twinscope.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(documents: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    held = [(key, Counter(terms(text))) for key, text in documents]
    held = [(key, found) for key, found in held if found]
    total = sum(sum(found.values()) for _, found in held)
    holders = Counter(term for _, found in held for term in found)
    out = []
    for query, text in queries:
        scores = []
        for key, found in held:
            rate = 50 + 50 * sum(found.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1))) * (10**9 * found[term] // (1000 * found[term] + 20 * rate))
                for term in set(terms(text))
                if term in found
            )
            if score > 0:
                scores.append((-score, key))
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best], 1)]
    return out


def test_equals_scoring_every_document(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    queries = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    found = [tuple(row) for row in ranking.search_documents(documents, queries).collect()]
    assert sorted(found) == sorted(by_hand(documents.collect(), queries.collect(), 50))


def test_odd_rows(spark):
    # texts made up for the test: nulls, no terms, repeats, ties, capitals, letters outside ASCII, one very long text
    documents = [(3, "Red fox"), (1, "red FOX"), (2, None), (4, "..."), (5, "Überall red"), (6, "überall"), (6, "fox fox fox fox fox"), (7, "red " * 300_000 + "owl")]
    queries = [(1, "red fox"), (1, "Überall"), (2, None), (3, "?"), (4, "nowhere"), (None, "owl owl")]
    table = spark.createDataFrame([(*row, 0) for row in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for best in (1, 2, 50):
        found = [tuple(row) for row in ranking.search_documents(table, asked, best).collect()]
        assert sorted(found, key=str) == sorted(by_hand(documents, queries, best), key=str)
    assert ranking.search_documents(table.limit(0), asked).count() == 0
    assert ranking.search_documents(table, asked.limit(0)).count() == 0


def test_bounds_leave_most_documents_out(spark, sf001):
    documents = spark.createDataFrame([(i, f"word{i} word{i % 7} common") for i in range(2000)], "doc_id long, text string")
    queries = spark.createDataFrame([(0, "word5")], "item_id long, text string")
    seen = []
    scored = ranking._scored

    def counted(documents, keys, *rest):
        seen.append(keys.count())
        return scored(documents, keys, *rest)

    ranking._scored = counted
    try:
        assert ranking.search_documents(documents, queries, 10).count() == 10
    finally:
        ranking._scored = scored
    assert seen[-1] < 400
