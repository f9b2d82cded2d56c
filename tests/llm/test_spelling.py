"""Spelling variants equal those that comparing all pairs of words finds."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from twinscope.llm import spelling


def edits(word: str) -> set[str]:
    """The word with one letter missing, each place marked, so that near words share one."""
    return {word[:i] + "*" + word[i + 1 :] for i in range(len(word))} | {word[:i] + "*" + word[i:] for i in range(len(word) + 1)}


def by_hand(words: dict[str, int], times: int = 10) -> set[tuple]:
    holders: dict[str, set[str]] = {}
    for word in words:
        for form in edits(word):
            holders.setdefault(form, set()).add(word)
    near = {word: set().union(*(holders[form] for form in edits(word))) - {word} for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= times * words[word]:
            forms[word] = best
    out = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, len(near[word]), words.get(form)))
    return out


def counted(texts: list[str | None]) -> dict[str, int]:
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {word: n for word, n in runs.items() if len(word) >= 7 and n >= 2}


def test_equals_all_pairs(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    found = {tuple(row) for row in spelling.spelling_variants(documents).collect()}
    assert found == by_hand(counted([row.text for row in documents.collect()]))


@pytest.mark.parametrize("grams", [65_536, 200, 20])
def test_every_edit_at_every_place(spark, monkeypatch, grams):
    """Made-up words from few letters, so that many grams are frequent, with every kind of mistake."""
    monkeypatch.setattr(spelling, "GRAMS", grams)
    draw = random.Random(3)
    words = {}
    for length in [*range(7, 14), 40, 90]:
        for _ in range(12):
            word = "".join(draw.choices("abcé", k=length))
            words[word] = draw.randint(100, 999)
            for at in range(length + 1):
                for new in (word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "x" + word[at + 1 :]):
                    if len(new) >= 7:
                        words.setdefault(new, draw.choice((2, 9, 30)))
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(row) for row in spelling.group_variants(table).collect()} == by_hand(words)


def test_odd_texts(spark):
    # texts made up for the test
    texts = [None, "", "short words", "Letters LETTERS letters", "lettters lettters", "Éclairs éclairs éclairs", "a" * 20_000, "a" * 20_000, "a" * 19_999 + " " + "a" * 19_999]
    table = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    assert {tuple(row) for row in spelling.spelling_variants(table).collect()} == by_hand({w: n for w, n in counted(texts).items() if len(w) < 99}) | {
        ("a" * 20_000, None, "a" * 20_000, 2, 1, None), ("a" * 19_999, None, "a" * 19_999, 2, 1, None)
    }
    assert spelling.spelling_variants(table.limit(0)).count() == 0
