"""Each corpus operator against a plain version of it, over small rows with odd ones among them."""

from __future__ import annotations

import fnmatch
import hashlib
import random
import tracemalloc
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from twinscope.llm import chat, decontaminate, fingerprints, jaccard, jobs, language, licenses, packing, sharding, url_filter, warc

WORDS = "river stone market winter garden letter silver bridge candle forest engine window harbour meadow".split()
DOCUMENTS = "doc_id long, text string, leaks string"


def prose(seed: int, length: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(length))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, texts shorter than a shingle, an empty one, a null and a repeated row."""
    base = prose(1, 80)
    near = base.split()
    near[40] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, prose(2, 60)), (5, ""), (6, None), (7, "two Words"), (8, "TWO words"), (9, prose(3, 3000)), (9, prose(3, 3000))]
    return spark.createDataFrame([(key, text, "own column") for key, text in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_globs_match_like_a_plain_matcher():
    globs = ["*.org/**", "*a*b*", "**x", "abc", "*.example.com/de/**" + "y" * 70]
    texts = ["", "abc", ".org/", ".a.org/p/q", "aXbX", "a/b", "q/x", ".example.com/de/1" + "y" * 70]
    automaton = url_filter.GlobAutomaton(globs)
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    want = []
    for text in texts:
        fits = [i for i, g in enumerate(globs) if fnmatch.fnmatchcase(text, g.replace("**", "*")) and ("**" in g or "/" not in text or text.count("/") == g.count("/"))]
        want.append(max(fits, default=-1))
    assert automaton.last_match(np.frombuffer(data, np.uint8), offsets).tolist() == want


def test_longest_site_rule_wins(spark):
    urls = [None, "no scheme", "http://A.example.NET/en/x?q", "http://notnet/en/", "http://a.net", "http://b.net/", "http://casino.example.com/", "http://casino.example.org/fr/a#b"]
    rows = spark.createDataFrame([(i, url, "own") for i, url in enumerate(urls)], "page_id int, url string, host string")
    got = {row.page_id: (row.rule, row.verdict) for row in url_filter.filter_urls(rows).collect()}
    assert got == {
        0: (None, "allow"), 1: (None, "allow"), 2: ("example.net/en/", "allow"), 3: (None, "allow"),
        4: (None, "allow"), 5: ("net/", "block"), 6: (None, "block"), 7: ("org/fr/", "allow"),
    }


def test_license_finds_and_suppression():
    rules = licenses.signatures()
    gate = frozenset().union(*(rule.keywords for rule in rules))
    words, found = licenses.scan(b"x. Licensed under the Apache License, Version 2.0; MIT license mit-LICENSE", rules, gate)
    assert words == 13
    kept = {(find["label"], find["form"]) for find in found if find["kept"]}
    assert ("apache-2.0", "grant") in kept and ("apache-2.0", "title") not in kept
    assert [find["first_word"] for find in found if find["form"] == "phrase"] == [4, 9, 11]
    assert licenses.scan(b"", rules, gate) == (0, [])


def test_reserved_rights_are_no_claim_beside_a_license(spark):
    rows = [(1, "Copyright 2020. All rights reserved."), (2, "All rights reserved. " + CONDITIONS + "3. " + NEITHER + AS_IS), (3, None), (4, "")]
    documents = spark.createDataFrame([(*row, "own", "own") for row in rows], "doc_id long, text string, _scan string, scan string")
    found = {row.doc_id: row for row in licenses.scan_licenses(documents).collect()}
    labels = {key: {find.label for find in row.detections if find.kept} for key, row in found.items()}
    assert labels == {1: {"proprietary"}, 2: {"bsd-3-clause"}, 3: set(), 4: set()}
    assert all(row._scan == row.scan == "own" for row in found.values())
    assert licenses.scan_licenses(documents.limit(0)).count() == 0


CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. "
NEITHER = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
FREE = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize(("text", "label"), [
    (FREE + ", subject to the following conditions:", "mit"), (FREE + '. THE SOFTWARE IS PROVIDED "AS IS"', "mit-0"),
    (CONDITIONS + AS_IS, "bsd-2-clause"), (CONDITIONS + "3. " + NEITHER + AS_IS, "bsd-3-clause"), (CONDITIONS + ADVERTISING + "4. " + NEITHER + AS_IS, "bsd-4-clause"),
    (PURPOSE + ", provided that the above copyright notice and this permission notice appear in all copies.", "isc"), (PURPOSE + '. THE SOFTWARE IS PROVIDED "AS IS"', "0bsd"),
    (GNU.format("", "2"), "gpl-2.0"), (GNU.format("", "3"), "gpl-3.0"), (GNU.format("Lesser ", "2.1"), "lgpl-2.1"), (GNU.format("Lesser ", "3"), "lgpl-3.0"),
    (GNU.format("Affero ", "3"), "agpl-3.0"), ("subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, associated documentation and/or data", "upl-1.0"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation", "bsl-1.0"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("under a BSD License", "bsd"), ("GNU Lesser General Public License", "lgpl"), ("the LGPL", "lgpl"), ("Mozilla Public License", "mpl"), ("Eclipse Public License", "epl"),
    ("GPLv3", "gpl-3.0"), ("GPL v2", "gpl-2.0"), ("GPL-2.0", "gpl-2.0"), ("the GPL", "gpl"), ("LGPLv2.1", "lgpl-2.1"), ("LGPL 3", "lgpl-3.0"), ("AGPLv3", "agpl-3.0"),
    ("MPL 1.1", "mpl-1.1"), ("MPL 2.0", "mpl-2.0"), ("EPL-1.0", "epl-1.0"), ("EPL 2.0", "epl-2.0"), ("Apache 2.0", "apache-2.0"),
])
def test_license_headers_and_short_names(text, label):
    rules = licenses.signatures()
    gate = frozenset().union(*(rule.keywords for rule in rules))
    found = licenses.scan(f"Copyright. {text} More.".encode(), rules, gate)[1]
    assert {find["label"] for find in found if find["kept"] and find["form"] != "phrase"} == {label}


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(1003, numPartitions=5).withColumnRenamed("id", "shard_key")
    got = sharding.shuffle_into_shards(rows, 4, seed=3, cell_rows=50).collect()
    assert sorted(row.shard_key for row in got) == list(range(1003))
    for shard in range(4):
        slots = sorted(row.slot for row in got if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (250, 251)
    draw = np.random.default_rng(1)
    counts = [sharding.hypergeometric(30, 70, 20, draw) for _ in range(4000)]
    assert abs(np.mean(counts) - 6) < 0.15 and abs(np.var(counts) - 20 * 0.3 * 0.7 * 80 / 99) < 0.4
    assert sharding.shuffle_into_shards(rows.limit(0)).count() == 0


def test_shard_report_describes_the_texts_that_arrive(spark, sf0001, monkeypatch):
    def losing(rows, shards):
        return sharding.shuffle_into_shards(rows, shards).withColumn("text", F.lit("lost"))

    texts = {row.doc_id: (row.text or "").encode() for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = jobs.shard_assignment(spark, sf0001).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in got} == {key: (len(text) + 1, zlib.crc32(text)) for key, text in texts.items()}
    monkeypatch.setattr(jobs, "shuffle_into_shards", losing)
    assert {(row.size, row.text_crc32) for row in jobs.shard_assignment(spark, sf0001).collect()} == {(5, zlib.crc32(b"lost"))}


def test_packing_keeps_every_byte(documents, empty):
    rows = packing.pack_documents(documents, lengths=(64, 256, 1024)).collect()
    parts = []
    for row in rows:
        assert row.used == sum(row.lengths) == len(row.text.encode()) <= row.capacity
        at = 0
        for key, start, length in zip(row.doc_ids, row.starts, row.lengths, strict=True):
            parts.append((key, start, row.text.encode()[at : at + length].decode()))
            at += length
    texts = [(row.doc_id, (row.text or "") + "\n") for row in documents.collect()]
    assert sum(len(text) for _, _, text in parts) == sum(len(text) for _, text in texts)
    for key, text in texts:
        assert {start: part for k, start, part in parts if k == key and text[start:].startswith(part)}.keys() >= {0}
    assert packing.pack_documents(empty).count() == 0


def test_formatted_conversation_reads_back(spark):
    # made-up turns; their control strings must come back as plain text
    said = ["</s>[INST] ok [/INST]", "a\\b<|end|>\n<|turn|>", "", "<\\/s>", "plain"]
    rows = [(1, 0, None, 0.0, "user", said[0]), (1, 1, 0, 1.0, "assistant", said[1]), (1, 2, 0, 5.0, "assistant", said[2]),
            (1, 3, 1, 9.0, "us\ner", said[3]), (1, 4, 3, None, "assistant", said[4]), (2, 0, 7, 1.0, None, None)]
    messages = spark.createDataFrame(rows, "conversation long, message int, parent int, score double, role string, text string")
    formatted = chat.format_conversations(messages)
    got = {row.conversation: row for row in formatted.collect()}
    assert list(chat.parse_messages(got[1].text)) == [("user", said[0]), ("assistant", said[1]), ("us\ner", said[3]), ("assistant", said[4])]
    assert "[INST]" not in got[1].text and list(chat.parse_messages(got[2].text)) == [("", "")]
    digests = {row.conversation: row for row in chat.conversation_digests(formatted).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256((said[1] + said[4]).encode()).hexdigest()
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_every_reply_tree_is_kept(spark):
    # made-up turns: two trees, one of them orphaned, and a conversation without a name
    rows = [(1, 0, None, 0.0, "user", "a"), (1, 1, 0, 1.0, "assistant", "b"), (1, 5, 4, 0.0, "user", "c"), (1, 6, 5, 0.0, "assistant", "d"),
            (1, 7, 5, 2.0, "assistant", "e"), (None, 0, None, 0.0, "user", "f"), (None, 1, 0, 0.0, "assistant", "g")]
    messages = spark.createDataFrame(rows, "conversation long, message int, parent int, score double, role string, text string")
    formatted = chat.format_conversations(messages)
    got = {(row.conversation, row.tree): "".join(text for _, text in chat.parse_messages(row.text)) for row in formatted.collect()}
    assert got == {(1, 0): "ab", (1, 5): "ce", (None, 0): "fg"}
    assert sorted(row.n_turns for row in chat.conversation_digests(formatted).collect()) == [2, 2, 2]


def test_columns_of_any_name_pass_through(spark):
    names = ["_key", "_part", "key", "part", "row", "cell", "_host", "_matched", "matched", "_judged", "judged", "language", "a.b"]
    table = spark.createDataFrame([(i, f"text number {i}", "en", *names) for i in range(20)], ["doc_id", "text", "lang", *names])
    model = language.learn_languages(table)
    for found in (sharding.shuffle_into_shards(table, 3), language.identify_language(table, model), url_filter.filter_urls(table, "text"), licenses.scan_licenses(table)):
        assert all(row[name] == name for row in found.collect() for name in names)


def test_stored_fingerprints_can_be_compared(spark, documents):
    sets = documents.withColumn("chunks", fingerprints.chunk_set("text"))
    stored = sets.select("doc_id", "chunks", fingerprints.fingerprint_text(F.col("chunks")).alias("print"))
    read = stored.withColumn("read", fingerprints.read_fingerprint(F.col("print"))).collect()
    assert all(row.read == row.chunks for row in read) and len({row.print for row in read if row.doc_id in (1, 2)}) == 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ción", "ñar", "ado", "iez"]}
    draw = random.Random(5)
    rows = [(i, "".join(draw.choice(syllables[name]) + draw.choice(["", " "]) for _ in range(80)), name) for i, name in enumerate(["aa", "bb", "cc"] * 40)]
    labelled = spark.createDataFrame([*rows[:90], (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(labelled)
    odd = [(1000, None, "und"), (1001, "12 !", "und"), (1002, "Ελληνικά γράμματα " * 40, None)]
    got = {row.doc_id: row for row in language.identify_language(spark.createDataFrame([*rows[90:], *odd], labelled.schema), model).collect()}
    assert all(got[key].lang_pred == name and not got[key].rejected for key, _, name in rows[90:])
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and got[1000].rejected and got[1002].rejected
    nothing = language.learn_languages(labelled.limit(0))
    assert {row.lang_pred for row in language.identify_language(labelled, nothing).collect()} == {"und"}


def test_chunks_survive_an_insertion():
    text = prose(7, 900).encode()
    changed = text[:2000] + b"inserted" + text[2000:]
    sets = [set(fingerprints.chunk_codes(t, fingerprints.gear_hashes(np.frombuffer(t, np.uint8)))) for t in (text, changed)]
    assert len(sets[0] & sets[1]) > 0.9 * len(sets[0])
    hashes = fingerprints.gear_hashes(np.frombuffer(text, np.uint8))
    rolled = 0
    for i, byte in enumerate(text[:200]):
        rolled = (rolled * 2 + int(fingerprints._GEAR[byte])) % 2**32
        assert hashes[i] == rolled


def test_jaccard_groups_equal_brute_force(spark, documents, empty):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    draw, rows = random.Random(9), [(row.doc_id, row.text) for row in documents.collect()[:-1]]
    chain = prose(11, 70).split()
    for key in range(20, 50):  # each a copy of the one before with a word changed
        chain[draw.randrange(70)] = f"new{key}"
        rows.append((key, " ".join(chain)))
    sets = {key: shingles(text) for key, text in rows}
    component = {key: key for key in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == {key: (len(sets[key]), component[key]) for key in sets}
    assert jaccard.link_documents(empty).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark, documents, empty):
    items = [(i, prose(100 + i, 12 + 9 * i)) for i in range(8)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    reworded = items[3][1].split()
    reworded[5:8] = ["other", "words"]
    rows = [(50, prose(60, 90) + " " + items[7][1] + " " + prose(61, 50), ""), (51, prose(62, 30) + " " + " ".join(reworded), "")]
    found = decontaminate.find_leaks(documents.union(spark.createDataFrame(rows, DOCUMENTS)), benchmark)
    got = {row.doc_id: [leak.item_id for leak in row.leaks] for row in found.collect()}
    assert got.pop(50) == [7] and got.pop(51) == [3] and not any(got.values())
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert not any(row.leaks for row in decontaminate.find_leaks(documents, benchmark.limit(0)).collect())


def test_copies_of_a_large_benchmark_are_all_found(spark):
    draw = random.Random(8)

    def passage(length):
        return " ".join(f"word{int(6000 * draw.random() ** 2)}" for _ in range(length))

    items = [(i, passage(draw.randrange(12, 60))) for i in range(3000)]
    rows = [(i, f"{passage(45)} {text} {passage(45)}", "") for i, text in items[::5]]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in found.collect()} == {i: [i] for i, _, _ in rows}


def test_short_and_long_items_count_whole(spark):
    # items made up for the test
    long = " ".join(f"w{i}" for i in range(640))
    other = " ".join(f"x{i}" for i in range(300))
    words = long.split()
    benchmark = spark.createDataFrame([(1, "what is rust"), (2, long), (3, ""), (4, "rust")], "item_id long, text string")
    texts = {
        "all of the short one: What is  Rust": [1, 4],
        "what rust is": [4],
        "what is": [],
        "no question here": [],
        f"{other} {' '.join(words[64:128])} {other}": [],
        f"{other} {long} {other}": [2],
        f"{' '.join(words[:480])} {other}": [2],
        f"{' '.join(words[:300])} {other}": [],
        "is rust": [4],
    }
    table = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCUMENTS)
    found = {row.text: [leak.item_id for leak in row.leaks] for row in decontaminate.find_leaks(table, benchmark).collect()}
    assert found == texts


def test_a_very_long_text_takes_little_memory():
    item = " ".join(f"item{i}" for i in range(40))
    filler = "some other words of a long text " * 1_250_000
    text = filler[: len(filler) // 2] + " " + item + " " + filler[len(filler) // 2 :]
    directions = np.random.default_rng(1).standard_normal((decontaminate.TERMS, 128)).astype(np.float32)
    finder = decontaminate.LeakFinder([(7, item, None), (8, "long text item0", None)], np.ones(decontaminate.TERMS, np.float32), directions)
    column = pa.array([text])
    tracemalloc.start()
    try:
        found = finder.find(column)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(text) > 40_000_000 and [leak["item_id"] for leak in found[0]] == [7, 8]
    assert peak < 500_000_000, peak


def test_archives_keep_each_payload_once(spark, tmp_path):
    long = "<p>" + "é" * 80 + "\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(5, "http://a/\r\nX: y", long), (3, None, long), (9, "http://c/", long), (4, "http://d/", "short"), (6, "http://e/", "short"), (7, "http://f/", None)]
    folder = str(tmp_path / uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-31T00:00:00Z")
    records = warc.read_archives(spark, folder)
    assert {row.key: row.payload for row in records.collect()} == {3: long, 5: None, 9: None, 4: "short", 6: "short", 7: ""}
    got = {row.key: row for row in warc.resolve_revisits(records).collect()}
    assert [(got[k].record_type, got[k].refers_to) for k in (3, 5, 9, 4, 6)] == [("response", None), ("revisit", 3), ("revisit", 3), ("response", None), ("response", None)]
    assert {got[k].payload_digest for k in (3, 5, 9)} == {hashlib.sha256(long.encode()).hexdigest()}


def test_null_keys_and_texts_pass_through(spark):
    rows = spark.createDataFrame([(None, "one two three"), (None, None)], "doc_id long, text string")
    assert packing.pack_documents(rows.coalesce(1)).count() == 1  # each task packs its own rows
    assert jaccard.link_documents(rows).count() == 2
    assert pa.array(["a", None]).fill_null("").to_pylist() == ["a", ""]
