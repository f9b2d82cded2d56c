"""License scan: ordered signature rules over the words of a text.

A signature is a regular expression over the text's lower-cased words, joined
by single blanks. It only runs where one of its keywords occurs. Signatures
overlap by design ("Apache License" lies inside "licensed under the Apache
License, Version 2.0"), so a find that lies inside one of higher rank is
suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.llm.text import utf8

#: Phrases that name a license family. Every place counts, suppressed or not.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What the standard headers of the GNU licenses put between name and version.
_PUBLISHED = r"(?: as published by the free software foundation)?(?: either)?"

#: Label, then the title and the path of the license's page, both as regular expressions over words.
LICENSES = (
    ("mit", r"mit license", r"opensource org licenses mit"),
    ("mit-0", r"mit no attribution(?: license)?", r"opensource org licenses mit 0"),
    ("apache-1.1", r"apache software license(?: version)? 1 1", r"apache org licenses license 1 1"),
    ("apache-2.0", r"apache(?: software)? license(?: version| v)? 2(?: 0)?", r"apache org licenses license 2 0"),
    ("bsd-2-clause", r"(?:simplified|2 clause) bsd license|bsd 2 clause(?: license)?", r"opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", r"(?:new|modified|revised|3 clause) bsd license|bsd 3 clause(?: license)?", r"opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", r"original bsd license|bsd 4 clause(?: license)?", r"spdx org licenses bsd 4 clause"),
    ("0bsd", r"zero clause bsd(?: license)?|bsd zero clause(?: license)?", r"opensource org licenses 0bsd"),
    ("isc", r"isc license", r"opensource org licenses isc"),
    ("zlib", r"zlib(?: libpng)? license", r"opensource org licenses zlib"),
    ("gpl-2.0", rf"gnu general public license{_PUBLISHED}(?: version| v)? 2(?: 0)?", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", rf"gnu general public license{_PUBLISHED}(?: version| v)? 3(?: 0)?", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.1", rf"gnu (?:lesser|library) general public license{_PUBLISHED}(?: version| v)? 2(?: [01])?", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", rf"gnu lesser general public license{_PUBLISHED}(?: version| v)? 3(?: 0)?", r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", r"gnu affero general public license(?: version| v)?(?: 3)?(?: 0)?", r"gnu org licenses agpl 3 0"),
    ("gfdl-1.3", r"gnu free documentation license(?: version| v)?(?: 1 [123])?", r"gnu org licenses fdl 1 3"),
    ("mpl-1.1", r"mozilla public license(?: version| v)? 1 [01]", r"mozilla org mpl 1 1"),
    ("mpl-2.0", r"mozilla public license(?: version| v)? 2(?: 0)?", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", r"eclipse public license(?: version| v)? 1(?: 0)?", r"eclipse org legal epl v10"),
    ("epl-2.0", r"eclipse public license(?: version| v)? 2(?: 0)?", r"eclipse org legal epl 2 0"),
    ("eupl-1.2", r"european union public licen[cs]e(?: version| v)?(?: 1 2)?", r"joinup ec europa eu .{0,40}eupl"),
    ("cddl-1.0", r"common development and distribution license(?: version| v)?(?: 1 0)?", r"opensource org licenses cddl 1 0"),
    ("cpl-1.0", r"common public license(?: version| v)?(?: 1 0)?", r"opensource org licenses cpl1 0"),
    ("ms-pl", r"microsoft public license", r"opensource org licenses ms pl"),
    ("ms-rl", r"microsoft reciprocal license", r"opensource org licenses ms rl"),
    ("artistic-2.0", r"artistic license(?: version| v)?(?: 2 0)?", r"opensource org licenses artistic 2 0"),
    ("bsl-1.0", r"boost software license(?: version| v)?(?: 1 0)?", r"boost org license 1 0"),
    ("unlicense", r"the unlicense|unlicense license", r"unlicense org"),
    ("wtfpl", r"do what the fuck you want to public license|wtfpl", r"wtfpl net"),
    ("postgresql", r"postgresql license", r"opensource org licenses postgresql"),
    ("python-2.0", r"python software foundation license|psf license", r"docs python org .{0,20}license"),
    ("php-3.01", r"php license(?: version| v)?(?: 3 01)?", r"php net license 3 01"),
    ("ruby", r"ruby license", r"ruby lang org .{0,20}license"),
    ("openssl", r"openssl license", r"openssl org source license"),
    ("ofl-1.1", r"sil open font license(?: version| v)?(?: 1 1)?", r"scripts sil org ofl"),
    ("odbl-1.0", r"open database licen[cs]e|odbl", r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", r"open data commons attribution license|odc by", r"opendatacommons org licenses by"),
    ("pddl-1.0", r"public domain dedication and licen[cs]e|pddl", r"opendatacommons org licenses pddl"),
    ("cc0-1.0", r"cc0(?: 1 0)?(?: universal)?|creative commons zero", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-3.0", r"cc by 3 0|creative commons attribution 3 0", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", r"cc by 4 0|creative commons attribution 4 0", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", r"cc by sa 3 0|creative commons attribution share ?alike 3 0", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", r"cc by sa(?: 4 0)?|creative commons attribution share ?alike(?: 4 0)?", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nd-4.0", r"cc by nd(?: 4 0)?|creative commons attribution no ?derivatives(?: 4 0)?", r"creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-4.0", r"cc by nc(?: 4 0)?|creative commons attribution non ?commercial(?: 4 0)?", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", r"cc by nc sa(?: 4 0)?|creative commons attribution non ?commercial share ?alike(?: 4 0)?", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", r"cc by nc nd(?: 4 0)?|creative commons attribution non ?commercial no ?derivatives(?: 4 0)?", r"creativecommons org licenses by nc nd 4 0"),
    ("cecill-2.1", r"cecill(?: free software)? license(?: agreement)?(?: 2 1)?", r"cecill info licences"),
    ("afl-3.0", r"academic free license(?: version| v)?(?: 3 0)?", r"opensource org licenses afl 3 0"),
    ("osl-3.0", r"open software license(?: version| v)?(?: 3 0)?", r"opensource org licenses osl 3 0"),
    ("upl-1.0", r"universal permissive license(?: version| v)?(?: 1 0)?", r"opensource org licenses upl"),
    ("bsl-1.1", r"business source license(?: version| v)?(?: 1 1)?", r"mariadb com bsl11"),
    ("elastic-2.0", r"elastic license(?: version| v)?(?: 2 0)?", r"elastic co licensing elastic license"),
    ("sspl-1.0", r"server side public license(?: version| v)?(?: 1)?", r"mongodb com licensing server side public license"),
    ("proprietary", r"all rights reserved", r"proprietary and confidential"),
)

#: Names without a version and short forms: label, words, and the keywords one of which every match has.
NAMES = (
    ("bsd", r"bsd(?: style)? licen[cs]e", "bsd"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl", "general lgpl"),
    ("mpl", r"mozilla public licen[cs]e|mpl licen[cs]e", "mozilla mpl"),
    ("epl", r"eclipse public licen[cs]e", "eclipse"),
    ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("agpl-3.0", r"(?:gnu )?agpl(?: ?(?:v|version)? ?3(?: 0)?)?", "agpl agplv3 agpl3"),
    ("gpl-2.0", r"(?:gnu )?gpl ?(?:v|version)? ?2(?: 0)?", "gpl gplv2 gpl2"),
    ("gpl-3.0", r"(?:gnu )?gpl ?(?:v|version)? ?3(?: 0)?", "gpl gplv3 gpl3"),
    ("lgpl-2.1", r"(?:gnu )?lgpl ?(?:v|version)? ?2(?: [01])?", "lgpl lgplv2 lgpl2"),
    ("lgpl-3.0", r"(?:gnu )?lgpl ?(?:v|version)? ?3(?: 0)?", "lgpl lgplv3 lgpl3"),
    ("mpl-1.1", r"mpl ?(?:v|version)? ?1 1", "mpl mplv1 mpl1"),
    ("mpl-2.0", r"mpl ?(?:v|version)? ?2(?: 0)?", "mpl mplv2 mpl2"),
    ("epl-1.0", r"epl ?(?:v|version)? ?1 0", "epl eplv1 epl1"),
    ("epl-2.0", r"epl ?(?:v|version)? ?2 0", "epl eplv2 epl2"),
    ("apache-2.0", r"apache ?(?:v|version)? ?2(?: 0)?", "apache apachev2 apache2"),
)

_FREE = r"permission is hereby granted free of charge to any person"
_FORMS = r"redistribution and use in source and binary forms"
_ENDORSE = r"endorse or promote products derived from this software"
_ANY_PURPOSE = r"permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose with or without fee is hereby granted"

#: Notices that state a license's terms without its name: label, words, keyword. Further conditions tell kin apart.
NOTICES = (
    ("mit", r"permission is hereby granted free of charge(?: to any person obtaining a copy(?: of this software and associated documentation files)?)?", "hereby"),
    ("mit-0", rf"{_FREE} obtaining a copy of this software(?: [^ ]+){{0,60}}? furnished to do so the software is provided", "hereby"),
    ("upl-1.0", rf"{_FREE} obtaining a copy of this software associated documentation and or data", "hereby"),
    ("bsl-1.0", rf"{_FREE} or organization obtaining a copy of the software and accompanying documentation", "hereby"),
    ("isc", rf"{_ANY_PURPOSE} provided that the above copyright notice", "hereby"),
    ("0bsd", rf"{_ANY_PURPOSE} the software is provided as is", "hereby"),
    ("bsd", _FORMS, "redistribution"),
    ("bsd-2-clause", rf"{_FORMS}(?: (?!endorse )[^ ]+){{0,90}}? provided with the distribution(?: [^ ]+)?? this software is provided", "redistribution"),
    ("bsd-3-clause", rf"{_FORMS}(?: (?!advertising )[^ ]+){{0,120}}? {_ENDORSE}", "redistribution"),
    ("bsd-4-clause", rf"{_FORMS}(?: [^ ]+){{0,120}}? all advertising materials mentioning features(?: [^ ]+){{0,90}}? {_ENDORSE}", "redistribution"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", "authors"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
)

_GRANT = r"(?:licensed|released|distributed|published|available|provided)(?: to you)? under (?:the )?(?:terms of )?(?:the )?"

#: Byte to byte: A-Z to a-z, everything but letters, digits and non-ASCII to a blank.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: The label of texts that reserve their rights.
RESERVED = "proprietary"

DETECTIONS = "array<struct<label:string,form:string,first_word:long,words:int,confidence:double,kept:boolean>>"


@dataclass(frozen=True)
class Signature:
    """``rank`` orders finds: one inside another of higher or equal rank is suppressed."""

    label: str
    form: str
    pattern: re.Pattern[bytes]
    keywords: frozenset[bytes]
    rank: int
    confidence: float


def _signature(label: str, form: str, words: str, keywords: set[str], rank: int, confidence: float) -> Signature:
    # a find may start inside another one of the same signature, so the match itself is a look-ahead
    pattern = re.compile(rb"(?<![^ ])(?=((?:" + words.encode() + rb")(?![^ ])))")
    return Signature(label, form, pattern, frozenset(word.encode() for word in keywords), rank, confidence)


def signatures(phrases: Mapping[str, str] = PHRASES) -> tuple[Signature, ...]:
    """All signatures, from the highest rank to the lowest.

    Each license has four: its identifier tag, a grant ("licensed under ..."),
    the address of its page, and its title alone. Short names have a grant and a
    title; notices are known by their own wording.
    """
    found = []
    title_words = {"license", "licence", "cc", "cc0", "commons", "bsd", "attribution", "odbl", "odc", "pddl", "wtfpl", "unlicense", "rights"}
    for label, title, page in LICENSES:
        tag = re.sub(r"[-.]", " ", label)
        found += [
            _signature(label, "tag", rf"spdx license identifier {tag}(?: only| or later)?", {"spdx"}, 4, 1.0),
            _signature(label, "grant", rf"{_GRANT}(?:{title})", {"under"}, 3, 0.95),
            _signature(label, "page", page, {"org", "com", "net", "co", "info", "eu", "proprietary"}, 2, 0.9),
            _signature(label, "title", title, title_words, 1, 0.7),
        ]
    for label, name, keywords in NAMES:
        found += [
            _signature(label, "grant", rf"{_GRANT}(?:{name})", set(keywords.split()), 3, 0.95),
            _signature(label, "title", name, set(keywords.split()), 1, 0.7),
        ]
    found += [_signature(label, "notice", notice, {keyword}, 3, 0.95) for label, notice, keyword in NOTICES]
    found += [_signature(label, "phrase", phrase, {phrase.split()[0]}, 0, 0.5) for phrase, label in phrases.items()]
    return tuple(sorted(found, key=lambda signature: -signature.rank))


def scan(text: bytes, rules: tuple[Signature, ...], gate: frozenset[bytes]) -> tuple[int, list[dict]]:
    """The number of words of one text, and its detections in order of place."""
    words = text.translate(_WORDS).split()
    present = gate.intersection(words)
    if not present:
        return len(words), []
    joined, found = b" ".join(words), []
    for rule in rules:
        if rule.keywords.isdisjoint(present):
            continue
        found += [(match.start(), match.end(1), rule) for match in rule.pattern.finditer(joined)]
    # from the left, longer first: whatever can hold a find comes before it
    found.sort(key=lambda find: (find[0], -find[1], -find[2].rank))
    out, holders, at, word = [], [], 0, 0
    for begin, end, rule in found:
        word += joined.count(b" ", at, begin)
        at = begin
        holders = [holder for holder in holders if holder[0] > begin]
        kept = not any(end <= holder_end and rank >= rule.rank for holder_end, rank in holders)
        if kept:
            holders.append((end, rule.rank))
        out.append(
            {
                "label": rule.label,
                "form": rule.form,
                "first_word": word,
                "words": joined.count(b" ", begin, end) + 1,
                "confidence": rule.confidence,
                "kept": kept,
            }
        )
    if any(find["kept"] and find["label"] != RESERVED for find in out):
        for find in out:
            find["kept"] = find["kept"] and find["label"] != RESERVED
    return len(words), out


def scan_licenses(documents: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words`` and ``detections`` to each row.

    A word is a run of ASCII letters, digits and non-ASCII characters.
    ``detections`` lists every find with its label, the form it has, its place
    in words and its confidence; ``kept`` is false where a find of the same or a
    higher rank holds it. Reserved rights only count in a text without a license:
    most notices reserve all rights before they grant some. A null or empty text has no words and no detections.
    Columns of these two names that the input has are replaced; repeated rows
    are scanned alike.
    """
    rules = signatures(phrases)
    gate = frozenset().union(*(rule.keywords for rule in rules))

    @F.arrow_udf(f"n_words long, detections {DETECTIONS}")
    def scanned(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        rows = [scan(data[a:b].tobytes(), rules, gate) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        find = pa.struct(
            [("label", pa.string()), ("form", pa.string()), ("first_word", pa.int64()), ("words", pa.int32()), ("confidence", pa.float64()), ("kept", pa.bool_())]
        )
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array([found for _, found in rows], pa.list_(find))],
            ["n_words", "detections"],
        )

    return (
        documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "detections"))).alias("row"), scanned(text).alias("scan"))
        .select("row.*", "scan.*")
    )
