"""URL filter: all rules are tested at once by a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL, ``.host/path``. The globs lie side
by side in one row of bits, one bit for each place inside a glob that matching
can have reached, spread over as many 64-bit words as they need. A byte of the
URL then moves all globs of all URLs of a batch with one shift and two masks
(Shift-And; a wildcard is a place that may keep its bit).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscope.llm.text import utf8


@dataclass(frozen=True)
class SiteRule:
    """A verdict on a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.name}**"


#: Decides before the globs; the longest rule that fits wins.
SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

#: URLs to block where no site rule fits: ``*`` stops at a slash, ``**`` doesn't.
BLOCKED = (
    "*spam-*/**",
    "*-spam*/**",
    "*cheap-*/**",
    "*casino*/**",
    "*-pills*/**",
    "*.adult.*/**",
    "*.xxx/**",
    "**/wp-login.php",
    "**/cgi-bin/**",
    "**.exe",
    "**.zip",
)


class GlobAutomaton:
    """Finds, for each of many byte strings, which globs match the whole string."""

    def __init__(self, globs: Sequence[str]):
        literals, stays = [], []  # of each bit: the byte that leads to it; the wildcard that keeps it
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(literals))
            literals.append(None)
            stays.append("")
            for part in glob.replace("**", "\0").replace("*", "\1").encode():
                if part in (0, 1):
                    stays[-1] = "any" if part == 0 or stays[-1] == "any" else "segment"
                else:
                    literals.append(part)
                    stays.append("")
            self.last.append(len(literals) - 1)
        self.width = max(1, -(-len(literals) // 64))
        self.move = np.zeros((256, self.width), np.uint64)
        self.keep = np.zeros((256, self.width), np.uint64)
        for bit, (literal, stay) in enumerate(zip(literals, stays, strict=True)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if literal is not None:
                self.move[literal, word] |= mask
            if stay:
                self.keep[:, word] |= mask
            if stay == "segment":
                self.keep[ord("/"), word] &= ~mask
        self.start = np.zeros(self.width, np.uint64)
        for bit in self.first:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)

    def last_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest number of a glob that matches each string, -1 where none does."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        one, top = np.uint64(1), np.uint64(63)
        live = len(order)
        for i in range(int(lengths[0]) if live else 0):
            while lengths[live - 1] <= i:  # the strings are in order of length: the ended ones are the last
                live -= 1
            byte, now = data[begins[:live] + i], state[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:live] = (moved & self.move[byte]) | (now & self.keep[byte])
        found = np.full(len(order), -1, np.int32)
        for number, bit in enumerate(self.last):
            found[(state[:, bit // 64] >> np.uint64(bit % 64) & one).astype(bool)] = number
        out = np.empty_like(found)
        out[order] = found
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), capitals, capitals.lower())
    return host, F.regexp_extract(url, pattern, 2)


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[SiteRule] = SITE_RULES,
    blocked: Sequence[str] = BLOCKED,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` to each row.

    The longest site rule that fits decides (of equally long ones the last) and
    is named in ``rule``. Elsewhere a URL that a glob of ``blocked`` matches is
    blocked, and ``blocked_by`` names that glob; all others are allowed. A null
    URL, or one without ``://``, has an empty host and path and is allowed.
    Columns of these names that the input has are replaced; repeated rows are
    judged alike, and an empty table gives an empty one.
    """
    ordered = sorted(rules, key=lambda rule: len(rule.name))
    globs = [*blocked, *(rule.glob for rule in ordered)]
    automaton = GlobAutomaton(globs)

    @F.arrow_udf("int")
    def matched(canonical: pa.Array) -> pa.Array:
        return pa.array(automaton.last_match(*utf8(canonical)), pa.int32())

    def named(values: Sequence[str | None]) -> Column:
        return F.get(F.array(*(F.lit(value).cast("string") for value in values)), F.col("matched"))

    none = [None] * len(blocked)
    host, path = host_and_path(F.col(url))
    added = {
        "rule": named([*none, *(rule.name for rule in ordered)]),
        "verdict": F.coalesce(named([*("block" for _ in blocked), *(r.verdict for r in ordered)]), F.lit("allow")),
        "blocked_by": named([*blocked, *(None for _ in ordered)]),
    }
    kept = [c for c in pages.columns if c not in ("host", "path", *added)]
    judged = pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("matched", matched(F.concat(F.lit("."), "host", "path")))
    return judged.select("row.*", "host", "path", *(column.alias(name) for name, column in added.items()))
