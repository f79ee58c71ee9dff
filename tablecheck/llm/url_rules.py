"""Allow and block lists of URL globs, matched all at once by a bit-parallel automaton.

Every glob is packed into the bits of a few 64-bit words (Shift-And): one bit
for each character it expects. A step reads one character of every URL in the
batch and moves all globs of all URLs with a shift, an and and an or.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import row_blocks, text_bytes


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or block hosts equal to or below ``host`` whose path starts with ``path``.

    ``*`` stands for any run of characters, in ``host`` for one without a slash;
    a backslash makes the next character an ordinary one.
    """

    allow: bool
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        """Globs of the automaton for the host itself and for all hosts below it."""

        def part(text: str, star: str) -> str:
            return re.sub(r"(?s)\\.|[*+\\]", lambda m: star if m[0] == "*" else m[0] if len(m[0]) == 2 else "\\" + m[0], text)

        own = part(self.host, "+") + part(self.path, "*") + "*"
        return [own, "+." + own]


class GlobAutomaton:
    """Globs over ``host + path``: ``*`` is any run of characters, ``+`` one that stays in the host.

    A backslash makes the next character an ordinary one. ``matches`` tells which globs fit each text.
    """

    def __init__(self, globs: list[str]):
        masks, self.first, self.last, loops, host_loops, empty = [], [], [], [], [], []
        for glob in globs:
            # Each glob starts with a bit that stands for "nothing read yet".
            self.first.append(len(masks))
            masks.append(set())
            ordinary = False
            for c in glob.encode():
                if ordinary or c not in b"*+\\":
                    masks.append({c})
                    ordinary = False
                elif c == ord("\\"):
                    ordinary = True
                else:
                    (loops if c == ord("*") else host_loops).append(len(masks) - 1)
            self.last.append(len(masks) - 1)
        self.words = max(1, -(-len(masks) // 64))
        self.reads = np.zeros((256, self.words), np.uint64)
        for bit, chars in enumerate(masks):
            for c in chars:
                self.reads[c, bit // 64] |= np.uint64(1 << bit % 64)
        self.start, self.loops, self.host_loops = (self._bits(x) for x in (self.first, loops, host_loops))

    def _bits(self, places: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for bit in places:
            out[bit // 64] |= np.uint64(1 << bit % 64)
        return out

    def matches(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Booleans (text, glob) for the texts data[start:start + size]."""
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.start, (len(sizes), 1))
        live = len(sizes)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[order[:live]], -step, side="left"))
            rows = order[:live]
            read, old = data[starts[rows] + step], state[rows]
            new = old << np.uint64(1)
            new[:, 1:] |= old[:, :-1] >> np.uint64(63)
            new &= self.reads[read]
            new |= old & self.loops
            new |= np.where((read != ord("/"))[:, None], old & self.host_loops, np.uint64(0))
            state[rows] = new
        last = np.array(self.last, np.int64)
        return (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1


def canonical_url(url: str = "url") -> tuple:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``) as columns; empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    place = F.coalesce(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(place, r"(?s)^([^/]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(place, r"(?s)^[^/]*(.*)$", 1)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default_allow: bool = True) -> DataFrame:
    """Add host, path, rule and verdict to ``pages(url, ...)``; columns with those names are replaced.

    The longest rule that fits decides (of equally long ones, a block before an
    allow); ``default_allow`` decides where none fits, which includes null
    URLs and URLs without a host.
    """
    rules = sorted(rules, key=lambda r: (-len(r.text), r.allow, r.text))
    globs = [g for r in rules for g in r.globs]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        names = pa.array([r.text for r in rules], pa.string())
        for batch in batches:
            data, offsets = text_bytes(batch.column("_place"))
            for lo, hi in row_blocks(offsets):
                fits = automaton.matches(data, offsets[lo:hi], np.diff(offsets[lo : hi + 1])).reshape(hi - lo, len(rules), 2).any(2) if rules else np.zeros((hi - lo, 1), bool)
                best, found = fits.argmax(1), fits.any(1)
                allow = np.where(found, np.array([r.allow for r in rules] or [default_allow])[best], default_allow)
                part = batch.slice(lo, hi - lo)
                rule = names.take(pa.array(best, mask=~found)) if rules else pa.nulls(hi - lo, pa.string())
                keep = [c for c in part.schema.names if c != "_place"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), rule, pa.array(np.where(allow, "allow", "block"), pa.string())], [*keep, "rule", "verdict"])

    host, path = canonical_url()
    places = pages.drop("host", "path", "rule", "verdict", "_place").withColumns({"host": host, "path": path})
    schema = ", ".join(f"`{c}` {t}" for c, t in places.dtypes)
    return places.withColumn("_place", F.concat("host", "path")).mapInArrow(judge, f"{schema}, rule string, verdict string")
