"""Secrets in source code, configuration and prose.

Three patterns find what looks like a secret by itself. Besides, assignments are lexed
into pairs of a name and a literal, constants are followed to the names they are passed
on to, and a literal counts as a secret if a name it reaches is a sensitive one and its
characters look random enough.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SEPARATOR = re.compile(r":=|=>|[:=]")
#: What stands before a separator, read backwards: a name, perhaps quoted, indexed or typed.
TARGET = re.compile(r"""\x20*(?:[A-Za-z0-9_]*[A-Za-z_]\x20*:\x20*)?["'\]]{0,2}([A-Za-z0-9_.-]*[A-Za-z_])""")
#: Quoted text is read to the closing quote and, where there is none, to the end of the line, in either case only once.
VALUE = re.compile(r"""[\x20\t]*(?:[rbuf]{0,2}(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)|(?P<name>[A-Za-z_][A-Za-z0-9_.]*)(?=[\x20\t]*(?:[;,)\n]|\Z))|(?P<bare>(?=[^\s"'`;,(){}\[\]])))""")
#: Unquoted values end where such a run does; all that begin in one run share its end.
RUN = re.compile(r"""[^\s"'`;,(){}\[\]]+""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

#: How much a part of a name says about what it holds.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3, "credentials": 3,
    "auth": 1, "private": 1, "access": 1, "api": 1, "key": 1, "signing": 1, "encryption": 1, "bearer": 2, "salt": 1, "jwt": 2,
}
#: Parts that say a value describes a secret and is none.
HARMLESS = {"name": -2, "length": -3, "count": -3, "url": -2, "file": -2, "path": -2, "type": -2, "id": -1, "public": -3, "expires": -3}
LEAST_SCORE = 3.5
#: From here on a name alone marks a literal of several words, which may all be short, as a secret.
SURE = 3

FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Literal(NamedTuple):
    """A place in a text."""

    start: int
    end: int
    #: Unquoted and spelt like a name: the value itself, unless a constant has that name.
    name: str | None = None
    #: Its randomness, where that is known from the run it stands in.
    randomness: float | None = None


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, per kind from the left and without overlap."""
    out = []
    if ":" in text or "=" in text:
        out += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    return out + [Span("hex", *m.span()) for m in HEX.finditer(text)]


class Run:
    """An unbroken run of characters, whose rest is weighed from one start after another.

    Character counts are carried along, so all values of a long query string together cost
    one pass over it.
    """

    def __init__(self, text: str, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.counts = Counter(text[start:end])
        self.weight = sum(c * math.log2(c) for c in self.counts.values())
        self.last = [next((i for i in range(end - 1, start - 1, -1) if test(text[i])), -1) for test in (str.islower, str.isupper, str.isdigit)]

    def randomness(self, start: int) -> float:
        """Bits per character from ``start`` on, more for mixed kinds of characters; 0 for what is too short."""
        for char in self.text[self.start:start]:
            n = self.counts[char]
            self.counts[char] = n - 1
            self.weight -= n * math.log2(n) - ((n - 1) * math.log2(n - 1) if n > 1 else 0)
        self.start, n = start, self.end - start
        if n < 6:
            return 0.0
        return round(math.log2(n) - self.weight / n, 9) * (0.5 + 0.25 * sum(last >= start for last in self.last))


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """Names with what they are set to, in order. Every character is read a few times at most."""
    backwards, run = text[::-1], None
    for mark in SEPARATOR.finditer(text):
        target = TARGET.match(backwards, len(text) - mark.start())
        value = target and VALUE.match(text, mark.end())
        if not value:
            continue
        if value["bare"] is None:
            part = "quoted" if value["name"] is None else "name"
            yield target[1][::-1], Literal(*value.span(part), value["name"])
            continue
        start = value.start("bare")
        if run is None or start >= run.end:
            run = Run(text, *RUN.match(text, start).span())
        if run.end - start >= 6:
            yield target[1][::-1], Literal(start, run.end, None, run.randomness(start))


@functools.lru_cache(maxsize=4096)
def sensitivity(name: str) -> int:
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return sum(SENSITIVE.get(p, 0) + HARMLESS.get(p, 0) for p in parts)


def randomness(word: str) -> float:
    return Run(word, 0, len(word)).randomness(0)


def is_secret(name: str, random: float, in_words: bool) -> bool:
    """Whether a name is sensitive and the most random word of its literal is random enough for it."""
    likely = sensitivity(name)
    return likely >= SURE and in_words or likely >= 2 and random > 0 and likely + random / 2 >= LEAST_SCORE


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants set before.

    Settings files leave values unquoted, so what names no known constant is a literal too.
    """
    constants: dict[str, Literal] = {}
    found = set()

    @functools.lru_cache(maxsize=None)
    def weighed(start: int, end: int) -> tuple[float, bool]:
        """Randomness of the literal's most random word, and whether it has several words."""
        words = text[start:end].split()
        return max(map(randomness, words), default=0.0), len(words) > 1 and end - start >= 6

    for name, value in assignments(text):
        literal = constants.get(value.name, value) if value.name else value
        if name not in constants or not literal.name:  # what may be a mere name replaces no constant
            constants[name] = literal
        if sensitivity(name) >= 2 and is_secret(name, *(weighed(literal.start, literal.end) if literal.randomness is None else (literal.randomness, False))):
            found.add(Span("literal", literal.start, literal.end))
    return list(found)


def secret_spans(text: str) -> list[Span]:
    """All spans of a text in code points, end exclusive, by start and then by kind."""
    return in_order([*pattern_spans(text), *assigned_secrets(text)])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every document of ``docs (doc_id, text)``, spans as ``(kind, start, end)``.

    A null text is an empty one and has no spans. Null and repeated ids are kept.
    """
    def scan(batches):
        for rows, texts in text_blocks(batches):
            yield batch_of(FOUND, rows.column(0), [[s._asdict() for s in secret_spans(t)] for t in texts])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping ones become one."""
    out, at = [], 0
    for span in secret_spans(text):
        if span.start >= at:
            out += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of column ``text`` replaced; all rows and other columns stay."""
    place = docs.columns.index("text")

    def redact(batches):
        for rows, texts in text_blocks(batches, place):
            clean = [None if old is None else redacted(t) for old, t in zip(rows.column(place).to_pylist(), texts, strict=True)]
            yield rows.set_column(place, rows.schema.field(place), pa.array(clean, rows.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
