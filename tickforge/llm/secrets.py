"""Find passwords, keys and tokens in documents.

Known formats are matched by patterns.  Beside them, source code and configuration is lexed into names and the
literals given to them.  A name that is given another name takes over its literal, so in ``x = "..."; password = x``
the literal of ``x`` belongs to ``password``.  Each literal is scored by the most sensitive name that it reaches and by
how random it looks; under a name that surely holds a secret, any literal counts that is no placeholder.  Private keys
in PEM form are found under any name.

Some matches of the known formats are plainly no secrets: the call in ``password = getpass.getpass()``, or the words in
``next_token = "paragraph-end"``.  They are reported as ``harmless``, and redaction leaves them alone.

Positions count characters (code points).  Null counts as an empty text and has no findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.batches import annotate, replace_text
from tickforge.llm.literals import Pair, name_literal_pairs

ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Parts of names that mark a secret, and how surely.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.95, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
             "token": 0.9, "apikey": 1.0, "private": 0.7, "auth": 0.7, "key": 0.6, "pass": 0.7}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: Names with one of these parts hold keys and tokens that are no secrets, unless another part is sure.
PUBLIC = {"primary", "foreign", "public", "cache", "sort", "partition", "next", "page", "through"}
#: Names from this sensitivity on hold secrets whatever the literal looks like; one with white space must have a name of
#: full sensitivity, since ``pwd`` also names a working directory.
SURE = 0.95
#: The most that a name counts for when its value is a bare word in running text.
LOOSE = 0.9
#: A sensitive name, and the sign of assignment or the end of a tag right after it; texts without such a sign need no lexing.
NAMED = re.compile(r"(?a)(?:pass|pwd|secret|credential|token|key|private|auth)[\w.-]*+[\\\"'\] \t]*+([:=>]?)")
PEM = re.compile(r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----).)*+-----END [A-Z ]*PRIVATE KEY-----")
#: Whole literals that stand for a value given elsewhere, and addresses.
PLACEHOLDER = re.compile(r"(?as)\$\{.*\}|\$\(.*\)|\$(?:[A-Z_][A-Z0-9_]*|[a-z_]+)|<[^<>]*>|\{.*\}|%\(\w+\)s|https?://.*|(.)\1*|"
                         r"(?i:change_?me|required|optional|disabled|undefined|password|redacted|encrypted|protected)")
#: Words, short numbers and words with a version, joined by signs or spaces: ``home-page-v2``.
WORD = r"(?:(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,14})\d{0,2}|\d{1,4})"
WORDS = re.compile(rf"{WORD}(?:[-_./ ]{WORD})*+")
THRESHOLD = 0.5
LEAST_LENGTH = 8

KINDS = ("assign", "access", "hex", "named")


class Finding(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int
    value: int  # where the secret itself starts
    harmless: bool = False  # of a known format, but plainly no secret


def sensitivity(name: str) -> float:
    """How surely a variable of this name holds a secret, 0 to 1."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    most = max((SENSITIVE.get(part, 0.0) for part in parts), default=0.0)
    if most < SURE and "apikey" in "".join(parts):
        return SURE
    return most if most >= SURE or PUBLIC.isdisjoint(parts) else 0.0


def randomness(literal: str) -> float:
    """0 for a literal that looks like prose or a placeholder, up to 1 for a random string."""
    if len(literal) < LEAST_LENGTH or any(c.isspace() for c in literal) or literal.startswith(("$", "<", "{", "http")):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return min(1.0, entropy / 3.0) * (1.0 if kinds > 1 else 0.5)


def is_secret(literal: str, named: float) -> bool:
    """Whether a literal is a secret, given the sensitivity of its name."""
    if len(literal) < LEAST_LENGTH or PLACEHOLDER.fullmatch(literal) or named < SURE and WORDS.fullmatch(literal):
        return False
    return named >= (1.0 if any(c.isspace() for c in literal) else SURE) or named * randomness(literal) >= THRESHOLD


def is_code(pair: Pair, assigned: set[str]) -> bool:
    """Whether a bare value is a call, or a name that the text assigns or that itself tells of a secret."""
    names = pair.literal.split(".")
    return all(name.isidentifier() for name in names) and (
        pair.called or pair.literal in assigned or names[0] in ("self", "this") or sensitivity(pair.literal) > 0 and not any(map(str.isdigit, pair.literal)))


def named_literals(text: str) -> tuple[list[tuple[int, int]], set[int]]:
    """Ranges of literals that are secrets by their names, and where values start that plainly are none."""
    pairs = list(name_literal_pairs(text))
    assigned = {pair.name for pair in pairs}
    holds: dict[str, Pair] = {}
    score: dict[tuple[int, int], tuple[float, str]] = {}
    harmless = set()
    for pair in pairs:
        named, source = sensitivity(pair.name), pair
        if not pair.quoted:
            if pair.literal in holds:  # another name: its literal spreads to this one
                source = holds[pair.literal]
                harmless.add(pair.start)
            elif is_code(pair, assigned):
                harmless.add(pair.start)
                holds.pop(pair.name, None)
                continue
            elif named < SURE and pair.literal.isidentifier() and not any(map(str.isdigit, pair.literal)):  # a variable or a parameter
                holds.pop(pair.name, None)
                continue
            elif pair.loose:
                named = min(named, LOOSE)
        holds[pair.name] = source
        place = (source.start, source.end)
        score[place] = max(score.get(place, (0.0, "")), (named, source.literal))
    harmless.update(start for (start, _), (named, literal) in score.items() if named < SURE and WORDS.fullmatch(literal))
    return [place for place, (named, literal) in sorted(score.items()) if named and is_secret(literal, named)], harmless


def outside(found: list[Finding], places: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``places`` that do not lie within a finding."""
    starts = [f.start for f in sorted(found)]
    reach = list(accumulate((f.end for f in sorted(found)), max))
    return [(a, b) for a, b in places if not (i := bisect_right(starts, a)) or reach[i - 1] < b]


def find_secrets(text: str | None) -> list[Finding]:
    """All findings in a text, by start and then by kind."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        found += [Finding(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Finding(m.start(), 1, m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [Finding(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if any(m[1] for m in NAMED.finditer(lowered)):
        places, harmless = named_literals(text)
        found = [f._replace(harmless=f.kind == 0 and f.value in harmless) for f in found]
        found += [Finding(a, 3, b, a) for a, b in outside(found, places)]
    if "PRIVATE KEY-----" in text:
        found += [Finding(a, 3, b, a) for a, b in outside(found, (m.span() for m in PEM.finditer(text)))]
    return sorted(found)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by a mark; names of variables stay."""
    out, done = [], 0
    for start, end in sorted((f.value, f.end) for f in find_secrets(text) if not f.harmless):
        if end > done:
            out += [text[done:start] if start > done else "", "[secret]" if start >= done else ""]
            done = end
    return text if not out else "".join([*out, text[done:]])


def scan_secrets(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each document its ``findings``: kind, start, end, where the secret itself starts, and whether it is plainly none."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value_start": pa.int64(),
                               "harmless": pa.bool_()}))

    def run(texts: pa.Array) -> list:
        return [pa.array([[{"kind": KINDS[f.kind], "start": f.start, "end": f.end, "value_start": f.value, "harmless": f.harmless}
                          for f in find_secrets(text)]
                          for text in texts.to_pylist()], kind)]

    return annotate(documents, run, "findings array<struct<kind: string, start: long, end: long, value_start: long, harmless: boolean>>", keys=[key])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents``, with all their columns, with secrets in ``text`` replaced by a mark."""
    return replace_text(documents, lambda texts: [redact(text) for text in texts.to_pylist()])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known format in every document, and where all findings lie."""
    spans = "transform({0}, f -> concat_ws(':', f.kind, f.start, f.end))"
    base = "filter(findings, f -> f.kind != 'named')"
    counts = [f"cast(size(filter(findings, f -> f.kind = '{kind}')) as long) as n_{kind}" for kind in KINDS]
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet")).selectExpr(
        "doc_id", *counts[:3], f"sha2(concat_ws(',', {spans.format(base)}), 256) as base_sha256",
        f"concat_ws(',', {spans.format('findings')}) as spans", counts[3])
