"""Lex source code and configuration into names and the literals given to them.

One pass over a text knows strings (prefixes, triple quotes, escapes, parts that are joined), names and quoted keys,
the signs of assignment, type annotations, constructor calls around a string, comments, YAML values on the next line
and XML elements.  Strings are read as a whole, and what is assigned inside one (a connection string, or JSON in a
string) is read from its content alone.  Assignments in comments count: code that is commented out still shows them.

The time is linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Pair(NamedTuple):
    """``name`` is given the text from ``start`` to ``end``."""

    name: str
    start: int
    end: int
    literal: str
    quoted: bool
    loose: bool  # a bare word after a colon amid other words, as in running text
    called: bool  # a bare name that is called or indexed


STRINGS = (r'''(?:"""((?:(?!""").)*+)"""|\'\'\'((?:(?!\'\'\').)*+)\'\'\'|"((?:[^"\\\n]|\\.)*+)"|'''
           r"""'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`)""")
#: A string where a value is expected; inside another string its quotes are escaped.
VALUE = re.compile(r"""(?s)(?:[bBrRuUfF]{1,2}(?=["']))?(?:\\"((?:(?!\\").)*+)\\"|\\'((?:(?!\\').)*+)\\'|""" + STRINGS + ")")
SIGN = (r"""(?::[ \t]*+[A-Za-z_][\w.<>|?]*+[ \t]++=(?=[ \t]*+[bBrRuUfF]{0,2}["'`])|:=|=>|=(?![=~])|:(?![:/=]))""")
#: An XML element's name, a name before a sign of assignment, or any other string.
TOKEN = re.compile(
    r"(?as)<(?P<tag>[A-Za-z_][\w.:-]*+)(?=(?:\s[^<>]*+)?>(?P<content>[^<>]*+)</(?P=tag)\s*+>)"
    r"""|(?:(?<![\w.-])|(?<=--)(?<!\w--))(?P<quote>\\?["'])?(?P<name>[A-Za-z_][\w.-]*+)(?(quote)(?P=quote))[ \t]*+\]?+[ \t]*+(?P<sign>""" + SIGN + ")"
    r"""|(?<!\\)(?<!\w(?='))(?P<string>""" + STRINGS + ")")
SAME_LINE = re.compile(r"[ \t]*+(?:\([ \t]*+)?+")
#: The value stands on the next line: a YAML scalar, or a string in brackets or after a backslash.
NEXT_LINE = re.compile(r"""[ \t]*+(?:[|>][+-]?+[ \t]*+)?+(?:\#[^\n]*+)?+\n[ \t]++(?![\w.-]++["']?+[ \t]*+[:=(]|-[ \t]|\#)""")
NEXT_STRING = re.compile(r"""[ \t]*+[(\\]?+[ \t]*+\n[ \t]*+(?=[bBrRuUfF]{0,2}["'])""")
#: Calls that make a value of the string they are given; others, such as ``getenv("...")``, look one up.
MAKES = re.compile(r"""(?a)(?:new[ \t]++[\w.]++|(?:\w++\.)*+(?:[A-Z]\w*+|str|bytes|bytearray|from|strdup|b64decode|unhexlify))\([ \t]*+(?=[bBrRuUfF]{0,2}["'])""")
JOINED = re.compile(r"[ \t]*+(?:(?:\+|\.\.?|&)\s*+|\\\n[ \t]*+)?+")
JOINED_IN_BRACKETS = re.compile(r"\s*+(?:(?:\+|\.\.?|&)\s*+)?+")
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>\\]++""")
LINE_ENDS = re.compile(r"[ \t]*+(?:\Z|[\n\r,;})\]]|\#|//)")


def _after_word(text: str, at: int) -> bool:
    """Whether another word precedes this place on its line."""
    while at and text[at - 1] in " \t\"'":
        at -= 1
    return at > 0 and text[at - 1].isalnum()


def _value(text: str, name: str, at: int, end: int, colon: bool, after_word: bool) -> Pair | None:
    """What follows a sign of assignment."""
    gap = (None if after_word else NEXT_LINE.match(text, at, end)) if colon else NEXT_STRING.match(text, at, end)
    gap = gap or SAME_LINE.match(text, at, end)
    at, between = gap.end(), JOINED_IN_BRACKETS if "(" in gap[0] else JOINED
    if call := MAKES.match(text, at, end):
        at = call.end()
    if part := VALUE.match(text, at, end):
        start, parts = part.start(part.lastindex), []
        while part:
            parts.append(part[part.lastindex])
            stop, after = part.end(part.lastindex), part.end()
            part = VALUE.match(text, between.match(text, after, end).end(), end)
        return Pair(name, start, stop, "".join(parts), True, False, False)
    if bare := BARE.match(text, at, end):
        loose = colon and (after_word or not LINE_ENDS.match(text, bare.end(), end))
        return Pair(name, *bare.span(), bare[0], False, loose, text[bare.end():bare.end() + 1] in ("(", "["))
    return None


def name_literal_pairs(text: str, start: int = 0, end: int | None = None, inside: bool = False) -> Iterator[Pair]:
    """All assignments of a text in order; those inside a string follow the string's own."""
    end = len(text) if end is None else end
    while token := TOKEN.search(text, start, end):
        start, string = token.end(), None
        if token["tag"]:
            yield Pair(token["tag"], *token.span("content"), token["content"], True, False, False)
        elif token["name"]:
            colon = token["sign"] == ":"
            pair = _value(text, token["name"], start, end, colon, colon and _after_word(text, token.start()))
            if pair:
                yield pair
                start = pair.end + pair.quoted
                string = (pair.start, pair.end) if pair.quoted else None
        else:
            string = (token.start() + 1, token.end() - 1)
        if string and not inside:
            yield from name_literal_pairs(text, *string, inside=True)
