"""Extract name-value assignments from source code and configuration files, regardless of language.

A single lexer is enough, because languages have similar strings and identifiers and differ mainly in assignment syntax:

* ``name = value``, also with ``:=``, ``=>``, ``<-``, ``?=``, ``+=``, a type annotation or a subscript ``a["name"]``
* ``name: value`` and ``"name": value``, as in YAML and JSON
* ``<name>value</name>``, ``#define NAME value`` and ``ENV NAME value``
* ``setName(value)`` and ``put("name", value)``
* ``key="name" value="..."``, where the name is the value of the previous entry

Comments are parsed as code, since commented-out code is still published. String contents are parsed too, as they may
hold a connection string or embedded JSON.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN = re.compile(
    r"""
    (?<![\w\\]) [bfru@$]{0,2} (?:
        (?P<fence>\"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
      | "(?P<double>(?:[^"\\\n]++|\\.)*+)" | '(?P<single>(?:[^'\\\n]++|\\.)*+)' | `(?P<backtick>[^`\n]*+)`
    )
    | \\"(?P<escaped>[^"\\\n]*+)\\"
    | (?P<name>[$@]?\w[\w.-]*+)
    | (?P<compare>[=!<>]=++|::|://)
    | (?P<assign>:=|=>|<-|[?+]?=|:)
    | (?P<mark>\n|\S)
    """,
    re.VERBOSE | re.IGNORECASE,
)
_STRINGS = {"block", "double", "single", "backtick", "escaped"}

# An unquoted value ends at whitespace, a quote, a tag, or the next name=value pair in a list.
_BARE = re.compile(
    r"""(?:\$\{\w[\w.]*+\}|(?![,;&] ?\w[\w ]{0,40}=|[,;)\]}]{1,9}(?!\S))[^\s"'`<\\])++"""
)
_INNER_BARE = re.compile(r"""[^\s"'`<>\\,;&=:()]++=*+""")
_IDENTIFIER = re.compile(r"[$@*]?[^\W\d][\w.]*")
_CALL = re.compile(r"[^\W\d][\w.:]*+[(\[]|[\[{(]|\$\(")
_INTERPOLATION = re.compile(
    r"[$#]?\{\{? ?([^\W\d][\w.]*+) ?\}\}?|\$([^\W\d]\w*+)|%\((\w++)\)s"
)

_DEFINE_KEYWORDS = {"define", "ENV", "ARG", "setenv"}
_DECLARATION_KEYWORDS = {"var", "const"}
_OPENERS = {">", "(", ","}
_CONCAT_OPERATORS = {"+", ".", "&"}
_NAMING_KEYS = {"name", "key"}
_VALUE_KEY = "value"


class Token(NamedTuple):
    """A lexer token. The span of a ``string`` token excludes its quotes."""

    kind: str
    text: str
    start: int
    end: int


class ValuePart(NamedTuple):
    """One segment of an assigned value. It resolves to the constant named by ``refers`` if that exists, and otherwise
    to its own span if ``can_be_literal`` is set."""

    start: int
    end: int
    quoted: bool = False
    refers: str | None = None
    can_be_literal: bool = True


class Assignment(NamedTuple):
    """A name and the parts concatenated to form its value. ``parts`` is empty for a value computed at runtime."""

    name: str
    parts: list[ValuePart]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in ``text``, in order. Non-code text yields few or none and never raises an error."""
    assignments, pending_name = [], None
    for name, parts in _AssignmentParser(text, 0, len(text)).assignments():
        assignments.append(
            Assignment(
                pending_name if pending_name and name.lower() == _VALUE_KEY else name,
                parts,
            )
        )
        is_naming_key = name.lower() in _NAMING_KEYS and len(parts) == 1
        pending_name = text[parts[0].start : parts[0].end] if is_naming_key else None
    return assignments


class _AssignmentParser:
    """Tokenize a span of text and parse its assignments."""

    def __init__(self, text: str, start: int, end: int):
        self._text = text
        self._end = end
        self._tokens = []
        self._bare_end = start
        for match in _TOKEN.finditer(text, start, end):
            kind = match.lastgroup
            self._tokens.append(
                Token(
                    "string" if kind in _STRINGS else kind,
                    match[kind],
                    *match.span(kind),
                )
            )

    def __getitem__(self, place: int) -> Token:
        return (
            self._tokens[place]
            if 0 <= place < len(self._tokens)
            else Token("mark", "\n", self._end, self._end)
        )

    def _is_sign(self, place: int, symbols: str | set[str]) -> bool:
        return self[place].kind != "string" and self[place].text in set(symbols)

    def assignments(self) -> Iterator[Assignment]:
        follows_define = False
        for place, token in enumerate(self._tokens):
            # Most tokens are plain words that cannot introduce a value.
            may_assign = (
                follows_define or token.kind == "assign" or token.text in _OPENERS
            )
            follows_define = token.text in _DEFINE_KEYWORDS
            if may_assign and (name := self._target(place)):
                prefix_parts = [
                    ValuePart(token.start, token.start, refers=name)
                ] * self._is_sign(place, {"+="})
                yield Assignment(name, prefix_parts + self._value(place + 1))
            if token.kind == "string" and ("=" in token.text or ":" in token.text):
                yield from _AssignmentParser(
                    self._text, token.start, token.end
                ).assignments()

    def _target(self, place: int) -> str | None:
        """Return the assignment target for the value following the token at index ``place``, if any."""
        token, target = self[place], self[place - 1]
        if token.kind == "assign":
            is_annotated = (
                self._is_sign(place - 2, ":")
                and self[place - 3].kind == "name"
                and token.text == "="
            )
            if self._is_sign(place - 1, "]"):
                target = (
                    self[place - 3]
                    if self._is_sign(place - 2, "[")
                    else self[place - 2]
                )
            elif is_annotated and target.end < token.start:
                target = self[place - 3]
            elif (
                self._is_sign(place - 3, _DECLARATION_KEYWORDS)
                and self[place - 2].kind == "name"
            ):
                target = self[place - 2]
            return target.text if target.kind in ("name", "string") else None
        if (
            token.kind == "name"
            and self._is_sign(place - 1, _DEFINE_KEYWORDS)
            and self[place + 1].kind != "assign"
        ):
            return token.text
        if (
            self._is_sign(place, ">")
            and self._is_sign(place - 2, "<")
            and target.kind == "name"
        ):
            return target.text
        if (
            self._is_sign(place, "(")
            and target.kind == "name"
            and target.text.rpartition(".")[2].startswith("set")
        ):
            return target.text
        if (
            self._is_sign(place, ",")
            and self._is_sign(place - 2, "(")
            and self[place - 3].kind == "name"
        ):
            return (
                target.text
                if target.kind == "string" and _IDENTIFIER.fullmatch(target.text)
                else None
            )
        return None

    def _value(self, place: int) -> list[ValuePart]:
        """Parse a concatenation of strings and identifiers, falling back to an unquoted value."""
        if self._is_sign(place, "(") and self[place + 1].kind == "string":
            place += 1
        first, second = self[place], self[place + 1]
        is_concat = self._is_sign(place + 1, _CONCAT_OPERATORS) and (
            first.end < second.start or self[place + 2].kind == "string"
        )
        if first.kind != "string" and not (first.kind == "name" and is_concat):
            return self._bare(first.start)
        parts = []
        while (token := self[place]).kind in ("string", "name"):
            if token.kind == "string":
                parts += self._interpolated(token.start, token.end, quoted=True)
            else:
                parts.append(
                    ValuePart(
                        token.start, token.end, refers=token.text, can_be_literal=False
                    )
                )
            if self._is_sign(place + 1, _CONCAT_OPERATORS):
                place += 3 if self._is_sign(place + 2, "\n") else 2
            elif token.kind == self[place + 1].kind == "string":
                place += 1
            else:
                break
        return parts

    def _bare(self, start: int) -> list[ValuePart]:
        # Values nested in an unquoted value, such as URL query parameters, end earlier to keep parsing linear.
        if not (
            match := (_BARE if start >= self._bare_end else _INNER_BARE).match(
                self._text, start, self._end
            )
        ):
            return []
        self._bare_end = max(self._bare_end, match.end())
        if _CALL.match(self._text, start, match.end() + 1):
            return []
        if _IDENTIFIER.fullmatch(match[0]):
            return [
                ValuePart(
                    *match.span(),
                    refers=match[0],
                    can_be_literal=match[0][0] not in "$*",
                )
            ]
        return self._interpolated(*match.span(), quoted=False)

    def _interpolated(self, start: int, end: int, quoted: bool) -> list[ValuePart]:
        """Split a literal at its interpolated variables. A dollar sign inside a word may be a literal character."""
        parts, position = [], start
        for match in _INTERPOLATION.finditer(self._text, start, end):
            can_be_literal = bool(match[2]) and match.start() > start
            variable = ValuePart(
                *match.span(), quoted, match[match.lastindex], can_be_literal
            )
            parts += [ValuePart(position, match.start(), quoted), variable]
            position = match.end()
        return [
            part
            for part in (*parts, ValuePart(position, end, quoted))
            if part.start < part.end
        ]
