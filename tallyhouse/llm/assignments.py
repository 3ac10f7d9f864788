"""Extract assignments from source code, configuration or prose, and resolve the literals bound to each name.

The lexer is language-agnostic and tolerates malformed input. It looks for a target, such as ``name =``, ``"name":``
or ``#define NAME``, and reads the following expression for as long as it consists of strings, bare words and the
operators that join them. Time and memory are linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

_FLAGS = re.ASCII | re.VERBOSE
_NAME = r"[A-Za-z_][\w.-]*+"
_STRING_PREFIX = r"[rRbBfFuU@$]{0,2}"
_QUOTE_AHEAD = rf"""(?={_STRING_PREFIX}["'`])"""

_TARGET = re.compile(
    rf"""
      ://[^\s:/@]*+:(?P<in_address>[^\s/@]++)@                              # scheme://user:password@host
    | <(?P<element>{_NAME})>\s*+(?P<content>[^<\s]++)\s*+</                 # <name>value</name>
    | (?:\#define|\bENV|\bARG)[ \t]++(?P<directive>{_NAME})[ \t]++          # #define NAME value
    | (?<![\w-])--(?P<flag>{_NAME})[ \t]++(?![-=:])                         # --name value
    | \b\w++\(\s*+["'](?P<argument>{_NAME})["']\s*+,\s*+                    # put("name", value)
    | \b(?:set|with)(?P<setter>[A-Z_]\w*+)\(\s*+                            # setName(value)
    | \b(?:PASSWORD|IDENTIFIED[ ]BY)[ \t]++(?=')                            # CREATE USER name PASSWORD 'value'
    | (?m:^)[ \t]*+(?:(?:const|let|var|local|my)[ ]++)?[(\[]?               # first, second = values
      (?P<several>\$?{_NAME}(?:[ ]*+,[ ]*+\$?{_NAME})++)[)\]]?[ ]*+:?=(?![=>])[ ]*+[(\[]?
    | (?<![\w.-])[.-]*+(?P<name>{_NAME})(?:\\?["']\]?|\[\d*+\])?            # name, "name", table["name"], name[]
      (?::[ \t]*+(?P<type>[&\w.\[\]<>|?]++)(?=[ \t]++=)|[ \t]++string\b)?   # its type, which is a name too
      [ \t]*+(?P<operator>:[=-]|=>|<-|[+.?]?=(?!=)|:(?![:/]))[ \t]*+
    """,
    _FLAGS,
)
# Syntax that may precede the first term. Some prefixes also bind the value to a second name.
_VALUE_PREFIX = re.compile(
    rf"""
      &(?P<anchor>{_NAME})[ \t]++                                           # a YAML anchor
    | (?:Bearer|Basic)[ ]++                                                 # the scheme in an HTTP header
    | (?P<chained>{_NAME})[ \t]++=[ \t]++                                   # first = second = value
    | [\w.]++\(\s*+["'](?P<setting>{_NAME})["']\s*+,\s*+                    # getenv("NAME", default)
    | (?:(?:new[ ])?[\w.:]*?(?i:str|string|secret|bytes|decode|atob|from))?(?P<bracket>\()\s*+
    | (?<==)(?:[ \t]*+\\)?\s++{_QUOTE_AHEAD} | \\\s++                       # the value is on the next line
    """,
    _FLAGS,
)
_TERM = re.compile(
    rf"""
      {_STRING_PREFIX}(?P<fence>\"\"\"|'''|`)(?P<long>(?s:.*?))(?P=fence)
    | {_STRING_PREFIX}(?P<quote>\\?["'])(?P<short>(?:(?!(?P=quote))(?:\\.|[^\\\n]))*+)(?P=quote)
    | [\w.$]++\[["'](?P<item>{_NAME})["']\]
    | (?P<call>[\w.:$]++(?:\([^()\n]*+\)?|\[))
    | (?P<word>(?:\$\{{[^{{}}\n]*+\}}|\{{\{{[^{{}}\n]*+\}}\}}|%\(\w++\)s|(?![+.]["'])[^\s"'`,;&<>(){{}}\[\]\\])++)
    """,
    _FLAGS,
)
_OPERATOR = r"(?:\+(?!=)|\.\.?|\|\||\?\?|\bor\b)"
_TERM_SEPARATOR = re.compile(
    rf"[ \t]*+{_OPERATOR}[\s\\]*+ | (?:\s*+\+\s*+|[ \t]*+(?:\\\s++)?){_QUOTE_AHEAD} | (?=\$)",
    _FLAGS,
)
_TERM_SEPARATOR_IN_BRACKETS = re.compile(
    rf"\s*+(?:{_OPERATOR}\s*+|{_QUOTE_AHEAD})", _FLAGS
)
_COMMA = re.compile(r"[ \t]*+,\s*+")
_KEYWORD = re.compile(rf"{_NAME}[ \t]*+=(?!=)", _FLAGS)
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n([ \t]++)(?P<lines>[^\r\n]++(?:\r?\n\1[^\r\n]++)*+)"
)
_END_OF_ENTRY = re.compile(r"""[ \t]*+(?:$|[\r\n,;}#"'])""")
_INTERPOLATION = re.compile(
    rf"""
      [$\#]?\{{\{{?[ ]*+(?P<braced>{_NAME})(?::[^{{}}\n]*+)?[ ]*+\}}\}}? | %\((?P<keyed>\w++)\)s
    | \$(?P<plain>[A-Za-z_]\w*+)
    """,
    _FLAGS,
)
# Strings are scanned recursively for assignments, e.g. a connection string inside JSON inside a shell command.
_MAX_STRING_DEPTH = 3
# Cap the tracked length, since repeated doubling would otherwise make the integer itself huge.
_MAX_CONSTANT_LENGTH = 2**31


class Syntax(Enum):
    QUOTED = auto()
    # A bare word: treated as a name if bound and as a literal otherwise, as in most configuration files.
    WORD = auto()
    NAME = auto()


class Term(NamedTuple):
    start: int
    end: int
    syntax: Syntax


class Assignment(NamedTuple):
    """Binds the concatenation of ``terms`` to all ``names``. The value is unknown if there are no terms."""

    names: Sequence[str]
    terms: Sequence[Term]
    appends: bool = False


@dataclass(frozen=True, eq=False)
class Constant:
    """A lazy concatenation of literals and earlier constants. The full string is never materialised."""

    parts: Sequence[Term | Constant]
    length: int
    characters: frozenset[str]

    @classmethod
    def joining(cls, text: str, parts: Sequence[Term | Constant]) -> Constant:
        length, characters = 0, set()
        for part in parts:
            is_literal = isinstance(part, Term)
            length += part.end - part.start if is_literal else part.length
            characters.update(
                text[part.start : part.end] if is_literal else part.characters
            )
        return cls(parts, min(length, _MAX_CONSTANT_LENGTH), frozenset(characters))

    def literals(self, visited: set[Constant]) -> Iterator[Term]:
        """Yield the underlying literals, skipping constants in ``visited`` and adding newly traversed ones to it."""
        stack = [self]
        while stack:
            if isinstance(part := stack.pop(), Term):
                yield part
            elif part not in visited:
                visited.add(part)
                stack.extend(part.parts)


def lex(text: str) -> list[Assignment]:
    """Return all assignments in order. A ``value`` entry after a ``name`` or ``key`` entry is bound to that name."""
    assignments, pending_name = [], None
    for assignment in _iter_assignments(text, 0, len(text), _MAX_STRING_DEPTH):
        name = assignment.names[0].lower()
        terms = assignment.terms
        assignments.append(
            assignment._replace(names=[pending_name])
            if pending_name and name == "value"
            else assignment
        )
        pending_name = (
            text[terms[0].start : terms[0].end]
            if name in ("name", "key") and len(terms) == 1
            else None
        )
    return assignments


def propagate_constants(
    text: str, assignments: Sequence[Assignment]
) -> Iterator[tuple[str, Constant]]:
    """Yield a ``(name, constant)`` pair for each name bound by each assignment.

    A reference resolves to its most recent binding. A forward reference resolves to the name's last binding, since
    functions and configuration entries may use names defined below them. Parts with unknown values are omitted.
    """
    bindings: dict[str, Constant] = {}
    for is_final_pass in (False, True):
        for names, terms, appends in assignments:
            parts = [part for term in terms for part in _parts(text, term, bindings)]
            value = Constant.joining(
                text, [*_resolve_names(names[:appends], bindings), *parts]
            )
            for name in names:
                bindings[name] = bindings[name.rpartition(".")[2]] = value
                if is_final_pass:
                    yield name, value


def _iter_assignments(
    text: str, pos: int, end: int, depth: int
) -> Iterator[Assignment]:
    scanned_word_end = None
    while target := _TARGET.search(text, pos, end):
        pos = target.end()
        if (
            value_group := target["in_address"]
            and "in_address"
            or target["content"]
            and "content"
        ):
            yield Assignment(
                [target["element"] or "password"],
                [Term(*target.span(value_group), Syntax.QUOTED)],
            )
            continue
        assignments = (
            _read_multiple_assignment(text, target, end)
            if target["several"]
            else [_read_assignment(text, target, end)]
        )
        if not assignments:
            # This is an argument list ending in a keyword argument, so resume from the last comma.
            pos = text.rindex(",", *target.span("several"))
        yield from assignments
        for term in (term for assignment in assignments for term in assignment.terms):
            if term.syntax is Syntax.QUOTED:
                pos = term.end
                if depth:
                    yield from _iter_assignments(text, term.start, term.end, depth - 1)
            else:
                # A bare word may contain the next target. Rescan it only once, however many targets it contains.
                pos = term.end if term.end == scanned_word_end else term.start
                scanned_word_end = term.end


def _read_assignment(text: str, target: re.Match, end: int) -> Assignment:
    names = [
        *filter(
            None,
            target.group("directive", "flag", "argument", "setter", "name", "type"),
        )
    ] or ["password"]
    operator = target["operator"]
    pos = target.end()
    separator = _TERM_SEPARATOR
    if prefix := _VALUE_PREFIX.match(text, pos, end):
        names += filter(None, prefix.group("anchor", "chained", "setting"))
        pos = prefix.end()
        separator = (
            _TERM_SEPARATOR_IN_BRACKETS if prefix["bracket"] else _TERM_SEPARATOR
        )
    if operator == ":" and (block := _BLOCK_SCALAR.match(text, pos, end)):
        return Assignment(names, [Term(*block.span("lines"), Syntax.QUOTED)])

    tokens = _read_tokens(text, pos, end, separator)
    is_code = (
        len(tokens) > 1
        or "(" in text[target.start() : prefix.end() if prefix else target.end()]
    )
    # After a colon, treat a word followed by more words as the start of a sentence.
    is_prose = (
        operator == ":"
        and tokens
        and not _END_OF_ENTRY.match(text, tokens[-1].end(), end)
    )
    terms = _tokens_to_terms(
        tokens, words=Syntax.NAME if is_code or is_prose else Syntax.WORD
    )
    return Assignment(names, terms, appends=operator in ("+=", ".="))


def _read_multiple_assignment(
    text: str, target: re.Match, end: int
) -> list[Assignment]:
    """Pair names with expressions by position. Return an empty list if there are too few expressions."""
    assignments, pos = [], target.end()
    for name in target["several"].split(","):
        if (
            pos is None
            or _KEYWORD.match(text, pos, end)
            or not (tokens := _read_tokens(text, pos, end, _TERM_SEPARATOR))
        ):
            return []
        assignments.append(
            Assignment([name.strip(" $")], _tokens_to_terms(tokens, words=Syntax.NAME))
        )
        pos = (comma := _COMMA.match(text, tokens[-1].end(), end)) and comma.end()
    return assignments


def _read_tokens(
    text: str, pos: int, end: int, separator: re.Pattern
) -> list[re.Match]:
    tokens = []
    while token := _TERM.match(text, pos, end):
        tokens.append(token)
        if not (separator_match := separator.match(text, token.end(), end)):
            break
        pos = separator_match.end()
    return tokens


def _tokens_to_terms(tokens: Iterable[re.Match], words: Syntax) -> list[Term]:
    syntax_by_kind = {
        "long": Syntax.QUOTED,
        "short": Syntax.QUOTED,
        "item": Syntax.NAME,
        "word": words,
    }
    return [
        Term(*token.span(kind), syntax_by_kind[kind])
        for token in tokens
        if (kind := token.lastgroup) != "call"
    ]


def _parts(
    text: str, term: Term, bindings: dict[str, Constant]
) -> Iterator[Term | Constant]:
    """Split a term into its literal spans and the constants it references."""
    start, end, syntax = term
    if syntax is not Syntax.QUOTED:
        operands = [operand.lstrip("$@*") for operand in text[start:end].split("+")]
        if len(resolved := _resolve_names(operands, bindings)) == len(operands):
            yield from resolved
            return
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        replacement = _resolve_names([placeholder[placeholder.lastgroup]], bindings)
        # A dollar sign inside a literal is an ordinary character unless a bound name follows it.
        if replacement or not placeholder["plain"] or placeholder.span() == term[:2]:
            if start < placeholder.start() and syntax is not Syntax.NAME:
                yield Term(start, placeholder.start(), syntax)
            yield from replacement
            start = placeholder.end()
    if start < end and syntax is not Syntax.NAME:
        yield Term(start, end, syntax)


def _resolve_names(
    names: Iterable[str], bindings: dict[str, Constant]
) -> list[Constant]:
    """Look up constants by qualified name, falling back to the unqualified name. Unbound names are skipped."""
    constants = (
        bindings.get(name) or bindings.get(name.rpartition(".")[2] or name)
        for name in names
    )
    return [constant for constant in constants if constant]
