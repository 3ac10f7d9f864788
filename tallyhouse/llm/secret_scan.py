"""Detect passwords, keys and tokens in text by their format and by the names they are assigned to.

Three regex patterns catch the obvious cases. Each text is also lexed into assignments for constant propagation, and a
literal is reported if it flows into a sensitive name and looks like a real secret.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.assignments import Constant, Syntax, Term, lex, propagate_constants
from tallyhouse.llm.tasks import Batches, split_batches, select_id_and_text, map_batches

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# A "literal" is assigned directly to a sensitive name; a "propagated" one flows into it through other variables.
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a name holds a secret. Patterns match the name as lowercase words separated by single spaces.
_SENSITIVE_NAMES = {
    r"pass ?(word|phrase)|passwd|\bpwd\b|secrets?\b|credentials?": 1.0,
    r"(api|access|account|app|auth|client|encryption|licen[cs]e|master|private|secret|signing) ?key\b": 1.0,
    r"token\b": 0.9,
    r"\b(pass|pw|auth|authori[sz]ation)$": 0.8,
    r"\bkey$": 0.55,
}
# A name's last word usually says what it holds (e.g. "token lexer"). These suffixes only indicate a variant or format.
_NAME_SUFFIX = re.compile(
    r"( (value|str|string|text|base|hex|b|prod|production|live|staging|dev|test|old|new))*$"
)
# Prefilter: every sensitive name, and every URL or SQL statement with a password, contains one of these.
_SECRET_KEYWORDS = (
    "pass",
    "pw",
    "secret",
    "credential",
    "key",
    "token",
    "auth",
    "://",
    "identified by",
)
# Names that refer to metadata about a secret, or to a key that is not secret.
_HARMLESS_NAMES = re.compile(
    r"\b(public|primary|foreign|sort|cache|max|min|eos|bos|pad|unk)\b"
    r"|\b(file|path|dir|url|uri|endpoint|name|id|type|kind|length|size|count|field|label|prompt|hint|message|error"
    r"|pattern|regex|format|policy|algorithm|expiry|expires|timeout|ttl|env|var|arn|ref|at)$"
)
_PLACEHOLDERS = re.compile(
    r"(?i)change.?(me|it)|example|placeholder|redacted|dummy|\byour|xxxx|\*\*\*|\.\.\."
    r"|^(<.*>|todo|none|null|true|false|undefined|required|string|(bearer|basic) ?|[\W_])$|^([~.]*/[a-z.]+/|\w+://)"
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Matches identifier-like strings (e.g. snake_case or camelCase), as opposed to random letters.
_IDENTIFIER = re.compile(r"[$@*:]?[_.-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)[_.-]*+)++")
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda character: not character.isalnum(),
)

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)
_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


def scan_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    *,
    mask: str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each ``text`` for secrets and return ``doc_id, spans``, without a shuffle.

    Spans have the fields ``kind, start, end, name, score`` and are sorted by start, then kind. Offsets are in code
    points, and ``text[start:end]`` is the secret without its name or quotes. Matches of ``PATTERNS`` are always
    reported, and matches of different kinds may overlap. A literal is also reported, with the ``name`` it flows into,
    if no pattern match covers it and its ``score`` (0 to 1) is at least ``min_score``. If ``mask`` is set, a
    ``redacted`` column holds the text with each contiguous run of secrets replaced by the mask.

    With ``whole_matches``, a pattern's span covers the full regex match, so an ``assign`` span starts at its keyword,
    which is then masked too. This does not affect which secrets are detected.

    Edge cases: null text is treated as empty and has no spans. Long texts are never truncated. A literal that flows
    into several sensitive names is reported once, under the first. Rows are scanned independently, so ids may be null
    or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")

    def scan_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].fill_null("").to_pylist()
            spans = [
                find_secrets(text, min_score, whole_matches=whole_matches)
                for text in texts
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, pa.list_(_SPAN)),
            }
            if mask is not None:
                columns["redacted"] = pa.array(
                    [
                        _redact_spans(*text_and_spans, mask)
                        for text_and_spans in zip(texts, spans)
                    ],
                    pa.string(),
                )
            yield pa.record_batch(columns)

    return map_batches(
        select_id_and_text(docs),
        scan_batches,
        _SCHEMA if mask is None else f"{_SCHEMA}, redacted string",
    )


def find_secrets(
    text: str, min_score: float = 0.5, *, whole_matches: bool = False
) -> list[Span]:
    """Return the secret spans in a single text, sorted by start, kind and end."""
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    value_spans = [Span(kind, *match.span(match.lastindex)) for kind, match in matches]
    pattern_spans = (
        [Span(kind, *match.span()) for kind, match in matches]
        if whole_matches
        else value_spans
    )
    literal_spans = (
        _find_assigned_secrets(text, min_score) if _has_secret_keyword(text) else ()
    )
    spans = [*pattern_spans, *_filter_uncovered_spans(literal_spans, value_spans)]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or config key with this name holds a secret."""
    if not _has_secret_keyword(name) or _HARMLESS_NAMES.search(
        words := " ".join(_NAME_WORDS.findall(name)).lower()
    ):
        return 0.0
    matches = (
        (weight, match)
        for pattern, weight in _SENSITIVE_NAMES.items()
        for match in re.finditer(pattern, words)
    )
    return max(
        (
            weight * (1 if _NAME_SUFFIX.match(words, match.end()) else 0.6)
            for weight, match in matches
        ),
        default=0.0,
    )


def _has_secret_keyword(text: str) -> bool:
    return any(map(text.lower().__contains__, _SECRET_KEYWORDS))


def _score_value_plausibility(value: Constant) -> float:
    """Score how likely a value is to be a secret, based on its length and number of character classes."""
    if value.length < 6 or len(value.characters) < 4:
        return 0.0
    class_count = sum(
        any(map(predicate, value.characters)) for predicate in _CHARACTER_CLASSES
    )
    return min(0.35 + 0.12 * class_count + min(value.length, 32) / 100, 1.0)


def _could_be_secret(text: str, literal: Term, name: str) -> bool:
    """Return False for likely false positives: placeholders, paths, sentences, variable names and config keys."""
    value = text[literal.start : literal.end]
    if value.lstrip().startswith("-----BEGIN"):
        return "PRIVATE" in value
    is_sentence = (
        len(value.split(maxsplit=2)) > 2
        and " " in value
        and "phrase" not in name.lower()
    )
    is_identifier = _IDENTIFIER.fullmatch(value.replace(" ", "_")) and (
        literal.syntax is Syntax.WORD or score_name_sensitivity(value)
    )
    return not (is_sentence or is_identifier or _PLACEHOLDERS.search(value))


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Span]:
    reported: set[Constant] = set()
    for name, value in propagate_constants(text, lex(text)):
        if (weight := score_name_sensitivity(name)) and (
            score := round(weight * _score_value_plausibility(value), 3)
        ) >= min_score:
            direct_parts = set(value.parts)
            for literal in value.literals(reported):
                if _could_be_secret(text, literal, name):
                    yield Span(
                        "literal" if literal in direct_parts else "propagated",
                        literal.start,
                        literal.end,
                        name,
                        score,
                    )


def _filter_uncovered_spans(
    spans: Iterable[Span], covering_spans: Sequence[Span]
) -> list[Span]:
    """Drop spans contained in any of ``covering_spans``, and deduplicate the rest by offsets, keeping the first."""
    intervals = sorted((covering.start, covering.end) for covering in covering_spans)
    running_max_end = list(accumulate((end for _, end in intervals), max, initial=0))
    uncovered = {}
    for span in spans:
        if (
            running_max_end[
                bisect_right(intervals, span.start, key=lambda interval: interval[0])
            ]
            < span.end
        ):
            uncovered.setdefault((span.start, span.end), span)
    return list(uncovered.values())


def _redact_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    segments, offset = [], 0
    for span in spans:
        if span.start > offset or not segments:
            segments.append(text[offset : span.start])
        offset = max(offset, span.end)
    return mask.join([*segments, text[offset:]])
