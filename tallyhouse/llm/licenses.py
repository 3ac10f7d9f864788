"""Detect license notices in text, even if they are line-wrapped, commented out or slightly reworded.

Each template is reduced by winnowing (Schleimer, Wilkerson and Aiken, 2003) to a few three-word fingerprints, which are
stored in an inverted index. Each index hit yields a candidate template and start position. Banded Smith-Waterman
alignment then runs only around those positions. Full licenses share phrases with other legal text, so long templates
require many hits that agree on the position.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, SPDX_TAG, Template
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import Batches, split_batches, select_id_and_text, map_batches
from tallyhouse.llm.words import Words, hash_shingles, split_words

# Limit the total size, since the templates are serialized with every task.
MAX_TEMPLATE_CHARACTERS = 2**23

_FINGERPRINT_WORDS = 3
# One fingerprint is kept per window of this size, so any shared run of six words is detected.
_WINNOW_WINDOW = 4
# Maximum number of words an alignment may drift from its seed hits.
_ALIGNMENT_BAND = 12
_MATCH, _MISMATCH, _GAP = 2, 1, 1
_PREFILTER_SIZE = 2**20
# Templates above this word count need a minimum fraction of their fingerprints within the max drift of one position.
_LONG_TEMPLATE_THRESHOLD = 256
_MIN_HIT_RATIO = 0.05
_LONG_TEMPLATE_MAX_DRIFT = 200

_OPERAND = rb"[( \t]*+(?P<license>[A-Za-z0-9][\w.:+-]*(?<![.:-])(?:[ \t]+WITH[ \t]+[\w.-]*\w)?)"
_FIRST_OPERAND = re.compile(rb"[ \t]*:" + _OPERAND, re.IGNORECASE)
_NEXT_OPERAND = re.compile(rb"[) \t]++(?:AND|OR)\b" + _OPERAND, re.IGNORECASE)

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCHEMA = "doc_id bigint, matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id, matches``, listing the notices in each ``text`` in order as ``license, coverage, start, end``.

    ``coverage`` is the fraction of template words matched, and ``text[start:end]`` is the notice, indexed by code point.
    Matching ignores ASCII case, punctuation and whitespace. When matches overlap, only the best is reported, ranked by
    score, coverage, template order and then position. An SPDX tag yields one match per license in its expression, each
    with its original spelling and spanning the whole tag. No shuffle is required. Raises ``ValueError`` if the
    templates exceed ``MAX_TEMPLATE_CHARACTERS`` in total.

    Edge cases: a null or empty text has no matches, and texts are never truncated. Rows are scanned independently, so
    ids may be null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    templates = (*templates, SPDX_TAG)
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    _build_template_index(templates)

    def scan_batches(batches: Batches) -> Batches:
        index = _build_template_index(templates)
        for batch in split_batches(batches, "text"):
            matches = pa.array(
                index.scan(Ragged.of_texts(batch["text"]), min_coverage),
                pa.list_(_MATCH_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    return map_batches(select_id_and_text(docs), scan_batches, _SCHEMA)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment, restricting template word ``i`` to text positions ``i + low`` to ``i + high``.

    Returns the score and the index pairs of matching words, in order. The score matrix stores only that band.
    """
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, -_MISMATCH)
    scores = np.zeros((len(template) + 1, high - low + 2), np.int64)
    gap_penalties = _GAP * np.arange(high - low + 1)
    for previous, current, row_match_scores in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(previous[:-1] + row_match_scores, previous[1:] - _GAP), 0
        )
        current[:-1] = (
            np.maximum.accumulate(candidate_scores + gap_penalties) - gap_penalties
        )

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score, pairs = int(scores[row, column]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, row + low + column))
        elif score == scores[row - 1, column + 1] - _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, pairs[::-1]


@dataclass(frozen=True)
class _Match:
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template]):
        self._licenses = [template.license for template in templates]
        self._words = _hash_words(template.text for template in templates)
        if (self._words.lengths < _FINGERPRINT_WORDS).any():
            raise ValueError(f"A template needs at least {_FINGERPRINT_WORDS} words")
        self._phrases = [
            _find_required_phrases(template.text) for template in templates
        ]

        self._postings = defaultdict(list)
        self._quorums = {}
        for template_id, hashes in enumerate(
            hash_shingles(self._words, _FINGERPRINT_WORDS)
        ):
            # Keep all fingerprints of a short notice, since one changed word invalidates most of them.
            positions = winnow(
                hashes, _WINNOW_WINDOW if len(hashes) > 4 * _WINNOW_WINDOW else 1
            )
            if len(hashes) > _LONG_TEMPLATE_THRESHOLD:
                # Deduplicate fingerprints so that a repeated phrase does not vote for multiple start positions.
                positions = positions[
                    np.unique(hashes[positions], return_index=True)[1]
                ]
                self._quorums[template_id] = _MIN_HIT_RATIO * len(positions)
            for position in positions.tolist():
                self._postings[int(hashes[position])].append((template_id, position))
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[
            [fingerprint % _PREFILTER_SIZE for fingerprint in self._postings]
        ] = True

    def scan(self, texts: Ragged, min_coverage: float) -> list[list[tuple]]:
        words = _split_words(texts)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, hits in self._hits(
            hash_shingles(words.hashes, _FINGERPRINT_WORDS)
        ).items():
            bands = (
                (template_id, band)
                for template_id in sorted(hits)
                for band in sorted(self._bands(template_id, hits[template_id]))
            )
            candidates = (
                self._match(template_id, words.hashes[row], *band, min_coverage)
                for template_id, band in bands
            )
            if not (
                matches := _remove_overlapping_matches(
                    match for match in candidates if match
                )
            ):
                continue
            content = texts[row].tobytes()
            character_starts = np.flatnonzero(texts[row] & 0xC0 != 0x80)
            starts, ends = (
                bounds[words.hashes.offsets[row] :]
                for bounds in (words.starts, words.ends)
            )
            for match in matches:
                start, end = (
                    int(offset - texts.offsets[row])
                    for offset in (starts[match.first_word], ends[match.last_word])
                )
                licenses, end = (
                    _parse_spdx_expression(content, end)
                    if match.license == SPDX_TAG.license
                    else ([match.license], end)
                )
                span = np.searchsorted(character_starts, [start, end]).tolist()
                results[row] += [
                    (license_id, match.coverage, *span) for license_id in licenses
                ]
        return results

    def _hits(self, fingerprints: Ragged) -> dict[int, dict[int, list[int]]]:
        """Return the template start position (in words) implied by each fingerprint hit, keyed by row and template."""
        positions = np.flatnonzero(
            self._sieve[fingerprints.values & np.uint64(_PREFILTER_SIZE - 1)]
        )
        rows = np.searchsorted(fingerprints.offsets, positions, side="right") - 1
        text_positions = positions - fingerprints.offsets[rows]
        hits = defaultdict(lambda: defaultdict(list))
        for row, text_pos, fingerprint in zip(
            rows.tolist(),
            text_positions.tolist(),
            fingerprints.values[positions].tolist(),
        ):
            for template_id, template_pos in self._postings.get(fingerprint, ()):
                hits[row][template_id].append(text_pos - template_pos)
        return hits

    def _bands(self, template_id: int, starts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield alignment bands as ranges of start positions, each too narrow to hold two copies of the template."""
        half_length = (len(self._words[template_id]) - 1) // 2
        if template_id not in self._quorums:
            yield from (
                (
                    start - min(_ALIGNMENT_BAND, half_length),
                    start + min(_ALIGNMENT_BAND, half_length),
                )
                for start in set(starts)
            )
        elif len(starts) >= self._quorums[template_id]:
            votes = Counter(starts)
            max_drift = min(_LONG_TEMPLATE_MAX_DRIFT, half_length - _ALIGNMENT_BAND)
            for seed, _ in votes.most_common():
                window = (
                    range(seed - max_drift, seed + max_drift + 1)
                    if seed in votes
                    else ()
                )
                window_votes = {
                    start: votes.pop(start) for start in window if start in votes
                }
                if sum(window_votes.values()) >= self._quorums[template_id]:
                    yield min(window_votes) - _ALIGNMENT_BAND, max(
                        window_votes
                    ) + _ALIGNMENT_BAND

    def _match(
        self,
        template_id: int,
        text: np.ndarray,
        low: int,
        high: int,
        min_coverage: float,
    ) -> _Match | None:
        template = self._words[template_id]
        phrases = self._phrases[template_id]
        window_words = set(text[max(low, 0) : high + len(template)].tolist())
        is_present = [word in window_words for word in template.tolist()]
        if sum(is_present) < min_coverage * len(template) or not all(
            is_present[pos] for phrase in phrases for pos in phrase
        ):
            return None

        score, pairs = align(template, text, low, high)
        offsets = {
            template_pos: text_pos - template_pos for template_pos, text_pos in pairs
        }
        phrases_matched = (
            phrase[0] in offsets and len({offsets.get(pos) for pos in phrase}) == 1
            for phrase in phrases
        )
        if len(pairs) < min_coverage * len(template) or not all(phrases_matched):
            return None
        return _Match(
            score,
            len(pairs) / len(template),
            self._licenses[template_id],
            pairs[0][1],
            pairs[-1][1],
        )


@lru_cache(maxsize=1)
def _build_template_index(templates: tuple[Template, ...]) -> _TemplateIndex:
    return _TemplateIndex(templates)


def _parse_spdx_expression(content: bytes, offset: int) -> tuple[list[str], int]:
    """Parse the SPDX expression after a tag ending at byte ``offset``. Return its licenses and its end byte offset."""
    licenses = []
    while operand := (_NEXT_OPERAND if licenses else _FIRST_OPERAND).match(
        content, offset
    ):
        licenses.append(" ".join(operand["license"].decode().split()))
        offset = operand.end()
    return licenses, offset


def _remove_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Drop matches that overlap a higher-ranked match and return the rest in text order."""
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda match: (-match.score, -match.coverage)):
        index = bisect_right(
            selected, match.last_word, key=lambda other: other.first_word
        )
        if not index or selected[index - 1].last_word < match.first_word:
            selected.insert(index, match)
    return selected


def _split_words(texts: Ragged) -> Words:
    """Tokenize into alphanumeric runs. Outside ASCII, only Latin-1 symbols and general punctuation are delimiters."""
    content = texts.values
    in_word = _IS_LETTER[content]
    latin1_symbols = np.flatnonzero(content[:-1] == 0xC2)
    punctuation = np.flatnonzero((content[:-2] == 0xE2) & (content[1:-1] == 0x80))
    for starts, num_bytes in ((latin1_symbols, 2), (punctuation, 3)):
        in_word[starts[:, None] + np.arange(num_bytes)] = False
    return split_words(texts, in_word)


def _hash_words(texts: Iterable[str]) -> Ragged:
    return _split_words(Ragged.of_texts(pa.array(texts, pa.string()))).hashes


def _find_required_phrases(template: str) -> list[range]:
    """Return the range of word positions for each phrase in ``{{braces}}``."""
    bounds = _hash_words(re.split(r"\{\{(.*?)\}\}", template, flags=re.DOTALL)).offsets[
        1:-1
    ]
    return [
        range(start, end)
        for start, end in bounds.reshape(-1, 2).tolist()
        if start < end
    ]
