"""Byte-pair encoding (BPE) and decoding, with merges vectorised across many words using flat arrays.

Tokenizers are JSON files in the ``tokenizers`` library's format. That library runs the normaliser and pre-tokenizer,
so that its Unicode tables apply. Merging and decoding are implemented here.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.pieces import PieceEncoder, broadcast_tokenizer
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets, mark_run_starts
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Batches,
    split_batches,
    select_id_and_text,
    map_batches,
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"
_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, and_decode: bool = False
) -> DataFrame:
    """Encode each ``text`` to ``doc_id, ids``, matching the library with no special tokens added, truncation or padding.

    ``and_decode`` adds the ``decoded`` column of :func:`decode_ids` in the same Python worker. No shuffle is needed.

    Edge cases: null or empty text yields no ids, and texts of any length are encoded in full. Rows are encoded
    independently, so ``doc_id`` may be null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_supported(json.loads(tokenizer.value))

    def encode(batches: Batches) -> Batches:
        encoder = _load_encoder(tokenizer.value)
        for batch in split_batches(batches, "text"):
            ids = encoder(batch["text"])
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
            )
            yield (
                encoded.append_column("decoded", _load_decoder(tokenizer.value)(ids))
                if and_decode
                else encoded
            )

    return map_batches(
        select_id_and_text(docs),
        encode,
        _DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA,
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``ids`` array to ``doc_id, ids, decoded``, matching the library and keeping special tokens.

    Edge cases: a null or empty array yields an empty string. Null and out-of-vocabulary ids are skipped, and arrays of
    any length are decoded in full. Rows are decoded independently, so duplicates and a null ``doc_id`` are allowed.
    Other columns are ignored. Empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    _require_supported(json.loads(tokenizer.value))

    def decode(batches: Batches) -> Batches:
        decoder = _load_decoder(tokenizer.value)
        for batch in split_batches(batches, "ids", BATCH_BYTES // 4):
            yield batch.append_column(
                "decoded", decoder(Ragged.of_lists(batch["ids"], missing=-1))
            )

    id_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(id_lists, decode, _DECODED_SCHEMA)


class MergeTable:
    """BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        table = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            np.int64,
        ).reshape(-1, 3)
        left, right, self._results = table.T
        keys = left << 32 | right
        ranks = np.arange(len(table), dtype=np.int32)
        # If a pair is listed twice, the later rank takes precedence.
        order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))

        first_use_rank = np.full(max(vocabulary.values(), default=0) + 1, _NO_MERGE)
        for side in (left, right):
            np.minimum.at(first_use_rank, side, ranks)
        # These merges can create a lower-ranked pair, which must be merged before their remaining occurrences.
        self._one_at_a_time = first_use_rank[self._results] < ranks
        # Without such merges, a pair's symbols can only be consumed by merges starting within one token length of it.
        self._reach = (
            _NO_MERGE if self._one_at_a_time.any() else max([1, *map(len, vocabulary)])
        )

    def apply(self, words: Ragged) -> Ragged:
        """Apply the merges to all words. Each pass merges every occurrence of each word's lowest-ranked pair.

        In long words it also merges pairs whose rank is a local minimum, so the pass count does not grow with length.
        """
        symbols = words.values.astype(np.int32)
        word_ids = words.owners()
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            is_word_start = mark_run_starts(word_ids)
            can_merge = ranks != _NO_MERGE
            starts = np.flatnonzero(is_word_start)
            is_active = np.repeat(
                np.logical_or.reduceat(can_merge, starts),
                np.diff(starts, append=len(ranks)),
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))

            positions = np.flatnonzero(
                can_merge & (ranks == self._lowest_nearby(ranks, is_word_start))
            )
            # Pairs overlap in a run of one symbol. Merge alternate pairs from the left, once the first is eligible.
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            is_deferred = ranks[run_start - 1] == ranks[positions]
            is_deferred |= self._one_at_a_time[ranks[positions]] & ~mark_run_starts(
                word_ids[positions]
            )
            positions = positions[((positions - run_start) % 2 == 0) & ~is_deferred]
            symbols[positions] = self._results[ranks[positions]]
            is_active[positions + 1] = False

            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            word_ids = word_ids[active_positions]
            ranks = ranks[active_positions]
            merged_positions = np.searchsorted(active_positions, positions)
            stale_positions = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
            ranks[stale_positions] = self._rank_pairs(
                symbols, word_ids, stale_positions
            )

        symbols, word_ids = map(np.concatenate, zip(*finished))
        return Ragged(
            symbols[np.argsort(word_ids, kind="stable")],
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
        )

    def _lowest_nearby(
        self, ranks: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank over each position's block and the adjacent blocks of the same word."""
        is_block_start = is_word_start.copy()
        is_block_start[:: self._reach] = True
        starts = np.flatnonzero(is_block_start)
        min_ranks = np.minimum.reduceat(ranks, starts)
        continuation_blocks = np.flatnonzero(~is_word_start[starts])
        adjacent_min_ranks = np.minimum(
            min_ranks[continuation_blocks - 1], min_ranks[continuation_blocks]
        )
        for blocks in (continuation_blocks - 1, continuation_blocks):
            min_ranks[blocks] = np.minimum(min_ranks[blocks], adjacent_min_ranks)
        return np.repeat(min_ranks, np.diff(starts, append=len(ranks)))

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each position using binary search."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        key_indices = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[key_indices] == keys)
            & (next_positions > positions)
            & (word_ids[next_positions] == word_ids[positions])
        )
        return np.where(is_pair, self._ranks[key_indices], _NO_MERGE)


class _BpeModel:
    """Encodes pieces of text as ids. Added tokens map directly to their ids, and the words between them go through BPE."""

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(vocabulary, model["merges"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        preprocessor = Tokenizer.from_str(
            json.dumps(
                config | {"model": {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

        alphabet = {token[0] for token in vocabulary if token}
        # Token id of each character: row 0 within a word, row 1 at its end. The last column covers unknown characters.
        self._letter_ids = np.full(
            (2, max(map(ord, alphabet), default=0) + 2), -1, np.int32
        )
        for char in alphabet:
            self._letter_ids[:, ord(char)] = vocabulary.get(char, -1), vocabulary.get(
                char + suffix, -1
            )

    def __call__(self, pieces: list[str]) -> Ragged:
        units, offsets = [], [0]
        for piece in pieces:
            units.extend(self._units(piece))
            offsets.append(len(units))
        return self._merges.apply(self._symbols(units)).joined(np.array(offsets))

    def _units(self, piece: str) -> Iterator[str | int]:
        """Pre-tokenize a piece, yielding its words and the ids of its added tokens."""
        for index, part in enumerate(self._around_added.split(piece)):
            if index % 2:
                yield self._added[part]
            elif part := (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            ):
                pre_tokens = (
                    self._splitter.pre_tokenize_str(part)
                    if self._splitter is not None
                    else [(part, None)]
                )
                yield from (word for word, _ in pre_tokens if word)

    def _symbols(self, units: list[str | int]) -> Ragged:
        """Map each character to its token id, dropping out-of-vocabulary characters."""
        words = [unit if isinstance(unit, str) else " " for unit in units]
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).clip(
            max=self._letter_ids.shape[1] - 1
        )
        is_word_end = np.zeros(len(code_points), np.intp)
        is_word_end[offsets[1:] - 1] = 1
        symbols = self._letter_ids[is_word_end, code_points]
        added_indices = [
            index for index, unit in enumerate(units) if isinstance(unit, int)
        ]
        symbols[offsets[added_indices]] = [units[index] for index in added_indices]
        return _filter_values(Ragged(symbols, offsets), symbols >= 0)


class _Decoder:
    """Decodes id sequences by joining their tokens with spaces, or as raw bytes for a byte-level tokenizer."""

    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._is_byte_level = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._is_byte_level else str.encode
        token_ids = range(max(id_to_token, default=0) + 2)
        self._tokens = pa.array(
            [to_bytes(id_to_token.get(token_id, "")) for token_id in token_ids],
            pa.binary(),
        )
        self._is_known = np.array([token_id in id_to_token for token_id in token_ids])

    def __call__(self, ids: Ragged) -> pa.Array:
        ids = _filter_values(
            ids, self._is_known[ids.values.clip(-1, len(self._is_known) - 1)]
        )
        tokens = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self._tokens.take(ids.values)
        )
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _filter_values(sequences: Ragged, mask: np.ndarray) -> Ragged:
    return (
        sequences
        if mask.all()
        else Ragged(sequences.values[mask], lengths_to_offsets(mask)[sequences.offsets])
    )


@lru_cache(maxsize=1)
def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes represent themselves; the rest use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _token_to_bytes(token: str) -> bytes:
    alphabet = _build_byte_alphabet()
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer: str) -> PieceEncoder:
    config = json.loads(tokenizer)
    return PieceEncoder(_BpeModel(config), config)


@lru_cache(maxsize=1)
def _load_decoder(tokenizer: str) -> _Decoder:
    return _Decoder(json.loads(tokenizer))


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    added_tokens = config["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"Tokenizers with these features are not supported: {', '.join(unsupported)}"
        )
