import json
import random
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.bpe import MergeTable, decode_ids, encode_texts
from tallyhouse.llm.pieces import (
    PieceEncoder,
    can_split_at_word_boundaries,
    get_tokenizer_path,
)
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
)
from tests.support import rows


def generate_fuzz_texts(count):
    """Generate random strings that mix whitespace, Unicode characters, punctuation and special tokens."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0  　́‍",
        *"aZé1²ΣİЖ語🙂'.<|",
        "  ",
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def reference_tokenize(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [
        (index, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for index, ids in enumerate(encoded)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True), st.lists(st.text("ab", max_size=20), max_size=8)
)
def test_shuffled_merges_match_reference_tokenizer(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(8):
        merges.append((rng.choice(tokens), rng.choice(tokens)))
        tokens.append("".join(merges[-1]))
    rng.shuffle(merges)
    vocabulary = {
        token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))
    }
    symbols = np.array([vocabulary[char] for char in "".join(words)], int)
    merged = MergeTable(vocabulary, merges).apply(
        Ragged(symbols, lengths_to_offsets(np.array(list(map(len, words)), int)))
    )
    model = models.BPE(vocabulary, merges)
    assert [ids.tolist() for ids in merged] == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_distant_merges_in_long_words_match_reference_tokenizer(rng):
    vocabulary, merges = {"a": 0, "b": 1, "c": 2}, []
    for _ in range(12):
        pair = tuple(rng.choices(list(vocabulary), k=2))
        if len(token := "".join(pair)) <= 5 and token not in vocabulary:
            vocabulary[token] = len(vocabulary)
            merges.append(pair)
    runs = [token * repeats for token in vocabulary for repeats in (1, 1, 2, 3, 17)]
    words = ["".join(rng.choices(runs, k=count)) for count in (1, 30, 0, 2, 60)]
    symbols = np.array([vocabulary[char] for char in "".join(words)])
    merged = MergeTable(vocabulary, merges).apply(
        Ragged(symbols, lengths_to_offsets(np.array(list(map(len, words)))))
    )
    model = models.BPE(vocabulary, merges)
    assert [ids.tolist() for ids in merged] == [
        [token.id for token in model.tokenize(word)] for word in words
    ]


def test_long_word_needs_far_fewer_merge_passes_than_distinct_tokens():
    model = json.loads(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )["model"]
    symbols = np.array(
        [model["vocab"][char] for char in "".join(generate_words(3, 40_000))]
    )
    merge_table = MergeTable(model["vocab"], model["merges"])
    with patch.object(
        merge_table, "_rank_pairs", wraps=merge_table._rank_pairs
    ) as rank_pairs_spy:
        merged = merge_table.apply(Ragged(symbols, np.array([0, len(symbols)])))
    assert rank_pairs_spy.call_count < 200 and len(np.unique(merged.values)) > 1000


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, name):
    path = get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        " ".join(generate_words(1, 50_000)),
        "".join(generate_words(2, 5000)),
        "a" * 30_001,
    ]
    result_df = decode_ids(encode_texts(documents(spark, enumerate(texts)), path), path)
    assert can_split_at_word_boundaries(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )
    assert rows(result_df) == reference_tokenize(path, texts)
    assert "Exchange" not in get_executed_plan(result_df)


def test_cache_collisions_and_overflow_do_not_change_encoding():
    def encode_code_points(pieces):
        cache_misses.extend(pieces)
        lengths = np.array(list(map(len, pieces)))
        return Ragged(
            np.array(list(map(ord, "".join(pieces))), np.int32),
            lengths_to_offsets(lengths),
        )

    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    cache_misses = []
    encoder = PieceEncoder(encode_code_points, config, memo_entries=16)
    for text in ["a b, b. b", "a b,", *generate_fuzz_texts(500), "x" * 1000, ""]:
        assert encoder(pa.array([text]))[0].tolist() == list(map(ord, text))
        assert text != "a b," or cache_misses == ["a", " b", ",", "."]


def test_sample_corpus_matches_reference(spark, data_dir, sample_texts):
    expected = reference_tokenize(
        get_tokenizer_path(WORD_TOKENIZER), sample_texts.values()
    )
    assert rows(bpe_round_trip(spark, data_dir)) == sorted(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (_, ids, text) in zip(sample_texts, expected)
    )


def test_texts_are_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    path = str(tmp_path / "spaces.json")
    Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    ).save(path)
    texts = ["a a", "a ?a a", "?", ""]
    assert rows(
        decode_ids(encode_texts(documents(spark, enumerate(texts)), path), path)
    ) == reference_tokenize(path, texts)


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"?": 0}, [], unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "unknown.json"))
    with pytest.raises(ValueError, match="unk_token"):
        encode_texts(documents(spark, []), path)


def test_handles_edge_case_rows(spark):
    path = get_tokenizer_path(WORD_TOKENIZER)
    docs_df = with_clashing_columns(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), "ids", "decoded"
    )
    assert rows(encode_texts(docs_df, path)) == [(None, [320]), (1, [320]), (1, [320])]
    ids_df = literal_table(
        spark,
        [(1, None), (2, [320, None, -4, 10**6, 49407])],
        "doc_id int, ids array<bigint>",
    )
    decoded_df = decode_ids(with_clashing_columns(ids_df, "decoded"), path)
    assert rows(decoded_df, "doc_id", "decoded") == [
        (1, ""),
        (2, "a</w> <|endoftext|>"),
    ]
    assert rows(decode_ids(encode_texts(documents(spark, []), path), path)) == []
