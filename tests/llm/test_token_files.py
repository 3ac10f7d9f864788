import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import dac
from tallyhouse.llm.pieces import get_tokenizer_path
from tallyhouse.llm.queries import BYTE_TOKENIZER, token_file_contents
from tallyhouse.llm.token_files import read_token_files, tokens_at, write_token_files
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.llm.test_bpe import generate_fuzz_texts
from tests.support import rows


def reference_tokenize(texts):
    """Return each text's token ids, with the EOS id appended, and the start offsets of the texts."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    return sequences, list(accumulate(map(len, sequences), initial=0))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_dac_round_trip(numbers):
    content = b"skip" + dac.encode(np.array(numbers, np.int64))
    codes = dac.Codes(lambda offset, length: content[offset : offset + length], 4)
    assert codes.decode().tolist() == list(codes) == numbers


def test_dac_compresses_skewed_values_and_random_access_reads_few_bytes():
    numbers = np.random.default_rng(0).zipf(1.3, 100_000).clip(max=50_000)
    content, read_sizes = dac.encode(numbers), []

    def read_range(offset, length):
        read_sizes.append(length)
        return content[offset : offset + length]

    codes = dac.Codes(read_range)
    num_levels = len(dac.find_optimal_widths(numbers.astype(np.uint32)))
    assert num_levels > 2 and len(content) < len(numbers)
    for index in (
        0,
        511,
        512,
        513,
        int(numbers.argmax()),
        99_999,
        *range(700, 100_000, 997),
    ):
        read_sizes.clear()
        assert codes[index] == numbers[index]
        assert sum(read_sizes) <= 72 * num_levels


def test_rejects_non_dac_files():
    with pytest.raises(ValueError, match="no directly addressable codes"):
        dac.Codes(lambda offset, length: bytes(length))


def test_sample_corpus(spark, data_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    sequences, offsets = reference_tokenize(map(sample_texts.get, doc_ids))
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in sequences)
    assert rows(token_file_contents(spark, data_dir)) == list(
        zip(doc_ids, offsets, map(len, sequences), checksums)
    )


def test_edge_case_rows_across_multiple_files_and_blocks(spark, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 150_000)),
        *generate_fuzz_texts(2000),
    ]
    sorted_rows = [
        *((i - 5, text) for i, text in enumerate(texts)),
        (2**40, "a"),
        (2**40, "b"),
        (None, "last"),
    ]
    docs = with_clashing_columns(
        documents(spark, reversed(sorted_rows)), "ids", "start", "part"
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), end_id=2, block_bytes=3000
    )

    sequences, offsets = reference_tokenize(text for _, text in sorted_rows)
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert len(list(output_dir.glob("*.dac"))) > 1
    assert [(row.doc_id, row.start) for row in actual] == [
        (doc_id, offset) for (doc_id, _), offset in zip(sorted_rows, offsets)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == sequences

    tokens = list(chain.from_iterable(sequences))
    valid_positions = [0, 0, *range(1, len(tokens) - 1, 1009), len(tokens) - 1]
    positions_df = literal_table(
        spark,
        [(pos,) for pos in (*valid_positions, -1, None, len(tokens))],
        "position bigint",
    )
    assert rows(tokens_at(positions_df, output_dir)) == [
        (pos, tokens[pos]) for pos in valid_positions
    ]


def test_skewed_null_ids_are_written_by_multiple_tasks_sorted_by_text(
    spark, tmp_path, as_if_large
):
    texts = [" ".join(generate_words(seed, 20)) for seed in range(300)]
    write_token_files(
        documents(spark, [(None, text) for text in texts]),
        tmp_path,
        get_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in rows(read_token_files(spark, tmp_path), "start", "ids")
    ]
    assert (
        actual == reference_tokenize(sorted(texts))[0]
        and len(list(tmp_path.glob("*.dac"))) == 8
    )


def test_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path, get_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert rows(read_token_files(spark, tmp_path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), tmp_path, get_tokenizer_path(BYTE_TOKENIZER), end_id=2
        )
