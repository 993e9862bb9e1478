"""Round-trip tests for the token store and brute-force checks of its Huffman coding."""

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from addressflow.llm import queries
from addressflow.llm.arrays import lengths_to_offsets
from addressflow.llm.huffman import CanonicalCode, code_lengths
from addressflow.llm.token_store import read_token_store, write_token_store
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_clashing_columns,
)


def reference_token_stream(tokenizer, rows, end_id):
    start, stream = 0, []
    for doc_id, text in rows:
        ids = [
            *tokenizer.library.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        stream.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return stream


def test_token_store_query_matches_library_encoding(spark, data_dir, tokenizer):
    stream = reference_token_stream(tokenizer, read_sample_texts(data_dir).items(), 2)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stream]
    assert rows_of(queries.token_store(spark, data_dir)) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, rng, tokenizer, tmp_path, end_id
):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    rows += [(2**40, prose(rng, 60_000))]
    docs_df = frame(spark, DOCUMENTS, rng.sample(rows, len(rows)))
    docs_df = with_clashing_columns(docs_df, "ids", "shard", "start")
    write_token_store(
        docs_df, tokenizer, str(tmp_path), end_id, max_code_bits=9, block_size=16
    )
    expected = reference_token_stream(tokenizer, rows, end_id)
    assert rows_of(read_token_store(spark, str(tmp_path))) == expected
    assert (
        rows_of(read_token_store(spark, str(tmp_path), "doc_id = 50"))
        == expected[-3:-1]
    )
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_ids == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_round_trips_and_overwrite_fails(spark, tokenizer, tmp_path, texts):
    write_token_store(documents(spark, texts), tokenizer, str(tmp_path), 2)
    expected = reference_token_stream(tokenizer, enumerate(texts), 2)
    assert rows_of(read_token_store(spark, str(tmp_path))) == expected
    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(documents(spark, texts), tokenizer, str(tmp_path), 2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_codes = [
        code for code in candidates if sum(2.0**-length for length in code) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_codes
    assert np.dot(lengths[1:], counts) == min(np.dot(valid_codes, counts))


def test_codes_are_canonical():
    code = CanonicalCode(np.array([2, 1, 3, 3]), block_size=2)
    (data, offsets), (checkpoints, _) = code.encode(
        np.array([0, 1, 2, 3]), np.array([0, 4])
    )
    assert data[: offsets[-1]].tolist() == [0b10_0_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


def test_blocks_decode_independently():
    counts = 2 ** np.arange(40)
    code = CanonicalCode(code_lengths(counts, 24), block_size=10)
    symbols = np.random.default_rng(0).integers(0, 40, 1_000)
    (data, _), (checkpoints, _) = code.encode(symbols, lengths_to_offsets([1_000]))
    data[: checkpoints[37] // 8] = 0
    block = code.decode_blocks(data, checkpoints[37:38], np.array([10]))
    assert code.lengths.max() == 24 and block.tolist() == symbols[370:380].tolist()
