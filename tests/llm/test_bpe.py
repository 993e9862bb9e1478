"""Test byte-pair encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.llm import queries
from addressflow.llm.arrays import bytes_of
from addressflow.llm.bpe import BpeCodec, word_counts
from addressflow.llm.lexicon import Lexicon, compile_lexicon
from addressflow.llm.tokenizer import LibraryEncoder, TokenizerFile
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_clashing_columns,
)

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
WHITESPACE_TEXTS = st.lists(
    st.sampled_from(
        [*"   \n\t\x1c\x85\xa0\u2003\u3000aàÅж漢1!", "'s", "<|endoftext|>"]
    ),
    max_size=12,
).map("".join)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, LOSSLESS_TOKENIZER_FILE])
def any_tokenizer(request):
    return TokenizerFile.read(request.param)


def reference_encode(tokenizer, text):
    ids = tokenizer.library.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.library.decode(ids, skip_special_tokens=False)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


def build_lexicon(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries.items()))
    return Lexicon(tmp_path / "lexicon")


def test_query_digests_match_reference_tokenizer(spark, data_dir, tokenizer):
    expected = []
    for doc_id, text in read_sample_texts(data_dir).items():
        n_tokens, ids, decoded = reference_encode(tokenizer, text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((doc_id, n_tokens, *digests))
    assert rows_of(queries.bpe_round_trip(spark, data_dir)) == expected


@pytest.mark.parametrize("n_words", [0, 50, 100_000])
def test_token_ids_are_independent_of_lexicon_size(spark, rng, tokenizer, n_words):
    code_points = [cp for cp in range(0x3000) if cp < 0x600 or cp % 7 == 0]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000, "ol"),
        prose(rng, 300, "zh"),
        "".join(map(chr, code_points)),
    ]
    texts += [" ".join(f"{chr(cp)} a{chr(cp)}. {chr(cp)}b" for cp in code_points)]
    texts += [prose(rng, 400, "ol").translate(dict.fromkeys(b" ,.\n"))]
    docs = documents(spark, texts)
    codec = BpeCodec.fit(docs, tokenizer, n_words)
    expected = [
        (doc_id, *reference_encode(tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]
    assert rows_of(codec.round_trip(docs)) == expected
    assert rows_of(codec.decode(codec.encode(docs))) == [
        (row[0], row[3]) for row in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        WHITESPACE_TEXTS | st.text() | st.text("aÉ's. \n1<|>ß́ "), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(any_tokenizer, texts):
    ids, offsets = LibraryEncoder(any_tokenizer).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
    assert actual == [reference_encode(any_tokenizer, text)[1] for text in texts]


def test_lexicon_lookup_returns_ids_only_for_known_words(tmp_path, rng):
    words = [
        bytes(word) for size in range(1, 7) for word in product(b"ab\xff", repeat=size)
    ]
    entries = {
        w: tuple(rng.choices(range(3), k=rng.randint(1, 4)))
        for w in rng.sample(words, 400)
    }
    ids, word_indices = build_lexicon(tmp_path, entries).look_up(
        *bytes_of(pa.array(words))
    )
    for index, word in enumerate(words):
        assert tuple(ids[word_indices == index]) == entries.get(word, ())


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: start, four shared by both stems, "i", "in", "e", one shared by both suffixes, end.
    assert build_lexicon(tmp_path, entries).n_states == 10


def test_word_counts_use_tokenizer_word_boundaries(spark, tokenizer):
    counts_df = word_counts(
        documents(spark, ["Tea, TEA!", "tea's 22", None]), tokenizer
    )
    assert rows_of(counts_df) == [
        (b"!", 1),
        (b"'s", 1),
        (b",", 1),
        (b"2", 2),
        (b"tea", 3),
    ]


def test_handles_duplicates_nulls_column_collisions_and_empty_input(spark, tokenizer):
    rows = [(1, "tea"), (1, "tea"), (None, None)]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "ids", "coded", "n_tokens"
    )
    codec = BpeCodec.fit(docs.limit(0), tokenizer)
    assert rows_of(codec.encode(docs), "doc_id", "n_tokens") == [
        (None, 0),
        (1, 1),
        (1, 1),
    ]
    assert rows_of(codec.decode(frame(spark, "doc_id BIGINT, ids BINARY", [(1,)]))) == [
        (1, "")
    ]
    assert rows_of(codec.round_trip(docs.limit(0))) == []


def test_whitespace_preserving_tokenizer_round_trips_losslessly(spark, rng):
    lossless_tokenizer = TokenizerFile.read(LOSSLESS_TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000, "ol"),
        prose(rng, 300, "zh"),
        "  if x:\n\t  Go  on \n",
    ]
    docs = documents(spark, texts)
    actual = rows_of(BpeCodec.fit(docs, lossless_tokenizer, 500).round_trip(docs))
    assert actual == [
        (doc_id, *reference_encode(lossless_tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]
    assert [decoded for *_, decoded in actual] == [text or "" for text in texts]


def test_unsupported_tokenizer_is_rejected_by_codec_but_works_with_library_encoder(
    spark,
):
    definition = json.loads(TokenizerFile.read(LOSSLESS_TOKENIZER_FILE).definition)
    nfkc_tokenizer = TokenizerFile(
        json.dumps(definition | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="merges within words"):
        BpeCodec(spark, nfkc_tokenizer, [])
    ids, _ = LibraryEncoder(nfkc_tokenizer).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert ids.tobytes() == b"".join(
        reference_encode(nfkc_tokenizer, text)[1] for text in EDGE_CASE_TEXTS
    )
