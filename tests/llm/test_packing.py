from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askhouse.llm.packing import (
    assemble_sequences,
    balance_sequences,
    tokenize_and_chunk,
    pack_chunks,
    vocabulary_path,
)
from askhouse.llm.queries import VOCABULARY, packing_manifest
from askhouse.llm.tokenization import Encoder
from tests.llm.corpus import documents, prose, read_column, with_clashing_columns
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x1c\xa0\u0301Σİ1.,!", "'s", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(VOCABULARY)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = vocabulary_path(request.param).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.goes_by_word == (request.param == VOCABULARY)
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(TEXTS)
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(
    st.lists(st.integers(1, 16), max_size=40).map(
        lambda sizes: sorted(sizes, reverse=True)
    )
)
def test_balance_sequences_matches_brute_force(lengths):
    expected, pending, num_sequences = {}, list(enumerate(lengths)), 0
    while pending:
        bins = [[] for _ in range(-(-sum(length for _, length in pending) // 16))]
        for chunk_id, length in pending:
            if candidates := [
                i for i, sizes in enumerate(bins) if sum(sizes) + length <= 16
            ]:
                best_bin = min(
                    candidates, key=lambda i: sum(n + n * n / 4 for n in bins[i])
                )
                expected[chunk_id] = num_sequences + best_bin, sum(bins[best_bin])
                bins[best_bin].append(length)
        pending = [
            (chunk_id, length)
            for chunk_id, length in pending
            if chunk_id not in expected
        ]
        num_sequences += len(bins)
    assert dict(enumerate(zip(*balance_sequences(lengths, 16, 1 / 4)))) == expected


def test_sample_manifest_covers_every_token_with_little_padding(spark, site, token_ids):
    texts = read_column(site, "documents", "text")
    tokens_by_doc = {
        id_: np.array(token_ids(text), "<u4") for id_, text in texts.items()
    }
    manifest = packing_manifest(spark, site)
    expected_chunks = [
        (id_, start, len(chunk), crc32(chunk), len(tokens))
        for id_, tokens in tokens_by_doc.items()
        for start in range(0, len(tokens), 4096)
        for chunk in [tokens[start : start + 4096]]
    ]
    assert_rows_equal(manifest.drop("sequence_id", "offset"), expected_chunks)
    sequence_lengths = Counter()
    for chunk in manifest.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_packing(spark, token_ids):
    rng = Random(1)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, prose(rng, 5000)),
        *[(5, "a repeat")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    chunks = tokenize_and_chunk(docs, vocabulary_path(VOCABULARY), 2, 64)
    packed = pack_chunks(with_clashing_columns(chunks), 64, pool_size=50)
    sequences = {id_: ids for id_, ids, _ in assemble_sequences(packed).collect()}
    restored = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        restored[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored == {
        id_: token_ids(text) * rows.count((id_, text)) for id_, text in rows
    }


def test_duplicate_chunks_are_distributed_across_pools(spark, as_if_large):
    chunks = spark.range(1000).selectExpr("7L AS doc_id", "0L AS start", "4L AS length")
    packed = pack_chunks(chunks, 8, pool_size=100)
    assert packed.distinct().count() == 1000
    assert packed.selectExpr("sequence_id % 10").distinct().count() == 10


def test_empty_input(spark):
    chunks = tokenize_and_chunk(
        documents(spark, []), vocabulary_path(VOCABULARY), 2, 64
    )
    assert_rows_equal(pack_chunks(chunks, 64), [])
