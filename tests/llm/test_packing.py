import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placewise.llm import queries
from placewise.llm.packing import Packer, assemble_sequences, pack_documents
from placewise.llm.queries import PACKING_TOKENIZER_FILE, tokenizer_file
from placewise.llm.tokenizing import TextEncoder
from placewise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(pieces) -> list[int]:
    """Return token counts per sequence from ``(sequence, offset, length)``, asserting contiguity."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == end_offsets[sequence] and length > 0
        end_offsets[sequence] += length
    return list(end_offsets.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_packs_every_token_once_into_fewest_sequences(lengths):
    placements = Packer(capacity=20, attention_parity=10).assign(lengths)
    sizes = get_sequence_lengths((p.sequence, p.offset, p.length) for p in placements)
    assert max(sizes) <= 20 and len(sizes) == math.ceil(sum(lengths) / 20)
    assert (
        get_sequence_lengths((p.piece, p.skipped, p.length) for p in placements)
        == lengths
    )


def test_assigns_pieces_by_lowest_cost_not_most_free_space():
    placements = Packer(capacity=16, attention_parity=1).assign([2, 4, 4, 4, 10])
    actual = [(p.sequence, p.piece) for p in placements]
    assert actual == [(0, 4), (1, 1), (1, 2), (1, 3), (1, 0)]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer.to_str(), max_words=30)
    fragments = st.sampled_from([*"aB1 '.\ń Σé世", "'s", "<|endoftext|>"])

    @settings(deadline=None)
    @given(st.lists(st.text() | st.lists(fragments).map("".join)))
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
        ] == expected

    assert_matches_tokenizer()


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, ids_of):
    rows = EDGE_CASE_DOCUMENTS + [(n, generate_text(n, 10 * n)) for n in range(40)]
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER_FILE)
    packer = Packer(capacity=256)
    pieces = pack_documents(
        create_documents_df(spark, rows), tokenizer_path, 2, packer, pool_bytes=150_000
    ).collect()
    tokens = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]
    encoded = [(n, ids_of(text)) for n, text in rows]
    assert to_multiset(tokens) == to_multiset(
        [
            (n, len(ids), *indexed_token)
            for n, ids in encoded
            for indexed_token in enumerate(ids)
        ]
    )
    sizes = get_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sizes) == 256 and len(sizes) <= sum(sizes) / 256 + 3
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path, 2).collect()
        == []
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [200, 60_000]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), 1.0, np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    schema = "sequence_id long, offset long, length long, cost double, ids binary"
    sequences = sorted(
        assemble_sequences(create_small_dataframe(spark, rows, schema), 9, 8).collect()
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths) for row in sequences
    ]
    assert actual == [([200, 60_000, 7, 9, 9, 9, 9, 9], [2, 1]), ([1, 2, 3, 4], [4])]


def test_piece_checksums_match_on_sample_corpus(spark, small_dir, ids_of):
    documents = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    token_ids = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in documents}
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert get_sequence_lengths(piece[:3] for piece in pieces) == [
        len(tokens) for tokens in token_ids.values()
    ]
    sizes = get_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sizes) == 4096 and len(sizes) == math.ceil(sum(sizes) / 4096)
