"""Tests for tokenization and sequence packing, using whole-text tokenization as the reference."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    read_ids_and_texts,
    reference_token_ids,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, rows
from voltscout.llm import jobs, packing
from voltscout.llm.texts import TextBlock
from voltscout.llm.tokenizing import Encoder

FRAGMENTS = [
    *"  \n\t\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x85\x1c\x00é😀1.",
    "'s",
    "the",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(5000)
    ]
    texts += [f" {letter * size}" for letter in "aÀí×\x00" for size in range(40)]
    encoder = Encoder(spark, tokenizer_path(name))
    # On the second pass, most words are served from the cache.
    for _ in range(2):
        ids, counts = encoder.encode(TextBlock([text.encode() for text in texts]))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize(
    ("length", "run_bytes"), [(64, 300), (1000, 1), (1024, packing.RUN_BYTES)]
)
def test_packed_sequences_round_trip_all_documents(spark, encoder, length, run_bytes):
    rng = random.Random(length)
    data = [
        *EDGE_CASE_DOCS,
        *((n, generate_text(rng, rng.randrange(90))) for n in range(80)),
        (99, generate_text(rng, 50_000)),
    ]
    packed_df = packing.pack(
        documents(spark, data, 5), encoder, length, pad_id=7, run_bytes=run_bytes
    )
    sequences = rows(packed_df.orderBy("sequence_id"))
    assert [sequence[:2] for sequence in sequences[:-1]] == [
        (n, length) for n in range(len(sequences) - 1)
    ]

    unpacked = []
    for _, n_tokens, ids, pieces in sequences:
        ids, position = np.frombuffer(ids, "<u4").tolist(), 0
        for offset, size, doc_id, start, doc_tokens in pieces:
            if start == 0:
                unpacked.append((doc_id, doc_tokens, []))
            assert (offset, doc_id, start) == (
                position,
                unpacked[-1][0],
                len(unpacked[-1][2]),
            )
            unpacked[-1][2].extend(ids[offset : (position := offset + size)])
        assert position == n_tokens and set(ids[position:]) <= {7}
    expected = zip(data, reference_token_ids(text for _, text in data))
    assert_same_rows(
        unpacked, [(doc_id, len(ids) + 1, [*ids, 0]) for (doc_id, _), ids in expected]
    )


@pytest.mark.parametrize(
    ("tokens", "stored"), [(3, [8]), (4, [4]), (16, [8, 8]), (9, [8, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, encoder, tokens, stored
):
    packed_df = packing.pack(
        documents(spark, [(n, "") for n in range(tokens)]), encoder, 8
    )
    assert [len(row.ids) // 4 for row in sorted(packed_df.collect())] == stored


def test_packed_pieces_job_checksums_each_piece(spark, small_dir, empty_corpus_dir):
    texts = dict(read_ids_and_texts(small_dir))
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 0], "<u4")
        for doc_id, token_ids in zip(texts, reference_token_ids(texts.values()))
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    assert jobs.packed_pieces(spark, empty_corpus_dir).collect() == []
