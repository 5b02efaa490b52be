"""Test that sequence packing preserves every document's tokens and chooses minimum-cost split points."""

import random
import zlib
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import packing, queries, tokens
from paysieve.llm.packing import PackingConfig
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_text_batch, documents

TRICKY_TEXTS = [
    "It's\tO'Neil's",
    "é ́x",
    "ΟΔΟΣ Σ",
    "a<|endoftext|>b",
    "   \u0085 x\x1fy",
    "1,250.5",
]
TRICKY_TEXTS += [
    "J\u030c It's. A. . ,x, 5. a..",
    "<|ENDOFTEXT|> <|endoftext|>.",
    "a \x01 b\x01",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "_POOL_IDS", 200)
    path = Path(queries.tokenizer_file()).with_name(name)
    rng = random.Random(9)
    encoder = tokens.Encoder(path.read_text())
    reference = Tokenizer.from_file(str(path))
    for _ in range(30):
        texts = rng.sample(TRICKY_TEXTS + EDGE_CASE_TEXTS, rng.randint(1, 5))
        ids, offsets = encoder.encode(make_text_batch(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            encode_text(reference, text) for text in texts
        ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 12])),
        min_size=1,
        max_size=9,
    )
)
def test_choose_cuts_minimizes_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    interior = positions[1:-1]
    candidates = (
        [0, *subset, positions[-1]]
        for size in range(len(interior) + 1)
        for subset in combinations(interior, size)
    )
    assert compute_cost(
        packing.choose_cuts(positions, list(penalties.values()), 10)
    ) == min(map(compute_cost, candidates))


def test_packed_sequences_contain_all_documents_in_order(spark, tokenizer):
    rng = random.Random(10)
    config = PackingConfig(end_id=2, sequence_tokens=256, sentence_penalty=4)
    texts = [
        " ".join("word " * rng.randrange(12) + "end." for _ in range(rng.randrange(60)))
        for _ in range(150)
    ]
    rows = [*enumerate(texts + TRICKY_TEXTS, -20), *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, clashing=["range", "offset"])
    pieces_df = packing.pack(
        docs_df, queries.tokenizer_file(), config, range_bytes=40_000
    ).cache()

    reconstructed_docs = []
    tokens_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        if piece.start == 0:
            reconstructed_docs.append((piece.doc_id, piece.doc_tokens, []))
        document = reconstructed_docs[-1][2]
        sequence = tokens_by_sequence[piece.sequence_id]
        assert (piece.start, piece.offset, piece.length) == (
            len(document),
            len(sequence),
            len(ids),
        )
        document += ids
        sequence += ids
        if piece.doc_id in range(-20, 130):
            assert ids[-1] in (2, tokenizer.token_to_id(".</w>"))
    docs_with_eos = [
        (doc_id, [*encode_text(tokenizer, text), 2]) for doc_id, text in rows
    ]
    assert_same_rows(
        reconstructed_docs, [(doc_id, len(ids), ids) for doc_id, ids in docs_with_eos]
    )
    assert [row[0] for row in reconstructed_docs] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert len({sequence_id >> 32 for sequence_id in tokens_by_sequence}) > 2

    for sequence in packing.assemble_sequences(
        pieces_df, config, padding_id=1
    ).collect():
        assert (
            np.frombuffer(sequence.token_ids, "<u4").tolist()
            == (tokens_by_sequence[sequence.sequence_id] + [1] * 256)[:256]
        )
        assert sum(sequence.piece_lengths) <= 256
    repacked_df = packing.pack(
        docs_df.repartition(2), queries.tokenizer_file(), config, range_bytes=40_000
    )
    assert repacked_df.exceptAll(pieces_df).isEmpty()
    pieces_df.unpersist()


def test_handles_empty_input(spark):
    assert packing.pack(
        documents(spark, []), queries.tokenizer_file(), PackingConfig(end_id=2)
    ).isEmpty()


def test_job_has_low_padding_overhead_and_valid_checksums(spark, small_dir, tokenizer):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 2], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        zlib.crc32(tokens_by_doc[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.01 * total_tokens / 4096 + 1
    )
