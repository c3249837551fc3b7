"""Test trie lookups against brute force, and Viterbi encoding and decoding against the `sentencepiece` library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hazledger.llm import queries
from hazledger.llm.double_array import DoubleArrayTrie
from hazledger.llm.pretokens import get_tokenizer_path
from hazledger.llm.unigram import decode_documents, encode_documents, load_model
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_rows

TOKENIZER_PATH = get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return load_model(TOKENIZER_PATH)


def write_unigram_model(output_dir, proto):
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (output_dir / "unigram.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "unigram.model")


def test_trie_prefix_search_matches_brute_force():
    rng = random.Random(1)
    keys = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))): value
        for value in range(600)
    }
    text = bytes(rng.choices(b"\x00abc\xff", k=500))
    matches = DoubleArrayTrie.build(keys).prefixes(
        np.frombuffer(text, np.uint8), np.arange(490), np.full(490, 492)
    )
    spans = [(start, end) for start in range(490) for end in range(start + 1, 493)]
    assert_rows_equal(
        matches.T.tolist(),
        [
            (start, end, keys[text[start:end]])
            for start, end in spans
            if text[start:end] in keys
        ],
    )


@pytest.mark.parametrize("spanning", [[], ["a▁b", "b▁"]])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_small_unigram_model_with_ties_and_unknowns_matches_sentencepiece(
    tmp_path, spanning, squeezes_spaces
):
    rng, proto = random.Random(2), ModelProto()
    proto.normalizer_spec.remove_extra_whitespaces = squeezes_spaces
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in [
        "▁",
        "▁▁",
        "a",
        "b",
        "aa",
        "ab",
        "ba",
        "aba",
        "▁a",
        "▁ab",
        "bé",
        "éé",
        *spanning,
    ]:
        proto.pieces.add(piece=piece, score=-rng.randint(1, 4))
    path = write_unigram_model(tmp_path, proto)
    texts = ["".join(rng.choices("aaabbé ?", k=n % 25)) for n in range(1000)]
    assert load_model(path).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_full_vocabulary_matches_sentencepiece_in_unigram_mode(
    model, sample_dir, tmp_path
):
    proto = ModelProto.FromString(Path(TOKENIZER_PATH).read_bytes())
    # Round scores to multiples of 1/32 so that sums are exact, even in the single precision sentencepiece uses.
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = round(score * 32) / 32 if piece.type == piece.NORMAL else 0
    path = write_unigram_model(tmp_path, proto)
    texts = [text for _, text, _ in read_sample_rows(sample_dir)] + [
        "  a\n😀\U00020000  b "
    ]
    assert load_model(path).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_out_of_vocabulary_character_uses_byte_fallback(model):
    (ids,) = model.encode(pa.array(["the\n\U00020000"])).to_pylist()
    pieces = SentencePieceProcessor(model_file=TOKENIZER_PATH).id_to_piece(ids)
    assert pieces == ["▁the", "<0x0A>", "<0xF0>", "<0xA0>", "<0x80>", "<0x80>"]


def test_decodes_sentencepiece_ids(model, sample_dir):
    texts = [text for _, text, _ in read_sample_rows(sample_dir)]
    ids = SentencePieceProcessor(model_file=TOKENIZER_PATH).encode(
        texts, add_bos=True, add_eos=True
    )
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), model)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in encoded_df.collect()
    )
    assert_rows_equal(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS],
    )


def test_invalid_ids_decode_to_placeholders(spark, model):
    rows = [(1, None), (2, [-1, None, 10**6]), (3, [int(model.byte_ids[0xC3])])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, "⁇  ⁇  ⁇ "), (3, "�")])


def test_empty_table(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_sentencepiece_decodes_query_result(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    decoded = [
        (row.doc_id, processor.decode(row.token_ids))
        for row in queries.sentence_pieces(spark, sample_dir).collect()
    ]
    assert_rows_equal(decoded, [row[:2] for row in read_sample_rows(sample_dir)])
