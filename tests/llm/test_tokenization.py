import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm import piece_model, queries, tokenization
from tests.llm.support import prose, read_table_rows, table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 47 + "x",
    "▁ a▁▁",
    "<s> <0x41>",
    "a\x00\r\n\t😀𠀀龘",
    "=" * 99,
]


class TokenizerPair:
    """The same model loaded by both the SentencePiece library and this package, for comparison."""

    def __init__(self, content):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.model = piece_model.parse_model(content)
        self.encoder = tokenization.Encoder(self.model)
        self.decoder = tokenization.Decoder(self.model)

    def assert_agree(self, texts):
        batch_ids = self.encoder(texts)
        assert batch_ids.to_pylist() == [self.library.encode(text) for text in texts]
        assert self.decoder(batch_ids) == [
            self.library.decode(ids) for ids in batch_ids.to_pylist()
        ]


@pytest.fixture(scope="module")
def bpe():
    return TokenizerPair(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )


def make_unigram_model_file(last_piece_type=piece_model.NORMAL, n_scores=576):
    """Serialize a synthetic unigram model with the standard NFKC normalizer and no byte fallback."""

    def serialize_piece(text, score, piece_type):
        payload = b"\x0a%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(payload), payload)

    rng = random.Random(0)
    vocab = {"".join(rng.choices("abcfié", k=rng.randint(1, 4))) for _ in range(300)}
    vocab = sorted(vocab | {f"▁{text}" for text in vocab if len(text) < 3} | {"▁"})
    pieces = [
        serialize_piece(b"<unk>", 0, piece_model.UNKNOWN),
        serialize_piece(b"<s>", 0, piece_model.CONTROL),
    ]
    pieces += [
        serialize_piece(text.encode(), -rng.randrange(64, 64 + n_scores) / 64, 1)
        for text in vocab
    ]
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return b"".join(
        [
            *pieces,
            serialize_piece(b"zz", -1, last_piece_type),
            normalizer.serialized_model_proto(),
        ]
    )


any_text = st.text(max_size=40) | st.text(" aeinrst\n-.▁é中", max_size=60)


@settings(max_examples=150, deadline=None)
@given(st.lists(any_text, min_size=1, max_size=5))
def test_arbitrary_text_matches_sentencepiece(bpe, texts):
    bpe.assert_agree(texts)


def test_edge_cases_and_concatenated_pieces_match_sentencepiece(bpe):
    rng = random.Random(0)
    pieces = [piece.text for piece in bpe.model.pieces[259:]]
    concatenated = [
        "".join(rng.choices(pieces[:size], k=5_000)) for size in (200, 3_000, None)
    ]
    bpe.assert_agree(
        [*EDGE_CASE_TEXTS, *concatenated, "y" * 5_000, "漢字の文" * 20_000, *pieces]
    )


def test_unigram_tie_breaking_matches_sentencepiece():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcfié ", k=30)) for _ in range(300)]
    TokenizerPair(make_unigram_model_file(n_scores=1)).assert_agree(texts)


def test_unigram_model_with_normalization_matches_sentencepiece():
    rng = random.Random(1)
    alphabet = [
        *"aabbccfi  z?",
        "\t",
        "ﬁ",
        "e\u0301",
        "Ａ",
        "ａ",
        "\u00a0",
        "\x01",
        "龘",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]
    TokenizerPair(make_unigram_model_file()).assert_agree(texts)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.parse_model(make_unigram_model_file(piece_model.USER_DEFINED))


def test_sample_documents_match_sentencepiece(spark, sample_dir, bpe):
    docs = read_table_rows(sample_dir, "documents")
    actual = queries.sentencepiece_encoding(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in actual} == {
        doc["doc_id"]: bpe.library.encode(doc["text"]) for doc in docs
    }
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


def test_round_trip_handles_edge_cases(spark, bpe):
    texts = [None, *EDGE_CASE_TEXTS, prose(1, 100_000)] * 2
    docs_df = table(spark, [(None, text) for text in texts]).selectExpr(
        "*", "1 AS token_ids"
    )
    encoded_df = tokenization.encode(docs_df, bpe.model)
    decoded_df = tokenization.decode(encoded_df, bpe.model, output_column="back")
    actual = decoded_df.drop("token_ids").collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.back == (row.text or "").replace("▁", " ")
        assert row.lossless == ("▁" not in (row.text or ""))


def test_handles_edge_case_token_ids_and_empty_input(spark, bpe):
    word_ids = bpe.library.encode("word")
    id_lists = [None, [], [1, *word_ids, 2], [*word_ids, None, 99_999], [258]]
    tokens_df = table(spark, enumerate(id_lists), "n long, token_ids array<int>")
    decoded = [
        row.text for row in sorted(tokenization.decode(tokens_df, bpe.model).collect())
    ]
    assert decoded == [None, "", "word", "word ⁇  ⁇ ", "\ufffd"]
    assert bpe.decoder(pa.array([], pa.list_(pa.int32()))) == []
    assert tokenization.encode(table(spark, []), bpe.model).collect() == []
