"""Token counts and byte-level BPE against the SentencePiece and tiktoken libraries."""

import os
import struct

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings, strategies as st

from polarity.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["", " ", "  \n\n x", "it's  we'll\tgo", "naïve 漢字 🙂🙂 ١٢٣ ½", "a" * 3000, "▁ under", "x\u0085y z\x1cq ", "\x00"]
TEXTS = st.lists(st.sampled_from(["the", " ", "  ", "ing", "tion", "é", "漢", "🙂", "\n", "12", "'s", "!", " ", "Q"])
                 | st.text(max_size=4), max_size=30).map("".join)


@pytest.fixture(scope="module")
def counter():
    vocabulary = token_counts.load_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=token_counts.unigram_model(vocabulary))
    return token_counts.PieceCounter(vocabulary), library


@pytest.fixture(scope="module")
def coder():
    tokens = byte_bpe.load_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                                special_tokens={})
    return byte_bpe.ByteBPE(byte_bpe.bpe_model(tokens)), library


def test_counts_equal_the_library(counter):
    ours, library = counter

    @settings(max_examples=300, deadline=None)
    @given(TEXTS.filter(lambda t: "\x00" not in t))
    def check(text):
        assert ours.text(text) == len(library.encode(text))

    check()
    for text in ODD_TEXTS[:-1]:
        assert ours.text(text) == len(library.encode(text)), text


def test_ids_equal_the_library_and_decode_to_the_text(coder):
    ours, library = coder

    def check_one(text):
        ids = library.encode_ordinary(text)
        packed = ours.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids), text
        assert ours.decode(packed) == text.encode()

    settings(max_examples=300, deadline=None)(given(TEXTS)(check_one))()
    for text in ODD_TEXTS:
        check_one(text)


def test_every_character_splits_like_the_library(coder):
    ours, library = coder
    for start in range(0, 0x20000, 64):
        chars = [chr(c) for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}1{c} {c}" for c in chars)
        ids = library.encode_ordinary(text)
        assert ours.encode(text) == struct.pack(f"<{len(ids)}I", *ids), hex(start)


def test_null_texts_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "the end", 7)], "doc_id long, text string, n_tokens int")
    vocabulary = token_counts.load_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, vocabulary).collect()}
    assert counts[1] == counts[2] == 0 and counts[3] > 0
    rows = {r.doc_id: r for r in byte_bpe.encoded_documents(df, FOLDER).collect()}
    assert rows[1][1:] == rows[2][1:] and rows[1].n_tokens == 0 and rows[3].n_tokens == 2
    assert token_counts.count_tokens(df.limit(0), vocabulary).count() == 0
