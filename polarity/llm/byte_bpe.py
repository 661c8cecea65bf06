"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The rank file of a byte-level vocabulary becomes a SentencePiece BPE model:
every byte is written as one printable character, and a token's score is its
negative rank, so the library merges in rank order.  Each match of the split
pattern is encoded on its own.  Decoding maps ids to characters and back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.llm import piece_model
from polarity.sources.tables import read_table

# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts that are all ASCII, which the standard library splits twice as fast.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
REMEMBERED_BYTES = 64 << 20    # of words and their ids in one Python worker, about
WORD_BYTES = 200               # taken by a short word and its ids
# Bytes 0..255 as characters without spaces or controls; any one-to-one map will do.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
# The same for texts, where byte 255 never occurs and parts two words; no token holds a space.
TEXT_CHARS = [*BYTE_CHARS[:255], " "]


def load_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def bpe_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ``rank + 1`` is the token of that rank."""
    pieces = [(token.decode("latin-1").translate(BYTE_CHARS), -float(rank), piece_model.NORMAL)
              for rank, token in enumerate(tokens)]
    return piece_model.serialise([("<unk>", 0.0, piece_model.UNKNOWN), *pieces], piece_model.BPE)


class ByteBPE:
    """Encoder and decoder; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {ord(c): b for b, c in enumerate(BYTE_CHARS)}
        self.bytes_of = [self.model.id_to_piece(i).translate(byte_of).encode("latin-1")
                         for i in range(1, self.model.vocab_size())]
        self.split, self.split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        """Encode all words in one call; id 0 comes between two of them."""
        mapped = b"\xff".join([w.encode() for w in words]).decode("latin-1").translate(TEXT_CHARS)
        ids = np.array([*self.model.encode(mapped), 0], "<u4")
        packed, start = (ids - 1).tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(ids == 0)).tolist()):
            self.known[word] = packed[start:end]
            start = end + 4
        self.size += WORD_BYTES * len(words) + 5 * len(mapped)

    def encode(self, text: str | None) -> bytes:
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        text = text or ""
        words = (self.split_ascii if text.isascii() else self.split)(text)
        if new := set(words).difference(self.known):
            self._learn([*new])
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes | None) -> bytes:
        bytes_of = self.bytes_of
        return b"".join([bytes_of[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


_CODERS: dict[str, ByteBPE] = {}  # the last one used in this worker, with the words it knows


def _coder(spark: SparkSession, tokens: list[bytes]) -> Callable[[], ByteBPE]:
    model = bpe_model(tokens)
    shared, key = spark.sparkContext.broadcast(model), xxhash.xxh3_128_hexdigest(model)

    def coder() -> ByteBPE:
        if key not in _CODERS:
            _CODERS.clear()
            _CODERS[key] = ByteBPE(shared.value)
        return _CODERS[key]

    return coder


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add ``output`` (binary): the ids of each whole text, packed as little-endian
    unsigned 32-bit integers.  Null and empty texts have no ids.  An existing
    column of that name is replaced."""
    coder = _coder(df.sparkSession, tokens)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([coder().encode(x.as_py()) for x in texts], pa.binary())

    return df.withColumn(output, encoded(F.col(text)))


def decode(df: DataFrame, tokens: list[bytes], ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add ``output`` (binary): the bytes that packed ids stand for; null ids give none."""
    coder = _coder(df.sparkSession, tokens)

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        return pa.array([coder().decode(x.as_py()) for x in packed], pa.binary())

    return df.withColumn(output, decoded(F.col(ids)))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the bytes they decode to."""
    tokens = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = decode(encode(docs.select("doc_id", "text"), tokens), tokens)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_documents(read_table(spark, data_dir, "documents"))
