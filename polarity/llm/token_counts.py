"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming keeps the best score and its number of pieces.
Ties go as in the SentencePiece library: the longer last piece wins, and an
unknown character costs 10 more than the rarest piece and counts one token for
each of its UTF-8 bytes.

No piece holds a space after another character, so a text falls apart into
words with their leading spaces, which are solved once each.  Scores are
multiples of 1/16: their sums are exact, and the split into words cannot
change which path is best.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from polarity.llm import piece_model
from polarity.sources.tables import read_table

SPACE = "▁"          # how pieces write a space
UNKNOWN_PENALTY = 10.0
WORD = re.compile(" *[^ ]+| +")
REMEMBERED_WORDS = 200_000


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model file with Zipf log-probabilities by rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 3) for rank in range(len(texts))))
    return [(text, round(-16 * (math.log(rank + 3) + total)) / 16) for rank, text in enumerate(texts)]


def unigram_model(vocabulary: list[tuple[str, float]]) -> bytes:
    """The same vocabulary as a SentencePiece unigram model with byte fallback."""
    return piece_model.serialise(
        [("<unk>", 0.0, piece_model.UNKNOWN)]
        + [(f"<0x{b:02X}>", 0.0, piece_model.BYTE) for b in range(256)]
        + [(text, score, piece_model.NORMAL) for text, score in vocabulary],
        piece_model.UNIGRAM, byte_fallback=True, escape_spaces=True)


class PieceCounter:
    """Counts the pieces of the best split of a text."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        if any(SPACE in text.lstrip(SPACE) for text, _ in vocabulary):
            raise ValueError("a piece has a space after another character")
        self.automaton = ahocorasick.Automaton()
        for text, score in vocabulary:
            self.automaton.add_word(text, (len(text), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word; ``word`` writes its spaces as SPACE."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)  # longest first
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ends):
            best, count = -math.inf, 0
            for length, score in pieces:
                score += scores[end + 1 - length]
                if score > best:
                    best, count = score, counts[end + 1 - length] + 1
            if not pieces or pieces[-1][0] > 1:
                score = scores[end] + self.unknown
                if score > best:
                    best, count = score, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def text(self, text: str | None) -> int:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, total = self.known, 0
        for word, n in Counter(WORD.findall(text or "")).items():
            count = known.get(word)
            if count is None:
                count = self.word(word.replace(" ", SPACE))
                if len(word) < 40:
                    known[word] = count
            total += n * count
        return total


def count_tokens(df: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """Add ``output`` (long), the token count of each whole text.

    A null or empty text has 0 tokens.  An existing column ``output`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    made: list[PieceCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(PieceCounter(shared.value))
        return pa.array([made[0].text(x.as_py()) for x in texts], pa.int64())

    return df.withColumn(output, count(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens, characters and characters per token of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), load_vocabulary(path))
    return counted.select("doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                          F.try_divide(F.length("text"), F.col("n_tokens")).alias("chars_per_token"))
