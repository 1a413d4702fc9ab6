"""How many pieces a unigram tokenizer cuts each text into, without building the pieces."""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks

SPACE = "▁"
#: How far below the worst piece an unknown character scores, as unigram tokenizers have it.
UNKNOWN_PENALTY = 10.0
KEPT_CHUNKS = 400_000
COUNTS = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64())])


class Vocabulary(NamedTuple):
    """Pieces with their scores. Characters outside them count one piece per UTF-8 byte."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    return Vocabulary(tuple(model.id_to_piece(i) for i in ids), tuple(model.get_score(i) for i in ids))


class PieceCounter(dict):
    """Number of pieces of a chunk of text, kept for the chunks seen before.

    No piece of the vocabulary holds a space mark after another character, so every
    best cut has a border before each run of space marks, and the chunks between such
    borders can be counted one by one. Line breaks are borders too where no piece has
    one. For other vocabularies the whole text is one chunk.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.unknown = min(vocabulary.scores, default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in zip(*vocabulary, strict=True):
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        if any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces):
            self.chunks = re.compile(r"(?s).+")
        elif any("\n" in p for p in vocabulary.pieces):
            self.chunks = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self.chunks = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

    def __missing__(self, chunk: str) -> int:
        """Viterbi over the end positions: best score so far, and its number of pieces.

        The matches that end at one position come longest first and replace the best
        only when strictly better, so among equal cuts the longest last piece wins. A
        character that is no piece itself is tried last, as unknown.
        """
        n = len(chunk)
        best, count, single = [0.0] + [float("-inf")] * n, [0] * (n + 1), [False] * (n + 1)
        ends: dict[int, list] = {}
        for end, match in self.automaton.iter(chunk):
            ends.setdefault(end + 1, []).append(match)
        for end in range(1, n + 1):
            for length, score in ends.get(end, ()):
                total = best[end - length] + score
                if total > best[end]:
                    best[end], count[end] = total, count[end - length] + 1
                single[end] |= length == 1
            if not single[end] and best[end - 1] + self.unknown > best[end]:
                best[end], count[end] = best[end - 1] + self.unknown, count[end - 1] + len(chunk[end - 1].encode("utf-8", "replace"))
        if n <= 64:
            self[chunk] = count[n]
        return count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > KEPT_CHUNKS:
            self.clear()
        return sum(map(self.__getitem__, self.chunks.findall(SPACE + text.replace(" ", SPACE))))


@functools.lru_cache(maxsize=2)
def piece_counter(vocabulary: Vocabulary) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_pieces`` of every document of ``docs (doc_id, text)``.

    The text is taken as it is, with a space put before it and spaces as space marks.
    Null and empty texts have no pieces; null and repeated ids are kept.
    """
    def count(batches):
        counter = piece_counter(vocabulary)
        for rows, texts in text_blocks(batches):
            yield batch_of(COUNTS, rows.column(0), [counter.count(t) for t in texts])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_pieces long")
