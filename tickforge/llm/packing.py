"""Pack tokenized documents into training sequences of equal length with little padding.

Lengths are partitioned into harmonic classes: class ``k`` holds the pieces of which ``k``, but not ``k + 1``,
fit into a sequence.  Every sequence of a class takes exactly ``k`` pieces, so a task decides about a piece from
its length alone, without looking at other tasks or searching for a gap.  One pass over the documents is
enough; nothing is shuffled.

A piece may leave a class's sequences partly empty.  Documents may be cut, so a piece that would waste more
than SLACK of its share is cut at the largest length of the next class, and the rest goes on as a shorter
piece.  Full sequences come off a long document first.  What a task has left in unfinished sequences at its
end is joined and cut into full sequences, and the last of them into lengths that are powers of two, which
need no padding.

A document's tokens end with an end-of-text id.  Null counts as an empty text and has that id only.  Rows
that share an id are packed one by one.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.batches import slices

CAPACITY = 4096
END_OF_TEXT = 2
#: Part of a piece's share of a sequence that may stay empty before the piece is cut.
SLACK = 1 / 32
VOCABULARY = "word_bpe_49k.json"
#: Words whose tokens a Python worker remembers, in about 200 MB.
REMEMBERED = 1_000_000
#: Bytes of text that are split into words at a time, and pieces that are sent to Spark at a time.
STRETCH, SENT = 1 << 20, 2_000
SPACE = re.compile(rb"\s")
STOP = re.compile(rb"[.,](?<=[A-Za-z].)(?=\s)")

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class WordTokens:
    """Tokens of words, as little-endian 32-bit ids.  Most words of a corpus repeat, so a worker remembers them.

    Only for tokenizers that ignore case, and whose tokens cross neither white space nor the end of a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Tokenize the words that are not known yet, all in one call."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        new = list(new)
        encoding = self.tokenizer.encode([word.decode() for word in new], is_pretokenized=True, add_special_tokens=False)
        tokens = np.array(encoding.ids, "<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(new)))).tolist()
        self.known.update((word, tokens[a:b]) for word, a, b in zip(new, [0, *ends], ends))

    def tokenize(self, texts: list[bytes]) -> list[bytes]:
        """Tokens of each text."""
        if sum(map(len, texts)) > 2 * STRETCH:
            return [b"".join(self._tokenize([part])[0] for part in stretches(text)) for text in texts]
        return self._tokenize(texts)

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        words = [simplified(text).split() for text in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, line)) for line in words]


def simplified(text: bytes) -> bytes:
    """The text with fewer different words but the same tokens: in lower case, with stops and commas apart from words."""
    return STOP.sub(rb" \g<0>", text if b"<|" in text else text.lower())  # names of special tokens have a case


def stretches(text: bytes) -> Iterator[bytes]:
    """The text in parts of about STRETCH bytes that end with a word; one longer word stays whole."""
    done = 0
    while done < len(text):
        end = done + STRETCH
        space = SPACE.search(text, end)
        end = space.start() if space else len(text)
        yield text[done:end]
        done = end


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a vocabulary file, kept as long as the Python worker lives."""
    return WordTokens(path)


class Piece(NamedTuple):
    document: object
    start: int
    tokens: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.tokens) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens, and the rest."""
        return self._replace(tokens=self.tokens[:4 * at]), self._replace(start=self.start + at, tokens=self.tokens[4 * at:])


def harmonic_class(length: int) -> int:
    """How many pieces of this length fit into a sequence."""
    return CAPACITY // length


def harmonic_pieces(piece: Piece) -> Iterator[Piece]:
    """Cut a piece so that each part nearly fills its share of a sequence of its class."""
    while piece.length > CAPACITY:
        full, piece = piece.cut(CAPACITY)
        yield full
    while (count := harmonic_class(piece.length)) * piece.length < (1 - SLACK) * CAPACITY:
        part, piece = piece.cut(CAPACITY // (count + 1))
        yield part
    yield piece


def leftover_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Join pieces into full sequences; what is left over goes into sequences whose lengths are powers of two."""
    left = sum(piece.length for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = CAPACITY if left >= CAPACITY else 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            piece = pieces.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= piece.length
        yield sequence
        left -= size


def pack(documents: Iterator[Piece]) -> Iterator[list[Piece]]:
    """Sequences of pieces; at most one sequence of each class is open at any time."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for document in documents:
        for piece in harmonic_pieces(document):
            count = harmonic_class(piece.length)
            waiting[count].append(piece)
            if len(waiting[count]) == count:
                yield waiting.pop(count)
    yield from leftover_sequences([piece for count in sorted(waiting) for piece in waiting[count]])


def packed_documents(documents: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each piece: where it starts in its document, where it lies in its sequence, and its tokens.

    ``tokens`` holds little-endian 32-bit ids.  ``sequence_id`` is unique among all tasks; the rows of a sequence
    are gapless from ``offset`` 0.  The vocabulary lies in ``tokenizer_dir``, a folder that every executor has;
    by default the environment variable TOKENIZER_DIR names it.
    """
    rows = documents.select(key, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("_text"))
    schema = T.StructType([rows.schema[key], *T._parse_datatype_string(PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        end = END_OF_TEXT.to_bytes(4, "little")

        def tokenized() -> Iterator[Piece]:
            for part in slices(batches, "_text"):
                for document, tokens in zip(part.column(key), words.tokenize(part.column("_text").to_pylist())):
                    yield Piece(document, 0, tokens + end, len(tokens) // 4 + 1)

        def batch(columns: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

        sequence_id, out = TaskContext.get().partitionId() << 40, []
        for sequence in pack(tokenized()):
            offset = 0
            for piece in sequence:
                out.append((piece.document, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.tokens))
                offset += piece.length
            sequence_id += 1
            if len(out) >= SENT:
                yield batch(list(zip(*out)))
                out = []
        if out:
            yield batch(list(zip(*out)))

    return rows.mapInArrow(run, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    packed = packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
