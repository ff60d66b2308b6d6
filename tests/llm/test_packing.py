"""Packed sequences hold every token once, in order, and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import odd_texts, sentence, table
from tickforge.llm import packing
from tickforge.llm.packing import CAPACITY, END_OF_TEXT, Piece, pack, packed_documents


def padding(length: int) -> int:
    return 0 if length & (length - 1) == 0 else CAPACITY - length


def test_sequences_are_full_and_keep_all_tokens():
    rng = random.Random(2)
    sizes = [1, 2, 4095, 4096, 4097, 50_000, *[int(rng.lognormvariate(6.5, 1.3)) + 1 for _ in range(3_000)]]
    documents = [Piece(i, 0, np.arange(n, dtype="<u4").tobytes(), n) for i, n in enumerate(sizes)]
    places, wasted, number = defaultdict(list), 0, 0
    for sequence in pack(iter(documents)):
        length = sum(piece.length for piece in sequence)
        assert 0 < length <= CAPACITY and all(piece.length for piece in sequence)
        wasted += padding(length)
        for piece in sequence:
            number += 1
            places[piece.document].append((piece.start, piece.tokens))
    for i, n in enumerate(sizes):
        assert b"".join(tokens for _, tokens in sorted(places[i])) == documents[i].tokens
        assert len({start for start, _ in places[i]}) == len(places[i])
    assert wasted < 0.02 * sum(sizes)
    assert number < 3 * len(sizes)


def test_tokens_equal_the_tokenizer_on_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 50)
    monkeypatch.setattr(packing, "REMEMBERED", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    words, whole = packing.WordTokens(path), Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [t or "" for t in odd_texts()] + [
        "It's  we'RE\tDON'T 's 12345 a b c x\x1cy \x85z <|endoftext|>a <|startoftext|> ΣΑΣ é ́e  ", " " * 200 + "x" * 200,
        "".join(rng.choice(" \n'.,a1é☃𝔘́İ　") for _ in range(2_000))]
    for group in ([t] for t in texts), (texts[i:i + 3] for i in range(len(texts))):
        for some in group:
            for text, tokens in zip(some, words.tokenize([t.encode() for t in some]), strict=True):
                assert np.frombuffer(tokens, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:80]


def test_rows_of_every_document(spark):
    rng = random.Random(8)
    texts = [*odd_texts(), *[" ".join(sentence(rng, rng.randint(1, 900))) for _ in range(200)]]
    rows = packed_documents(table(spark, texts).repartition(3)).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_document) == set(range(len(texts)))
    for pieces in by_document.values():
        pieces.sort(key=lambda r: r.start)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.start for r in pieces] == [0, *ends[:-1]] and {r.doc_tokens for r in pieces} == {ends[-1]}
        assert int.from_bytes(pieces[-1].tokens[-4:], "little") == END_OF_TEXT
    assert [r.doc_tokens for r in by_document[0]] == [1]  # null
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= CAPACITY
    assert packed_documents(table(spark, []), tokenizer_dir=os.environ["TOKENIZER_DIR"]).collect() == []
