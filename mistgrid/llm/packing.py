"""Packing of tokenised documents into fixed-length training sequences.

Bounded-space online bin packing: each partition keeps a fixed number of
sequences open, puts a document where it leaves the smallest gap, and closes
the fullest one when it fits nowhere. At the end of the partition the open
sequences are merged into each other. Memory is bounded by the open
sequences, nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_BYTES = 4
END_OF_DOCUMENT = 2
#: Words whose ids a task remembers; the memory is emptied when it is full.
KNOWN_WORDS = 300_000
#: Texts of a batch that are unpacked at a time.
TEXTS_AT_ONCE = 500
PIECES_PER_BATCH = 2_000
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: A piece of a document: its id, the position of its first token, the
#: document's token count and the piece's ids as little-endian 32-bit numbers.
Piece = tuple[int, int, int, bytes]


class WordTokenizer:
    """Token ids of texts for a vocabulary that drops white space and case.

    Text repeats its words, so each word is tokenised once and remembered.
    Closing punctuation is a token of its own there, so a word with a comma
    is put together from the word and the comma.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        by_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [c for c in map(chr, range(0x80, 0x100)) if c.isalpha()]
        #: How the vocabulary spells the Latin-1 letters beyond ASCII.
        self.spelling = str.maketrans({c: by_bytes.pre_tokenize_str(c)[0][0] for c in letters})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = self.word(word)
            return b"".join(map(self.known.__getitem__, words))

    def word(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():
            return self.stem(word[:-1]) + self.stem(word[-1])
        return self.stem(word)

    def stem(self, word: str) -> bytes:
        western = word.isalpha() and max(word) < "\u0100"
        if western:
            word = word.lower()
        found = self.known.get(word)
        if found is None:
            if western:  # normalising and splitting leave such a word as it is
                ids = [t.id for t in self.model.tokenize(word.translate(self.spelling))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = self.known[word] = pack(f"<{len(ids)}I", *ids)
        return found


class OpenSequences:
    """The open sequences of one partition, ordered by the space they have left."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open, self.opened = capacity, most_open, 0
        self.gaps: list[tuple[int, int]] = []
        self.pieces: dict[int, list[Piece]] = {}

    def put(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this closes."""
        length = len(piece[3]) // TOKEN_BYTES
        at = bisect_left(self.gaps, (length, -1))
        if at < len(self.gaps):
            gap, number = self.gaps.pop(at)
        else:
            if len(self.gaps) == self.most_open:
                yield self.pieces.pop(self.gaps.pop(0)[1])
            gap, number = self.capacity, self.opened
            self.opened += 1
            self.pieces[number] = []
        self.pieces[number].append(piece)
        if gap == length:
            yield self.pieces.pop(number)
        else:
            insort(self.gaps, (gap - length, number))

    def merge(self) -> Iterator[list[Piece]]:
        """Fill the fullest sequences from the emptiest ones, cutting documents to fit."""
        rest = [(gap, self.pieces[number]) for gap, number in self.gaps]
        while rest:
            gap, target = rest.pop(0)
            while gap and rest:
                other, source = rest[-1]
                doc_id, start, total, ids = source.pop()
                head = ids[:gap * TOKEN_BYTES]
                target.append((doc_id, start, total, head))
                moved = len(head) // TOKEN_BYTES
                gap -= moved
                if len(ids) > len(head):
                    source.append((doc_id, start + moved, total, ids[len(head):]))
                rest[-1] = (other + moved, source)
                if not source:
                    rest.pop()
            yield target


def pack_partition(docs: Iterator[tuple[int, bytes]], capacity: int, most_open: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every token of ``docs`` (id, token bytes) once."""
    width = capacity * TOKEN_BYTES
    space = OpenSequences(capacity, most_open)
    for doc_id, ids in docs:
        total = len(ids) // TOKEN_BYTES
        for at in range(0, len(ids), width):
            yield from space.put((doc_id, at // TOKEN_BYTES, total, ids[at:at + width]))
    yield from space.merge()


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, most_open: int = 64) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``capacity`` tokens.

    ``start`` and ``length`` are token positions in the document, ``offset``
    the place in the sequence ``sequence_id``, ``doc_tokens`` the document's
    count with its closing token, and ``ids`` the piece's token ids as
    little-endian unsigned 32-bit numbers. Only documents longer than a
    sequence, and a few at the end of a partition, are cut.

    A null or empty text is the closing token alone. Repeated rows are packed
    each time. Null ids are kept, other columns ignored; an empty table gives
    no rows. The vocabulary file is read once, by the caller's process.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    closing = END_OF_DOCUMENT.to_bytes(TOKEN_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        schema = pa.schema([*((n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")),
                            ("ids", pa.binary())])
        parts = (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
        tokenised = ((doc_id, tokenizer.encode(text or "") + closing) for part in parts
                     for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for number, pieces in enumerate(pack_partition(tokenised, capacity, most_open)):
            offset = 0
            for doc_id, start, total, ids in pieces:
                length = len(ids) // TOKEN_BYTES
                rows.append((doc_id, start, length, total, first + number, offset, ids))
                offset += length
            if len(rows) >= PIECES_PER_BATCH:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(packed, PIECE_SCHEMA).withColumnRenamed("doc_id", id_col)
