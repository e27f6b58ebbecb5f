"""Packing documents into training sequences by minimum bin slack.

A sequence is filled as far as the lengths at hand allow: a subset-sum table, one bit per number of tokens, tells which totals they
can reach beside the longest one left, and the greatest is taken and removed. Only lengths matter for
that, and there are no more of them than a sequence has tokens. So Spark counts the pieces by length, the
fillings are worked out from these counts alone, each for as many sequences as there are pieces for, and every piece then finds its
sequence by its number among the pieces of its length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from precinct.llm.common import ship_package, stored
from precinct.operators.relational import sequence_rows

SEQUENCE = 2048                 # tokens
END = 0                         # id that closes each document
MOST_REMEMBERED = 600_000       # words whose ids a task remembers before it starts anew
TEXTS_AT_ONCE = 256


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """{length: how often} of the combination that comes nearest to ``capacity``, always with the longest length left.

    ``counts`` has the number of pieces by length. Longer lengths are tried first, and one is only used
    where no total was reachable without it, so short ones stay for later gaps.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    room = capacity - longest
    within, goal = (1 << (room + 1)) - 1, 1 << room
    reach, steps = 1, []
    for length in lengths:
        left = min(int(counts[length]) - (length == longest), room // length)
        times = 1
        while left > 0 and not reach & goal:
            times = min(times, left)
            wider = reach | (reach << (times * length)) & within
            if wider != reach:
                steps.append((length, times, reach))
                reach = wider
            left -= times
            times *= 2
        if reach & goal:
            break
    total = reach.bit_length() - 1
    found = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            found[length] = found.get(length, 0) + times
            total -= times * length
    return found


def fillings(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(sequences, {length: how often}) until no piece is left.

    What fills a sequence best still does once its pieces are gone, as long as there are more of them, so a filling is used until a
    length runs out.
    """
    counts, found = counts.copy(), []
    while counts.any():
        filling = fullest(counts, capacity)
        times = min(int(counts[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            counts[length] -= times * n
        found.append((times, filling))
    return found


class Words(dict):
    """The ids of each word, four bytes each, worked out when first asked for.

    The tokenizer drops white space and parts signs from letters, so no token spans two words, nor a word and the signs after it. What it
    makes of a single letter (lower case, bytes as characters) is looked up once, so words of letters go straight to its merging model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(self.plain_letters())
        self.parts = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{re.escape(punctuation)}]*)")
        self.stems: dict[str, bytes] = {}

    def plain_letters(self) -> Iterator[tuple[int, str]]:
        """Latin, Greek and Cyrillic letters, with the characters that the model reads for them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for letter in filter(str.isalpha, map(chr, range(0x530))):
            word = f"a{letter}a"
            found = splitter.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)
            if len(found) == 1:
                yield ord(letter), found[0][0][1:-1]

    def __missing__(self, word: str) -> bytes:
        parts = self.parts.fullmatch(word)
        if parts is None:
            ids = self.whole(word)
        else:
            stem, signs = parts[1].translate(self.letters), parts[2]
            ids = self.stems.get(stem)
            if ids is None:
                ids = self.stems[stem] = array("I", [token.id for token in self.merge(stem)]).tobytes()
            if signs:
                ids += self[signs]
        self[word] = ids
        return ids

    def whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, closed by ``END``, in four bytes each."""
        if len(self) > MOST_REMEMBERED:
            self.clear()
            self.stems.clear()
        end = array("I", [END]).tobytes()
        return [b"".join([*map(self.__getitem__, (text or "").replace("\n", " ").split(" ")), end]) for text in texts]


def cut(docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",), size: int = SEQUENCE) -> DataFrame:
    """Columns ``keep`` of ``docs`` with piece, start, length and ids, a row for each piece of at most ``size`` tokens.

    ids holds the tokens of ``text`` and a closing ``END``, four bytes each with the lowest first. piece counts from 0, and start is the
    number of the document's tokens before it. Null and empty texts are a single ``END``. Kept columns named like a new one are dropped.
    """
    ship_package(docs)
    new = T.StructType.fromDDL("piece int, start long, length long, ids binary")
    keep = [c for c in keep if c not in new.names]
    words = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _words(words.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                rows = [(row, number, start // 4, len(ids[start:start + 4 * size]) // 4, ids[start:start + 4 * size])
                        for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist()))
                        for number, start in enumerate(range(0, len(ids), 4 * size))]
                from_row, *made = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(from_row)) for c in keep), *map(pa.array, made, kinds)], [*keep, *new.names])

    wanted = list(dict.fromkeys([*keep, "text"]))
    return docs.select(*wanted).mapInArrow(run, T.StructType([*(docs.schema[c] for c in keep), *new.fields]))


@cache
def _words(tokenizer_json: str) -> Words:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return Words(tokenizer_json)


def pack(pieces: DataFrame, order: Sequence[str], size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence of ``size`` tokens holds each row, and from which token on.

    Only length is looked at, from 1 to ``size``. Pieces of one length are interchangeable, so they are numbered in the ``order`` of other columns, in
    ranges of even size, and the number tells the sequence. What passes through the driver is one count per length.
    """
    ship_package(pieces)
    pieces = pieces.drop("sequence_id", "offset")
    # The row travels as one value, so that its columns may have any name.
    pieces = stored(pieces.select("length", *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)], F.struct("*").alias("row")))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    # Numbers run over all lengths, the shortest first. By first number: length, how often a filling has it, first sequence, offset of its first piece there.
    number, rows, sequence = np.cumsum(counts) - counts, [], 0
    for times, filling in fillings(counts, size):
        offset = 0
        for length, n in filling.items():
            rows.append((number[length], length, n, sequence, offset))
            number[length] += times * n
            offset += length * n
        sequence += times
    table = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(rows), np.int64).reshape(-1, 5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lengths, often, sequences, offsets = table.value.T
        for batch in batches:
            numbers = batch.column("number").to_numpy() - 1
            at = np.searchsorted(firsts, numbers, "right") - 1
            within, slot = np.divmod(numbers - firsts[at], often[at])
            places = [pa.array(sequences[at] + within), pa.array(offsets[at] + slot * lengths[at])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *places], ["row", "sequence_id", "offset"])

    numbered = sequence_rows(pieces, ["length", *[f"order{i}" for i in range(len(order))]], "number").select("row", "number")
    schema = T.StructType([pieces.schema["row"], *T.StructType.fromDDL("sequence_id long, offset long").fields])
    return numbered.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")
