"""Packed sequences: the tokenizer's own ids, no gap or overlap, and hardly more sequences than the tokens need."""

import os
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from precinct.llm import jobs, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def pieces_of(tokenizer, docs, size):
    rows = []
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[at:at + size] for at in range(0, len(ids), size)]
        rows += [(doc, i, i * size, len(part), crc32(np.array(part, "<u4").tobytes())) for i, part in enumerate(parts)]
    return sorted(rows, key=str)


def check_places(rows, size):
    """Each sequence is filled from its start without a gap; returns how many there are."""
    filled = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert all(0 < n <= size for n in filled.values())
    return len(filled)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packing_of_whole_tables(spark, data_root, tokenizer, folder):
    docs = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows = jobs.packed_sequences(spark, f"{data_root}/{folder}").collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == pieces_of(tokenizer, [tuple(d.values()) for d in docs], 2048)
    assert check_places(rows, 2048) <= -(-sum(r["length"] for r in rows) // 2048) + 1


def test_odd_texts_and_columns(spark, tokenizer):
    # Texts made up for the test.
    texts = [None, "", " \n\t", "A.B, c.. d,. it's \u00c9\u0301. H\u0331. \U0001F600\u00a0x\x1cy\u2028z <|endoftext|> 12,5.", "word " * 5000, "same", "same"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' as row", "'b' as number", "'c' as _part", "'d' as offset")
    keep = ["doc_id", "row", "number", "_part"]
    cut = packing.cut(table, TOKENIZER, keep, 64)
    rows = packing.pack(cut, ["doc_id", "piece"], 64).collect()
    assert {(r["row"], r["number"], r["_part"]) for r in rows} == {("a", "b", "c")}
    found = [(r["doc_id"], r["piece"], r["start"], r["length"], crc32(r["ids"])) for r in rows]
    assert sorted(found, key=str) == pieces_of(tokenizer, list(enumerate(texts)), 64)
    check_places(rows, 64)
    assert packing.pack(packing.cut(table.limit(0), TOKENIZER), ["doc_id"]).count() == 0


class Counted:
    """A tokenizer that notes what it is asked to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.seen = tokenizer, []

    def encode(self, word, **options):
        self.seen.append(word)
        return self.tokenizer.encode(word, **options)

    def encode_batch_fast(self, words, **options):
        self.seen += words
        return self.tokenizer.encode_batch_fast(words, **options)


def test_only_words_with_more_than_letters_take_all_steps_of_the_tokenizer(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.Words(file.read())
    words.tokenizer = Counted(tokenizer)
    text = "Stra\u00dfe, STRA\u00dfE. stra\u00dfe *** \u041f\u0440\u0438\u0432\u0435\u0442, \u03a3\u0391\u03a3 \u0130x it's it' e\u0301t\u00e9 4th"
    [found] = words.encode([text])
    assert np.frombuffer(found, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert sorted(words.tokenizer.seen) == sorted([",", ".", "***", "'", "\u0130x", "it's", "e\u0301t\u00e9", "4th"])


def test_every_letter_beside_every_kind_of_neighbour(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.Words(file.read())
    texts = [before + chr(code) + after for code in range(0x600) for before in ("", "a", "\u03a3", "'") for after in ("", "S", "\u0301", "'s", "_.", "1")]
    expected = [[*found.ids, 0] for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(found, "<u4").tolist() for found in words.encode(texts)] == expected


def test_fullest_combination_against_all_combinations():
    rng = np.random.default_rng(3)
    for _ in range(200):
        counts = np.zeros(31, np.int64)
        for length in rng.integers(1, 31, 5):
            counts[length] += rng.integers(1, 4)
        found = packing.fullest(counts, 30)
        lengths = np.flatnonzero(counts).tolist()
        longest = lengths[-1]
        assert found[longest] >= 1 and all(n <= counts[length] for length, n in found.items())
        totals = [sum(n * length for n, length in zip(times, lengths)) for times in product(*(range(counts[k] + 1) for k in lengths)) if times[-1]]
        assert sum(n * length for length, n in found.items()) == max(t for t in totals if t <= 30)
