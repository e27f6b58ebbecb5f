"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled from a model's pieces: the normaliser maps blanks to the mark
and puts one in front, an arc reads each piece and writes its id, and an arc for
any character without a piece writes its bytes. The states remember the last piece. After it, an arc weighs
nothing when merging the two pieces' characters by the model's scores would give these two
pieces again, and is infinitely heavy otherwise. In the tropical semiring the only finite,
and so the shortest, path through a text is then the one that merging the whole text would give.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from precinct.llm.common import map_texts

MARK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"     # of Latin scripts
# Entries that a task remembers before it starts anew: they save time and change nothing.
MOST_REMEMBERED = 300_000
NEVER = float("-inf")            # below every score


class Transducer:
    """Pieces of one model, compiled; ``encode`` composes it with a text and takes the shortest path."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int]):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        # By the first three characters of a piece: the lengths that such pieces have, the longest first.
        lengths: dict[str, set[int]] = defaultdict(lambda: {1, 2})
        for piece in pieces:
            lengths[piece[:3]].add(len(piece))
        self.lengths = {start: tuple(sorted(own, reverse=True)) for start, own in lengths.items()}
        self.inside = {a + b for piece in pieces for a, b in pairwise(piece)}
        self.bytes = {i: piece.replace(MARK, " ").encode() for piece, i in pieces.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Stretches that no piece connects are independent of each other: words always, and letters
        # and the signs beside them if the model keeps those apart.
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("the model has pieces that go beyond a word")
        apart = not any(re.search(f"[{LETTERS}][^{LETTERS}{MARK}]|[^{LETTERS}{MARK}][{LETTERS}]", p) for p in pieces)
        self.units = re.compile(f"{MARK}*[{LETTERS}]+|{MARK}*[^{LETTERS}{MARK}]+|{MARK}+" if apart else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.known: dict[str, list[int]] = {}
        self.allowed: dict[tuple[str, str], bool] = {}
        # By piece: the parts that merging puts at its left and right edge, from one character to all of it, with scores.
        self.left: dict[str, tuple[tuple[str, float], ...]] = {}
        self.right: dict[str, tuple[tuple[str, float], ...]] = {}
        self._find_edges()

    def _find_edges(self) -> None:
        """Fills ``left`` and ``right`` for the pieces whose parts all have better scores than the piece."""
        for piece in sorted(self.pieces, key=lambda p: (len(p) > 1, -self.scores[p])):
            if len(piece) == 1:
                self.left[piece] = self.right[piece] = ((piece, 0.0),)
                continue
            steps: list[tuple[str, str]] = []
            if self.merged(piece, steps) != [piece]:
                continue
            a, b = steps[-1]
            score = self.scores[piece]
            if a in self.left and b in self.right and all(len(part) == 1 or self.scores[part] > score for part in (a, b)):
                self.left[piece] = (*self.left[a], (piece, score))
                self.right[piece] = (*self.right[b], (piece, score))

    @classmethod
    def load(cls, model_file: str) -> Transducer:
        """From a model of the merging kind with byte fallback and without text normalisation."""
        model = SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model has no byte fallback")
        return cls({model.id_to_piece(i): i for i in normal}, {model.id_to_piece(i): model.get_score(i) for i in normal}, byte_ids)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "allowed": {}}

    def merged(self, text: str, steps: list[tuple[str, str]] | None = None) -> list[str]:
        """Pieces after joining neighbours, the best score first and the leftmost among equals.

        ``steps``, if given, receives each joined pair in turn.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(-self.scores[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(text)) if a + b in self.scores]
        heapify(heap)
        while heap:
            _, i, joined = heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
                continue
            if steps is not None:
                steps.append((parts[i], parts[j]))
            parts[i], parts[j] = joined, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts) and (pair := parts[left] + parts[after[left]]) in self.scores:
                    heappush(heap, (-self.scores[pair], left, pair))
        return [p for p in parts if p is not None]

    def follows(self, last: str, piece: str) -> bool:
        """Whether the arc from ``last`` to ``piece`` has a finite weight."""
        if len(self.allowed) >= MOST_REMEMBERED:
            self.allowed.clear()
        finite = last[-1:] + piece[0] not in self.inside or self.stay_apart(last, piece)
        self.allowed[last, piece] = finite
        return finite

    def stay_apart(self, last: str, piece: str) -> bool:
        """Whether merging the characters of both gives the two again.

        It does unless, at some step, the parts that then meet at the border join before either grows.
        """
        ours, theirs = self.right.get(last), self.left.get(piece)
        if not ours or not theirs:
            return self.merged(last + piece) == [last, piece]
        i = j = 0
        while True:
            across = self.scores.get(ours[i][0] + theirs[j][0], NEVER)
            before = ours[i + 1][1] if i + 1 < len(ours) else NEVER
            after = theirs[j + 1][1] if j + 1 < len(theirs) else NEVER
            if across > before and across >= after:        # among equals the leftmost joins first
                return False
            if before == after == NEVER:
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def path(self, text: str) -> list[str]:
        """Pieces, and characters without one, along the shortest path through ``text``.

        The search goes depth first over arcs of finite weight, the longest piece first. At most one finite
        path leads to any position, so a position without a way on is never entered again.
        """
        if MARK * 2 in text:
            return self.merged(text)           # pieces of several marks have equal scores, so pairs don't decide
        pieces, allowed, lengths, whole = self.pieces, self.allowed, self.lengths, len(text)
        found: list[str] = []
        closed: set[int] = set()
        at, last = 0, ""
        while at < whole:
            for length in lengths.get(text[at:at + 3], (2, 1)):
                end = at + length
                if end > whole or end in closed:
                    continue
                piece = text[at:end]
                if piece in pieces or length == 1:
                    finite = allowed.get((last, piece))
                    if finite or finite is None and self.follows(last, piece):
                        found.append(piece)
                        at, last = end, piece
                        break
            else:
                if not found:
                    return self.merged(text)
                closed.add(at)
                at -= len(found.pop())
                last = found[-1] if found else ""
        return found

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        if not text:
            return ids
        known = self.known
        for unit in self.units.findall(MARK + text.replace(" ", MARK)):
            found = known.get(unit)
            if found is None:
                if len(known) >= MOST_REMEMBERED:
                    known.clear()
                found = []
                for piece in self.path(unit):
                    found += [self.pieces[piece]] if piece in self.pieces else [self.byte_ids[b] for b in piece.encode()]
                if len(unit) <= 64:
                    known[unit] = found
            ids += found
        return ids

    def decode(self, ids: list[int] | None) -> str:
        """The text of the ids; those that write nothing are skipped, broken characters replaced."""
        text = b"".join([self.bytes.get(i, b"") for i in ids or ()]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def encode(docs: DataFrame, transducer: Transducer, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ids, n_tokens and restored.

    restored tells whether decoding the ids gives the text back, which only fails for texts that
    hold the mark character itself, since it decodes to a blank. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def one(text: str | None) -> tuple:
        ids = shared.value.encode(text)
        return ids, len(ids), shared.value.decode(ids) == (text or "")

    fields = {"ids": "array<int>", "n_tokens": "long", "restored": "boolean"}
    return map_texts(docs, "text", keep, fields, lambda: lambda texts: [one(t) for t in texts])


def decode(rows: DataFrame, transducer: Transducer, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``rows`` with the text that their ids stand for; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(transducer)
    return map_texts(rows, "ids", keep, {"text": "string"}, lambda: lambda lists: [(shared.value.decode(x),) for x in lists])
