"""Language of a text by cross-parsing entropy.

Each language's labelled sample is compiled into a suffix automaton, which recognises every
passage of the sample. A text is then parsed greedily into the longest phrases that the sample
contains. The fewer phrases a language needs, the more its sample tells about the text:
phrases * log2(sample length) / text length estimates the bits per character.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import map_texts

UNKNOWN = "und"
# Labelled characters per language, and for all languages together. Together they bound the
# automata: up to 2 states a character, 256 bytes a state.
CHARS_PER_LANGUAGE = 16_000
CHARS_IN_ALL = 400_000
PASSAGE = 800

SYMBOLS, BLANK, OTHER, PAD = 64, 0, 62, 63     # symbols 1 to 61 are the sample's commonest letters
WINDOW = 256                                    # characters parsed side by side
LANES = 8192


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state, state 0 being the start; every substring has a path."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        old = step[at][symbol]
        if length[old] != length[at] + 1:
            copy = len(step)
            step.append(dict(step[old]))
            link.append(link[old])
            length.append(length[at] + 1)
            link[old] = copy
            while at >= 0 and step[at].get(symbol) == old:
                step[at][symbol] = copy
                at = link[at]
            old = copy
        link[new] = old
    return step


@cache
def other_letters() -> np.ndarray:
    """By code point: ``OTHER`` for letters of any script, else ``BLANK``."""
    return np.fromiter((OTHER if chr(c).isalpha() else BLANK for c in range(sys.maxunicode + 1)), np.uint8)


class Languages:
    """Compiled languages: ``bits`` tells how many bits a character each needs for given texts."""

    def __init__(self, passages: dict[str, list[str]]):
        self.names = sorted(passages)
        letters = Counter(c for own in passages.values() for text in own for c in text.lower() if c.isalpha())
        self.letters = "".join(sorted(c for c, _ in letters.most_common(OTHER - 1)))
        self._symbols = None
        tables, self.lengths = [], []
        for name in self.names:
            sample = self.encode(" ".join(passages[name]))
            self.lengths.append(max(2, len(sample)))
            tables.append(self._compile(sample.tolist(), sum(map(len, tables))))
        self.starts = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32) * SYMBOLS
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    @staticmethod
    def _compile(sample: list[int], first: int) -> np.ndarray:
        """By state and symbol: the next state's row offset, plus 1 where a new phrase begins.

        A symbol that the sample lacks begins a phrase too, and the longest match after it belongs to that phrase.
        """
        steps = suffix_automaton(sample)
        fresh = np.full(SYMBOLS, first * SYMBOLS + 1, np.int32)
        for symbol, to in steps[0].items():
            fresh[symbol] = (first + to) * SYMBOLS + 1
        table = np.tile(fresh, (len(steps), 1))
        for state, step in enumerate(steps):
            for symbol, to in step.items():
                table[state, symbol] = (first + to) * SYMBOLS
        table[:, PAD] = (first + np.arange(len(steps))) * SYMBOLS
        return table

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_symbols": None}

    def encode(self, text: str) -> np.ndarray:
        """Symbols of a text: letters in lower case, each run of anything else as one blank."""
        if self._symbols is None:
            self._symbols = other_letters().copy()      # letters beyond the sample's are one symbol
            for i, c in enumerate(self.letters):
                self._symbols[ord(c)] = i + 1
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        symbols = self._symbols[codes]
        keep = symbols != BLANK
        keep[1:] |= symbols[:-1] != BLANK
        return symbols[keep]

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits a character for each text (rows; none may be empty) and language (columns)."""
        windows = np.array([-(-len(t) // WINDOW) for t in texts])
        lanes = np.full((windows.sum(), WINDOW), PAD, np.uint8)
        first = np.cumsum(windows) - windows
        for text, at in zip(texts, first):
            lanes[at:].reshape(-1)[: len(text)] = text
        # All windows are parsed at once, each as if a phrase began there. Those entered in the middle of one are then parsed again
        # from the state that the window before ends in, until no end changes: that is the parse of the whole text.
        goes_on = np.ones(len(lanes) + 1, bool)
        goes_on[[*first, -1]] = False
        entered = np.repeat(self.starts[:, None], len(lanes), axis=1)
        left, phrases = self._parse(lanes, entered)
        again = np.flatnonzero(goes_on)
        while len(again):
            entered[:, again] = left[:, again - 1]
            ends, phrases[:, again] = self._parse(lanes[again], entered[:, again])
            changed = (ends != left[:, again]).any(0)
            left[:, again] = ends
            again = again[changed] + 1
            again = again[goes_on[again]]
        sums = 1 + np.add.reduceat(phrases.T, first, axis=0)
        return sums * np.log2(self.lengths) / np.array([len(t) for t in texts])[:, None]

    def _parse(self, lanes: np.ndarray, entered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By language and window: the state at its end, and how many phrases begin in it, the one it is entered in not counted."""
        left, phrases = np.empty_like(entered), np.empty(entered.shape, np.int64)
        for at in range(0, len(lanes), LANES):
            block = np.ascontiguousarray(lanes[at:at + LANES].T).astype(np.int32)
            state = entered[:, at:at + LANES].copy()
            count = np.zeros(state.shape, np.int32)
            for symbols in block:
                state += symbols
                state = self.table.take(state)
                fresh = state & 1
                count += fresh
                state -= fresh
            left[:, at:at + LANES], phrases[:, at:at + LANES] = state, count
        return left, phrases

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) for each text; the score is the share of bits saved over the runner-up."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        coded = [(i, s) for i, t in enumerate(texts) if t and self.names and (s := self.encode(t)).any()]
        if coded:
            bits = self.bits([s for _, s in coded])
            best = bits.argmin(axis=1)
            for (i, _), row, k in zip(coded, bits, best):
                others = np.delete(row, k)
                out[i] = (self.names[k], float(1 - row[k] / others.min()) if len(others) else 1.0)
        return out


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training; rows without an id are not used for it either."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame) -> Languages:
    """Languages from labelled rows (doc_id, text, lang) that are not held out.

    The sample is bounded by ``CHARS_PER_LANGUAGE`` and ``CHARS_IN_ALL``: passages of ``PASSAGE``
    characters from documents drawn by the hash of their id. Only this sample reaches the driver.
    """
    rows = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Languages({})
    budget = min(CHARS_PER_LANGUAGE, CHARS_IN_ALL // len(counts))
    # Four times as many passages as a language needs when all are long, or all that there are.
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4.0 * budget / PASSAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    start = 1 + F.pmod(draw, F.greatest(F.length("text") - PASSAGE, F.lit(1)))
    drawn = rows.where(draw < F.element_at(shares, F.col("lang")) * (1 << 30)).select(
        "lang", draw.alias("draw"), F.substring("text", start, F.lit(PASSAGE)).alias("passage")).collect()
    passages, used = defaultdict(list), Counter()
    for row in sorted(drawn):
        if used[row["lang"]] < budget:
            passages[row["lang"]].append(row["passage"])
            used[row["lang"]] += len(row["passage"])
    return Languages(dict(passages))


def identify(docs: DataFrame, languages: Languages, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with lang_pred and score, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when no language was
    learned. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    return map_texts(docs, "text", keep, {"lang_pred": "string", "score": "double"}, lambda: shared.value.predict)
