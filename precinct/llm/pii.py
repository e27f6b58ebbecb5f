"""Personal data: exact patterns, and a semi-Markov conditional random field that adds spans.

The field scores whole candidate segments (runs of tokens holding a digit or an at sign) by
features of the span, such as its digits, separators, check sum and the word before it.
Dynamic programming over each run chooses boundaries and types together. Its weights are
fitted on spans that the exact patterns find in a bounded sample, also in spellings that
the patterns miss, so it recognises those in other texts. Dates, times, prices and other numbers that
the sample may lack are added as examples of what is no personal data.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.common import map_texts, overlap_test

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = "[A-Za-z0-9._%+-]"
MAIL = rf"{LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
MAIL_HERE, MAIL_NEXT = re.compile(MAIL), re.compile(rf"(?<!{LOCAL}){MAIL}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_byte(part: str) -> bool:
    """Whether a run of digits, leading zeros included, is at most 255."""
    part = part.lstrip("0") or "0"
    return len(part) <= 3 and int(part) <= 255


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def exact_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that do not overlap others of that kind, in text order."""
    spans = []
    if "@" in text:
        # A match may go on right where the last one ended, else it starts where its run does.
        found = MAIL_NEXT.search(text)
        while found:
            spans.append((*found.span(), "email"))
            found = MAIL_HERE.match(text, found.end()) or MAIL_NEXT.search(text, found.end())
    if DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
                spans.append((*m.span(), "card"))
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return ordered(spans)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# ---- the conditional random field ----

TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")     # tokens with a digit or an at sign
EDGES = ".,;:!?\"'<>[]{}"
MOST_TOKENS = 6                                         # in one entity
OUTSIDE = "-"
CUES = {"phone": "phone", "tel": "phone", "call": "phone", "mobile": "phone", "fax": "phone", "mail": "email", "email": "email",
        "e-mail": "email", "card": "card", "visa": "card", "mastercard": "card", "ip": "ip", "host": "ip", "address": "ip"}
SAMPLE_ROWS = 2000
PASSES = 6
# Signs of numbers that are no personal data.
OTHER_NUMBERS = {"clock": re.compile("[0-9]:[0-9]{2}"), "price": re.compile("[$€£¥%]|[0-9],[0-9]{3}"),
                 "date": re.compile("(?<![0-9])(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4})(?![0-9])"),
                 "year": re.compile("(?<![0-9.+)-])(?:1[89]|20)[0-9]{2}(?![0-9.-])")}
# Formats of made-up examples of such numbers; each {} is a number of so many digits.
EXAMPLE_FORMATS = (
    "20{:02}-{:02}-{:02} {:02}:{:02}:{:02}", "{:02}:{:02} {:02}:{:02} {:02}:{:02}", "{:02}.{:02}.20{:02} {:02}:{:02}", "{:02}/{:02}/20{:02} {:02}:{:02}:{:02}",
    "{:02}:{:02}-{:02}:{:02} {:02}:{:02}-{:02}:{:02}", "${:01},{:03}.{:02} ${:01},{:03}.{:02}", "{:01},{:03},{:03} {:01},{:03},{:03}", "{:01}.{:02}.{:01} {:01}.{:02}.{:01}",
    "19{:02} 20{:02} 20{:02} 20{:02}", "19{:02} 20{:02}", "{:04} {:04} {:04}", "{:03} {:03} {:03} {:03}", "{:01} {:02} {:03} {:04} {:02}", "{:05} {:05}", "{:02} {:02} {:02} {:02} {:02} {:02}")
EXAMPLES_PER_FORMAT = 12


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring tokens with a digit or an at sign, without the punctuation around them."""
    out, last = [], -2
    for m in TOKEN.finditer(text):
        core = m[0].strip(EDGES)
        if not core:
            continue
        start = m.start() + m[0].index(core)
        if m.start() - last > 1:
            out.append([])
        out[-1].append((start, start + len(core)))
        last = m.end()
    return out


def features(text: str, start: int, end: int, tokens: int) -> list[str]:
    """What the field sees of a candidate segment."""
    span = text[start:end]
    digits = digits_of(span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    found = ["any", f"tokens {tokens}", f"digits {n if n < 20 else 20}"]
    if "@" in span:
        name, _, host = span.partition("@")
        found.append("mail" if name and "." in host.strip(".") and " " not in span and host.count("@") == 0 else "at sign")
    elif letters:
        found.append("letters")
    elif IP.fullmatch(span) and all(map(is_byte, span.split("."))):
        found.append("four parts")
    else:
        shape = "".join(sorted({c for c in span if not c.isdigit()}))
        found.append("separators " + shape if len(shape) <= 5 else "many separators")
        if 10 <= n <= 15 and re.fullmatch(r"\+?[0-9]{0,3}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span):
            found.append("grouped like a phone")
        if 14 <= n <= 19:
            found.append("check sum" if luhn(digits) else "no check sum")
        found += [sign for sign, pattern in OTHER_NUMBERS.items() if pattern.search(span)]
    before = text[max(0, start - 16):start].lower().split()
    if before and (cue := CUES.get(before[-1].strip(EDGES + "(+"))):
        found.append("after " + cue)
    return found


class Field:
    """Weights by type and feature, with exact inference over one run of tokens."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def segments(self, text: str, run: list[tuple[int, int]]) -> Iterator[list[tuple[int, str, list[str], float]]]:
        """By end: (begin, type, features, score) of each segment; only one token can be outside."""
        for end in range(1, len(run) + 1):
            here = []
            for begin in range(max(0, end - MOST_TOKENS), end):
                seen = features(text, run[begin][0], run[end - 1][1], end - begin)
                for kind in (*KINDS, OUTSIDE) if end - begin == 1 else KINDS:
                    here.append((begin, kind, seen, sum(self.weights.get((kind, f), 0.0) for f in seen)))
            yield here

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The segments of the highest scoring segmentation, without those outside."""
        scores, chosen = [0.0], []
        for here in self.segments(text, run):
            score, begin, kind = max((scores[b] + s, b, k) for b, k, _, s in here)
            scores.append(score)
            chosen.append((begin, kind))
        spans, end = [], len(run)
        while end:
            begin, kind = chosen[end - 1]
            if kind != OUTSIDE:
                spans.append((run[begin][0], run[end - 1][1], kind))
            end = begin
        return spans[::-1]

    def learn(self, text: str, run: list[tuple[int, int]], gold: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the gradient of the log-likelihood of ``gold`` (begin, end, type)."""
        table = list(self.segments(text, run))
        ahead = [0.0]
        for here in table:
            ahead.append(log_sum([ahead[b] + s for b, _, _, s in here]))
        behind = [-math.inf] * len(run) + [0.0]
        for end in range(len(run), 0, -1):
            for b, _, _, s in table[end - 1]:
                behind[b] = log_sum([behind[b], behind[end] + s])
        for end, here in enumerate(table, 1):
            for b, kind, seen, s in here:
                step = ((b, end, kind) in gold) - math.exp(ahead[b] + s + behind[end] - ahead[-1])
                if abs(step) > 1e-4:
                    for f in seen:
                        self.weights[kind, f] += rate * step


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if top > -math.inf else top


def respelled(text: str) -> str:
    """The text with phone numbers and cards written in other common ways."""
    text = re.sub(r"\+1 \(([0-9]{3})\) ([0-9]{3})-([0-9]{4})", r"(\1) \2-\3", text)
    return re.sub(r"(?<![0-9])([0-9]{4})([0-9]{4})([0-9]{4})([0-9]{4})(?![0-9])", r"\1.\2.\3.\4", text)


def other_numbers() -> list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]]:
    """Examples of dates, times, prices and plain numbers, every token outside; the same at every call."""
    found, draw = [], Random(0)
    for form in EXAMPLE_FORMATS * EXAMPLES_PER_FORMAT:
        text = form.format(*[draw.randrange(10 ** int(width)) for width in re.findall(":0([0-9])}", form)])
        run, = runs(text)
        found.append((text, run, {(i, i + 1, OUTSIDE) for i in range(len(run))}))
    return found


def fit(texts: list[str]) -> Field:
    """A field fitted on texts that are labelled by the exact patterns, and on ``other_numbers``.

    Runs of more than 12 tokens are no examples; the field itself reads runs of any length.
    """
    examples = other_numbers()
    for text in texts:
        spans = exact_spans(text)
        for run in runs(text):
            gold, at = set(), 0
            while at < len(run):
                start = run[at][0]
                hit = next((s for s in spans if s[0] - 1 <= start < s[1]), None)
                end = at + 1
                while hit and end < len(run) and run[end][0] < hit[1]:
                    end += 1
                gold.add((at, end, hit[2] if hit else OUTSIDE))
                at = end
            if all(e - b <= MOST_TOKENS for b, e, _ in gold) and len(run) <= 12:
                piece = text[max(0, run[0][0] - 20):run[-1][1]]
                shift = run[0][0] - max(0, run[0][0] - 20)
                moved = [(a - run[0][0] + shift, b - run[0][0] + shift) for a, b in run]
                examples.append((piece, moved, gold))
                other = respelled(piece)
                again = runs(other) if other != piece else []
                if len(gold) == 1 and len(again) == 1:
                    examples.append((other, again[0], {(0, len(again[0]), next(iter(gold))[2])}))
    field = Field()
    for turn in range(PASSES):
        for piece, run, gold in examples:
            field.learn(piece, run, gold, 0.5 / (1 + turn))
    return field


def learn(docs: DataFrame) -> Field:
    """A field fitted on parts of up to ``SAMPLE_ROWS`` texts with digits, the first by their hash; texts of over 20,000 characters are left out."""
    rows = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000))
    window = F.regexp_extract("text", r"(?s)(?:\S+\s+){0,2}\S*[0-9@].{0,80}", 0)
    sample = rows.select(F.xxhash64("text").alias("h"), window.alias("part")).distinct().orderBy("h", "part").limit(SAMPLE_ROWS)
    return fit([r["part"] for r in sample.collect()])


def find_spans(text: str | None, field: Field) -> tuple[list[Span], list[Span]]:
    """(exact spans, all spans): the field adds what touches no exact span."""
    if not text or not ("@" in text or DIGIT.search(text)):
        return [], []
    exact = exact_spans(text)
    taken, added = overlap_test(exact), []
    for run in runs(text):
        if not all(taken(*token) for token in run):
            added += [s for s in field.best(text, run) if not taken(*s[:2])]
    return exact, ordered(exact + added)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Per row: doc_id, exact spans counted by kind, their digest, and all spans as text.

    Offsets are in code points, the end excluded. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def one(text: str | None) -> tuple:
        exact, every = find_spans(text, shared.value)
        kinds = [kind for _, _, kind in exact]
        return (*(kinds.count(k) for k in KINDS), sha256(joined(exact).encode()).hexdigest(), joined(every))

    fields = {f"n_{k}": "long" for k in KINDS} | {"base_sha256": "string", "spans": "string"}
    return map_texts(docs, "text", ["doc_id"], fields, lambda: lambda texts: [one(t) for t in texts])


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets, and nothing else changed."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def one(text: str | None) -> tuple[str | None]:
        _, spans = find_spans(text, shared.value)
        if not spans:
            return (text,)
        out, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return ("".join([*out, text[at:]]),)

    made = map_texts(docs, "text", docs.columns, {"text": "string"}, lambda: lambda texts: [one(t) for t in texts])
    return made.select(*docs.columns)
