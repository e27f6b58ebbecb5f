"""Secrets in texts: exact patterns, and weak candidates that only count together.

A random-looking word alone may be anything. Next to a user name, an access id or an
endpoint it is likely the missing part of a credential. So weak secrets and weak identifiers are
reported only where complementary parts lie within reach of each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import DataFrame

from precinct.llm.common import map_texts, overlap_test

KINDS = ("assign", "access", "hex", "secret", "identifier")
EXACT = KINDS[:3]
Span = tuple[int, int, str]

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
FEWEST_ASSIGNED = 6

NAMED = re.compile(r"""(?ai:\b(?:user(?:_?name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?<![\w.-])[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+:[0-9]{2,5}\b""")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
FEWEST_DISTINCT = 10
REACH = 200                 # characters between parts of one credential


def exact_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that do not overlap others of that kind, in text order."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= FEWEST_ASSIGNED]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return ordered(spans + [(*m.span(), "hex") for m in HEX.finditer(text)])


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def looks_random(word: str) -> bool:
    """Whether a word mixes digits with both cases and hardly repeats characters."""
    return (len(set(word)) >= FEWEST_DISTINCT and any(c.isdigit() for c in word)
            and any(c.islower() for c in word) and any(c.isupper() for c in word))


def within_reach(spans: list[Span], others: list[Span]) -> list[Span]:
    """The ``spans`` that have one of ``others`` at most ``REACH`` characters away: an interval join.

    ``others`` do not overlap each other, so sorted by start they are sorted by end as well.
    """
    others = sorted(others)
    ends = [end for _, end, _ in others]
    out = []
    for start, end, kind in spans:
        at = bisect_left(ends, start - REACH)
        if at < len(others) and others[at][0] <= end + REACH:
            out.append((start, end, kind))
    return out


def linked_spans(text: str, exact: list[Span]) -> list[Span]:
    """Weak secrets near an identifier or endpoint, and weak identifiers near a secret."""
    named = [(*m.span(1), "identifier") for m in NAMED.finditer(text)]
    endpoints = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)] if ":" in text else []
    access = [s for s in exact if s[2] == "access"]
    if not (named or endpoints or access):
        return []
    taken, found = overlap_test(exact + named + endpoints), overlap_test(exact)
    weak = [(*m.span(), "secret") for m in RANDOM.finditer(text) if looks_random(m[0])]
    weak = [s for s in weak if not taken(*s[:2])]
    secrets = weak + [s for s in exact if s[2] == "assign"]
    near = {s for others in (named, endpoints, access) for s in within_reach(weak, others)}
    free = [s for s in named if not found(*s[:2])]
    return [*near, *within_reach(free, secrets)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, exact spans counted by kind, their digest, and all spans as text.

    Offsets are in code points, the end excluded. Null and empty texts have no spans.
    """
    def one(text: str | None) -> tuple:
        exact = exact_spans(text or "")
        kinds = [kind for _, _, kind in exact]
        every = ordered(exact + linked_spans(text or "", exact))
        return (*(kinds.count(k) for k in EXACT), sha256(joined(exact).encode()).hexdigest(), joined(every))

    fields = {f"n_{k}": "long" for k in EXACT} | {"base_sha256": "string", "spans": "string"}
    return map_texts(docs, "text", ["doc_id"], fields, lambda: lambda texts: [one(t) for t in texts])
