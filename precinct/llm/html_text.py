"""Main text of web pages by two passes of block rules.

The first pass decides blocks by their place in the page, link density, length and density of
stop words. The second gives each block that is too short or too odd to tell the label of the nearest
decided blocks in its part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from precinct.llm.common import map_texts

# Common function words by language, and common characters of Chinese and Japanese, where each counts as a word.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was were will with
auf das den der des die ein eine er es im in ist mit nicht sich sie und von war zu
au avec dans de des du elle en est et il la le les ne pas pour que qui sur un une
con de del el en es la las lo los no para por que se su un una y
che da di e gli i in la le nel non per più si sono una
ao as com da do dos e em foi mais na no não o os para pelo um uma
aan dat de een en het in is met niet op te van voor zijn
att av det en ett för har i med och om på som är den der det er et fra ikke og til
ei että hän ja joka kun mutta myös oli on ovat se tai
by być dla do i jak jest na nie o od po przez się są to w z za że
a aby ale byl by do i je jako jeho k na o od po pro s se si ve v z za že
az de egy el és hogy is ki meg nem volt
al care cu din este fi în la mai nu o pe pentru și să
ama bir bu çok da daha de gibi için ile olan olarak ve
adalah dan dari dengan di ini itu ke oleh pada untuk yang
các cho có của đã được không là một này người những trong và với
в во для до за и из к как на не но о от по с со так то у что это был его
а або в для до з за й і на не по та у це що як його
και με να σε στην στο στη της την το του των τα τη για από είναι που η ο οι
أن أو إلى التي الذي على عن في كان لا ما مع من هذا هذه و
از است با برای به در را که و این آن می
של את על לא זה עם הוא היא גם כי או
""".split()) | frozenset("的一是不了在有人我他这這个個们們中来來上大为為和地到以说說时時要就出会會可也你对對能而子那得于於着之后後" "のはをにがでとたてしいるもな")

BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("annotation annotation-xml button canvas head iframe noscript object script select style svg template textarea title".split())
# What these hold isn't markup, up to their own end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# All that a head can hold; anything else ends it, since its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ASIDE = frozenset("aside dialog footer header menu nav".split())
ARTICLE = frozenset(["article", "main"])
# Words of a class, id or role that mark what surrounds an article, and words that may stand beside them. A name with any
# other word, such as has-sidebar or comments-open, tells about the page and marks nothing.
ASIDE_NAMES = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
masthead menu nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social sponsor
sponsored subscribe toolbar widget
""".split())
BESIDE_NAMES = frozenset("""
area bar block body bottom box container form global group header inner item items left link links list main module outer page
panel post posts primary right row secondary section site top widgets wrap wrapper
""".split())
NAME = re.compile(r"[a-z]+")
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\d_]+")

MOST_LINKED = 0.5           # share of a block's characters inside links
LONG = 70                   # characters from which a block can be decided alone
DENSE = 0.15                # share of stop words in running text


@dataclass
class Block:
    text: str
    linked: int             # characters inside links
    part: int               # number of the article, main or surrounding element that holds it
    place: str              # "article", "aside", "marked" (as surrounding, by a name), "form" or "page"


def is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names what surrounds an article."""
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            for name in value.lower().split():
                words = set(NAME.findall(name))
                if words & ASIDE_NAMES and words <= ASIDE_NAMES | BESIDE_NAMES:
                    return True
    return False


TAG = re.compile(r"</?([A-Za-z][^\s/>]*+)")
BETWEEN = re.compile(r"[\s/]*+")
# A quote that is never closed reaches to the end of the page.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")
LONG_NUMBER = re.compile("&#([0-9]{9,})")


def decoded(text: str) -> str:
    """``text`` with its character references replaced; numbers beyond all characters give the replacement character."""
    if "&" not in text:
        return text
    return unescape(LONG_NUMBER.sub(lambda m: f"&#{m[1].lstrip('0') or 0}" if len(m[1].lstrip("0")) < 9 else "&#99999999", text))


class Blocks:
    """Splits a page into blocks of text.

    Broken and unclosed markup is taken as browsers do, which never fails: an unclosed comment or tag reaches to the end of
    the page. Every character is looked at a few times at most, whatever the page holds.
    """

    def __init__(self) -> None:
        self.found: list[Block] = []
        self.open: list[tuple[str, int, str, bool]] = [("", 0, "page", False)]   # name, part, place, hidden
        self.names: Counter[str] = Counter()                                     # of the open elements
        self.parts = self.linked = self.links = 0
        self.pieces: list[str] = []

    def feed(self, html: str) -> None:
        at, whole = 0, len(html)
        while at < whole:
            sign = html.find("<", at)
            if sign < 0:
                sign = whole
            if sign > at:
                self.handle_data(decoded(html[at:sign]))
            if sign == whole:
                break
            tag = TAG.match(html, sign)
            if tag:
                at = self.read_tag(html, tag)
            elif html.startswith("<!--", sign):
                # "<!-->" and "<!--->" are whole comments.
                short = next((sign + len(c) for c in ("<!-->", "<!--->") if html.startswith(c, sign)), 0)
                end = html.find("-->", sign + 4)
                at = short or (end + 3 if end >= 0 else whole)
            elif html[sign + 1:sign + 2] in ("!", "?", "/") and sign + 1 < whole:
                end = html.find(">", sign)
                at = end + 1 if end >= 0 else whole
            else:
                self.handle_data("<")
                at = sign + 1
        self.end_block()

    def read_tag(self, html: str, tag: re.Match[str]) -> int:
        """Handles one tag and returns where the text goes on."""
        at, attrs, name = tag.end(), [], tag[1].lower()
        while True:
            at = BETWEEN.match(html, at).end()
            if at >= len(html):
                return at
            if html[at] == ">":
                break
            found = ATTRIBUTE.match(html, at)
            attrs.append((found[1].lower(), found[2] or found[3] or found[4]))
            at = found.end()
        if html[tag.start() + 1] == "/":
            self.handle_endtag(name)
            return at + 1
        self.handle_starttag(name, attrs)
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
            return end.start() if end else len(html)
        return at + 1

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append(Block(text, self.linked, *self.open[-1][1:3]))
        self.pieces, self.linked = [], 0

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.close(len(self.open) - 1)

    def close(self, depth: int) -> None:
        """Closes all elements from ``depth`` on."""
        for name, *_ in self.open[depth:]:
            self.names[name] -= 1
            self.links -= name == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in HEAD:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.close(len(self.open) - 1)
        _, part, place, hidden = self.open[-1]
        now = place
        # An article's own header holds its title.
        if tag in ASIDE and not (tag == "header" and place == "article"):
            now = "aside"
        elif tag not in ("html", "body", "main") and is_marked(attrs):
            now = "marked"
        elif tag == "main" or tag == "article" and place != "marked":     # reader comments are often articles too
            now = "article"
        elif tag == "form" and place != "marked":
            now = "form"
        if place != "aside" and (now != place or tag in ARTICLE):
            self.parts += 1
            part, place = self.parts, now
        if tag == "a":
            self.links += 1
        self.names[tag] += 1
        self.open.append((tag, part, place, hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.names[tag]:
            self.close(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1][3]:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def first_pass(block: Block) -> bool | None:
    """Whether a block belongs to the main text; None if it can't tell."""
    if block.place in ("aside", "marked") or block.linked > MOST_LINKED * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    words = WORD.findall(block.text.lower())
    if sum(w in STOP_WORDS for w in words) >= DENSE * len(words) and words:
        return True
    return None


def decided(blocks: list[Block]) -> list[bool | None]:
    """The labels of the first pass, which find some text on any page with long blocks of few links.

    If they find none, the marks or the stop words are wrong for this page. Its long blocks are then the text: those in
    marked elements if they outweigh the others and no article has any text, else the others.
    """
    labels = [first_pass(b) for b in blocks]
    if True in labels:
        return labels
    free = [b.place != "aside" and b.linked <= MOST_LINKED * len(b.text) for b in blocks]
    size = {m: sum(len(b.text) for b, f in zip(blocks, free) if f and (b.place == "marked") == m) for m in (False, True)}
    marked = size[True] > size[False] and not any(f and b.place == "article" for b, f in zip(blocks, free))
    return [(True if len(b.text) >= LONG else None) if f and (b.place == "marked") == marked else label
            for b, f, label in zip(blocks, free, labels)]


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Gives undecided blocks the label of the nearest decided ones.

    Neighbours in the same part of the page count before others. If the two at equal distance differ, the
    block stays. A page or part without any decided block is kept where it is an article, and a form without any is dropped.
    """
    def nearest(same_part: bool) -> list[bool | None]:
        around: list[list[tuple[int, bool]]] = [[] for _ in blocks]
        for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
            seen: dict[int, tuple[int, bool]] = {}
            for i in order:
                key = blocks[i].part if same_part else 0
                if labels[i] is not None:
                    seen[key] = (i, labels[i])
                elif key in seen:
                    around[i].append((abs(seen[key][0] - i), seen[key][1]))
        return [max(keep for d, keep in a if d == min(a)[0]) if a else None for a in around]

    near, far = nearest(True), nearest(False)
    out = []
    for block, label, own, other in zip(blocks, labels, near, far):
        if label is None:
            label = own if own is not None else block.place == "article" or block.place == "page" and bool(other)
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The blocks of the main text in page order, parted by an empty line; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    labels = second_pass(parser.found, decided(parser.found))
    return "\n\n".join(b.text for b, keep in zip(parser.found, labels) if keep)


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``pages`` with text and n_chars, from the whole ``html``; null counts as empty."""
    def one(html: str | None) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return map_texts(pages, "html", keep, {"text": "string", "n_chars": "long"}, lambda: lambda rows: [one(h) for h in rows])
