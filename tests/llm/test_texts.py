"""Text functions against plain readings of their rules, and against held-out labels."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from precinct.llm import html_text, langid, outliers, pieces, pii, secret_scan
from precinct.llm.common import overlap_test
from precinct.llm.jobs import piece_model


@pytest.fixture(scope="module")
def texts(data_root):
    return [t or "" for t in pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist()]


def plain(text, patterns, keep, kinds):
    """Every pattern by itself, dropping what ``keep`` refuses."""
    spans = [(*m.span(), kind) for kind in kinds for m in re.finditer(patterns[kind], text) if keep(kind, m)]
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def personal_holds(kind, match):
    digits = [int(c) for c in match[0] if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match[0].split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


SECRET = {"assign": r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def secret_holds(kind, match):
    return len(match[1 if kind == "assign" else 0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]


@settings(max_examples=600, deadline=None)
@given(st.text("a.@-+%1 25(\n).é٣4:", max_size=50) | st.text("+1 ()-0123456789.", max_size=40))
def test_personal_patterns_on_random_texts(text):
    assert pii.exact_spans(text) == plain(text, PERSONAL, personal_holds, ["email", "ip", "card", "phone"])


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["token", "API_KEY", "paſſword", "Toĸen", "=", ": ", '"', "'", " ", "abc", "AKIA", "ABCD1234EFGH5678", "0a1b2c3d4e5f", "secret", "é"]), max_size=12))
def test_secret_patterns_on_random_texts(parts):
    text = "".join(parts)
    assert secret_scan.exact_spans(text) == plain(text, SECRET, secret_holds, ["assign", "access", "hex"])


def test_patterns_on_documents(texts):
    for text in texts:
        assert pii.exact_spans(text) == plain(text, PERSONAL, personal_holds, ["email", "ip", "card", "phone"])
        assert secret_scan.exact_spans(text) == plain(text, SECRET, secret_holds, ["assign", "access", "hex"])


def test_field_finds_other_spellings(texts):
    field = pii.fit([m[0] for t in texts if (m := re.search(r"(?s)(?:\S+\s+){0,2}\S*[0-9@].{0,80}", t))])
    def added(text):
        return [(kind, text[a:b]) for a, b, kind in pii.find_spans(text, field)[1]]

    assert added("please call (415) 555-0134 today") == [("phone", "(415) 555-0134")]
    assert added("from +1 (415) 555-0134 4111111111111111 on") == [("phone", "+1 (415) 555-0134"), ("card", "4111111111111111")]
    for before in range(60, 68):        # in a long list of numbers; made up for the test
        assert added("3.5 " * before + "(415) 555-0134" + " 3.5" * 9) == [("phone", "(415) 555-0134")]
    assert added("in 1987, on 2024-03-04, 12 of 345 were at 3.5 or v1.2.3") == []


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))), st.integers(0, 36), st.integers(1, 6))
def test_overlaps_against_all_spans(spans, start, length):
    spans = [(a, a + n) for a, n in spans]
    assert overlap_test(spans)(start, start + length) == any(a < start + length and start < b for a, b in spans)


def test_weak_secrets_need_a_partner():
    weak = "Xk29vQmT7pLw81RzBn4c"        # made up for the test
    def kinds(text):
        return [s[2] for s in secret_scan.linked_spans(text, secret_scan.exact_spans(text))]

    assert kinds(f"some {weak} alone") == []
    assert sorted(kinds(f"user: ann_b then {weak}")) == ["identifier", "secret"]
    assert kinds(f"https://db.example/x uses {weak}") == ["secret"]
    assert kinds("user: ann_b" + " word" * 60 + f" {weak}") == []


def test_pieces_equal_the_merging_model(texts):
    ours, theirs = pieces.Transducer.load(piece_model()), sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rng = random.Random(5)
    made = ["".join(rng.choice("abcdething   \u2581\n\t,.'12é中\U0001F600ß") for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    for text in texts + made + [" " * 5000, "ab" * 5000]:
        ids = ours.encode(text)
        assert ids == theirs.encode(text)
        assert ours.decode(ids) == text.replace("\u2581", " ")


def test_suffix_automaton_knows_every_passage():
    rng = random.Random(1)
    sample = [rng.randrange(3) for _ in range(60)]
    steps = langid.suffix_automaton(sample)
    passages = {tuple(sample[a:b]) for a in range(60) for b in range(a, 61)}
    for _ in range(3000):
        asked, state = [rng.randrange(3) for _ in range(rng.randrange(8))], 0
        for symbol in asked:
            state = steps[state].get(symbol) if state is not None else None
        assert (state is not None) == (tuple(asked) in passages)


def test_phrases_are_the_longest_matches():
    languages = langid.Languages({"one": ["the cat sat on the mat"], "two": ["der hund und die katze"]})
    for text in ("the hund sat and die cat", "zzz", "katze on the dog"):
        symbols = languages.encode(text)
        for k, sample in enumerate(["the cat sat on the mat", "der hund und die katze"]):
            known, phrases, now = bytes(languages.encode(sample)), 1, b""
            for s in symbols:
                phrases += now + bytes([s]) not in known
                now = now + bytes([s]) if now + bytes([s]) in known else bytes([s]) if bytes([s]) in known else b""
            bits = languages.bits([symbols])[0][k]
            assert round(bits * len(symbols) / langid.np.log2(languages.lengths[k])) == phrases


def test_statistics_against_plain_counting(texts):
    for text in [*texts[:300], "a b c a b c", "x\nx\n \nx", "a a a a", ""]:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = sum(any(windows[tuple(words[j:j + 3])] > 1 for j in range(max(0, i - 2), min(i, len(words) - 3) + 1)) for i in range(len(words)))
        lines = [x for x in text.split("\n") if x.strip("\x20\t\r\x0b\x0c")]
        assert outliers.statistics(text) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), repeated)


def test_main_text_is_the_article(data_root):
    import html
    for page in pq.read_table(f"{data_root}/sf0.01/pages.parquet")["html"].to_pylist():
        inside = re.search(r"(?s)<article>(.*?)</article>", page)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b) if "<br>" in b else re.sub("<[^>]*>", "", b)).split())
                  for b in re.split(r"</?(?:p|h1)>", inside)]
        assert html_text.main_text(page) == "\n\n".join(b for b in blocks if b)


def test_main_text_without_an_article_element():
    long = "The report of the council is in the hands of the people and they will read it with care. "
    page = (f"<body><div id='top-menu'><a href=x>Home</a> <a href=y>News</a></div><h2>A title</h2><div>{long}&eacute;&#33;</div><div>Short.</div>"
            f"<div>{long}<i>so</i>me</div><div class='cookie-notice'>{long}</div><div class=comments><p>{long}</div><p><a href=z>All of our other stories</a></p></body>")
    assert html_text.main_text(page).split("\n\n") == ["A title", long + "é!", "Short.", long + "some"]


LONG = "The report of the council is in the hands of the people and they will read it with care."


@pytest.mark.parametrize("page", [
    "<body><form><div><h2>A title</h2><p>{}</p></div></form>",
    "<body><form><article><h2>A title</h2><p>{}</p></article></form>",
    "<body><article class='post comments-open'><h2>A title</h2><p>{}</p></article>",
    "<body><div class='content has-sidebar'><h2>A title</h2><p>{}</p></div>",
    "<body><div class='sidebar-right'><h2>A title</h2><p>{}</p></div>",
    "<html><head><title>x</title><meta name=a><body><h2>A title</h2><p>{}</p>",
    "<head><title>x</title><h2>A title</h2><p>{}</p>",
])
def test_outer_elements_do_not_hide_the_text(page):
    assert html_text.main_text(page.format(LONG)) == f"A title\n\n{LONG}"


def test_small_forms_are_no_text():
    assert html_text.main_text(f"<article><p>{LONG}</p><form>Your name <button>Send</button></form></article>") == LONG


@pytest.mark.parametrize("text", [
    "Rada miasta ogłosiła w poniedziałek, że nowy most na rzece nie będzie gotowy do końca roku, bo brakuje stali i ludzi do pracy.",
    "Городской совет сообщил в понедельник, что новый мост на реке не будет готов до конца года, и это связано с нехваткой стали.",
    "市议会在星期一说，新的桥在今年年底之前不会完成，因为没有足够的钢材和工人。" * 3,
    "สภาเมืองแจ้งเมื่อวันจันทร์ว่าสะพานใหม่ข้ามแม่น้ำจะยังไม่แล้วเสร็จภายในสิ้นปีนี้เนื่องจากขาดแคลนเหล็กและคนงาน",
])
def test_main_text_of_other_languages(text):
    page = f"<body><div><a href=x>Menu</a></div><div>{text}</div><div><a href=y>More</a></div><div>{text}</div><div><a href=z>End</a></div>"
    assert html_text.main_text(page) == f"{text}\n\n{text}"


def test_code_between_paragraphs_stays():
    code = "total = sum(price * count for price, count in basket.items()); print(total, file=log, flush=True)"
    assert html_text.main_text(f"<body><div>{LONG}</div><pre>{code}</pre><div>{LONG}</div>") == f"{LONG}\n\n{code}\n\n{LONG}"


def test_malformed_pages_never_fail_and_take_linear_time():
    # Markup made up for the test.
    rng, parts = random.Random(1), ["<", ">", "/", "!", "-", "a", "p", "=", "'", '"', " ", "&", "#", "x", "div", "script", "[", "]", "?", "1", ";", "\0", "\u00e9"]
    for _ in range(20_000):
        html_text.main_text("".join(rng.choice(parts) for _ in range(rng.randrange(30))))
    started = time.process_time()
    for part in ("<a ", "<!--", "<div>", "<", "</p>", "<a b='", "&#99999999999;", "<svg>", "a<br>", '<a "'):
        html_text.main_text(part * (300_000 // len(part)))
    html_text.main_text("<div>" * 40_000 + "</span>" * 40_000)
    assert time.process_time() - started < 20


@pytest.mark.parametrize("html, wanted", [
    (f"<article><p>{LONG}<p>a <![ b ]> c <!-- d > --> e</article>", f"{LONG}|a c e"),
    (f"<article><p>{LONG}</article><section class='comments'><article><p>{LONG}</article></section>", LONG),
    (f"<div class='sidebar'><article><p>{LONG}</article></div><main><p>{LONG}</main>", LONG),
    (f"<section class='comments'><article><p>{LONG}</article></section>", LONG),       # no other text
    (f"<article><p>{LONG} where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds</article>", f"{LONG} where x=2 holds"),
    (f"<article title='a > b'><p>{LONG}&#{'9' * 5000}; &#{'0' * 5000}65;</article>", f"{LONG}\ufffd A"),
    (f"<script>if (a < b) '<p>{LONG}'</script><article><p>{LONG}</article>", LONG),
])
def test_what_belongs_to_a_page(html, wanted):
    assert html_text.main_text(html) == "\n\n".join(" ".join(w.split()) for w in wanted.split("|"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_dates_and_other_numbers_are_no_personal_data(spark, data_root, folder):
    # All numbers are made up for the test.
    field = pii.learn(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"))
    for text in ("2024-03-04 12:30:00", "12:30 14:50 16:10", "on 04.03.2024 at 12:30 or 05.03.2024 at 14:50", "03/04/2024 12:30:00", "$1,299.00 and $2,450.50",
                 "1,250,000 3,400,000", "v2.14.3 to v2.15.0", "from 1998 to 2024", "1998 1999 2000 2001", "pages 1203 1204 1205", "2024-03-04T12:30:00Z", "12:30-14:50 16:10-18:20"):
        assert pii.find_spans(text, field)[1] == [], text
    assert [k for *_, k in pii.find_spans("call (415) 555-0134 now", field)[1]] == ["phone"]


def test_best_segmentation_against_all():
    rng, text = random.Random(4), "12 (415) 555-0134 4111.1111 a@b.example"
    run, = pii.runs(text)
    for _ in range(20):
        field = pii.Field()
        choices = {end: [] for end in range(1, len(run) + 1)}
        for end, here in enumerate(field.segments(text, run), 1):
            for begin, kind, seen, _ in here:
                for feature in seen:
                    field.weights.setdefault((kind, feature), rng.uniform(-1, 1))
        for end, here in enumerate(field.segments(text, run), 1):
            choices[end] = [(begin, kind, score) for begin, kind, _, score in here]

        def every(end):
            if not end:
                yield 0.0, []
            for begin, kind, score in choices.get(end, ()):
                for before, spans in every(begin):
                    yield before + score, spans + [(run[begin][0], run[end - 1][1], kind)] * (kind != pii.OUTSIDE)

        assert field.best(text, run) == max(every(len(run)), key=lambda found: found[0])[1]


def test_phrases_go_on_across_windows():
    # Letters made up for the test: languages of few letters, so that phrases are long.
    rng = random.Random(5)
    samples = {name: "".join(rng.choice(letters) for _ in range(3000)) for name, letters in (("one", "ab"), ("two", "abc"))}
    languages = langid.Languages({name: [text] for name, text in samples.items()})
    texts = [samples["one"][100:900] * 2, "".join(rng.choice("abc ") for _ in range(5000)), "ab" * 700, "a"]
    found = languages.bits([languages.encode(t) for t in texts])
    for text, row in zip(texts, found):
        text = re.sub(" +", " ", text)
        for name, bits in zip(languages.names, row):
            phrases, now = 1, ""
            for letter in text:
                phrases += now + letter not in samples[name]
                now = now + letter if now + letter in samples[name] else letter if letter in samples[name] else ""
            assert abs(bits - phrases * np.log2(3000) / len(text)) < 1e-9


def test_texts_without_a_letter_have_no_language():
    languages = langid.Languages({"en": ["the cat and the dog"], "de": ["der hund und die katze"]})
    assert [lang == "und" for lang, _ in languages.predict(["\U0001F600\U0001F680", "12 % \u20ac", "", None, "\U00010400"])] == [True] * 4 + [False]
