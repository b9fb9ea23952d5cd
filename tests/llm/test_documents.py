"""Similarity links, quality, languages and page text on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm.language import identify_languages, learn_languages
from turnstile.llm.page_text import extract_main_text, page_blocks
from turnstile.llm.personal_data import _EMAIL, _HINTS, _IP, _LOOSE, find_personal_data
from turnstile.llm.quality import fit_quality, grade_documents
from turnstile.llm.similarity_join import similar_documents
from turnstile.llm.words import WINDOW, word_hashes


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _brute_force(rows, width, num, den):
    sets = [_shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[top(i)] = min(lowest.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), lowest[top(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("width,similarity", [(3, (90, 100)), (5, (80, 100)), (2, (2, 3))])
def test_similar_documents_equal_brute_force(spark, width, similarity):
    """A group of near copies longer than a short list, short texts around every size at
    which one more shingle may differ, ties, repeats, nulls and a clashing column."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE two", "é è", "É è"]
    base = [draw.choice(words) for _ in range(90)]
    for _ in range(70):
        copy = list(base)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    for size in range(3, 45):
        text = [draw.choice(words) for _ in range(size)]
        texts += [" ".join(text), " ".join(text[1:]), " ".join([*text, "more"]), " ".join(text[:-1] + ["other"])]
    rows = list(enumerate(texts, start=5))
    rows.append(rows[12])
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = sorted(tuple(r) for r in similar_documents(docs, width, similarity).collect())
    assert got == _brute_force(rows, width, *similarity)


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_word_hashes_do_not_depend_on_windows():
    long_word = "x" * (WINDOW + 10)
    owner, hashes = word_hashes([f"a {long_word} B", None, "b\ta", long_word])
    assert owner.tolist() == [0, 0, 0, 2, 2, 3]
    assert hashes[0] == hashes[4] and hashes[2] == hashes[3] and hashes[1] == hashes[5]


# Made-up text in two invented languages, with an invented insult.
def _sentence(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


NORTH, SOUTH = ["tha", "ing", "er", "wo"], ["ção", "lle", "ou", "mi"]


def test_languages_are_told_apart_and_spans_follow_the_text(spark):
    draw = random.Random(1)
    known = [(_sentence(draw, s, 40), lang) for s, lang in ((NORTH, "no"), (SOUTH, "so")) for _ in range(30)]
    model = learn_languages(spark.createDataFrame([*known, (None, "no"), ("x", None)], "text string, lang string"))
    north, south = _sentence(draw, NORTH, 30), _sentence(draw, SOUTH, 12)
    rows = [(1, f"{north} {south}"), (2, south), (3, None), (4, "12 !"), (5, ""), (2, south)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {1: "no", 2: "so", 3: "und", 4: "und", 5: "und"}
    assert [s["lang"] for s in found[1]["spans"]] == ["no", "so"]
    assert 0.5 < found[1]["score"] < 1 and found[2]["score"] == 1 and found[3]["score"] == 0
    assert identify_languages(docs.limit(0), model).collect() == []
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_grades_are_ordered_on_held_out_text(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        text = _sentence(draw, NORTH, 40)
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        elif i % 3 == 1:
            text = text.replace(" ", " blorkhead ", 1)
        rows.append((i, text, i % 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_quality(docs.drop("grade"), docs.where("doc_id < 450").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    graded = grade_documents(docs.where("doc_id >= 450"), model, 2).toPandas()
    assert (graded["selected"] == (graded["grade"] == 2)).mean() > 0.97
    means = graded.groupby("grade")["expected_grade"].mean().tolist()
    assert means == sorted(means)
    odd = spark.createDataFrame([(1, None, 9), (1, "", 9), (None, "a " * 99999, 9)], "doc_id long, text string, selected int")
    tails = [r["tail_probability"] for r in grade_documents(odd, model, 1).collect()]
    assert tails[0] == tails[1] and all(0 <= t <= 1 for t in tails)
    unrated = fit_quality(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, grade int"))
    assert {r["tail_probability"] for r in grade_documents(docs, unrated, 1).collect()} == {0.5}


def test_page_text_keeps_the_article_only(spark):
    article = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><li>Menu</li></nav>"
        "<div class='cookie-notice'>We use</div><article><h1>One &amp; two</h1><p>A <b>bold\n word<p>Next"
        "<div class='ad'>Buy</div><section id='comments'><p>First!</p></section><script>var a='</p>'</script>"
        "<p>Last</article><footer>F</footer>"
    )
    shared = "all of these words appear on every single page of this site"
    bare = "<body><div>{}</div><div>" + shared + "</div><div>{}</div></body>"
    rows = [
        (1, "http://a.x/1", article),
        (2, "http://b.x/1", bare.format("red", "unique words stay")),
        (3, "http://B.x/2", bare.format("blue", "others as well")),
        (4, "http://c.x/2", bare.format("green", "alone")),
        (5, None, None),
        (5, "u", ""),
    ]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r["page_id"], r["url"]): r["text"] for r in found}
    assert texts == {
        (1, "http://a.x/1"): "One & two\n\nA bold word\n\nNext\n\nLast",
        (2, "http://b.x/1"): "red\n\nunique words stay",
        (3, "http://B.x/2"): "blue\n\nothers as well",
        (4, "http://c.x/2"): f"green\n\n{shared}\n\nalone",
        (5, None): "",
        (5, "u"): "",
    }
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page has-sidebar'><p>Top</p>{}<div class='sidebar'>Links</div></div>",
        "<form id='all'><input name='q'>{}</form>",
        "<main><h2>Blog</h2><div class='with-comments'>{}</div></main>",
        "{}<div class='related'><article>Another</article></div>",
    ],
)
@pytest.mark.parametrize("mark", ["", " class='post no-comments'"])
def test_the_surroundings_of_an_article_never_hide_it(page, mark):
    article = f"<article{mark}><p>A long text that stays<p>Its end<form>Sign up</form><div class='share'>Share</div></article>"
    found = page_blocks(f"<body><nav>Menu</nav>{page.format(article)}</body>")
    assert [b for b in found if b != "Blog"] == ["A long text that stays", "Its end"]


@pytest.mark.parametrize(
    "mark,stays",
    [
        ("div class='ad-free content'", True),
        ("section class='search-results-story'", True),
        ("div class='share-price-table'", True),
        ("section id='discussion'", True),
        ("section class='discussion'", False),
        ("div class='comment-list'", False),
        ("div id='ad_box_300x250'", False),
        ("div class='wide social-bar'", False),
    ],
)
def test_a_name_sets_text_aside_only_as_a_whole(mark, stays):
    tag = mark.split()[0]
    found = page_blocks(f"<article><p>Before<{mark}><p>Inside</p></{tag}><p>After</article>")
    assert found == (["Before", "Inside", "After"] if stays else ["Before", "After"])


def test_near_copies_of_an_article_on_one_host_both_keep_it(spark):
    menu = "every page of this site begins with these same words"
    article = "a story that was printed twice on this site with another last word"
    texts = [f"{article} here", f"{article} there", *(f"page {n} says something else" for n in ("one", "two", "three"))]
    rows = [(i, f"http://d.x/{i}", f"<body><div>{menu}</div><p>{t}</p></body>") for i, t in enumerate(texts)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict(enumerate(texts))


def test_articles_lose_what_their_site_repeats_in_them(spark):
    """Made-up pages: one line stands in every marked article, another in few of them. Near copies
    of an article fill most of a second site and stay whole, and so do articles of a small site."""
    note = "read all of our stories first by joining the readers club today"
    quote = "a line that a few of the articles on this site quote in full"
    draw = random.Random(8)
    own = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(40)) for _ in range(90)]
    rows, want = [], {}
    for i in range(40):
        rest = f"<p>{quote}</p>" if i % 5 == 0 else ""
        rows.append((i, f"http://e.x/{i}", f"<nav>Menu</nav><article><p>{own[i]}</p><p>{note}</p>{rest}</article>"))
        want[i] = own[i] + (f"\n\n{quote}" if rest else "")
    for i in range(40, 80):
        want[i] = f"{own[40]} copy {i}" if i < 70 else own[i]
        rows.append((i, f"http://f.x/{i}", f"<article><p>{want[i]}</p></article>"))
    for i in range(80, 84):
        want[i] = f"{own[i]}\n\n{note}"
        rows.append((i, f"http://g.x/{i}", f"<article><p>{own[i]}</p><p>{note}</p></article>"))
    pages = spark.createDataFrame(rows + rows[:1] * 50, "page_id long, url string, html string").repartition(7)
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows) + 50
    assert {r["page_id"]: r["text"] for r in found} == want


def _base_spans(text):
    """Personal data in its usual forms, by the plain patterns."""
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda f: 16 <= len(digits(f)) <= 19 and luhn(digits(f))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 8 <= len(digits(f)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (form, ok) in forms.items() for m in re.finditer(form, text or "") if ok(m[0])]


def test_usual_forms_equal_plain_patterns(spark):
    """Made-up strings that nearly are addresses or numbers, next to each other."""
    draw = random.Random(4)
    parts = ["a@b.c", "@", ".", "a", "é", "🙂", " ", "-", "+", "1", "12", "255", "256.", "0.0.0.0", "1.2.3.4.5.6.7.8.9", "\n"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "a_b%c@d-e.f-g.", "00000000001.2.3.4", "( ", "5" * 19]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(1500)]
    texts += [None, "", "x" * 3000, "a@b.c " * 3000, "1 " * 3000, "a@b" + ".c" * 3000, texts[3], texts[3]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(8)
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = _base_spans(text)
        assert got[i]["base"] == ",".join(want), repr(text)[:300]
        assert [got[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(w.startswith(k) for w in want) for k in ("email", "ip", "card", "phone")]
        assert set(want) <= set(got[i]["spans"].split(",")) | {""}


def test_every_match_of_a_form_holds_its_hint(spark):
    """Made-up strings from the parts of written-out addresses, digit groups and numbers."""
    draw = random.Random(8)
    parts = [" at ", " dot ", "[at]", " (at) ", "{dot}", "@", "user", "a.b", ":", "::", "fe80", "1", "12", "555", " ", "(", "/", "+", "-", "\n", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(20_000)] + ["1.2.3.4", "user at host dot example", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    forms = {"email": _EMAIL, "ip": _IP, "loose": _LOOSE}
    assert set(_HINTS) == set(forms)
    for kind, form in forms.items():
        matching = docs.where(F.size(F.regexp_extract_all("text", F.lit(form), F.lit(0))) > 0)
        assert matching.count() > 0
        assert matching.where(~F.col("text").rlike(_HINTS[kind])).collect() == []


def test_very_long_runs_take_no_longer_than_their_length(spark):
    """Made-up runs that could begin an address at every place."""
    texts = ["x" * 3_000_000, "1" * 3_000_000, "1 " * 1_000_000, "a." * 1_000_000, "a@b.c " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert [got[i]["base"] for i in range(4)] == [""] * 4
    assert got[4]["n_email"] == 100_000 and got[4]["base"].endswith("email:599994:599999")


def test_surroundings_reveal_other_forms(spark):
    """Made-up contact lines: the usual forms teach the words before them, these words find
    other forms, and a form found there teaches further words. Numbers elsewhere stay."""
    draw = random.Random(6)
    rest = ["the parcel weighs", "a long day in", "order", "we met at the", "room", "nothing else"]
    texts = []
    for i in range(12):
        texts.append(f"{draw.choice(rest)} you can call me on +1 (555) 555-01{i:02} {draw.choice(rest)}")
        texts.append(f"{draw.choice(rest)} write to our mailbox user{i}@mail.example.com {draw.choice(rest)}")
    start = len(texts)
    texts += [f"ask and call me on 555 01{i:02} now" for i in range(6)]  # found through the usual form
    texts += [f"my landline 555 01{i:02} rings" for i in range(5)] + ["my landline 0555 777 123 rings"]  # found in the second round
    texts += ["write to our mailbox user at host dot example today"]
    clean = len(texts)
    texts += ["order 2024 0501 77 from the shop", "the parcel weighs 1234567 grams", "call me on Monday", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    for i in range(start, clean):
        kind, form = ("email", r"user at host dot example") if "mailbox" in texts[i] else ("phone", r"[0-9][0-9 ]+[0-9]")
        m = re.search(form, texts[i])
        assert got[i] == f"{kind}:{m.start()}:{m.end()}", texts[i]
    assert all(got[i] == "" for i in range(clean, len(texts)))


def test_personal_data_of_an_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
