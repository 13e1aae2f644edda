"""Licence scan, compression rules and page text on small texts with known results."""

import random
import re
import string
from collections import Counter
from pydoc_data.topics import topics

import pytest
from pyspark.sql import functions as F

from geoloom.llm.compression_rules import compression_rules
from geoloom.llm.html_text import extract_text, main_blocks
from geoloom.llm.license_scan import scan_licenses
from geoloom.llm.license_texts import LICENSE_TEXTS

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TEXTS = [
    None, "", "...", "MIT License", "mit-license and the MIT  licence", "the gnu general public\nlicense, apache license",
    "cc by cc by cc by nc", "éMIT license", "mit licenses", "K mit license", "gnu gnu general public license " * 3000,
]


def phrase_places(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted((i, label) for phrase, label in BASE.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_base_licences_equal_a_search_word_by_word(spark):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, label string")
    for r in scan_licenses(df).collect():
        places = sorted((x["start"], x["label"]) for x in r.licenses if x["base"])
        assert (r.n_words, places) == phrase_places(TEXTS[r.doc_id])
        assert all(0 <= x["score"] <= 1 for x in r.licenses)
    assert scan_licenses(df.limit(0)).count() == 0


def test_whole_licence_texts_are_found_despite_small_changes(spark, prose):
    rows = []
    for label, text in LICENSE_TEXTS.items():
        words = re.sub(r"[\[\]]", "", text).split()
        # made-up edits: words put in near the start and later on, and one word left out
        edited = [*words[:2], "very", *words[2:27], "own", "odd", *words[27:-3], *words[-2:]]
        rows += [(label, 0, " ".join(words)), (label, 50, f"{prose(4, 50)} {' '.join(edited)} {prose(5, 50)}")]
    rows.append(("", 0, prose(6, 500) + " this software is provided as is and permission is granted to copy it"))
    for r in scan_licenses(spark.createDataFrame(rows, "label string, at int, text string")).collect():
        assert {x["label"] for x in r.licenses} == {r.label} - {""}, r.text
        whole = [x for x in r.licenses if x["score"] > 0.9]
        assert all(abs(x["start"] - r.at) <= 30 for x in whole) and bool(whole) == bool(r.label)
        assert len({(x["label"], x["start"]) for x in whole}) <= 2


def test_licence_scan_stays_in_native_expressions(spark):
    plan = scan_licenses(spark.createDataFrame([("x",)], "text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan.replace("PythonRDD", "")
    assert "Exchange" not in plan


def test_counts_of_the_compression_rules(spark, prose):
    unique = " ".join(f"word{i}" for i in range(100))
    texts = {
        "null": None, "empty": "", "few": "a b c", "plain": prose(3, 400), "marks": "#a *b $c %d &e |f <g> " + unique,
        "lines": f"{unique}\nsame line\n\n\nsame line\nsame line\n \n ", "phrases": "a b c d e f a b c d e " + unique,
        "repeated": "one two three four five six " * 200,
    }
    df = spark.createDataFrame([*texts.items()], "name string, text string")
    got = {r.name: r for r in compression_rules(df).collect()}
    for name, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        r = got[name]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert not got["repeated"].kept
    assert compression_rules(df.limit(0)).count() == 0


LENGTHS = (200, 299, 399, 499, 699, 999, 1499, 1999, 3999, 4096, 9000, 15_999, 40_000)


@pytest.mark.parametrize("letters", [string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits])
def test_random_text_of_any_length_is_rejected(spark, letters):
    # Random strings, made up for the test.
    rng = random.Random(5)
    text = " ".join("".join(rng.choices(letters, k=rng.randint(8, 29))) for _ in range(3000))
    df = spark.createDataFrame([(n, text[:n]) for n in LENGTHS], "size long, text string")
    got = compression_rules(df).collect()
    assert [r["size"] for r in got if r.usual_ratio or r.kept] == []
    assert {r.bad_chunks for r in got if r["size"] > 8192} == {1.0}


def test_prose_of_any_length_compresses_as_usual(spark):
    english = re.sub(r"\s+", " ", topics["specialnames"])
    chinese = ("人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。人人有资格享有本宣言所载的一切权利和自由,"
               "不分种族、肤色、性别、语言、宗教、政治或其他见解、国籍或社会出身、财产、出生或其他身分等任何区别。")
    texts = [english[:n] for n in LENGTHS] + [chinese]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [(r.n_words, r.ratio) for r in compression_rules(df).collect() if not r.usual_ratio or r.bad_chunks] == []


PAGE = """<html><head><title>Title</title><style>p {color: red}</style></head><body>
<nav><a href="/">Home</a> <a href="/about">About</a></nav>
<div class="cookie-notice">We use cookies to make this site work for you.</div>
<article><h1>A short heading</h1>
<p>The cat sat   on the mat &amp; it was not there for the dog, as they had said to her.</p>
<p>Caf&eacute; <b>bo</b>ld &#x41;</p><script>var x = "<p>no</p>";</script></article>
<div class="comments"><p>This is what I think of the article and it is not what you think.</p></div>
<footer>Copyright and all of the rest of it</footer></body></html>"""


def test_page_text_is_the_article_alone(spark):
    expected = ("A short heading The cat sat on the mat & it was not there for the dog, as they had said to her. "
                "Café bold A")
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>only a menu</nav>", "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, other string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(df).collect()}
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}
    assert extract_text(df.limit(0)).count() == 0


def test_long_article_is_kept_whole():
    body = "".join(f"<p>This is paragraph {i} of the story and it is not the last one.</p>" for i in range(5000))
    assert len(main_blocks(f"<article>{body}</article>")) == 5000


@pytest.mark.parametrize("broken", ["<", "<p", "<p><p", "</div></div>text", "<!-- open", "<a href='x", "&#xFFFFFFFF;", "<script>"])
def test_broken_markup_gives_a_result(broken):
    assert isinstance(main_blocks(broken), list)


def test_extra_columns_of_the_same_name_are_replaced(spark):
    df = spark.createDataFrame([("mit license", 7, "old")], "text string, n_words int, licenses string")
    assert scan_licenses(df).select("n_words").first()[0] == 2
    df = df.withColumn("ratio", F.lit("old")).withColumn("kept", F.lit("old"))
    assert compression_rules(df).select("n_words", "kept").first() == (2, False)


PROSE = "The house stood at the end of the road and it was empty for years, as they say. " * 2
POLISH = "Dom stał przy końcu drogi i przez wiele lat nikt tam nie mieszkał, jak mówią sąsiedzi ze wsi. " * 2


@pytest.mark.parametrize("body, want", [
    # An empty svg ends in its own tag.
    (f"<article><p>{PROSE}</p><svg class='a>b'/><p>The end.</p></article>", PROSE + "The end."),
    # Only the whole name of an element counts.
    (f"<article><template-card>Card</template-card><p>{PROSE}</p></article>", "Card " + PROSE),
    (f"<article><p>{PROSE}</p><button>More<p>The end.</p></article>", PROSE + "More The end."),
    # A mark of what stands beside the article doesn't make the wrapper around both furniture.
    (f"<h1>Site</h1><div class='with-sidebar'><article>{PROSE}</article><div class='sidebar'>{PROSE}</div></div>", PROSE),
    (f"<div class='article-share-wrapper'><article>{PROSE}<ul class='share'><li>Post</li></ul></article></div>", PROSE),
    (f"<div>{PROSE}</div><div class='comments'><article>{PROSE * 9}</article></div>", PROSE),
    # Without known stop words, length and links decide.
    (f"<nav><a>Menu</a></nav><div>{POLISH}</div><div>{POLISH}</div><div><a>{POLISH}</a></div>", POLISH + POLISH),
])
def test_text_that_markup_could_hide(body, want):
    """Made-up pages whose markup is easily taken for the end of the article."""
    assert " ".join(b.text for b in main_blocks(f"<html><body>{body}</body></html>")) == want.strip()
