"""Test main text extraction and boilerplate removal. All HTML, valid or malformed, is synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sealbook.llm.extraction import ScoredPage, extract_main_text, find_article_paths
from sealbook.model import LONG, TEXT, struct_of
from sealbook.session import local_frame
from tests.llm.corpora import random_words
from tests.support.compare import assert_same_rows

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p { margin: 0 }</style>
<script>var end = "</p>";</script></head><body class="no-comments"><form><div class="sidebar-left">
<header><h1>The site</h1></header><div id="cookieNotice">We use many kinds of cookies.</div>
<div><a href="/a">Home</a> | <a href="/b>">World news</a> | <a href=/c>Sports results</a></div>
<main><article class="post-123 tag-social"><header><h1>Tea &amp;  cake</h1></header>
<p>One <b>bo</b>ld <a href="/x">word</a>,<span hidden>secret</span>
   caf&eacute;&nbsp;&#x1F33F; &lt;p&gt;<!-- <p>old -->
<div class="ad-slot"><p>Buy now!</div>
<P>Unclosed<br>lines, 1 < 2<ul><li>first<li>second</ul>
<table><tr><td>left<td>right</table><div style="display: none">unseen</div>
<form><label>Name</label><input name=n><button>Send</button></form>
<section id="comments"><article><p>{comment}</p></article></section></article>
<aside>Other stories that you may like</aside></main><footer>&copy; nobody</footer></div></form>"""


def main_text(html):
    page = ScoredPage(html)
    return page.text_of(page.best())


def make_pages_df(spark, rows):
    df = local_frame(
        spark, rows, struct_of(page_id=LONG, url=TEXT, html=TEXT)
    ).coalesce(2)
    return df.withColumns(
        dict.fromkeys(["text", "host", "paths", "n_chars"], lit("clash"))
    )


def test_strips_boilerplate_and_markup_and_emits_blocks_as_lines():
    assert main_text(
        BOILERPLATE_HTML.replace("{comment}", "I disagree at length. " * 40)
    ).split("\n") == [
        "Tea & cake",
        "One bold word, café 🌿 <p>",
        "Unclosed",
        "lines, 1 < 2",
        "first",
        "second",
        "left",
        "right",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav>Menu</nav><footer>Imprint</footer>", ""),
        ("just  text", "just text"),
        ("<div><h1>Head</h1><div class='content'><p>Body</div></div>", "Head\nBody"),
        (
            "<div><section>Part one</section><section>Part two</section></div>",
            "Part one\nPart two",
        ),
        ("<p>cut <script>never ends", "cut"),
        ("<p>cut <a href='", "cut"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("&#" + "0" * 5_000 + "65; &#" + "9" * 5_000, "A �"),
    ],
    ids=[
        "no article",
        "bare",
        "headline",
        "parts",
        "script",
        "tag",
        "deep",
        "references",
    ],
)
def test_handles_html_edge_cases(html, text):
    assert main_text(html) == text


SOURCES = (
    "<ul>" + "".join(f"<li><a href=/{n}>Source {n}</a>" for n in range(3)) + "</ul>"
)


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        ('<h2 id="side-effects">Side effects</h2>', ["Side effects"]),
        ('<section id="related-work"><p>Others tried.</section>', ["Others tried."]),
        ('<section id="cookies"><p>Bake them.</section>', ["Bake them."]),
        ('<div class="social-impact">It is large.</div>', ["It is large."]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        (SOURCES, ["Source 0", "Source 1", "Source 2"]),
        (f'<div class="related-posts">{SOURCES}</div>', []),
        ('<div class="share-this-now"><a href=/s>Share</a></div>', []),
        ('<div class="fb-comments">First!</div>', []),
    ],
)
@pytest.mark.parametrize(
    "box",
    [
        "article",
        'article class="post comments-open"',
        'main class="content sidebar-right"',
    ],
)
def test_class_or_id_keyword_alone_does_not_remove_article_content(box, part, lines):
    article = f"<{box}><h1>Title</h1><p>The story begins.</p>{part}<p>It ends.</{box.split()[0]}>"
    text = main_text(f"{article}<div>Powered by steam</div>")
    assert text.split("\n") == ["Title", "The story begins.", *lines, "It ends."]


def test_drops_site_header_before_headline():
    html = "<div id=main><header><h1>The site</h1></header><h1>Title</h1><p>Story</div>"
    assert main_text(html) == "Title\nStory"


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;!-ab", *"<p> </p> <div <svg> <li> <!--".split()])
    )
)
@settings(deadline=None, database=None)
def test_parses_arbitrary_input_and_normalises_whitespace(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_host_majority_vote_overrides_misleading_page_score(spark, no_broadcast):
    def make_html(page_id, css_class, article, comment):
        return f"<div class='{css_class} n-{page_id}'><p>{article}</div><div class='zz'><p>{comment}</div>"

    def make_typical_case(page_id, url, css_class):
        article = " ".join(random_words(page_id, 60))
        return page_id, url, make_html(page_id, css_class, article, "Ok"), article

    long_comment = " ".join(random_words(9, 400))
    misleading_html = make_html(20, "aa", "Short news.", long_comment)
    cases = [
        *(make_typical_case(n, f"https://one.example/{n}", "aa") for n in range(5)),
        *(make_typical_case(n, "http://one.example:80", "bb") for n in (5, 6)),
        *[(20, "https://ONE.example/a?b", misleading_html, "Short news.")] * 2,
        (
            21,
            "//one.example",
            make_html(21, "bb", "Other layout.", long_comment),
            "Other layout.",
        ),
        (
            22,
            "https://one.example/new",
            "<article>Unknown layout.</article>",
            "Unknown layout.",
        ),
        (23, "https://two.example/", misleading_html, long_comment),
        (None, None, misleading_html, long_comment),
        (24, "not a url", None, ""),
        (24, "", "", ""),
        (
            25,
            "https://two.example/",
            "<p>🌿 line" * 50_000,
            "\n".join(["🌿 line"] * 50_000),
        ),
    ]
    extracted_df = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    expected = (
        {"page_id": n, "url": url, "text": text, "n_chars": len(text)}
        for n, url, _, text in cases
    )
    assert_same_rows(extracted_df.drop("path"), expected)


def test_selects_article_path_for_each_host_template(spark):
    rows = []
    expected = []
    long_comment = " ".join(random_words(999, 400))
    for n in range(160):
        css_class = "q" * (1 + n // 4)
        is_misleading = n % 4 == 0
        article = "Short news." if is_misleading else " ".join(random_words(n, 60))
        comment_html = (
            f"<div class='zz'><p>{long_comment if is_misleading else 'Ok'}</div>"
        )
        rows.append(
            (
                n,
                f"https://one.example/{n}",
                f"<div class='{css_class}'><p>{article}</div>{comment_html}",
            )
        )
        expected.append({"page_id": n, "text": article})
    pages_df = make_pages_df(spark, rows)
    for paths_df in (None, find_article_paths(pages_df)):
        assert_same_rows(
            extract_main_text(pages_df, paths_df).select("page_id", "text"), expected
        )


def test_drops_suspected_boilerplate_only_if_repeated_within_host(spark):
    rows, expected = [], []
    for n in range(4):
        article = " ".join(random_words(n, 60))
        unique_text = f"Others tried {n} times."
        html = f"""<div id=main><header>The site</header><p>{article}</p>
            <section id=related-work>{unique_text}</section><div class=promo-spring>Sale!</div></div>"""
        rows.append((n, f"https://{'one' if n else 'lone'}.example/{n}", html))
        lines = (
            [article, unique_text] if n else ["The site", article, unique_text, "Sale!"]
        )
        expected.append({"page_id": n, "text": "\n".join(lines)})
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows))["page_id", "text"], expected
    )


def test_path_voting_matches_reference(spark):
    rng, rows = Random(1), []
    for n in range(300):
        css_classes = rng.sample(["aa", "bb", "cc", "dd"], rng.randint(1, 3))
        sizes = {
            css_class: rng.randint(1, 30 if css_class[0] == "abc"[n % 3] else 9)
            for css_class in css_classes
        }
        texts = {
            css_class: " ".join(random_words(n % 200, size))
            for css_class, size in sizes.items()
        }
        html = "".join(
            f"<div class={css_class}><p>{text}</div>"
            for css_class, text in texts.items()
        )
        rows.append((n, f"host{n % 12}.example", html))

    scored_pages = [(n, host, ScoredPage(html)) for n, host, html in rows]
    page_counts, votes = Counter(), defaultdict(set)
    for _, host, page in scored_pages:
        page_counts.update({(host, element.path) for element in page.scores})
        votes[host, page.best().path].add(page.text_of(page.best()))
    majority_votes = {
        key: len(texts)
        for key, texts in votes.items()
        if 2 * len(texts) > max(page_counts[key], 2)
    }

    def get_expected_text(host, page):
        candidates = [
            (-majority_votes[host, element.path], element.path)
            for element in page.scores
            if (host, element.path) in majority_votes
        ]
        return page.text_of(page.best(min(candidates)[1] if candidates else None))

    assert any(
        get_expected_text(host, page) != page.text_of(page.best())
        for _, host, page in scored_pages
    )
    expected = [
        {"page_id": n, "text": get_expected_text(host, page)}
        for n, host, page in scored_pages
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows))["page_id", "text"], expected
    )
