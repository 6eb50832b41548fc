"""Test main text extraction on synthetic pages, with and without semantic markup."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meshgauge.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import generate_prose, collect_records, with_conflicting_columns

RNG = random.Random(1)
TITLE = "A title"
BODY = [generate_prose(RNG, 30), "Short.", generate_prose(RNG, 75), "Bye."]
ARTICLE = "\n".join([TITLE, *BODY])
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = [f"<p>{line}</p>" for line in BODY]
ARTICLE_HTML = HEADING + "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(RNG, 4)}</a>" for n in range(6))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_prose(RNG, 150)}</p></div>" for _ in range(3)
)
NOTICE = generate_prose(RNG, 25)
HTML_FRAGMENTS = "<div> </div> <p> <a> </a> <article> <h1> <form> <li> x < &".split()

PAGES = {
    "semantic elements": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>"
    f"{HEADING}</header>{''.join(PARAGRAPHS)}<footer>tags</footer></article><aside><p>{NOTICE}</p>"
    f"</aside></main><footer>{NOTICE}</footer>",
    "named classes": f"<body class='has-sidebar'><div id=cookie-bar>{NOTICE}</div><div class=post>"
    f"{HEADING}{PARAGRAPHS[0]}<div class='ad slot'>{NOTICE}</div>{''.join(PARAGRAPHS[1:])}<form>"
    f"<label>Mail</label></form><section id='comments'>{COMMENTS}</section></div>",
    "nothing but divisions": f"<div>{LINKS}</div><div>{NOTICE}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{LINKS}<p>{NOTICE}</p></div></div><div>{COMMENTS}</div><div>{NOTICE}</div>",
    "a layout table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join([TITLE, *BODY])}<td>{NOTICE}"
    "</table>",
    "divisions as paragraphs": f"<div>{NOTICE}</div><div>"
    + "".join(f"<div><span>{line}</span></div>" for line in [TITLE, *BODY])
    + f"</div>{LINKS}",
    "an interruption": f"<div>{HEADING}{PARAGRAPHS[0]}{LINKS}{''.join(PARAGRAPHS[1:])}</div>",
    "parts of one class": f"<div>{HEADING}<div class=part>{''.join(PARAGRAPHS[:2])}</div>"
    f"<div class=part>{''.join(PARAGRAPHS[2:])}</div></div><div>{NOTICE}</div>",
    "comments as articles": f"<main><article>{ARTICLE_HTML}</article><h2>Replies</h2>"
    + COMMENTS.replace("div", "article"),
    "a misleading class": f"<div>{NOTICE}</div><div class='post comments-open'>{ARTICLE_HTML}"
    f"<p class=share>{NOTICE}</p></div>",
    "comments inside the wrapper": f"<div>{ARTICLE_HTML}<div>{COMMENTS}</div></div>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div><article><p>{NOTICE}</p></article></div>",
    "a head apart from its body": f"<div><div>{HEADING}{PARAGRAPHS[0]}</div>"
    f"<div>{''.join(PARAGRAPHS[1:])}</div></div><div>{COMMENTS}</div>",
    "a title above its text": f"<div>{NOTICE}</div>{HEADING}<div>{''.join(PARAGRAPHS)}</div>",
    "a flat page": f"<div>{NOTICE}</div>{ARTICLE_HTML}<div>{NOTICE}</div>",
    "a form around everything": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "hidden and raw text": "<head><title>x</title><style>p{}</style><SCRIPT>a='</p><p>b'</SCRIPT>"
    f"<!-- <p>c</p> --><p hidden>d<div style='display: none'>e</div>{ARTICLE_HTML}<script>f",
    "unclosed elements": f"</div><article><h1>{TITLE}</h1><p><b>"
    + "<br><p>".join(BODY)
    + "<a hr",
    "an unclosed menu": f"<nav>{LINKS}<main>{ARTICLE_HTML}</main>",
    "an unclosed anchor": f"<div>Hello</div><div><a name=top>{ARTICLE_HTML}</div>",
    "a self-closed frame": f"<article>{HEADING}<iframe src='x'/>{''.join(PARAGRAPHS)}</article>",
    "the site's name as a heading": "<div><h1><a href='/'>Site</a></h1><p>Motto</p></div>"
    f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "a form around an untitled article": "<div>Hello</div><form><article>"
    + ARTICLE_HTML.replace("h1", "h2"),
    "comments under a heading": f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2>{COMMENTS}",
    "comments nested in the article": f"<article>{ARTICLE_HTML}{COMMENTS.replace('div', 'article')}",
    "names in camel case": f"<article class=hasSidebar>{HEADING}<div class=adSlot>{NOTICE}</div>"
    f"{''.join(PARAGRAPHS)}<div id=commentList>{COMMENTS}</div></article>",
    "labels and microdata": f"<article>{HEADING}<div aria-label=Advertisement>{NOTICE}</div>"
    f"{''.join(PARAGRAPHS)}<div itemprop=comment>{NOTICE}</div></article>",
}

# Article endings that resemble boilerplate but are real content, mapped to their expected text.
BOILERPLATE_LOOKALIKES = {
    "<h2 id=side-effects>Side effects</h2><p>None.": "Side effects\nNone.",
    "<section id=related-work><h2>Related work</h2><p>None.": "Related work\nNone.",
    "<pre><code>x = 1 <span class=comment># one</span></code></pre>": "x = 1 # one",
    "<p><a href=/report>The report says so.</a>": "The report says so.",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == ARTICLE
    assert (
        main_text(PAGES[layout].replace("><", ">\n  <").replace(". ", ".\n")) == ARTICLE
    )


@pytest.mark.parametrize("ending", BOILERPLATE_LOOKALIKES)
def test_keeps_content_that_resembles_boilerplate(ending):
    assert (
        main_text(f"<article>{ARTICLE_HTML}{ending}")
        == f"{ARTICLE}\n{BOILERPLATE_LOOKALIKES[ending]}"
    )


def test_decodes_numeric_character_references_of_any_length():
    assert main_text(f"<p>&#{'1' * 5000}; &#{'0' * 5000}65;</p>") == "\ufffd A"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p title='a>b'>1 &lt;b&gt; 2 &amp;amp; <i>thr</i>ee\n\t&#233;&#x1F600; < 4 &am</p>"
    assert main_text(page) == "1 <b> 2 &amp; three é😀 < 4 &am"


def test_keeps_short_article_and_returns_empty_for_boilerplate_only_pages():
    assert (
        main_text(f"<nav>{LINKS}</nav><article><p>Of.</article><div>{NOTICE}</div>")
        == "Of."
    )
    assert main_text(LINKS) == main_text(f"<div class=ad>{NOTICE}</div>") == ""


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize(
    "piece", ["<div>", "<div>x", "<a ", '<a b="', "<!--", "</i>", "<script "]
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_nulls_long_pages_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>é😀"),
        (3, "<p>é😀"),
        (None, PARAGRAPHS[0] * 10_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    actual = collect_records(
        extract_main_text(with_conflicting_columns(pages, "text", "n_chars")), "page_id"
    )
    expected = ["", "", "é😀", "é😀", "\n".join([BODY[0]] * 10_000)]
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (t, len(t)) for t in expected
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
