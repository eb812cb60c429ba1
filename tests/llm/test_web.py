"""URL filtering and HTML extraction tests. All inputs are synthetic; some are deliberately malformed."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparison import values
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tickloom.llm.html_text import extract_main_text, main_text
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import (
    apply_url_rules,
    filter_allowed_urls,
    create_rules_df,
)

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

FIRST_PARAGRAPH = "Rivers rise in spring, when the snow melts, and the meadows along them flood for weeks."
SECOND_PARAGRAPH = (
    "Farmers, who have always known this, keep their barns on the higher ground."
)
ARTICLE_HTML = (
    f"<h1>Floods</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Floods {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>" + "I agree, really, and so does my aunt, who lives there. " * 9 + "</p>"
)
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/x">Another story, with a long, long title</a></li>' * 9
    + "</ul>"
)


def test_url_rules_match_hand_computed_results(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/es/a://b.com/": ("É.net", "/es/a://b.com/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, enumerate(cases)),
        create_rules_df(spark, URL_RULES),
    )
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_hash_prefix_collisions_do_not_change_verdicts(spark, rng, at_scale):
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "bb", "c"], repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(path)
            for size in range(5)
            for path in product("xy/", repeat=size)
        ),
    ]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(500)
    ]
    urls = [
        f"http://{rng.choice(['', 'w.'])}{rng.choice(hosts)}{rng.choice(paths)}"
        for _ in range(400)
    ]
    urls += [urls[0]] * 200 + [
        "http://" + "a." * 20_000 + "c" + "/x" * 20_000,
        "://",
        "http://.a./",
    ]
    rules_df = create_rules_df(spark, [*rules, ("block", None, "/"), (None, "a", "/")])
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, enumerate(urls)), rules_df, prefix_bytes=1
    )
    assert values(verdicts_df, "page_id", "host", "path", "rule", "verdict") == [
        (n, *brute_force.url_verdict(url, rules)) for n, url in enumerate(urls)
    ]


@pytest.mark.parametrize(
    "rules, kept", [([("allow", "A.org", None)], [None, 1, 1]), ([], [])]
)
def test_allowlist_preserves_schema_and_duplicate_rows(spark, rules, kept):
    rows = [
        *[(1, "http://a.org")] * 2,
        (None, "http://a.org/x"),
        (2, "http://b.org/"),
        (3, None),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    allowed_df = filter_allowed_urls(
        pages_df, create_rules_df(spark, rules), default="block"
    )
    assert allowed_df.dtypes == pages_df.dtypes
    assert values(allowed_df, "page_id") == kept


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><style>p{{}}</style><script>a='</p>'</script><article>{ARTICLE_HTML}<!-- c -->",
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{COMMENTS_HTML}",
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved.</div>",
        f"<article>{ARTICLE_HTML}<div class='ad'>Buy</div>{LINKS_HTML}<form><p>Your name</p></form></article>",
        f"<article>{ARTICLE_HTML}</article><section id=readerComments><article>{COMMENTS_HTML * 5}</article>",
        f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div>{ARTICLE_HTML}</div><aside>{COMMENTS_HTML}</aside>",
        f"<body class=menu><form><div class='page has-sidebar'>{ARTICLE_HTML}</div></form>",
        f"<div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>{COMMENTS_HTML}</div></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<p hidden>No</p><tr><td>Contact us</table>",
        "<article>"
        + ARTICLE_HTML.replace(
            "<h1>Floods</h1>", "<header><h1>Floods</h1>By Ann</header>"
        ),
        f"<article><h1>Floods</h1><div><p>{FIRST_PARAGRAPH}</div><ul><li>Yes.</ul><div><p>{SECOND_PARAGRAPH}</div>",
        f"<h1>Floods</h1><div class=part><p>{FIRST_PARAGRAPH}</div><p>Yes.<div class=part><p>{SECOND_PARAGRAPH}</div>",
        f"<div class=x1>{ARTICLE_HTML}</div><div class=x2>{f'<div>{COMMENTS_HTML}</div>' * 2}</div>",
        f"<div><h1>Site</h1><p>A motto</p></div><div class='tag-search category-ads'>{ARTICLE_HTML}</div>",
        f"<div>Floods<br>{FIRST_PARAGRAPH}<br/>Yes.<hr>{SECOND_PARAGRAPH}</div><div>{LINKS_HTML}</div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div>All rights reserved.</div>",
        f"<div class='story ad-free social_enabled'>{ARTICLE_HTML}</div><div class='menu menu-open'>Home",
        f"<article>{ARTICLE_HTML}</article><div id=comments><article><h1>Re</h1>{COMMENTS_HTML * 5}</article>",
        f"<main>{ARTICLE_HTML}<div class=related><article><h1>Next</h1>{COMMENTS_HTML}</article></div></main>",
    ],
)
def test_extracts_article_text_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_linked_cells_and_quotes_in_article_are_not_treated_as_navigation():
    table = f"<table><tr><th><a href=a>Rhine</a><tr><td><a href=b>Elbe</a><td>{FIRST_PARAGRAPH}</table>"
    page = f"<article>{ARTICLE_HTML}{table}<blockquote><a href=c>Run!</a></blockquote></article>"
    assert main_text(page) == f"{ARTICLE_TEXT} Rhine Elbe {FIRST_PARAGRAPH} Run!"
    pagination = "<table><tr><td><a href=a>Previous</a><td><a href=b>Next</a></table>"
    assert main_text(f"<article>{ARTICLE_HTML}{pagination}</article>") == ARTICLE_TEXT


def test_decodes_entities_once_and_adds_spaces_only_between_blocks():
    page = "<p> A&amp;B,\n\t<b>bo</b>ld <a href=x>link</a> &amp;lt; &#233;&#x1F600; 1 < 2<p>End</i>"
    assert main_text(page) == "A&B, bold link &lt; é\U0001f600 1 < 2 End"
    assert main_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a\thref> </a> <article> <header> <h1> <main> <form> "
            '<nav> <script> <svg/> <!-- <![ <? < > </ &# &#x; " text, <span\tclass=ad>'.split(
                " "
            )
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_full_text_for_every_row(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    nested_html = "<div>" * 20_000 + FIRST_PARAGRAPH
    pages = [None, "", f"<nav>{LINKS_HTML}</nav>", long_html, nested_html, ARTICLE_HTML]
    rows = [
        *((n, None, page) for n, page in enumerate(pages)),
        *[(None, None, ARTICLE_HTML)] * 2,
    ]
    texts = values(
        extract_main_text(with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))),
        "page_id",
        "text",
    )
    expected = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "",
        " ".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        ARTICLE_TEXT,
    ]
    assert [text for _, text in texts] == expected
