"""Test main-text extraction on synthetic websites."""

import random

import pytest

from roadmetrics.llm.dom import Page
from roadmetrics.llm.style_tree import extract_main_text
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_site_without_semantic_markup(
    host: str, num_pages: int, first_id: int = 0
) -> tuple[list[tuple], list[tuple]]:
    """Generate pages without semantic markup, along with their expected article texts.

    Each page has a site-wide notice, a rotating ad and a fixed closing line that is part of the article.
    """
    rng = random.Random(first_id)
    notice = generate_text(rng, 40)
    ads = [generate_text(rng, 25) for _ in range(3)]
    pages, articles = [], []
    for page_id in range(first_id, first_id + num_pages):
        title = generate_text(rng, 5)
        first_paragraph = generate_text(rng, 30)
        list_item = generate_text(rng, 4)
        last_paragraph = generate_text(rng, 20)
        markup = (
            f"<div>{notice}</div><div><div><a href=/>{generate_text(rng, 3)}</a></div><div><h1>{title}</h1><p>{first_paragraph}"
            f"<div>{rng.choice(ads)}</div><ul><li>{list_item}</ul><p>{last_paragraph}<p>Thanks for reading.</div>"
            f"<div><div>{generate_text(rng, 20)}</div><div>{generate_text(rng, 9)}</div></div></div><div>About {host}</div>"
        )
        pages.append((page_id, f"https://{host}/{page_id}", markup))
        articles.append(
            (
                page_id,
                "\n".join(
                    [
                        title,
                        first_paragraph,
                        list_item,
                        last_paragraph,
                        "Thanks for reading.",
                    ]
                ),
            )
        )
    return pages, articles


def extract_text_rows(spark, pages: list[tuple]) -> list[tuple]:
    return rows_of(
        extract_main_text(make_dataframe(spark, pages, PAGES_SCHEMA)).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize("huge", [False, True])
def test_removes_site_boilerplate_using_only_entropy(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    (pages, articles), (other_pages, other_articles) = (
        make_site_without_semantic_markup("a.example", 120),
        make_site_without_semantic_markup("b.example", 40, 200),
    )
    (single_page,), ((_, article),) = make_site_without_semantic_markup(
        "c.example", 1, 300
    )
    *multi_page_rows, (_, single_page_text) = extract_text_rows(
        spark, [*pages, *other_pages, single_page]
    )
    assert multi_page_rows == articles + other_articles
    assert set(single_page_text.split("\n")) > set(article.split("\n"))


def test_duplicate_articles_keep_their_unique_list_on_large_host(spark):
    pages, articles = make_site_without_semantic_markup("a.example", 300)
    # Add six duplicates with differing markup, and enough exact duplicates to be mistaken for the site template.
    for source_id, tag, variant_ids in [(0, "ol", range(6)), (1, "dl", [0] * 200)]:
        (_, url, markup), (_, article) = pages[source_id], articles[source_id]
        markup_with_list = markup.replace(
            "<p>Thanks", f"<{tag}><li>First step<li>Second step</{tag}><p>Thanks"
        )
        for variant_id in variant_ids:
            pages.append((len(pages), url, f"{markup_with_list}<!-- {variant_id} -->"))
            articles.append(
                (
                    len(articles),
                    article.replace("Thanks", "First step\nSecond step\nThanks"),
                )
            )
    assert extract_text_rows(spark, pages) == articles


def test_falls_back_to_markup_when_host_has_one_distinct_page(spark):
    markup = (
        "<html><head><title>Tab</title><script>let p = '</p>'</script></head><body class='sidebar'><form>"
        "<header><h1>Site</h1></header><nav>Menu</nav><div class='has-sidebar'><div id='cookieBar'>Cookies</div>"
        "<main><article><header><h1>Title</h1></header><p>One  <b>b</b>old\n line &amp;amp; <a href=/>link</a><br>on"
        "<div class='ad-slot'>Buy</div><p hidden>Secret<h2 id='comments-on-style'>Two &#x1F642;</h2><p>Last</article>"
        f"<section class='comments'><article><p>{'Long reply. ' * 99}</article></section></main><aside>More</aside>"
        "</div><footer>Imprint</footer></form>"
    )
    article = "Title\nOne bold line &amp; link on\nTwo 🙂\nLast"
    pages = [
        (1, "https://a.example/", markup),
        (2, "https://b.example/", markup),
        (3, "https://b.example/", markup),
    ]
    assert extract_text_rows(spark, pages) == [(1, article), (2, article), (3, article)]


def test_keeps_article_inside_wrapper_with_boilerplate_class_name(spark):
    markup = "<div id=header><h1>Site</h1><p>Motto</div><div class='page sidebar-left'><h1>Title</h1><div><p>Text"
    assert extract_text_rows(spark, [(1, None, markup)]) == [(1, "Title\nText")]


def test_article_continues_only_in_containers_with_same_class(spark):
    markup = (
        "<div class='c8'><h1>Title</h1><p>The first and longer part.</div><div class='promo'>Buy</div>"
        "<div class='c8'><p>The rest.</div><div class='c4'><p>Beside it.</div>"
    )
    assert extract_text_rows(spark, [(1, None, markup)]) == [
        (1, "Title\nThe first and longer part.\nThe rest.")
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a < b <!-- <p> --> c", ["a < b c"]),
        ("<P title='>'>a</b></div>b<li>c<li>d", ["a", "b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("<p>a<svg/>b<button>x</button>c<script>never closed", ["abc"]),
        ("<p>cut <a href='", ["cut"]),
        (f"&#{'9' * 5000};&nbsp;&copy", ["\ufffd ©"]),
    ],
)
def test_parses_malformed_markup_like_a_browser(markup, blocks):
    assert [block.text for block in Page("site", markup).blocks] == blocks


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(random.Random(1), 200_000)
    pages = [
        (1, None, None),
        (2, "x", ""),
        (3, None, "<nav>Menu</nav>"),
        (4, None, f"{'<div>' * 3000}{long_text}"),
    ]
    pages += [(None, None, "bare 🙂"), (None, None, "bare 🙂")]
    result_df = extract_main_text(
        add_conflicting_columns(
            make_dataframe(spark, pages, PAGES_SCHEMA), "host", "text", "layout", "kept"
        )
    )
    expected = [
        (1, None, "", 0),
        (2, "x", "", 0),
        (3, None, "", 0),
        (4, None, long_text, len(long_text)),
    ]
    assert rows_of(result_df) == [(None, None, "bare 🙂", 6)] * 2 + expected


def test_empty_input_returns_no_rows(spark):
    assert extract_text_rows(spark, []) == []
