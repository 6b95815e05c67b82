"""Tests for wrapper inference and article extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tagtrail.llm import html_extraction
from tagtrail.llm.html_extraction import extract_main_text, infer_wrappers
from tagtrail.llm.html_tokens import parse_blocks
from tagtrail.llm.main_text import article_fingerprint, extract_article_text
from tagtrail.llm.queries import page_texts
from tagtrail.llm.wrappers import from_json, generalise, build_page_pattern
from tests.llm.support import run_duckdb_query, prose, table
from tests.support import session_conf, collect_sorted_tuples

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<nav><a href=/>Home</a></nav>": "",
    "<p>a &amp;amp; b&nbsp;&#x1F600; &lt;p&gt; 1 < 2\n\t c": "a &amp; b 😀 <p> 1 < 2 c",
    "<P>un<B>broken</b><br>word<p>next</div></p></p>tail": "unbroken word next tail",
    '<title>T</title><script>x = "<p>no</p>"</script><!-- <p>no --><p title="a > b">yes<style>p{}': "yes",
    "<article><header><h1>Head</h1><p>By someone</header><p>Body<aside>Tip</aside><form>Join</form>": "Head Body",
    "<form><div class='with-sidebar'><main><p>Body</main><div id=sideBar2 class=sidebar>no</div></div></form>": "Body",
    "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table></article>": "a b c d e f",
    "<article><h2>1</h2><p>2<p>3<h2>4</h2><p>5<div hidden>no</div><pre>6</pre></article>": "1 2 3 4 5 6",
    "<article>" + "<p>yes<div class='ad box'>no</div>" * 3: "yes yes yes",
    "<div>Site</div><div><h1>Head</h1><p>Body</div><div>Imprint</div>": "Head Body",
    "<div class='page has-sidebar'><div><p>Body</div><div class=sidebar>no</div></div>": "Body",
    "<article class='post tag-cookies category-social'><h2>Head</h2><p>Body</article>": "Head Body",
    "<form><nav>no</nav><div><h1>Head</h1><p>Body</div></form>": "Head Body",
    "<div class=content-sidebar-wrap><article><p>Body</article><div class=sidebar>no</div></div>": "Body",
    "<div><p>A body of some length</div><div><form><h1>Join</h1><p>now</form></div>": "A body of some length",
    "<div><p>Body</div><div id=comments><article><p>A far longer reply</article></div>": "Body",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>para" * 50_000: " ".join(["para"] * 50_000),
}

# The article goes in {title} and {body}. Only the first layout has semantic markup; the others need a wrapper.
PAGE_TEMPLATES = [
    """<header><h1>Site</h1></header><div class="cookie-bar">{noise}</div><main><article><h1>{title}</h1>{body}
    <div>Share this story with your friends</div><section id="comments">{comments}</section></article>
    <aside>{noise}</aside></main><footer>{noise}</footer>""",
    """<div class=a><ul>{menu}</ul></div><div class=b><div class=c><h1>{title}</h1><div class=d>{body}</div></div>
    <div class=e>{comments}</div></div><div class=f>{legal}</div>""",
    "<table><tr><td class=l>{menu}<td class=r><h2>{title}</h2>{body}</table><div>{legal}</div>",
]


def pages(spark, rows):
    return table(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id bigint, url string, html string",
    )


def pattern(page: str):
    return build_page_pattern(parse_blocks(page))


def infer_wrapper_expression(*samples: str) -> str:
    wrapper, *other_patterns = map(pattern, samples)
    for other_pattern in other_patterns:
        generalise(wrapper, other_pattern)
    return wrapper.expression().removeprefix("<body>").removesuffix("</>")


@pytest.fixture(scope="module")
def sites() -> tuple[list[tuple], list[tuple]]:
    """Return pages from three hosts and the expected article text of each page."""
    rng, rows, articles = random.Random(9), [], []

    def generate_text(max_words):
        return " ".join(prose(rng, rng.randint(max_words // 2, max_words)))

    for page_id in range(60):
        title, paragraphs = generate_text(6), [
            generate_text(40) for _ in range(rng.randint(1, 5))
        ]
        page = PAGE_TEMPLATES[page_id % 3].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            comments="".join(
                f"<div><b>{generate_text(2)}</b><p>{generate_text(30)}</p></div>"
                for _ in range(rng.randint(0, 6))
            ),
            menu="".join(
                f"<li><a href=/>{generate_text(4)}</a></li>" for _ in range(30)
            ),
            legal="All rights are reserved by the owners of this site. " * 40,
            noise=generate_text(20),
        )
        rows.append(
            (
                f"https://{'Site' if page_id % 2 else 'site'}{page_id % 3}.example:80/{page_id}",
                page,
            )
        )
        articles.append((page_id, " ".join([title, *paragraphs])))
    return rows, articles


def test_generalises_mismatches_to_slots_optional_groups_and_repeated_groups():
    assert (
        infer_wrapper_expression("<h1>a</h1><p>same", "<h1>b</h1><p>same")
        == "<h1>#slot</><p>#text</>"
    )
    assert (
        infer_wrapper_expression("<h1>a</h1><p>x", "<h1>a</h1><h2>b</h2><p>x")
        == "<h1>#text</>(<h2>#text</>)?<p>#text</>"
    )
    assert (
        infer_wrapper_expression("<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>")
        == "<ul>(<li>#slot</>)+</>"
    )
    assert (
        infer_wrapper_expression("<h1>a</h1>", "<h1>a</h1><p>b<p>c")
        == "<h1>#text</>(<p>#text</>)*"
    )
    assert (
        infer_wrapper_expression("<dt>a<dd>b", "<dt>c<dd>d<dd>e<dt>f<dd>g")
        == "(<dt>#slot</>(<dd>#slot</>)+)+"
    )


def test_extracts_single_pages_including_malformed_html(spark):
    extracted = extract_main_text(
        pages(spark, [(f"//host{i}", page) for i, page in enumerate(SINGLE_PAGE_CASES)])
    )
    assert collect_sorted_tuples(extracted, "page_id", "text") == list(
        enumerate(SINGLE_PAGE_CASES.values())
    )


@pytest.mark.parametrize("depth", [70, 5000])
def test_deep_nesting_preserves_element_semantics_and_end_tags(depth):
    unclosed_divs = "<div>" * depth
    words = [f"w{i}" for i in range(depth)]
    cases = {
        f"<article>{unclosed_divs}Body</article><footer>no</footer><div class=ad>no</div>": "Body",
        f"<nav>{unclosed_divs}no</nav><article><h1>Head</h1><p>Body</article>": "Head Body",
        f"{unclosed_divs}<p>no<article><header><h1>Head</h1>no</header>Body<div class=ad>no</div></article>": "Head Body",
        "".join(f"<div><p>{word}" for word in words): " ".join(words),
    }
    for page, expected_text in cases.items():
        wrapper = from_json(pattern(page).to_json())
        generalise(wrapper, pattern(page))
        assert wrapper.expression() == pattern(page).expression()
        assert (
            extract_article_text(pattern(page), wrapper)
            == extract_article_text(pattern(page), None)
            == expected_text
        )


def test_wrappers_extract_articles_without_semantic_markup(spark, sites):
    rows, articles = sites
    assert (
        collect_sorted_tuples(extract_main_text(pages(spark, rows)), "page_id", "text")
        == articles
    )
    assert extract_article_text(pattern(rows[2][1]), None) != articles[2][1]


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages_without_broadcast(
    spark, sites, monkeypatch
):
    rows, articles = sites
    wrappers = infer_wrappers(pages(spark, rows[:30]))
    assert collect_sorted_tuples(wrappers, "host", "n_pages") == [
        (f"site{i}.example", 10) for i in range(3)
    ]
    assert collect_sorted_tuples(wrappers) == collect_sorted_tuples(
        infer_wrappers(pages(spark, rows[:30][::-1]).repartition(5))
    )
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", 0)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_tuples(
                extract_main_text(pages(spark, rows), wrappers), "page_id", "text"
            )
            == articles
        )


def make_slug(number: int) -> str:
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_infers_template_per_layout_for_host_with_thousands_of_parts(spark):
    page = (
        "<div class={0}><div class=c><p>Story {1}</div><div class=f>{0}: "
        + "All rights reserved. " * 5
    )
    pages_df = pages(
        spark,
        [("//a.example", page.format(make_slug(i // 3), i)) for i in range(1800)]
        + [("//b", "Small")],
    )
    wrappers = infer_wrappers(pages_df)
    assert collect_sorted_tuples(
        extract_main_text(pages_df, wrappers), "page_id", "text"
    ) == [
        *((i, f"Story {i}") for i in range(1800)),
        (1800, "Small"),
    ]
    assert collect_sorted_tuples(
        wrappers.filter("wrapper IS NULL"), "host", "n_pages"
    ) == [("a.example", 1800)]


def test_heading_slugs_do_not_affect_extraction_of_seen_or_unseen_pages(spark, sites):
    rows, articles = sites
    headings = "".join(f"<h3 id={make_slug(i)}>w{i}</h3>" for i in range(1100))
    wrappers = infer_wrappers(
        pages(spark, [*rows[:30], *((url, headings) for url, _ in rows[:3])])
    )
    assert (
        collect_sorted_tuples(
            extract_main_text(pages(spark, rows), wrappers), "page_id", "text"
        )
        == articles
    )
    assert wrappers.filter("wrapper IS NULL").count() == 3


def test_handles_duplicate_pages_null_urls_and_column_collisions(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>Body</article>"
    pages_df = pages(
        spark, [("http://a.example/", page)] * 5 + [(None, page), ("no url", page)]
    )
    colliding_df = pages_df.withColumns(
        {"page_id": lit(None), "host": lit(1), "wrapper": lit(2), "text": lit(3)}
    )
    assert (
        collect_sorted_tuples(extract_main_text(colliding_df), "page_id", "text")
        == [(None, "Title Body")] * 7
    )


def test_text_shared_only_by_duplicate_articles_is_not_boilerplate(spark):
    duplicate_page = "<article><p>Body<blockquote>Quote</blockquote><ul><li><a href=/>Next</a></ul></article>"
    rows = [
        ("//a.example", page)
        for page in [
            *[duplicate_page] * 4,
            *(f"<article><p>Story {i}" for i in range(8)),
        ]
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )[0] == (0, "Body Quote")


@pytest.mark.parametrize("by_parts", [False, True])
def test_duplicates_and_near_duplicates_keep_full_text_regardless_of_host_share(
    spark, by_parts
):
    duplicate_cases = {
        "<article><p>Body<blockquote>Quote</blockquote></article><footer>{0}": "Body Quote",
        "<article><h1>Head</h1><div class=date>Day {0}</div><p>Body": "Head Day {0} Body",
        "<article><h1>Head</h1><p>Draft {0}<h2>Part</h2><h3 id={1}>End": "Head Draft {0} Part End",
        "<article><div>May {0}, 2024</div><p>Body<ul><li>Item": "May {0}, 2024 Body Item",
        "<div><h1>Head</h1><div>2024-05-0{0}</div><p>Body": "Head 2024-05-0{0} Body",
    }
    shared_template = "<article><h1>Head {0}</h1><p>Story {0}{1}<div>Tell your friends"
    cases = [
        ("//shared", shared_template.format(i, ""), f"Head {i} Story {i}")
        for i in range(1, 4)
    ]
    cases += [
        (
            "//shared",
            shared_template.format(0, "<pre>Code</pre>"),
            "Head 0 Story 0 Code",
        )
    ] * 20
    for case_index, (page, expected_text) in enumerate(duplicate_cases.items()):
        for num_other_pages in (0, 8):
            url = f"//host{case_index}.{num_other_pages}"
            cases += [
                (url, page.format(i, make_slug(i)), expected_text.format(i))
                for i in range(1, 7)
            ]
            cases += [
                (url, f"<article><p>Story {i}", f"Story {i}")
                for i in range(num_other_pages)
            ]
    rows = [case[:2] for case in cases]
    headings = "".join(f"<h4 id={make_slug(i)}>w{i}</h4>" for i in range(1100))
    oversized_pages = [(url, headings) for url in dict(rows) if by_parts]
    wrappers = infer_wrappers(pages(spark, rows + oversized_pages).repartition(3))
    extracted = extract_main_text(pages(spark, rows), wrappers)
    assert collect_sorted_tuples(extracted, "page_id", "text") == [
        (page_id, case[2]) for page_id, case in enumerate(cases)
    ]


def test_pages_sharing_site_name_have_distinct_fingerprints():
    assert (
        len(
            {
                article_fingerprint(pattern(f"<div><h1>Site</h1><div><p>Story {i}"))
                for i in range(3)
            }
        )
        == 3
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<h2>",
                "</h2>",
                "<ul>",
                "<li>",
                "</ul>",
                None,
            ]
        )
    )
)
def test_collapsing_repeated_elements_preserves_text_and_order(tokens):
    page = "".join(token or f" w{i} " for i, token in enumerate(tokens * 3))
    assert extract_article_text(
        pattern(f"<article>{page}"), None
    ).split() == re.findall(r"w\d+", page)


def test_query_returns_article_text_for_each_page(spark, data_dir):
    def extract_expected_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    text_by_page_id = {
        page["page_id"]: extract_expected_text(page["html"])
        for page in run_duckdb_query(data_dir, "FROM pages")
    }
    expected = sorted(
        (page_id, text, len(text)) for page_id, text in text_by_page_id.items()
    )
    assert (
        collect_sorted_tuples(page_texts(spark, data_dir), "page_id", "text", "n_chars")
        == expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
