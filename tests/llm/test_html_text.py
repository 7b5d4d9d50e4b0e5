from collections import Counter
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.html_blocks import read_page
from riskloom.llm.html_text import MainTextExtractor
from tests.llm.corpus import PAGES_SCHEMA, generate_text, table, with_clashing_columns

# All pages and URLs in this file are synthetic, and some markup is intentionally malformed.


def extract_main_text(html):
    page = read_page(html)
    return "\n".join(
        block for block, is_main in zip(page.blocks, page.is_main) if is_main
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;x<b>y</b> </p><p></p>z",
            "a&b <i> é xy\nz",
        ),
        (
            "<title>t</title><style>p{}</style><script>var a='</p>x'</script><!-- c --><p>a",
            "a",
        ),
        (
            "<p><b>a<br><p>b</p><ul><li>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            "<div class='cookieNotice'>c</div><p>a <span class='ad'>buy</span>b</p><div id='comments'><p>c</div>",
            "a b",
        ),
        (
            "<p>beside</p><article><header><h1>t</h1>by me</header><p>a<article>reply</article></article>",
            "t\na",
        ),
        (
            "<form><div class='page-sidebar'><main><h1>t</h1><p>a</main><p>beside</div></form>",
            "t\na",
        ),
        (
            "<div class='has-sidebar'><p>a</p><p hidden>h</p><p><a href=x>one</a> | <a href=y>two</a></div>",
            "a",
        ),
        (
            "<nav><a>unclosed<article><h1>t</h1><p><a href=x>only a link</a></p><p>t</article>",
            "t\nonly a link\nt",
        ),
        (
            "<p>a</p><div class='comments'><article>a reader's comment</article></div>",
            "a",
        ),
        (
            "<div class='sidebar-left'><h1>t</h1><p>the text</p><div class='sidebar'>s</div></div>",
            "t\nthe text",
        ),
        ("<header><h1>the site's name</h1><p>its motto</header><p>a</p>", "a"),
        (
            "<article><div class='entry-header'><h1>t</h1><p>by me</div><p>a</article>",
            "t\na",
        ),
        ("</div>plain <![broken text</b>", "plain"),
        (
            "<P TITLE='a > b' data-x=\"it's\">1 < 2 <3</P><DIV CLASS=ad>buy</DIV>",
            "1 < 2 <3",
        ),
        ("<div class=ad data-to=/x/>buy</div><div class='ad'/>a<script/>b", "ab"),
        (
            "<!-->a<!-- <p> -- > --!>b<?x y?>c<SCRIPT>'</scripts>'</SCRIPT >d<textarea><!--</textarea>e",
            "abcde",
        ),
        ("<p>a</p><script>never closed <p>b", "a"),
    ],
)
def test_markup_rules(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "damage",
    ["<a ", "<!--", "<a b='", '<a b="c', "</", "<![", "<?", "<a b= ", "<title>"],
)
def test_repeated_unterminated_markup_is_parsed_in_linear_time(damage):
    start_time = process_time()
    assert extract_main_text("<p>kept</p>" + damage * 30_000) == "kept"
    assert process_time() - start_time < 2


def test_character_references_of_any_length_are_decoded():
    assert (
        extract_main_text(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};&#x{'f' * 5_000};&#0;&#1114112;"
        )
        == "A" + "\ufffd" * 4
    )


TOKENS = "<p> </p> <p/> <div> </div> <li> <b> </b> <br> <td> <svg> </svg> <main> <h1> <article> <!-- <![ < &# x".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TOKENS, " ", "<div hidden>", "<i class=ad>"])
        | st.text(max_size=2),
        max_size=25,
    )
)
def test_arbitrary_markup_produces_consistent_blocks(tokens):
    page = read_page("".join(tokens))
    assert len(page.blocks) == len(page.is_main)
    assert all(block and block == " ".join(block.split()) for block in page.blocks)
    assert all(0 <= tree.first < tree.end <= len(page.blocks) for tree in page.subtrees)


def make_non_semantic_page(page_number, paragraphs):
    """Build a page whose template has no semantic tags or class names."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div id='x{page_number}'><ul><li>Home<li>About us</ul></div><div>Offer of the week {page_number % 3}</div>"
        f"<div>{article}<p>Thanks for reading</p></div><div><p>All rights reserved</p></div>"
    )


def test_frequency_only_extraction_removes_host_templates_and_keeps_repeated_article_text(
    spark,
):
    articles = {
        n: [generate_text(n), *["A saying that some articles quote"] * (n % 2)]
        for n in range(30)
    }
    articles[0].append("Home")
    articles |= dict.fromkeys(range(30, 300), [generate_text("copied")])
    rows = [
        (n, f"http://BIG.test/{n}", make_non_semantic_page(n, article))
        for n, article in articles.items()
    ]
    rows += [(1000, "http://other.test/", make_non_semantic_page(0, ["a"]))]
    rows += [(1001, None, make_non_semantic_page(n, [n])) for n in range(6)]
    rows_by_id = {
        row.page_id: row
        for row in MainTextExtractor(use_markup=False)
        .extract(table(spark, rows, PAGES_SCHEMA))
        .collect()
    }
    assert {n: rows_by_id[n].text for n in articles} == {
        n: "\n".join(article) for n, article in articles.items()
    }
    assert [rows_by_id[n].n_template_blocks for n in (1, 1000, 1001)] == [5, 0, 0]


def test_wide_and_deeply_nested_template_is_removed_per_host(spark):
    menu = "".join(f"<li>entry {n}" for n in range(20_000))
    template = f"<ul>{menu}</ul>" + "<div>nested" * 10_000 + "</div>" * 10_000
    rows = [
        (n, f"http://{'a' if n else 'b'}.test/", f"{template}<p>{generate_text(n)}")
        for n in range(6)
    ]
    other_host_row, *same_host_rows = sorted(
        MainTextExtractor().extract(table(spark, rows, PAGES_SCHEMA)).collect()
    )
    assert [(row.text, row.n_template_blocks) for row in same_host_rows] == [
        (generate_text(n), 30_000) for n in range(1, 6)
    ]
    assert (other_host_row.text.count("\n"), other_host_row.n_template_blocks) == (
        30_000,
        0,
    )


def test_extract_handles_edge_case_pages(spark):
    lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "not a url", "<nav>only a menu</nav>", ""),
        (
            4,
            "http://a.test/long",
            "".join(f"<p>{line}" for line in lines),
            "\n".join(lines),
        ),
        (5, "http://a.test/deep", "<div><b>" * 10_000 + "deep", "deep"),
        *[
            (
                None,
                "http://b.test/",
                "<div class='ad'>buy</div><article><p>same</p></article>",
                "same",
            )
        ]
        * 6,
    ]
    pages_df = with_clashing_columns(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        "text",
        "host",
        "blocks",
    )
    actual = MainTextExtractor().extract(pages_df).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert MainTextExtractor().extract(table(spark, [], PAGES_SCHEMA)).collect() == []
