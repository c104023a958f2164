"""Template inference and main text extraction tests. All sites and pages are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from snapferry.llm.markup import Page
from snapferry.llm.queries import page_texts, read_corpus_table
from snapferry.llm.templates import infer_templates, extract_main_text
from tests.llm.support import generate_prose
from tests.support import to_multiset, table

PAGES_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGES = {
    None: "",
    "": "",
    "just &lt;text&gt;, 1 < 2 &amp;amp; &#" + "9" * 5000: "just <text>, 1 < 2 &amp; �",
    "<p>a <b>bo</b>ld\n\t word<br>next<P>open<ul><li>one<li>two</ul>": "a bold word\nnext\nopen\none\ntwo",
    "<title>T</title><script>'</p>'</script><!-- <p>no --><p title='a>b'>yes</p><style>p{}": "yes",
    "<nav>menu</nav><article></article><footer>small print</footer>": "",
    "<article><header><h1>Title</h1><p>by me</p></header><p>Text<span hidden>no</span><button>Go</button></p>"
    "<div class='ad-slot'>Buy</div><p><a href=x>A link</a></p><form>Sign up</form></article>": "Title\nText\nA link",
    "<form><div class='with-sidebar'><main><p>Wrapped text</p></main><aside>side</aside></div></form>": "Wrapped text",
    "<nav><a href=/>Never closed</a><article><h1>Title</h1><p>Text</p></article>": "Title\nText",
    "<div><h1>Title</h1><p>Text</p></div><div class=related><article><h1>A teaser</h1></article></div>": "Title\nText",
    "<div>" * 5000 + "deep": "deep",
    "<p>" + "long " * 100_000 + "<a <a " * 20_000: ("long " * 100_000).strip(),
}


def infer_and_extract(pages):
    return extract_main_text(pages, infer_templates(pages))


def test_template_locates_article_without_semantic_markup(uncoalesced):
    rng = random.Random(12)
    rows, expected = [], []
    for host in ("one.example", "two.example"):
        legal_notice = generate_prose(rng, 300)
        shared_paragraph = generate_prose(rng, 12)
        for page_num in range(12):
            article = [generate_prose(rng, 40) for _ in range(rng.randint(2, 6))] + [
                shared_paragraph
            ] * (page_num % 2)
            title, article = generate_prose(rng, 4), article if page_num else ["Tiny."]
            replies = "".join(
                f"<div class=k><p>{generate_prose(rng, 30)}</p></div>"
                for _ in range(rng.randint(1, 9))
            )
            source = (
                f"<div class=a><a href=/>Home</a> <a href=/{page_num}>{generate_prose(rng, 3)}</a></div>"
                f"<div class=b>{legal_notice}</div>"
                f"<div class=c{page_num}><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in article)}"
                f"<p>Follow {host} for more.</p><div class=e><h4>Read next</h4><p>{generate_prose(rng, 2)}</p></div></div>"
                f"<div class=d><h3>Your views</h3>{replies}</div>"
            )
            rows.append((len(rows), f"https://{host}/{page_num}", source))
            expected.append((len(expected), "\n".join([title, *article])))
    assert to_multiset(
        infer_and_extract(table(uncoalesced, PAGES_SCHEMA, rows)).drop("url")
    ) == to_multiset(expected)


@pytest.mark.parametrize("large_template", [False, True])
def test_infers_template_for_rare_layout_within_host(
    uncoalesced, monkeypatch, large_template
):
    if large_template:
        monkeypatch.setattr("snapferry.llm.templates._WHOLE_TEMPLATE_TOKENS", 1)
    rng = random.Random(13)
    rows, expected = [], []
    for layout, count in (("a", 60), ("b", 5), ("c", 4)):
        legal_notice = generate_prose(rng, 300)
        for _ in range(count):
            article = [generate_prose(rng, 20), generate_prose(rng, 20)]
            paragraphs = "".join(
                f"<p>{text}</p>"
                for text in [*article, f"Follow desk {layout} for more."]
            )
            source = f"<div class={layout}x>{legal_notice}</div><div class={layout}y>{paragraphs}</div>"
            rows.append((len(rows), f"https://one.example/{len(rows)}", source))
            expected.append((len(expected), "\n".join(article)))
    assert to_multiset(
        infer_and_extract(table(uncoalesced, PAGES_SCHEMA, rows + rows[-1:])).drop(
            "url"
        )
    ) == to_multiset(expected + expected[-1:])


def test_extracts_text_from_edge_case_and_duplicate_pages(spark):
    rows = [
        (n, None if n % 2 else f"http://{n}.example", source)
        for n, source in enumerate(SINGLE_PAGES)
    ]
    rows += [(None, "http://copies.example/", "<p>The only article</p>")] * 6
    pages = table(spark, PAGES_SCHEMA, rows).withColumns(
        {"host": lit("mine"), "text": lit(0)}
    )
    expected = [
        (page_id, url, "mine", SINGLE_PAGES.get(source, "The only article"))
        for page_id, url, source in rows
    ]
    assert to_multiset(infer_and_extract(pages)) == to_multiset(expected)
    assert infer_and_extract(pages.limit(0)).isEmpty()


def test_extracted_text_matches_article_element(spark, dataset):
    expected = []
    for page_id, url, source in read_corpus_table(
        spark, dataset("sf0.01"), "pages"
    ).collect():
        blocks = re.split(
            r"<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, dataset("sf0.01"))) == to_multiset(expected)

    pages = read_corpus_table(spark, dataset("sf0.01"), "pages")
    without_names = extract_main_text(pages, infer_templates(pages), names=frozenset())
    assert to_multiset(without_names) == to_multiset(row[:3] for row in expected)


def test_article_content_is_not_removed_as_template_or_boilerplate(spark):
    rng = random.Random(14)
    paragraphs = [generate_prose(rng, 40) for _ in range(3)]
    body_html = "".join(f"<p>{text}</p>" for text in paragraphs)

    def make_sections():
        parts = (
            f"<section><h2>{name}</h2><p>{generate_prose(rng, 30)}</p></section>"
            for name in ("Signs", "Cause", "Cure")
        )
        return f"<h1>{generate_prose(rng, 3)}</h1>{''.join(parts)}"

    def make_unmarked_ad():
        return f"<div class=z>{generate_prose(rng, 12)}</div>"

    # Map each host to its pages, given as (prefix, article, suffix) HTML fragments.
    sites = {
        "sections": [
            (
                "<div>Health</div><article>",
                make_sections(),
                "<p>Share this!</p></article>",
            )
            for _ in range(8)
        ],
        "bare-sections": [
            ("<div class=a>", make_sections(), f"</div>{make_unmarked_ad()}")
            for _ in range(8)
        ],
        "counter": [
            ("<article>", body_html, f"</article><div class=v>Viewed {n} times</div>")
            for n in range(5)
        ],
        "counter-inside": [
            ("<article>", f"<h1>News</h1>{body_html}<p>Viewed {n} times</p>", "")
            for n in range(5)
        ],
        "adverts": [
            (
                "<div class=a>",
                f"<h1>News</h1>{body_html}",
                f"</div>{make_unmarked_ad()}",
            )
            for _ in range(5)
        ],
        "versions": [
            (
                "<article>",
                f"<h1>News</h1>{body_html}<p>{generate_prose(rng, 60)}</p>",
                "",
            )
            for _ in range(5)
        ],
        "tagged": [
            (
                '<h1>Blog</h1><article class="post tag-social-media">',
                f"<h2>News</h2>{body_html}",
                "</article>",
            )
        ],
        "paper": [
            (
                "<article>",
                f'{body_html}<section id="related-work">{body_html}</section>',
                "<div id=relatedPosts>More",
            )
        ],
        "price": [
            (
                "<article>",
                '<p>It closed at <span class="share-price">41 dollars</span> today.</p>',
                "",
            )
        ],
    }
    pages = [
        (f"https://{host}.example/", parts)
        for host, host_pages in sites.items()
        for parts in host_pages
    ]
    rows = [
        (page_id, url, "".join(parts)) for page_id, (url, parts) in enumerate(pages)
    ]
    expected = [
        "\n".join(filter(None, re.split("<.*?>", re.sub("</?span.*?>", "", parts[1]))))
        for _, parts in pages
    ]
    assert [
        row.text
        for row in sorted(infer_and_extract(table(spark, PAGES_SCHEMA, rows)).collect())
    ] == expected


def test_equivalence_classes_match_reference_implementation(uncoalesced):
    rng = random.Random(15)
    rows = []
    occurrence_vectors = defaultdict(Counter)
    element_tokens = set()
    for page_id in range(40):
        host = f"{page_id % 2}.example"
        sidebar = "<aside><h3>Weather</h3><p>Always fine</p></aside>" * (
            rng.random() < 0.5
        )
        rare_block = "<div class=rare>Seldom seen</div>" * (page_id < 6)
        replies = "".join(
            f"<div class=k>Reply<p>{generate_prose(rng, 9)}</p></div>"
            for _ in range(rng.randrange(3))
        )
        source = f"<nav><a href=/>Home</a></nav>{sidebar}{rare_block}<div><p>{generate_prose(rng, 30)}</div>{replies}<footer>{host}"
        rows.append((page_id, f"https://{host}/{page_id}", source))
        page = Page(source)
        element_tokens.update(element.token for element in page.elements)
        for node in page.nodes:
            occurrence_vectors[host, node.token][page_id] += 1

    equivalence_classes = defaultdict(list)
    for (host, token), vector in occurrence_vectors.items():
        if len(vector) >= 4:
            equivalence_classes[host, frozenset(vector.items())].append(token)
    expected = [
        (host, tokens)
        for (host, _), tokens in equivalence_classes.items()
        if element_tokens.intersection(tokens)
    ]
    assert len(expected) == 6
    assert to_multiset(
        infer_templates(table(uncoalesced, PAGES_SCHEMA, rows)).select("host", "tokens")
    ) == to_multiset(expected)
