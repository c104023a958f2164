"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A page's tokens are its elements and text blocks, each identified by its path. Tokens with the same occurrence
count on every page of a host form an equivalence class. A class is valid if it is frequent, contains an element,
and has a consistent order. Valid classes nest, each inside an element of another, to form the template. Their text
is site boilerplate; all other text fills the template's slots, and the slot with the most text across the host is
the article. Inference uses all tokens. A template cannot distinguish a rotating ad from a paragraph, so elements
marked up as ads, menus and the like are filtered out afterwards. That filter also covers hosts with too few pages
to infer a template.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from snapferry.llm.markup import (
    BOILERPLATE_NAMES,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)
from snapferry.llm.tasks import map_blocks, sanitize_text, ship_package
from snapferry.operators.relational import lookup_join
from snapferry.operators.survivors import top_n_per_key
from snapferry.runtime import ScratchDir

# Listed in page order: token, parent token, occurrence count and, for text blocks, slot token and text length.
_TOKEN_FIELDS = ("token", "parent", "uses", "slot", "chars")
# Score multipliers for a slot within an <article> or <main> element, and for one with a non-template h1.
_NAMED_WEIGHT, _TITLED_WEIGHT = 5, 3
_MENU_LINK_RATIO = 0.8
# Shorter blocks, such as counters, dates and greetings, are ignored when detecting near-duplicate pages.
_MIN_SENTENCE_WORDS = 8
_NUMBER_PATTERN = re.compile(r"[0-9]+")
# Templates up to this many tokens are joined whole by host. For larger ones, each page looks up only its classes.
_WHOLE_TEMPLATE_TOKENS = 1000


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Infer each host's template and return one row per class: host, token (the first), inside, tokens, slots.

    `slots` holds the mean text length of the class's elements. A class must appear on at least `min_pages` of the
    host's pages, regardless of the total. Duplicate and near-duplicate pages count once, so their article is not
    mistaken for template text. Empty input yields no classes. The result is materialized in the shared directory,
    so Spark knows its size.
    """
    scratch = ScratchDir(pages.sparkSession, "templates")
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).filter("host != ''")
    tokenized = _tokenize_pages(host_pages, "host string")
    deduplicated = scratch.save(
        top_n_per_key(tokenized, ["page", "host"], [xxhash64("tokens")])
    )
    occurrences = deduplicated.select(
        "host", "page", posexplode("tokens").alias("place", "use")
    ).select("*", "use.*")

    # Two tokens have the same occurrence vector if these aggregates over the pages match.
    token_stats = occurrences.groupBy("token", "host").agg(
        bit_xor(xxhash64("page", "uses")).alias("vector"),
        count("*").alias("pages"),
        F.sum("uses").alias("uses"),
        F.sum(col("uses") * col("chars")).alias("chars"),
        F.min("slot").alias("slot"),
    )
    token_stats = scratch.save(token_stats)
    # Drop text-only classes: they are passages shared between articles, or coincidental words in a menu.
    frequent = token_stats.filter(col("pages") >= min_pages)
    element_vectors = (
        frequent.filter("slot IS NULL").select("vector", "host").distinct()
    )
    frequent = scratch.save(
        frequent.join(element_vectors, ["vector", "host"], "left_semi")
    )
    classes = scratch.save(_find_valid_classes(occurrences, frequent))

    template_tokens = classes.select(
        "host", col("token").alias("first"), explode("tokens").alias("token")
    )
    content_tokens = token_stats.filter("slot IS NOT NULL").join(
        template_tokens, ["token", "host"], "left_anti"
    )
    slot_chars = content_tokens.groupBy("host", col("slot").alias("token")).agg(
        F.sum("chars").alias("filled")
    )
    slots = (
        frequent.filter("slot IS NULL")
        .join(template_tokens, ["token", "host"])
        .join(slot_chars, ["token", "host"], "left")
    )
    slots = slots.selectExpr(
        "host",
        "first AS token",
        "struct(token, coalesce(filled, 0) / uses AS chars) AS slot",
    )
    slots = slots.groupBy("host", "token").agg(collect_list("slot").alias("slots"))
    return scratch.save(classes.join(slots, ["host", "token"]))


def extract_main_text(
    pages: DataFrame, templates: DataFrame, names: frozenset[str] = BOILERPLATE_NAMES
) -> DataFrame:
    """Return every row with `html` dropped and the main text in `text`, overwriting any existing `text` column.

    The text is the article's blocks in page order, joined by newlines, with character references decoded and
    whitespace collapsed. It is empty if there is no article or `html` is null. A page whose `url` is null, or whose
    host has no template, is processed on its own. Ties between slots go to the first. Duplicate rows get the same
    text, and empty input yields empty output. `names` are the CSS class names that mark ads, comments and the like.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array, keys: pa.Array, class_lists: pa.Array) -> pa.Array:
        keys = keys.to_pylist()
        classes_by_key = {
            key: class_lists[row].as_py() or []
            for key, row in {key: row for row, key in enumerate(keys)}.items()
        }
        parsed = (Page(source.as_py(), names) for source in sources)
        return pa.array(
            (
                _extract_page_text(page, classes_by_key[key])
                for page, key in zip(parsed, keys, strict=True)
            ),
            pa.string(),
        )

    ship_package(pages.sparkSession)
    keyed = pages.select(
        struct("*").alias("row"),
        _extract_host().alias("host"),
        xxhash64("html").alias("digest"),
    )
    by_host, by_page = _collect_template_classes(
        keyed.select("host", "digest", sanitize_text("row.html").alias("html")),
        templates,
    )
    joined = lookup_join(
        lookup_join(keyed, by_host, "host"), by_page, ["digest", "host"]
    )
    classes = coalesce("of_host", "of_page")
    text = extract(
        sanitize_text("row.html"), xxhash64("host", classes["token"]), classes
    )
    return joined.select(
        col("row").withField("text", text).dropFields("html").alias("row")
    ).select("row.*")


def _collect_template_classes(
    pages: DataFrame, templates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Collect all classes per host for small templates and, for large ones, the classes that start on each page."""
    scratch = ScratchDir(pages.sparkSession, "classes")
    class_struct = struct("token", "inside", "tokens", "slots")
    sizes = templates.groupBy("host").agg(F.sum(size("tokens")).alias("size"))
    large_hosts = scratch.save(
        sizes.filter(col("size") > _WHOLE_TEMPLATE_TOKENS).select("host")
    )
    by_host = (
        lookup_join(templates, large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(collect_list(class_struct).alias("of_host"))
    )
    tokenized = _tokenize_pages(
        lookup_join(pages, large_hosts, "host", "left_semi"), "host string, digest long"
    )
    occurrences = tokenized.select(
        "host", "digest", explode("tokens.token").alias("token")
    )
    by_page = lookup_join(occurrences, templates, ["token", "host"], "inner").groupBy(
        "digest", "host"
    )
    return scratch.save(by_host), scratch.save(
        by_page.agg(collect_set(class_struct).alias("of_page"))
    )


def _extract_host() -> Column:
    return lower(
        regexp_extract("url", r"^\s*(?:(?:\w+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def _find_valid_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return the classes with the same token order on a majority of their pages: host, token, inside, tokens.

    `inside` is the parent element of the class's first token.
    """
    members = lookup_join(
        occurrences,
        frequent_tokens.select("token", "host", "vector", "pages"),
        ["token", "host"],
        "inner",
    )
    sorted_members = sort_array(collect_list(struct("place", "token", "parent")))
    by_page = members.groupBy("page", "host", "vector", "pages").agg(
        sorted_members.alias("members")
    )
    orderings = by_page.selectExpr(
        "host",
        "vector",
        "pages",
        "members[0].parent AS inside",
        "members.token AS tokens",
    )
    valid = orderings.groupBy(*orderings.columns).count().filter("2 * count > pages")
    return valid.selectExpr("host", "tokens[0] AS token", "inside", "tokens")


def _tokenize_pages(pages: DataFrame, passthrough_schema: str) -> DataFrame:
    """Replace `html` with `page` and `tokens`. `passthrough_schema` describes the remaining columns."""
    fields = ", ".join(f"{name}: long" for name in _TOKEN_FIELDS)
    return map_blocks(
        pages,
        _tokenize_batch,
        f"{passthrough_schema}, page long, tokens array<struct<{fields}>>",
        "html",
    )


def _tokenize_batch(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each page's distinct tokens and a fingerprint shared by its near-duplicates."""
    fingerprints, token_lists = [], []
    for source in block["html"].to_pylist():
        page = Page(source)
        slots = _map_elements_to_slots(page)
        entries_by_token: dict[int, list[int | None]] = {}
        for node in page.nodes:
            if isinstance(node, Element):
                entry = [node.token, node.parent and node.parent.token, 0, None, 0]
            else:
                entry = [
                    node.token,
                    node.parent.token,
                    0,
                    slots[node.parent].token,
                    _count_content_chars(node),
                ]
            entries_by_token.setdefault(node.token, entry)[2] += 1
        token_lists.append(list(map(tuple, entries_by_token.values())))
        fingerprints.append(
            xxh3_64_intdigest(_near_duplicate_key(page, slots).encode(errors="replace"))
            >> 1
        )
    tokens = pa.array(
        token_lists, pa.list_(pa.struct(dict.fromkeys(_TOKEN_FIELDS, pa.int64())))
    )
    return (
        block.drop_columns("html")
        .append_column("page", pa.array(fingerprints))
        .append_column("tokens", tokens)
    )


def _near_duplicate_key(page: Page, slots: dict[Element, Element]) -> str:
    """Build a deduplication key from the last h1 and the longest sentence in its slot, or else from all sentences."""
    sentences = [
        block
        for block in page.blocks
        if block.text.count(" ") + 1 >= _MIN_SENTENCE_WORDS
    ]
    headline = next(
        (block for block in reversed(page.blocks) if block.parent.tag == "h1"), None
    )
    if slot_sentences := headline and [
        block for block in sentences if slots[block.parent] is slots[headline.parent]
    ]:
        return headline.text + _NUMBER_PATTERN.sub(
            "", max(slot_sentences, key=_count_content_chars).text
        )
    return _NUMBER_PATTERN.sub(
        "", "\n".join(block.text for block in sentences or page.blocks)
    )


def _count_content_chars(block: Block) -> int:
    """Count the block's non-link characters, which contribute to its slot's article score."""
    return len(block.text) - block.link_chars


def _map_elements_to_slots(page: Page) -> dict[Element, Element]:
    """Map each element to the slot its text fills. Repeated text-only siblings are treated as paragraphs."""
    slots = {page.root: page.root}
    for parent in page.elements:
        if parent.children:
            sibling_counts = Counter(child.token for child in parent.children)
            for child in parent.children:
                is_paragraph = child.tag in PROSE_TAGS or (
                    sibling_counts[child.token] > 1 and not child.children
                )
                slots[child] = slots[parent] if is_paragraph else child
    return slots


def _match_template_tokens(page: Page, classes: list[dict[str, Any]]) -> set[int]:
    """Match classes top-down. A class matches if the page has all its tokens and its enclosing class matches."""
    page_tokens = {node.token for node in page.nodes}
    candidates = [
        eq_class for eq_class in classes if page_tokens.issuperset(eq_class["tokens"])
    ]
    matched, frontier = set(), {None}
    while (
        frontier := {
            token
            for eq_class in candidates
            if eq_class["inside"] in frontier
            for token in eq_class["tokens"]
        }
        - matched
    ):
        matched |= frontier
    return matched


def _extract_page_text(page: Page, classes: list[dict[str, Any]]) -> str:
    template_tokens = _match_template_tokens(page, classes)
    mean_chars = {
        slot["token"]: slot["chars"]
        for eq_class in classes
        if eq_class["token"] in template_tokens
        for slot in eq_class["slots"]
    }
    slots = _map_elements_to_slots(page)
    blocks = [block for block in page.blocks if not block.parent.furniture]
    regions = _find_article_regions(
        page,
        slots,
        [block for block in blocks if block.token not in template_tokens],
        mean_chars,
    )

    article_elements = set(regions)
    for element in page.elements:
        is_menu = (
            element.tag != "p"
            and element.links > 1
            and element.link_chars >= _MENU_LINK_RATIO * element.chars
        )
        if element.parent in article_elements and not is_menu:
            article_elements.add(element)
    article = _remove_boilerplate(
        [block for block in blocks if block.parent in article_elements],
        template_tokens,
        slots,
        regions,
    )

    has_title = any(block.parent.tag == "h1" for block in article)
    if (
        article
        and not has_title
        and not (regions[0].tag == "article" and article[0].parent.tag in HEADING_TAGS)
    ):
        preceding = (
            block
            for block in blocks[: blocks.index(article[0])]
            if block.token not in template_tokens
        )
        article = [
            block
            for block in preceding
            if block.parent.tag == "h1" and _count_content_chars(block)
        ][-1:] + article
    return "\n".join(block.text for block in article)


def _remove_boilerplate(
    blocks: list[Block],
    template_tokens: set[int],
    slots: dict[Element, Element],
    regions: list[Element],
) -> list[Block]:
    """Keep the article's page-specific text and its template labels, but drop full template sentences.

    If even the title is template text, the pages that share it are versions of one article, and all blocks are
    kept. When the markup does not delimit the article, a template sentence after its last body block ends it,
    provided that the next block is also template text.
    """
    content_indices = [
        index
        for index, block in enumerate(blocks)
        if block.token not in template_tokens
    ]
    heading_indices = {
        index for index, block in enumerate(blocks) if block.parent.tag in HEADING_TAGS
    }
    if not content_indices or (
        0 in heading_indices and heading_indices.isdisjoint(content_indices)
    ):
        return blocks

    def is_template_sentence(index: int) -> bool:
        return (
            blocks[index].token in template_tokens
            and index not in heading_indices
            and blocks[index].text.endswith((".", "!"))
        )

    def is_body_block(index: int) -> bool:
        return (
            slots[blocks[index].parent].token == regions[0].token
            or slots[blocks[index].parent].tag == "section"
        )

    first, last = (
        content_indices[0]
        if content_indices[0] in heading_indices
        else max(content_indices[0] - 1, 0)
    ), content_indices[-1]
    last_body = max(
        filter(is_body_block, set(content_indices) - heading_indices), default=last
    )
    if (
        regions[0].tag != "article"
        and last_body < last
        and is_template_sentence(last_body + 1)
        and blocks[last_body + 2].token in template_tokens
    ):
        last = last_body
    return [
        blocks[index]
        for index in range(first, last + 1)
        if not is_template_sentence(index)
    ]


def _find_article_regions(
    page: Page,
    slots: dict[Element, Element],
    blocks: list[Block],
    mean_chars: dict[int, float],
) -> list[Element]:
    """Pick the slot with the most text and expand it to its article element, headline or matching siblings.

    Slots are scored by their mean text length across the host, falling back to their length on this page. If an
    article element contains the headline, only the slots inside it are considered.
    """
    page_chars = Counter()
    for block in blocks:
        page_chars[slots[block.parent]] += _count_content_chars(block)
    titled_slots = {
        slots[block.parent] for block in blocks if block.parent.tag == "h1"
    } - {page.root}
    enclosing_article = {None: None}
    main_elements = set()
    for element in page.elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )
        if element.tag in ("article", "main") or element.parent in main_elements:
            main_elements.add(element)

    def score_slot(slot: Element) -> tuple[bool, float, int, bool]:
        factor = (_NAMED_WEIGHT if slot in main_elements else 1) * (
            _TITLED_WEIGHT if slot in titled_slots else 1
        )
        in_titled_article = (
            enclosing_article[slot] is not None
            and enclosing_article[slot].headlines > 0
        )
        return (
            in_titled_article,
            mean_chars.get(slot.token, page_chars[slot]) * factor,
            page_chars[slot],
            slot in main_elements,
        )

    best = max(
        (slot for slot in page.elements if slots[slot] is slot and not slot.furniture),
        key=score_slot,
    )
    if enclosing_article[best]:
        return [enclosing_article[best]]
    if best.tag == "section":
        sections = [
            sibling for sibling in best.parent.children if sibling.tag == "section"
        ]
        return [best.parent] if best.parent in titled_slots else sections
    if best.name:
        return [
            sibling for sibling in best.parent.children if sibling.token == best.token
        ]
    return [best]
