"""Tests for main text extraction across page layouts. All pages are synthetic, and some are intentionally malformed."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dwellwatch.llm.html_blocks import split_blocks
from dwellwatch.llm.main_text import STOP_WORDS, extract_main_text
from tests.llm.texts import collect_sorted, prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

FIRST, SECOND, CHATTER = (f"{prose(seed, 45)}." for seed in range(3))
ARTICLE = ["A title", FIRST, "Short", "A heading", SECOND, "The end."]
BODY = f"<h1>A title</h1><p>{FIRST}<p>Short</p><h2 id=related-work>A heading</h2><p>{SECOND}</p><p>The end.</p>"
BODY_WITH_DEMOTED_HEADINGS = BODY.replace("h2", "h3").replace("h1", "h2")
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(9, 6).split())
    + "</ul>"
)
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <a> </a> <b> </div> <div/> <br/> <svg> <!-- &# < > x \n".split(
        " "
    )
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}<footer>By us</footer></article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main><aside><p>{CHATTER}</p></aside>""",
    "named boxes": f"""<body class="sidebar"><div class="cookieBanner">{CHATTER}</div><div class="wrap has-sidebar">
        <div class="entry-content">{BODY}</div><div class="comment-list"><p>{CHATTER}</div></div>
        <div>{CHATTER}</div>""",
    "plain boxes": f"<div>Site</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>© Site. {CHATTER}</div>",
    "unnamed comments": f"<div class=a1>{CHATTER}</div><div class=a2>{BODY}</div><div class=a3><p>Ann<p>So true.</div>",
    "comments under a heading": f"""<article>{BODY}<h2>2 Comments</h2><h4>Ann</h4><p>{CHATTER}<h4>Bo</h4><p>{CHATTER}
        <h2>Leave a reply</h2><p>Be kind.</article><footer><h2>About</h2></footer>""",
    "marked teaser": f'<div class="content">{BODY}</div><div class="post">Next week: more</div>',
    "named after its sidebar": f'<div class="sidebar-left"><div class="sidebar">{CHATTER}</div>{BODY}</div>',
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Weather<tr><td><a href=/>Home</a></table>",
    "all in a form": f"<form><nav>{MENU}</nav><article>{BODY}</article><label>Search</label><input></form>",
    "title apart": f"<nav>{MENU}</nav><h1>A title</h1><article>{BODY.removeprefix('<h1>A title</h1>')}</article>",
    "interrupted": "<article>"
    + BODY.replace(
        "<p>Short</p>",
        f'<div class="ad">{CHATTER}</div><p>Short</p><p class="ad">Buy<form>Join</form>',
    )
    + f"{MENU}</article>",
    "open for comments": f'<nav>{MENU}</nav><article class="post comments-open">{BODY_WITH_DEMOTED_HEADINGS}</article>',
    "named after a feature": f'<div class=ad><h2>Buy</h2>{CHATTER}</div><article class="post share-top">{BODY_WITH_DEMOTED_HEADINGS}',
    "lower title beside a sidebar": f"""<h1><a href=/>Site</a></h1><div class="content-sidebar-wrap">
        <article>{BODY_WITH_DEMOTED_HEADINGS}</article><div class="sidebar"><h2>About</h2>{f"<p>{CHATTER}" * 5}</div></div>""",
    "lower title in a form": f"<form><nav>{MENU}</nav><article>{BODY_WITH_DEMOTED_HEADINGS}</article><div id=comments><h2>Ann</h2>{CHATTER}",
    "chapters named like boxes": f"""<article><h1>A title</h1><section id="binary-search"><p>{FIRST}<p>Short</section>
        <div id="ad-slot-top">{CHATTER}</div><section id="related-work"><h2>A heading</h2><p>{SECOND}</section>
        <p>The end.<div id="related-posts"><h2>Related posts</h2>{MENU}</div><div id="reader-comments">{CHATTER}""",
    "header of the main element": f"<main>{BODY.replace('<h1>A title</h1>', '<header><h1>A title</h1></header>')}",
    "discussion": f"<article>{BODY}<section><h2>Discussion</h2><article><h3>Ann</h3><p>{CHATTER}</article></section>",
    "unseen parts": f"""<title>Tab</title><style>p {{}}</style><script>let p = "</p>{CHATTER}"</script>
        <!-- {CHATTER} -->
        {BODY}<p hidden>{CHATTER}<div style="display: none"><p>{CHATTER}</div><noscript>{CHATTER}</noscript>""",
}


def extract_texts(spark, html_pages) -> list[str]:
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        ((page_id, None, html) for page_id, html in enumerate(html_pages)),
    )
    return [
        text
        for _, text in collect_sorted(extract_main_text(pages_df), "page_id", "text")
    ]


def test_extracts_same_article_from_every_layout(spark):
    assert dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, "\n\n".join(ARTICLE)
    )


def test_comment_like_heading_does_not_truncate_article(spark):
    chapter_html = (
        f"<article>{BODY}<h2>Comments</h2><p>{CHATTER}<h2>Strings</h2><p>{FIRST}"
    )
    comment_count_html = f"<article><h1>A title</h1><h4>3 comments</h4><p>{FIRST}<h4><a href=#c>3 comments</a></h4><p>{SECOND}"
    paper_html = f"<article>{BODY}<h2>Discussion</h2><p>{CHATTER}"
    assert [
        text.split("\n\n")
        for text in extract_texts(spark, [paper_html, chapter_html, comment_count_html])
    ] == [
        [*ARTICLE, "Discussion", CHATTER],
        [*ARTICLE, "Comments", CHATTER, "Strings", FIRST],
        ["A title", "3 comments", FIRST, SECOND],
    ]


def test_ruby_annotations_and_mathml_do_not_split_paragraphs(spark):
    ruby_html = "<article><p><ruby>台<rp>(<rt>だい</rt><rp>)</ruby><ruby>所<rt>どころ</ruby>です。"
    formula_html = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> hold."
    assert extract_texts(spark, [ruby_html, formula_html]) == [
        "台所です。",
        "Let x=2 hold.",
    ]


def test_unknown_language_falls_back_to_length_and_link_density(spark):
    russian_text = " ".join(["Утром кошка сидела на крыше и считала голубей."] * 4)
    html = f"<div>Главная</div>{MENU}<div>{russian_text}</div><div>Потом</div><div>{russian_text}</div>{MENU}Вход"
    assert extract_texts(spark, [html]) == [
        f"{russian_text}\n\nПотом\n\n{russian_text}"
    ]


def plain_main_text(html: str) -> str:
    """Extract the reference main text by running both classification passes block by block with the default rules."""
    blocks = split_blocks(html.encode())
    body_blocks = [
        b
        for b in blocks
        if not b.furniture and not b.heading and b.link_density <= 0.35
    ]
    region_sizes = {
        region: sum(len(b.text) for b in body_blocks if b.region & region == region)
        for region in (0, 1, 2, 4)
    }
    article_region = max(
        region
        for region in region_sizes
        if 5 * region_sizes[region] > region_sizes[0] or not region
    )

    def compute_stop_word_density(text: str) -> float:
        return sum(
            word in STOP_WORDS for word in re.findall(r"[^\W\d_]+", text.lower())
        ) / len(text.split())

    is_known_language = (
        sum(
            len(b.text) * (4 if compute_stop_word_density(b.text) >= 0.1 else -1)
            for b in body_blocks
            if len(b.text) >= 70
        )
        > 0
    )

    def classify_block(b) -> str:
        in_article = b.region & article_region
        stop_word_density = (
            compute_stop_word_density(b.text) if is_known_language else 1
        )
        if b.heading == 1 and not b.furniture and (in_article or not b.link_density):
            return "S"
        if (
            b.furniture
            or not in_article
            and (article_region or "©" in b.text)
            or b.link_density > (0.75 if in_article else 0.35)
        ):
            return "B"
        if len(b.text) >= 150 and stop_word_density >= 0.18:
            return "G"
        if len(b.text) >= 70 and (stop_word_density >= 0.1 or in_article or b.heading):
            return "N"
        return "B" if len(b.text) >= 150 and b.link_density else "S"

    labels = "".join(map(classify_block, blocks))
    labels = labels if "G" in labels else labels.replace("N", "G")

    def find_nearest_label(indices: range) -> str:
        candidates = (
            i
            for i in indices
            if not article_region
            or blocks[i].region & article_region
            and not blocks[i].furniture
        )
        return next(
            (labels[i] for i in candidates if labels[i] in "GB"),
            "G" if article_region else "B",
        )

    def is_main_text(i: int, b) -> bool:
        prev_label = find_nearest_label(range(i)[::-1])
        next_label = find_nearest_label(range(i + 1, len(blocks)))
        if labels[i] in "GB":
            return labels[i] == "G"
        if article_region and not b.region & article_region:
            return labels[i + 1 : i + 2] not in "B" and next_label == "G"
        if article_region:
            return labels[i] == "N" or "G" in (prev_label, next_label)
        if prev_label == next_label or b.heading:
            return next_label == "G"
        return labels[i] == "N" or b.text.endswith(".")

    return "\n\n".join(b.text for i, b in enumerate(blocks) if is_main_text(i, b))


def test_extraction_matches_reference_on_random_pages(spark):
    rng = random.Random(1)
    russian_text = "слово " * 30
    texts = [
        FIRST,
        prose(5, 14),
        "short",
        "It ends.",
        f"© {SECOND}",
        russian_text,
        russian_text[:90],
        f"{russian_text}<a href>x</a>",
    ]
    fragments = [f"<p>{text}</p>" for text in texts] + [
        MENU,
        "<h1>Title</h1>",
        "<h2>Part</h2>",
        "<h2>Comments</h2>",
    ]
    fragments += "<article> </article> <main> </main> <div> </div> <form> </form> <aside> </aside>".split()
    html_pages = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + list(LAYOUTS.values())
    assert extract_texts(spark, html_pages) == list(map(plain_main_text, html_pages))


def test_short_blocks_inherit_label_from_nearest_classified_neighbours(spark):
    rng = random.Random(1)
    html_by_label = {
        "G": f"<p>{FIRST}</p>",
        "B": '<p><a href="/">link</a></p>',
        "S": "<p>short</p>",
    }
    label_sequences = [
        "".join(rng.choices("GBSS", k=rng.randint(1, 12))) for _ in range(150)
    ]
    for labels, text in zip(
        label_sequences,
        extract_texts(
            spark,
            ("".join(map(html_by_label.get, labels)) for labels in label_sequences),
        ),
    ):
        neighbour_pairs = (
            f"B{labels[:i]}".rstrip("S")[-1] + f"{labels[i:]}B".lstrip("S")[0]
            for i in range(len(labels))
        )
        retained_labels = (
            label
            for label, pair in zip(labels, neighbour_pairs)
            if label == "G" or label + pair == "SGG"
        )
        assert text == "\n\n".join(
            FIRST if label == "G" else "short" for label in retained_labels
        )


def test_article_element_keeps_blocks_without_stop_words(spark):
    html = "<main><article><header><h1>1 &lt; 2</h1></header>"
    html += "<p><b>Fish&nbsp;&amp;\n <i>chi</i>ps&#33;<br>x<br> <br>y &copy;"
    numeric_text = " | ".join(["12"] * 80)
    assert extract_texts(spark, [f"{html}<pre>{numeric_text}"]) == [
        f"1 < 2\n\nFish & chips! x\n\ny ©\n\n{numeric_text}"
    ]


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST}</p>" + "<p>short</p>" * 30_000 + f"<p>{FIRST}"
    nested_html = "<div>" * 20_000 + FIRST
    html_pages = [None, "", "<<>></p></html><![x]><a", FIRST, long_html, nested_html]
    rows = [(page_id, "x://a", html) for page_id, html in enumerate(html_pages)] + [
        (None, None, FIRST)
    ] * 2
    extracted_rows = collect_sorted(
        extract_main_text(
            with_conflicting_columns(table(spark, PAGES_SCHEMA, rows), "text", "blocks")
        )
    )
    long_text = "\n\n".join([FIRST, *["short"] * 30_000, FIRST])
    assert [text for *_, text in extracted_rows] == [
        "",
        "",
        "",
        FIRST,
        long_text,
        FIRST,
        FIRST,
        FIRST,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    for text, link_density, *_ in split_blocks("".join(fragments).encode()):
        assert text and text == " ".join(text.split()) and 0 <= link_density <= 1
