"""Tests for main-text extraction on synthetic pages with known article text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.common.tasks import map_groups
from halfstar.llm.kernels.wrappers import extract_main_texts
from halfstar.llm.pages import extract_main_text
from tests.comparison import collect_sorted_rows
from tests.llm.data import generate_text, table, add_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
TERMS_TEXT = generate_text("terms", 300)

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><style>p {{}}</style><script>x="</p>"</script>
        </head><body><header><h1>Site</h1></header><nav>{links}</nav><div class="ad">{noise}</div>
        <article><header><h1>{title}</h1><p>by {noise}</p></header>{body}<form>Sign up</form>
        <section class="comments"><article><p>{noise}</p></article></section></article>
        <aside>{noise}</aside><footer>&copy; {noise}</footer>""",
    "meaningless names": """<div class=q>{links}</div><div class=r><p>{terms}</p></div>
        <div class=s><h1>{title}</h1><div class=t>{body}<p>Read on for free</p></div>
        <div class=u><div class=v><p>{noise}</p></div></div></div><div class=w>{noise}</div>""",
    "bare divs": """<div>{links}</div><div>{noise}</div>
        <div><h1>{title}</h1>{body}<div>{links}</div></div><div>{terms}</div>""",
    "table in a form": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}
        <td>{terms}</table></form>""",
    "sections": """<main class="has-sidebar"><h1>{title}</h1>{sections}
        <div id=cookie-notice>{noise}</div></main><div><p>{terms}</p></div>""",
}


def make_page_and_text(layout, seed):
    title = generate_text(f"title {seed}", 4)
    paragraphs = [generate_text(f"{seed} {i}", 30) for i in range(1 + seed % 4)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}" for text in paragraphs),
        sections="".join(f"<section><p>{text}</p></section>" for text in paragraphs),
        links="".join(
            f"<a href=/{word}/>{word}</a> " for word in generate_text(seed, 90).split()
        ),
        noise=generate_text(-seed - 1, 12),
        terms=TERMS_TEXT,
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_template_and_keeps_article(layout):
    pages, texts = zip(*(make_page_and_text(layout, seed) for seed in range(6)))
    assert extract_main_texts(list(pages)) == list(texts)


def test_keeps_long_notice_without_other_pages_to_align():
    assert (
        TERMS_TEXT
        in extract_main_texts([make_page_and_text("meaningless names", 1)[0]])[0]
    )


def test_duplicate_and_revised_articles_are_not_treated_as_template():
    bodies = [
        [generate_text(1, 40), f"{generate_text(2, 50)} {i // 2}", generate_text(3, 40)]
        for i in range(8)
    ]
    pages = [
        f"<div>{i}</div><div><p>{'<p>'.join(body)}</div>"
        for i, body in enumerate(bodies)
    ]
    assert extract_main_texts(pages) == ["\n".join(body) for body in bodies]
    assert extract_main_texts(pages[:2]) == ["\n".join(bodies[0])] * 2


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a &amp;lt; b&#x21;\n\t<B>c</B>d <br>e</P>", "a &lt; b! cd\ne"),
        ("<p><b>one<br><p>two</b> 1 < 2<!-- <p>not this -->", "one\ntwo 1 < 2"),
        (
            "<p title='a>b'>x<span hidden>y<span>y</span>y</span>z<script>never closed",
            "xz",
        ),
        ("<article><p>a</p><ul><li>b<li>c</ul><p>a</p></article></ht", "a\nb\nc\na"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav><article></article>", ""),
        ("plain  text", "plain text"),
        (
            "<div class='post with-comments'><h2 class=section-header>a</h2><p>b</div>",
            "a\nb",
        ),
    ],
    ids=[
        "references",
        "unclosed",
        "hidden",
        "list",
        "deep",
        "empty",
        "no markup",
        "names",
    ],
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_main_texts([html]) == [text]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p id=3ad7>a<p class=css-ad9x>b<p class=ad2>buy<p id=ad300x250>buy", "a\nb"),
        (
            "<pre>x <i class=comment># one</i></pre><p>a<i class=comment>b</i>",
            "x # one\na",
        ),
        ("<div class='post tag-social category-cookies'><p>a recipe</div>", "a recipe"),
    ],
    ids=["generated names", "comments in code", "topics"],
)
def test_keeps_text_when_class_or_id_only_resembles_boilerplate(html, text):
    assert extract_main_texts([html]) == [text]


HTML_FRAGMENTS = (
    "<div> </div> <p> </p> <td> <li> <h1> <header> <article> <a < > =' <!-- x &".split()
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_arbitrary_markup_yields_nonempty_trimmed_lines(pages):
    for text in extract_main_texts(pages):
        assert all(line and line == line.strip() for line in text.splitlines())


def test_aligns_per_host_and_splits_skewed_host_into_cohorts(spark, no_broadcasts):
    rows, expected = [], []
    for page_id in range(200):
        host = max(page_id % 8 - 3, 0)
        html, text = make_page_and_text(list(LAYOUTS)[-1 - host], page_id)
        rows.append(
            (page_id, f"HTTPS://me@Site{host}.example:{page_id}/{page_id}", html)
        )
        expected.append((*rows[-1][:2], text, len(text)))
    assert (
        collect_sorted_rows(
            extract_main_text(table(spark, rows, SCHEMA), cohort_pages=20)
        )
        == expected
    )


def test_heavily_duplicated_row_keeps_cohort_size_bounded(spark, monkeypatch):
    def map_groups_with_size_check(df, key, *args):
        assert (
            max(size for _, size in collect_sorted_rows(df.groupBy(key).count())) <= 256
        )
        return map_groups(df, key, *args)

    monkeypatch.setattr("halfstar.llm.pages.map_groups", map_groups_with_size_check)
    result_df = extract_main_text(
        table(spark, [(1, "http://a.example/", "<p>same")] * 2000, SCHEMA)
    )
    assert collect_sorted_rows(result_df, "text") == [("same",)] * 2000


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    paragraphs = [generate_text(seed, 100) for seed in range(3000)]
    rows = [
        (None, None, "<p>😀"),
        (1, url, None),
        (2, url, "<p>same"),
        (2, url, "<p>same"),
    ]
    rows += [
        (3, "no address", ""),
        (4, url, "".join(f"<div>{text}</div>" for text in paragraphs)),
    ]
    texts = ["😀", "", "same", "same", "", "\n".join(paragraphs)]
    result_df = extract_main_text(add_conflicting_columns(table(spark, rows, SCHEMA)))
    assert collect_sorted_rows(result_df) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts)
    ]


def test_heavily_duplicated_row_is_aligned_with_its_host(spark, no_broadcasts):
    pages = [make_page_and_text("meaningless names", seed) for seed in range(6)]
    page_ids = sorted([*range(6), *[1] * 1999])
    rows = [
        (page_id, f"http://a.example/{page_id}", pages[page_id][0])
        for page_id in page_ids
    ]
    actual = collect_sorted_rows(
        extract_main_text(table(spark, rows, SCHEMA)), "page_id", "text"
    )
    assert [page_id for page_id, _ in actual] == page_ids
    assert sum(text == pages[page_id][1] for page_id, text in actual) == len(rows)


@pytest.mark.parametrize("lengths", [(100, 110), (250, 260), (3100, 3000)])
def test_removes_notice_after_articles_of_different_lengths(lengths):
    articles = [[generate_text(f"{n} {i}", 5) for i in range(n + 1)] for n in lengths]
    pages = [
        f"<h1>{title}</h1>{''.join(f'<div class=para>{text}</div>' for text in body)}"
        f"<div class=r>{TERMS_TEXT}</div>"
        for title, *body in articles
    ]
    assert [text.split("\n") for text in extract_main_texts(pages)] == articles


def count_correct_extractions(spark, pages, **options):
    """Count correct extractions for (html, expected text) pairs placed on a single host."""
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    actual = collect_sorted_rows(
        extract_main_text(table(spark, rows, SCHEMA), **options), "page_id", "text"
    )
    assert len(actual) == len(pages)
    return sum(text == pages[page_id][1] for page_id, text in actual)


@pytest.mark.parametrize("cohort_pages", [8, 64])
def test_detects_template_of_rare_layout_on_large_host(spark, cohort_pages):
    pages = []
    for page_id in range(400):
        html, text = make_page_and_text(
            "semantic" if page_id > 3 else "meaningless names", page_id
        )
        # Add an empty div with a unique ID so that every page has a distinct DOM tree.
        id_suffix = "".join("jkqvwxyzgh"[int(digit)] for digit in str(page_id))
        pages.append((f"<div id=box{id_suffix}></div>{html}", text))
    assert count_correct_extractions(spark, pages, cohort_pages=cohort_pages) == 400


def test_duplicate_pages_do_not_break_alignment_of_other_pages(spark):
    pages = [make_page_and_text("meaningless names", seed) for seed in range(40)]
    assert (
        count_correct_extractions(spark, pages + [("<p>same", "same")] * 10_000)
        == 10_040
    )


def test_host_wide_near_duplicates_are_not_treated_as_template(spark):
    body = [generate_text(seed, 40) for seed in range(3)]
    pages = [f"<div>{i}</div><div><p>{'<p>'.join(body)}</div>" for i in range(300)]
    assert (
        count_correct_extractions(spark, [(page, "\n".join(body)) for page in pages])
        == 300
    )


@pytest.mark.parametrize("depth", [5, 150, 5000])
def test_removes_boilerplate_at_any_depth(depth):
    boilerplate = "<form>a</form><header>b</header><div class=comments>c</div><div class=ad>d</div>"
    assert extract_main_texts([f"{'<div>' * depth}<p>one</p>{boilerplate}<p>two"]) == [
        "one\ntwo"
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_templates_are_aligned_at_any_depth(layout):
    pages, texts = zip(*(make_page_and_text(layout, seed) for seed in range(6)))
    assert extract_main_texts(["<div>" * 3000 + page for page in pages]) == list(texts)


def test_deeply_nested_pages_are_aligned_within_host(spark):
    pages = [make_page_and_text("meaningless names", seed) for seed in range(6)]
    nested_pages = [
        ("<div>" * 1500 + html + "<ul>" * i, text)
        for i, (html, text) in enumerate(pages)
    ]
    assert count_correct_extractions(spark, nested_pages) == 6


@pytest.mark.parametrize("n_blocks", [20, 2000])
def test_keeps_all_paragraphs_in_unclosed_containers(n_blocks):
    blocks = [generate_text(i, 9 if i == n_blocks - 2 else 5) for i in range(n_blocks)]
    assert extract_main_texts(["<div>" + "<div>".join(blocks)]) == ["\n".join(blocks)]


def test_matches_end_tag_after_many_unclosed_inline_elements():
    assert extract_main_texts([f"<p>a<span hidden>{'<b>' * 150}x</span>b"]) == ["ab"]
