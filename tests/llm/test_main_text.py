"""All pages in these tests are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realmlake.llm import jobs
from realmlake.llm.html_blocks import parse_blocks, encode_path
from realmlake.llm.main_text import extract_main_text, fit_block_model, main_texts
from realmlake.llm.sequence_labeller import SequenceLabeller, train_labeller
from tests.llm.samples import random_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows

MAIN_BLOCKS = [
    "A title of five words",
    random_text(1, 70),
    "Short one.",
    random_text(2, 45),
    random_text(3, 120),
]
BODY_TEMPLATE = f"<h1>{MAIN_BLOCKS[0]}</h1><p>{MAIN_BLOCKS[1]}<p>{MAIN_BLOCKS[2]}</p>{{}}<p>{MAIN_BLOCKS[3]}</p>\n<p>{MAIN_BLOCKS[4]}</p>"
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>News and more</a><li><a href=/b>About</a></ul>"
OTHER_PARAGRAPH = f"<p>{random_text(4, 50)}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY_TEMPLATE.format('')}</article>"
    f"<section id=comments><h3>2 comments</h3>{OTHER_PARAGRAPH * 2}</section></main><aside>{OTHER_PARAGRAPH}</aside><footer>© Us</footer>",
    f"<div id=cookieNotice>We use cookies on this site.</div><div class=top-menu>{NAV_LINKS}</div>"
    f"<div class=post-body>{BODY_TEMPLATE.format('<div class=ad>Buy this thing now</div>')}</div>"
    f"<div class=comment-list><div class=comment>{OTHER_PARAGRAPH}</div></div><div id=footer>All rights reserved</div>",
    f"<div class=x1>{NAV_LINKS}</div><div class=x2>{BODY_TEMPLATE.format('')}</div><div class=x3>{NAV_LINKS}<div>© 2020 Us</div></div>",
    f"<table><tr><td>{NAV_LINKS}<td>{BODY_TEMPLATE.format('')}<td class=sidebar>{OTHER_PARAGRAPH}</table>",
    f"<article>{BODY_TEMPLATE.format('<form><p>Sign up for our letter</p><input><button>Go</button></form>')}"
    f"<div class=comments>{OTHER_PARAGRAPH}</div></article>",
    BODY_TEMPLATE.format(""),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_model(make_pages_df(spark, []))


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page in read_table_rows(sample_tables, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_main_text(spark, sample_tables), expected)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_generalizes_to_unseen_layouts(model, layout):
    assert (
        main_texts([f"<html><body>{LAYOUTS[layout]}"], model)[0].split("\n\n")
        == MAIN_BLOCKS
    )


def test_learns_custom_layout_from_labelled_pages(spark):
    texts = [(random_text(i, 30), random_text(1000 + i, 30)) for i in range(200)]
    rows = [
        (f"<div class=zig>{boilerplate}</div><div class=zag>{main}</div>", main)
        for boilerplate, main in texts
    ]
    custom_model = fit_block_model(
        spark.createDataFrame(rows[1:], "html string, gold string"),
        "gold",
        composed_pages=0,
    )
    assert main_texts([rows[0][0]], custom_model) == [rows[0][1]]


def test_parses_blocks_from_malformed_html():
    page = (
        "<head><title>no</title><script>'</p>no'</script><body><!-- no --><![if no]><p><b>A&amp;<i>B</i> \n C&#233;<br>"
        "D<br> <br>E<p>1 < 2</span><style>no</style><ul class='mainMenu'><li>x<li>y</ul>z &copy"
    )
    blocks = parse_blocks(page)
    assert [block.text for block in blocks] == [
        "A&B Cé D",
        "E",
        "1 < 2",
        "x",
        "y",
        "z ©",
    ]
    assert [blocks[i].path for i in (2, 4)] == [
        encode_path("body", "p"),
        encode_path("body", "ul", ".main", ".menu", "li"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? & &#x p a li br svg ' x <p> </p> <a> </a>".split() + [" "]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = SequenceLabeller.initial(3, rng, width=4, memory=2).weights
    labeller = SequenceLabeller(
        {
            name: rng.normal(size=values.shape)
            for name, values in initial_weights.items()
        }
    )
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 5])
    labels = rng.integers(2, size=8)
    for name, gradient in labeller.gradients(inputs, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        losses = []
        for sign in (1, -1):
            perturbed = SequenceLabeller(
                labeller.weights | {name: labeller.weights[name] + sign * step}
            )
            losses.append(
                -np.log(
                    np.abs(1 - labels - perturbed.probabilities(inputs, lengths))
                ).mean()
            )
        assert losses[0] - losses[1] == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_labeller_uses_bidirectional_context():
    rng = np.random.default_rng(0)

    def make_span_example():
        start, end = np.sort(rng.choice(12, 2, replace=False))
        is_boundary = np.isin(range(12), [start, end])
        in_span = np.isin(range(12), range(start, end))
        return np.float32(is_boundary)[:, None], np.float32(in_span)

    labeller = train_labeller([make_span_example() for _ in range(640)], 12, rng)
    inputs, labels = map(np.concatenate, zip(*(make_span_example() for _ in range(50))))
    assert (
        (labeller.probabilities(inputs, np.full(50, 12)) > 0.5) == labels
    ).mean() > 0.98


def test_handles_edge_case_rows(spark, model):
    paragraphs = [random_text(i, 40) for i in range(4000)] + [random_text(0, 100_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS}</nav><script>never closed", ""),
        (4, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (
            5,
            "<article>" + "<div>" * 5000 + f"<p>{MAIN_BLOCKS[1]} &#{'9' * 5000};",
            MAIN_BLOCKS[1] + " �",
        ),
        (None, LAYOUTS[0], "\n\n".join(MAIN_BLOCKS)),
        (None, LAYOUTS[0], "\n\n".join(MAIN_BLOCKS)),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [case[:2] for case in cases]), model
    )
    assert_rows(result_df, [case[::2] for case in cases], "page_id", "text")
    assert extract_main_text(make_pages_df(spark, []), model).isEmpty()
