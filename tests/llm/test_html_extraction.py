from __future__ import annotations

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from pitwall.llm import queries
from pitwall.llm.crf import LabelledSequence, ChainCrf, TrainingSet
from pitwall.llm.html_blocks import extract_text_blocks
from pitwall.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from tests.llm.corpus import kept_clashes, generate_text, with_conflicting_columns
from tests.support import read_archive_rows, create_df, collect_sorted_tuples

FEATURES = [["a"], ["a", "b"], [], ["c"], ["b", "c"]]
FIRST, SECOND, OTHER = (generate_text(seed, 40).capitalize() + "." for seed in range(3))
ARTICLE_HTML = (
    f"<h1>The headline</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
)
MENU_HTML = "<ul><li><a href='/a'>Start</a><li><a href='/b'>Other pages</a></ul>"


def score(crf: ChainCrf, features, labels) -> float:
    transition_score = sum(crf.transitions[a][b] for a, b in pairwise(labels))
    return transition_score + sum(
        crf.weights[name] for names, y in zip(features, labels) for name in names if y
    )


def build_crf(parameters) -> ChainCrf:
    weights = dict(zip("abc", parameters[:3].tolist(), strict=True))
    return ChainCrf(weights, parameters[3:].reshape(2, 2).tolist())


def create_pages_df(spark, *rows):
    return create_df(spark, "page_id bigint, html string", *rows)


@pytest.fixture(scope="module", params=["no pages", "sample pages"])
def model(spark, sample_dir, request):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    return train_extractor(
        create_pages_df(spark) if request.param == "no pages" else sample_df
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    crf = build_crf(np.random.default_rng(seed).normal(size=7))
    best_score = max(
        score(crf, FEATURES, labels) for labels in product([False, True], repeat=5)
    )
    assert score(crf, FEATURES, crf.decode(FEATURES)) == pytest.approx(best_score)


def test_decode_drops_blocks_on_tied_scores():
    assert build_crf(np.zeros(7)).decode(FEATURES) == [False] * 5


def test_likelihood_gradient_matches_finite_differences():
    sequences = [
        LabelledSequence(FEATURES[:2], [1, 0], 2.0),
        LabelledSequence(FEATURES, [0, 1, 1, 0, 1]),
    ]
    sequences.append(LabelledSequence([["b"]], [1]))

    def compute_loss(parameters) -> float:
        crf, total = build_crf(parameters), 0.0
        for sequence in sequences:
            labellings = product([0, 1], repeat=len(sequence.labels))
            log_partition = np.logaddexp.reduce(
                [score(crf, sequence.features, labels) for labels in labellings]
            )
            total += sequence.weight * (
                log_partition - score(crf, sequence.features, sequence.labels)
            )
        return total / 10

    point = np.random.default_rng(9).normal(size=7)
    expected = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert TrainingSet(sequences).gradient(point) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>bo</b>ld\n\t word<br>next", ["a bold word next"]),
        ("<p>&amp;lt; &#0000000233;&nbsp;&copy", ["&lt; é ©"]),
        (
            "<title>t</title><script>'<p>x</p>'</script><!-- <p>y --><style>p{}</style>z",
            ["z"],
        ),
        (
            "<div>before<p>inside</p>after</div></span></p>end",
            ["before", "inside", "after", "end"],
        ),
        (
            "<p hidden>x<p style='display: none'>y</p><p>a<button><div>b</div></button>c",
            ["ac"],
        ),
        (
            "<table><tr><td>a<td><p>b<tr><td>c</table><p>cut <a href='x",
            ["a", "b", "c", "cut"],
        ),
        ("<![odd]><p>1 < 2</p><?pi?>", ["1 < 2"]),
    ],
)
def test_extracts_leaf_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<div class='ad-slot'>{OTHER}</div></article>"
        f"<div id='comments'><p>{OTHER}</p></div></main><aside><p>{OTHER}</p></aside>",
        f"<div class='cookieBanner'>{OTHER}</div><div class='post-body'>{ARTICLE_HTML}</div>"
        f"<div class='sidebar'><p>{OTHER}</p></div><form><p>{OTHER}</p></form>",
        f"<div class='layout with-sidebar'><article>{ARTICLE_HTML}</article><div>{OTHER}</div></div>",
        f"<form id='page'><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}&copy; Someone</div>",
    ],
)
def test_extracts_main_text_from_unseen_layouts(model, page):
    assert extract_page_text(page, model).split("\n\n") == [
        "The headline",
        FIRST,
        "Yes.",
        "More",
        SECOND,
    ]


def test_handles_edge_case_rows(spark, model):
    long_page = "<div>" * 5000 + "<article>" + f"<p><b>{FIRST}" * 5000
    rows = [
        (None, f"<p>{FIRST}"),
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}"),
        *[(4, long_page)] * 2,
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, *rows), "text")
    results = extract_main_text(pages_df, model).sort("page_id").collect()
    assert [row.text for row in results] == [
        FIRST,
        "",
        "",
        "",
        *["\n\n".join([FIRST] * 5000)] * 2,
    ]
    assert (
        all(map(kept_clashes, results))
        and extract_main_text(pages_df.limit(0), model).isEmpty()
    )


def test_html_main_text_query_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_archive_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.html_main_text(spark, sample_dir)) == sorted(
        expected
    )
