import random
from itertools import product

import numpy as np
import pytest

from balancete.llm import tree_crf
from balancete.llm.dom import parse_outline
from balancete.llm.main_text import extract_main_text, extract_pages, train_extractor
from tests.llm.corpus import to_multiset, generate_text, with_clashing_columns


def labelled_page(seed):
    """Generate (html, main_text) where article and reader comments differ only by DOM position."""
    rng = random.Random(seed)

    def generate_lines(max_lines):
        word_counts = rng.choices([1, 5, 30, 80], k=rng.randint(1, max_lines))
        return [
            generate_text(rng.random(), n_words).replace("\n", " ")
            for n_words in word_counts
        ]

    def render_paragraphs(texts):
        return "".join(f"<p>{text}" for text in texts)

    title = generate_text(seed, 1) + "!"
    body = generate_lines(6)
    tag = rng.choice(["article", "div"])
    parts = [
        "<nav>" + "<a href=/>Home</a>" * rng.randint(1, 5) + "</nav>",
        f"<{tag}><h1>{title}</h1>{render_paragraphs(body)}<div class=ad>Buy it.</div></{tag}>",
        f"<section id=comments>{render_paragraphs(generate_lines(6))}</section>"
        * rng.randint(0, 1),
        f"<aside>{render_paragraphs(generate_lines(2))}</aside>" * rng.randint(0, 1),
        "<footer>&copy; Nobody</footer>",
    ]
    return "".join(parts), "\n".join([title, *body])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(100)), (None, "x"), ("<p>x", None), ("", "")]
    return train_extractor(spark.createDataFrame(rows, "html string, main_text string"))


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    model = tree_crf.TreeCRFModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    marginals = np.zeros((7, 3))
    pair_counts = np.zeros((3, 3))
    total_weight = 0
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[parents >= 0]], states[parents >= 0]
        weight = np.exp(
            model.weights[range(7), states].sum() + model.transitions[edges].sum()
        )
        marginals[range(7), states] += weight
        np.add.at(pair_counts, edges, weight)
        total_weight += weight
    beliefs = model.infer(tree_crf.Forest(parents), np.arange(7)[:, None])
    assert np.allclose(beliefs.marginals, marginals / total_weight)
    assert np.allclose(beliefs.pair_counts, pair_counts / total_weight)
    assert beliefs.log_partition == pytest.approx(np.log(total_weight))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<P>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c", "d", "<e> é&amp;"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</STYLE>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div>a<div title='1 > 0'>b</div>c</div>d</span></div>", ["a", "b", "c", "d"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f", list("abcdef")),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button><svg/>e",
            ["be"],
        ),
        ("<b>a<p>b</b>c</p>", ["a", "bc"]),
        ("1 < 2 <3 <a href='cut off", ["1 < 2 <3"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<a " * 100_000, []),
        ("<div>deep" * 2000, ["deep"] * 2000),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse_outline(html) if node.text] == blocks


def test_extraction_accuracy_on_held_out_pages(model):
    html, expected = zip(*map(labelled_page, range(1000, 1200)))
    actual = [text for text, _ in extract_pages(html, model)]
    assert np.mean([a == b for a, b in zip(actual, expected)]) >= 0.98


def test_handles_edge_case_long_and_deeply_nested_pages(spark, model):
    html, text = labelled_page(1)
    long_article = [
        "Title",
        *(f"Paragraph number {i} of a very long article." for i in range(20_000)),
    ]
    cases = [
        (1, None, ""),
        (None, "", ""),
        (2, "<div>" * 5000, ""),
        (3, html, text),
        (3, html, text),
        (
            4,
            f"<article><h1>Title</h1><p>{'<p>'.join(long_article[1:])}",
            "\n".join(long_article),
        ),
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    result_df = extract_main_text(
        with_clashing_columns(pages_df.coalesce(2), "text"), model
    )
    assert to_multiset(result_df.select("page_id", "text").collect()) == to_multiset(
        case[::2] for case in cases
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_training_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        train_extractor(spark.createDataFrame([], "html string, main_text string"))
