"""Blocks, the labeller and extraction. The pages, their adverts and comments are made up for the tests."""

import re
from collections import Counter
from html import unescape
from io import BytesIO
from random import Random

import numpy as np
import pytest

from rootward.llm import queries
from rootward.llm.block_features import BlockFeatures
from rootward.llm.block_labeller import BlockLabeller
from rootward.llm.corpus import read_corpus
from rootward.llm.html_blocks import split_blocks
from rootward.llm.main_text import (
    load_bundled_labeller,
    synthesize_labelled_pages,
    extract_main_text,
    fit_labeller,
    extract_batch_texts,
)
from rootward.llm.page_layouts import render_synthetic_page
from tests.llm.texts import documents, generate_prose

ARTICLE = [
    "River levels fall after a dry spring",
    "The river has fallen to its lowest level in a decade, and barges now carry half of their usual load.",
    "What happens next",
    "Engineers expect the autumn rains to help, but they warn that the locks need repairs before winter comes.",
    "Nobody knows.",
]
BODY_TEMPLATE = "<h1>{}</h1><p>{}</p>{{}}<h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE)
NAV_LINKS_HTML = "<ul><li><a href='/'>Start</a></li><li><a href='/w'>World</a></li><li><a href='/s'>Sport</a></li></ul>"
READER_COMMENT_HTML = "<p>I have lived by this river for thirty years, and I think the council should have acted much sooner.</p>"
STYLED_DIV_TAG = "<div class='flex flex-col items-start gap-x-4 gap-y-2 md:w-full lg:max-w-prose sm:px-6 dark:bg-slate-900'>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Courier</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        {BODY_TEMPLATE.format("<aside>Boats for sale at the best prices in town.</aside>")}</article>
        <section id=comments><h3>Two comments</h3><article>{READER_COMMENT_HTML}</article><article>{READER_COMMENT_HTML}</article></section>
        </main><aside><h2>Weather</h2>{READER_COMMENT_HTML}</aside><footer><p>Printed on recycled electrons.</p></footer>""",
    "named": f"""<div id=cookieNotice><p>This site stores cookies on your device, as every other site does.</p></div>
        <div class="wrap has-sidebar"><div class=top-menu>{NAV_LINKS_HTML}</div><div class="col post-content">
        {BODY_TEMPLATE.format("<div class='ad-box'><p>Boats for sale at the best prices in town.</p></div>")}</div>
        <div class=reader-comments>{f"<div class=comment>{READER_COMMENT_HTML * 2}</div>" * 9}</div>
        <div class=sidebar>{READER_COMMENT_HTML}</div></div><form><p>Get our letter every morning.</p><button>Go</button></form>""",
    "nameless": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{BODY_TEMPLATE.format("")}</div>
        <div class=x4><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class=x5>Printed on recycled electrons</div>""",
    "bare": BODY_TEMPLATE.format(""),
    "inner comments": f"<nav>{NAV_LINKS_HTML}</nav><article>{BODY_TEMPLATE.format('')}<div id=comments>{READER_COMMENT_HTML * 4}</div></article>",
    "split": f"""<nav>{NAV_LINKS_HTML}</nav><div class=story><div class=text>
        {BODY_TEMPLATE.format("</div><div class=advert>Boats for sale.</div><div class=text>")}</div></div>""",
    "table": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}</p>
        <table><tr><td>{ARTICLE[2]}<td>{ARTICLE[3]}</table><p>{ARTICLE[4]}</p></article><footer>The end</footer>""",
    "page-wide form": f"""<form id=aspnetForm><nav>{NAV_LINKS_HTML}</nav><article>{BODY_TEMPLATE.format("")}</article>
        <footer>The end</footer></form>""",
    "comments open": f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open'>{BODY_TEMPLATE.format('')}</article>",
    "long thread": f"<nav>{NAV_LINKS_HTML}</nav><article>{BODY_TEMPLATE.format('')}</article><div id=comments>{READER_COMMENT_HTML * 80}</div>",
    "styled sidebar": f"<article>{BODY_TEMPLATE.format('')}</article><aside>{STYLED_DIV_TAG * 3}{READER_COMMENT_HTML * 5}</aside>",
    "styled comments": f"<article>{BODY_TEMPLATE.format('')}</article><section id=comments>{STYLED_DIV_TAG * 40}{READER_COMMENT_HTML * 5}</section>",
    "headed comments": f"<article>{BODY_TEMPLATE.format('')}<section><h3>Comments</h3>{READER_COMMENT_HTML * 3}</section></article>",
    "dated": f"<center>{NAV_LINKS_HTML}</center><hr>{BODY_TEMPLATE.format('')}<hr><address>Kept by the lock keeper</address>",
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<p>b&amp;c &lt;p&gt; &#233;&eacute",
            ["a bold word", "b&c <p> éé"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><STYLE>p{}</STYLE>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<div title='a>b'>one<br>two<br> <br>three<div>in</div>out</div>",
            ["one two", "three", "in", "out"],
        ),
        (
            "<p>a<span style='display: none'>b</span>c</p><div hidden><p>d</div>e",
            ["ac", "e"],
        ),
        (
            "</div></p>1 < 2 <svg/>yes<table><tr><td>a<td>b<tr><td>c <a href=",
            ["1 < 2 yes", "a", "b", "c"],
        ),
        (
            "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is <x-tip>true</x-tip><x-icon/>.",
            ["So x=2 is true."],
        ),
        ("\ufeff<!DOCTYPE html>&nbsp;<script>never closed", []),
    ],
)
def test_split_blocks(html, blocks):
    assert [block.text for block in split_blocks(html)] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_handwritten_layouts(layout):
    assert (
        extract_batch_texts([LAYOUTS[layout]], load_bundled_labeller())[0].split("\n\n")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "layout", ["page-wide form", "comments open", "long thread", "styled sidebar"]
)
def test_extracts_article_without_headline(layout):
    html = re.sub("<h1>.*?</h1>", "", LAYOUTS[layout])
    assert (
        extract_batch_texts([html], load_bundled_labeller())[0].split("\n\n")
        == ARTICLE[1:]
    )


def test_path_features_include_all_ancestors_at_any_depth():
    def get_path_slots(root_tag):
        return set(
            BlockFeatures.of(
                [split_blocks(f"<{root_tag}>{STYLED_DIV_TAG * 500}<p>word")]
            ).gained.slots
        )

    assert get_path_slots("aside") != get_path_slots("article")


def test_most_held_out_pages_are_extracted_exactly():
    filler = generate_prose(5000, "filler").split("\n")
    pages = [
        render_synthetic_page(
            generate_prose(250, seed).split("\n"), filler, Random(seed)
        )
        for seed in range(200)
    ]
    extracted = extract_batch_texts(
        [html for html, _ in pages], load_bundled_labeller()
    )
    assert (
        np.mean([text == expected for text, (_, expected) in zip(extracted, pages)])
        > 0.9
    )


def test_extracts_article_element_from_sample_pages(spark, small_tables):
    def extract_article(html):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = sorted(read_corpus(spark, small_tables, "pages").collect())
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert sorted(queries.main_text(spark, small_tables).collect()) == expected


def test_handles_edge_case_and_very_long_pages(spark):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{ARTICLE[1]}' * 5000}</article><footer>End</footer>"
    edge_case_pages = [None, "", "<div>" * 20_000, "<a " * 20_000]
    rows = [(None, None, html) for html in edge_case_pages] + [(1, "u", long_page)] * 2
    schema = "page_id long, url string, html string"
    expected = [(None, None, "")] * len(edge_case_pages) + [
        (1, "u", "\n\n".join([ARTICLE[1]] * 5000))
    ] * 2
    assert extract_main_text(documents(spark, rows, schema)).collect() == expected
    assert extract_main_text(documents(spark, [], schema)).collect() == []


def test_prediction_uses_bidirectional_context_and_ignores_other_pages():
    def predict_middle_block(before, after, *other_pages):
        pages = [
            split_blocks(html)
            for html in (f"<p>{before}<p>word<p>word<p>word<p>{after}", *other_pages)
        ]
        return labeller.probabilities(BlockFeatures.of(pages))[2]

    labeller = BlockLabeller.untrained()
    baseline = predict_middle_block("one.", "two.")
    assert predict_middle_block("one.", "two.", *LAYOUTS.values()) == pytest.approx(
        baseline, abs=1e-6
    )
    assert (
        abs(predict_middle_block("ones", "two.") - baseline)
        > 1e-5
        < abs(predict_middle_block("one.", "twos") - baseline)
    )


def reference_lstm_probabilities(weights, html):
    """Compute block probabilities for one page with a standard, unbatched bidirectional LSTM."""

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def apply_linear(name, *inputs):
        return np.concatenate([*inputs, [1.0]]) @ weights[name]

    def run_lstm(direction, vectors):
        hidden = cell = np.zeros(weights[direction].shape[1] // 4)
        for vector in vectors:
            input_gate, forget_gate, output_gate, candidate = np.split(
                apply_linear(direction, hidden, vector), 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            yield (hidden := sigmoid(output_gate) * np.tanh(cell))

    features = BlockFeatures.of([split_blocks(html)])
    path = Counter()
    block_vectors = []
    bags = (
        np.split(bag.slots, np.cumsum(bag.sizes))
        for bag in (features.gained, features.lost, features.words)
    )
    for added_slots, removed_slots, word_slots, numeric_features in zip(
        *bags, features.measures
    ):
        path = path + Counter(added_slots) - Counter(removed_slots)
        embeddings = weights["paths"][list(path.elements())].sum(axis=0), weights[
            "words"
        ][word_slots].mean(axis=0)
        block_vectors.append(
            np.tanh(apply_linear("block", *embeddings, numeric_features))
        )
    contexts = zip(
        block_vectors,
        run_lstm("forward", block_vectors),
        reversed(list(run_lstm("backward", block_vectors[::-1]))),
    )
    return [sigmoid(apply_linear("verdict", *context))[0] for context in contexts]


def test_batched_probabilities_match_reference_lstm():
    labeller = load_bundled_labeller()
    actual = labeller.probabilities(
        BlockFeatures.of([split_blocks(html) for html in LAYOUTS.values()])
    )
    expected = [
        value
        for html in LAYOUTS.values()
        for value in reference_lstm_probabilities(labeller.weights, html)
    ]
    assert actual.tolist() == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = BlockFeatures.of([split_blocks(html) for html in LAYOUTS.values()])
    weights = {
        name: values.astype(float)
        for name, values in BlockLabeller.untrained().weights.items()
    }
    labels = rng.integers(0, 2, features.lengths.sum())

    def compute_loss(overrides):
        return -np.log(
            np.abs(
                1 - labels - BlockLabeller(weights | overrides).probabilities(features)
            )
        ).mean()

    for name, gradient in BlockLabeller(weights).gradients(features, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_fine_tuning_adapts_to_site_without_mutating_bundled_labeller(spark):
    def make_page(seed):
        return f"<article>{BODY_TEMPLATE.format(f'<p class=zq>{generate_prose(30, seed)}</p>')}</article>"

    pretrained = load_bundled_labeller()
    article = "\n\n".join(ARTICLE)
    labelled_df = documents(
        spark,
        [(make_page(seed), article) for seed in range(320)],
        "html string, text string",
    )
    fine_tuned = fit_labeller(labelled_df, epochs=5, start=pretrained)
    assert (
        extract_batch_texts([make_page("new"), LAYOUTS["semantic"]], fine_tuned)
        == [article] * 2
    )
    assert extract_batch_texts([make_page("new")], pretrained) != [article]


def test_labeller_fit_save_load_round_trip(spark):
    docs = documents(
        spark, [(None, None), *((n, generate_prose(120, n)) for n in range(300))]
    )
    fit_labeller(synthesize_labelled_pages(docs), max_pages=512, epochs=4).save(
        buffer := BytesIO()
    )
    buffer.seek(0)
    assert (
        ARTICLE[1]
        in extract_batch_texts([LAYOUTS["semantic"]], BlockLabeller.load(buffer))[0]
    )
