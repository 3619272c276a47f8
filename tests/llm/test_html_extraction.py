"""All pages and reader comments in these tests are synthetic."""

import html
import re

import numpy as np
import pandas as pd
import pytest

from onwing.llm import decision_tree, html_examples, html_extraction, queries
from onwing.llm.html_blocks import FEATURES, extract_block_features, split_blocks
from onwing.llm.html_extraction import extract_main_text, train_block_classifier
from tests.llm.support import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"

TITLE, FIRST, SHORT, LAST = ARTICLE = [
    generate_text(n_words, n_words) for n_words in (6, 70, 2, 45)
]
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
OTHER = generate_text(25, "other")
CHATTER = generate_text(300, "chatter")
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>World news</a></ul>"
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<aside><p>{CHATTER}</aside><footer>{OTHER}</footer></article><section id=comments><h2>Replies</h2>
        <article><p>{CHATTER}</p></article></section><form><p>{OTHER}<button>Send</button></form></main>""",
    "class names": f"""<body class="has-sidebar"><div class=cookieBanner><p>{OTHER}</div><div id=top-menu>{MENU}</div>
        <div class="post tag-ads"><h1>{TITLE}</h1><div class=ad>{CHATTER}</div>
        <div class=entry-content>{BODY}</div></div>
        <div class=comment><div class=content>{CHATTER}</div></div><div role=contentinfo>{OTHER}</div>""",
    "no names": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}{MENU}</div>
        <div><div><div><a href=/u>reader</a></div><p>{OTHER}</p></div></div><div>All rights reserved</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<tr><td>All rights reserved</table>",
    "wrapped": f"""<form><div class=sidebar-layout><main><h1>{TITLE}</h1><p hidden>{OTHER}</p>{BODY}
        <div style="display: none">{OTHER}</div></main><aside>{OTHER}</aside></div></form>""",
    "unnamed strays": f"<div><p>{CHATTER}</p></div><article><h1>{TITLE}</h1>{BODY}</article><div>{CHATTER}</div>",
    "wrapper as a sidebar": f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside></div>",
    "layout class": f'<div class="site right-sidebar"><article>{ARTICLE_HTML}</article></div><div>All rights reserved</div>',
    "state in a class": f'<article class="post comments-open">{ARTICLE_HTML}<div class=comments>{CHATTER}</div></article>',
    "topic in a class": f'<article class="post topic-social">{ARTICLE_HTML}</article>',
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "whole page in a form": f"<form><div class=content>{ARTICLE_HTML}</div></form>",
    "misleading section": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p>
        <section id=binary-search><h2>{SHORT}</h2><p>{LAST}</p></section></article>""",
    "lead in the header": f"<article><header><h1>{TITLE}</h1><p>{FIRST}<p>by Ann</header><p>{SHORT}<p>{LAST}</article>",
    "loose links": f"<article>{ARTICLE_HTML}<h2>Read more</h2>{MENU}</article>",
}


def extract_texts(spark, pages, classifier=None):
    rows = (
        extract_main_text(table(spark, enumerate(pages), PAGES_SCHEMA), classifier)
        .select("page_id", "text")
        .collect()
    )
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n c&amp;&#x41;&nbsp;&lt;p&gt;<P>d", ["ab c&A <p>", "d"]),
        ("one<br>two<br> <br/>three<hr>four", ["one two", "three", "four"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c --><?x?>seen',
            ["seen"],
        ),
        ("""<p title="a>b" x='>'>1 < 2 <3</div></b><p""", ["1 < 2 <3"]),
        (
            "<svg><title/><text>no</text></svg><svg/>yes<select><option>no</select><script>never closed",
            ["yes"],
        ),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "breaks", "invisible", "broken", "embedded", "overlong reference"],
)
def test_splits_html_into_blocks(page, expected):
    assert [block.text for block in split_blocks(page)] == expected


def test_block_features_include_neighbouring_blocks():
    middle_features = dict(
        zip(
            FEATURES,
            extract_block_features(
                split_blocks("<p><a>a b</a><p>ccc <a>d</a><p>e f g")
            )[1],
        )
    )
    assert [middle_features[name] for name in FEATURES[:6]] == [2, 0.25, 2, 1, 3, 0]


def test_extracts_article_from_every_layout(spark):
    assert dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, "\n".join(ARTICLE)
    )


def test_accuracy_on_held_out_layouts(spark):
    pages, expected = zip(*html_examples.generate_labelled_pages(300, seed=1))
    actual = extract_texts(spark, pages)
    n_correct, n_extracted, n_expected = " ".join(actual).count("main"), *(
        len(" ".join(x).split()) for x in (actual, expected)
    )
    assert (
        min(n_correct / n_extracted, n_correct / n_expected) > 0.97
        and np.mean(np.equal(actual, expected)) > 0.8
    )


def test_accuracy_drops_without_neighbour_features():
    def build_dataset(n_pages, seed):
        pages = [
            split_blocks(page)
            for page, _ in html_examples.generate_labelled_pages(n_pages, seed)
        ]
        labels = [block.text.startswith("main") for blocks in pages for block in blocks]
        return np.array(
            [row for blocks in pages for row in extract_block_features(blocks)], float
        ), np.array(labels)

    def count_errors(columns):
        tree = decision_tree.grow(
            x_train[:, columns],
            y_train,
            html_extraction.MAX_DEPTH,
            html_extraction.MIN_LEAF_BLOCKS,
        )
        return (decision_tree.classify(tree, x_test[:, columns]) != y_test).sum()

    (x_train, y_train), (x_test, y_test) = build_dataset(750, seed=0), build_dataset(
        300, seed=1
    )
    assert count_errors(
        [not name.startswith(("previous", "next")) for name in FEATURES]
    ) > 1.2 * count_errors(slice(None))


def test_query_returns_exact_article_text(spark, medium_dir):
    actual = queries.main_texts(spark, medium_dir).toPandas()
    for page in (
        pd.read_parquet(f"{medium_dir}/pages.parquet")
        .merge(actual, "left")
        .itertuples()
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        assert (page.text, page.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(page.text),
        )


def test_trains_classifier_on_custom_labels(spark):
    rows = [(f"<nav>{MENU}</nav>{BODY}", "Home\nWorld news")] * 20 + [(None, "")]
    labelled_df = table(spark, rows, "html string, main_text string")
    assert extract_texts(
        spark, [f"{BODY}<nav>{MENU}</nav>"], train_block_classifier(labelled_df)
    ) == ["Home\nWorld news"]
    with pytest.raises(ValueError, match="at most 5"):
        train_block_classifier(labelled_df, max_pages=5)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = f"<article>{f'<div><p>{FIRST}' * 5000}{'</i>' * 5000}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, long_page),
        *[(None, "<article><p>é🙂")] * 2,
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    actual = [(row.text, row.n_chars) for row in result.orderBy("page_id").collect()]
    assert actual == [("é🙂", 2)] * 2 + [("", 0)] * 3 + [
        ("\n".join([FIRST] * 5000), 5000 * len(FIRST) + 4999)
    ]
    assert extract_texts(spark, []) == []
