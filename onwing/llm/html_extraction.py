"""Main text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, WSDM 2010).

Each page is flattened into text blocks. A decision tree classifies each block from its own and its neighbours' word
count and link density, and from the surrounding markup. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from onwing.llm import decision_tree, html_examples, texts
from onwing.llm.decision_tree import Tree
from onwing.llm.html_blocks import FEATURES, Block, extract_block_features, split_blocks
from onwing.operators.skew import collect_at_most

MAX_DEPTH = 14
MIN_LEAF_BLOCKS = 4


def train_block_classifier(labelled_df: DataFrame, max_pages: int = 2000) -> Tree:
    """Train a block classifier on a DataFrame with ``html`` and ``main_text`` columns.

    A block is labelled as main text if it matches a line of ``main_text``. Rows with a null in either column are
    dropped. Raises an error if more than ``max_pages`` rows remain.
    """
    return _fit_tree(
        collect_at_most(
            labelled_df.select("html", "main_text").dropna(),
            max_pages,
            "labelled pages",
        )
    )


@cache
def default_block_classifier() -> Tree:
    """Return the classifier trained on the built-in examples of common page layouts."""
    return _fit_tree(html_examples.generate_labelled_pages())


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (the page's main blocks in order, one per line) and ``n_chars`` (its length in code points).

    The whole page is parsed, even if it is very long or malformed. Null HTML, or a page without main blocks, yields an
    empty string. Duplicate rows yield the same text.
    """
    tree = default_block_classifier() if classifier is None else classifier
    extract_udf = texts.make_text_udf(
        pages.sparkSession, partial(_extract_main_text_batch, tree), "string"
    )
    return pages.withColumn("text", extract_udf(html_column)).withColumn(
        "n_chars", length("text").cast("long")
    )


def _build_feature_matrix(pages: Iterable[list[Block]]) -> np.ndarray:
    return np.array(
        [row for blocks in pages for row in extract_block_features(blocks)], float
    ).reshape(-1, len(FEATURES))


def _fit_tree(examples: Iterable[tuple[str, str]]) -> Tree:
    pages = [
        (split_blocks(page), set(main_text.split("\n"))) for page, main_text in examples
    ]
    labels = np.array(
        [block.text in main_lines for blocks, main_lines in pages for block in blocks],
        bool,
    )
    return decision_tree.grow(
        _build_feature_matrix(blocks for blocks, _ in pages),
        labels,
        MAX_DEPTH,
        MIN_LEAF_BLOCKS,
    )


def _extract_main_text_batch(tree: Tree, batch: pa.Array) -> pa.Array:
    pages = [
        split_blocks(page.decode("utf-8-sig", "replace"))
        for page in batch.cast(pa.binary()).to_pylist()
    ]
    predictions = iter(
        decision_tree.classify(tree, _build_feature_matrix(pages)).tolist()
    )
    main_blocks = (
        compress(blocks, list(islice(predictions, len(blocks)))) for blocks in pages
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )
