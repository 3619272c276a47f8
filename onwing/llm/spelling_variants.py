"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

Spark builds sorted word lists of bounded size, and :mod:`onwing.llm.sorted_scan` searches them for neighbours. Each
list holds words of two consecutive lengths and covers the edits in a *window* of positions, initially the whole word.
Two words that differ by an edit inside a window are identical outside it, so an oversized list can be split: for each
half of its window, the words are partitioned by their characters outside that half. Every neighbour pair is then found
in exactly one list, however many words share a prefix or suffix, and pairs are counted locally within that list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from onwing import cluster
from onwing.llm import texts, union_find
from onwing.llm.sorted_scan import CodePoints, FrontCodedLists
from onwing.llm.workspace import MaterialisedTable, Workspace, materialise_result

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = "A-Za-zÀ-ÿ"

_SCAN_RESULT_SCHEMA = "word string, n_near bigint, nearest string, nearest_n bigint"


@dataclass(frozen=True)
class VariantRules:
    """Vocabulary filters, and the minimum frequency ratio for a neighbour to count as a word's canonical form.

    ``list_words`` and ``list_bytes`` limit the size of the sorted lists that tasks scan. They do not affect results.
    """

    min_length: int = 6
    min_count: int = 5
    form_ratio: float = 5
    list_words: int = 16_384
    list_bytes: int = 4 << 20

    def __post_init__(self):
        if self.min_length < 1 or self.form_ratio <= 1 or self.list_words < 2:
            raise ValueError(f"Invalid settings: {self}")


def extract_word_occurrences(
    docs: DataFrame,
    min_length: int = VariantRules.min_length,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id and ASCII-lowercased ``word`` for every maximal run of at least ``min_length`` letters.

    ``letters`` is the body of a regex character class. Texts are never truncated. Null and empty texts produce no
    rows, and duplicate input rows are not deduplicated.
    """
    matches = regexp_extract_all(text_column, lit(f"[{letters}]{{{min_length},}}+"), 0)
    word = col("word")
    # translate() is slow, so only apply it to words that contain uppercase letters.
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return docs.select(id_column, explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    word_column: str = "word",
) -> DataFrame:
    """Aggregate word occurrences into one row per distinct ``word`` that meets the length and count thresholds.

    ``n`` is the occurrence count, and ``n_near`` is the number of neighbours: words that differ by exactly one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken by code point
    order, provided its count ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null. ``root`` is
    the end of the chain of ``form`` links, or the word itself if it has no form. Null and empty words are ignored,
    and words are compared in full regardless of length.
    """
    word_counts = (
        occurrences.select(col(word_column).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    # Tying the length check to the count prevents predicate pushdown, so it runs per word instead of per occurrence.
    is_eligible = when(length("word") >= rules.min_length, col("n")) >= rules.min_count
    texts.prepare_workers(occurrences.sparkSession)
    with Workspace(occurrences.sparkSession) as workspace:
        vocabulary = workspace.store(word_counts.where(is_eligible)).table
        scan_results = _build_sorted_lists(vocabulary, rules, workspace).mapInArrow(
            _scan_lists, _SCAN_RESULT_SCHEMA
        )
        word_stats = (
            vocabulary.unionByName(scan_results, allowMissingColumns=True)
            .groupBy("word")
            .agg(
                F.max("n").alias("n"),
                expr("coalesce(sum(n_near), 0) AS n_near"),
                expr(
                    "min(IF(nearest IS NULL, NULL, struct(-nearest_n AS negated_n, nearest AS word))) AS best"
                ),
            )
        )
        has_form = -col("best.negated_n") >= rules.form_ratio * col("n")
        form_columns = {
            "form": when(has_form, col("best.word")),
            "form_n": when(has_form, -col("best.negated_n")),
        }
        with_forms = workspace.store(
            word_stats.withColumns(form_columns).drop("best")
        ).table
        parents = workspace.store(
            with_forms.where("form IS NOT NULL").selectExpr(
                "word AS node", "form AS root"
            )
        )
        with_roots = union_find.find(
            with_forms,
            "word",
            union_find.compress_paths(parents, workspace),
            into="root",
        )
        return materialise_result(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        ).table


def _build_sorted_lists(
    vocabulary: DataFrame, rules: VariantRules, workspace: Workspace
) -> DataFrame:
    """Build sorted ``members`` lists of words of length ``size`` or ``size + 1``, with edit window [``start``, ``stop``)."""
    with_sizes = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    pending = _with_list_key(
        with_sizes.where(col("size") >= rules.min_length).selectExpr(
            "*", "0 AS start", "size AS stop"
        )
    )
    midpoint = "int((start + stop) div 2)"
    completed = []
    half_windows = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    while (oversized := _find_oversized_lists(pending, rules, workspace)).n_rows:
        flagged = workspace.store(
            oversized.attach_to(pending, "list", ["word"], "left")
        ).table
        completed.append(flagged.where("crowded IS NULL").drop("crowded"))
        pending = _with_list_key(
            flagged.where("crowded").selectExpr("word", "n", "size", half_windows)
        )
    members = reduce(DataFrame.unionByName, completed, pending)
    # Repartition explicitly: AQE would coalesce these small partitions, but scanning them is the expensive step.
    repartitioned = members.repartition(
        cluster.get_shuffle_partitions(members.sparkSession, 4 * vocabulary.count()),
        "list",
    )
    sorted_members = expr("sort_array(collect_list(struct(word, n))) AS members")
    lists = repartitioned.groupBy("list", "size", "start", "stop").agg(sorted_members)
    return lists.where("size(members) > 1")


def _with_list_key(members: DataFrame) -> DataFrame:
    """Add the ``list`` hash key. A collision would only merge two lists, which does not affect the scan results."""
    outside_window = "left(word, start), right(word, size - stop)"
    return members.withColumn(
        "list", expr(f"xxhash64(size, start, stop, {outside_window})")
    )


def _find_oversized_lists(
    members: DataFrame, rules: VariantRules, workspace: Workspace
) -> MaterialisedTable:
    """Find lists that exceed the size limits. Single-position windows are exempt, as the alphabet bounds their size."""
    is_oversized = f"count(*) > {rules.list_words} OR (count(*) > 2 AND sum(octet_length(word)) > {rules.list_bytes})"
    splittable = members.where("stop - start > 1").groupBy("list")
    return workspace.store(
        splittable.agg(expr(f"{is_oversized} AS crowded")).where("crowded")
    )


def _scan_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and list, yield the number of neighbours with an edit in the list's window, and the most frequent one."""
    for batch in batches:
        word_strings, counts = batch["members"].flatten().flatten()
        words = CodePoints.of(word_strings)
        counts = counts.to_numpy()
        lists = FrontCodedLists.of(
            words, texts.counts_to_offsets(batch["members"].value_lengths().to_numpy())
        )
        size, start, stop = (
            batch[name].to_numpy()[lists.list_of_word]
            for name in ("size", "start", "stop")
        )
        a, b = lists.one_edit_from(np.flatnonzero(words.lengths == size))
        edit_positions = np.minimum(words.common_prefixes(a, b), size[a] - 1)
        pair_mask = (
            (start[a] <= edit_positions)
            & (edit_positions < stop[a])
            & ((a < b) | (words.lengths[b] > size[a]))
        )
        sources = np.append(a[pair_mask], b[pair_mask])
        neighbours = np.append(b[pair_mask], a[pair_mask])
        order = np.lexsort([neighbours, -counts[neighbours], sources])
        word_indices, group_starts, n_near = np.unique(
            sources[order], return_index=True, return_counts=True
        )
        top_neighbours = neighbours[order[group_starts]]
        word_strings = word_strings.cast(pa.string())
        columns = [
            word_strings.take(word_indices),
            n_near,
            word_strings.take(top_neighbours),
            counts[top_neighbours],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "nearest", "nearest_n"])
