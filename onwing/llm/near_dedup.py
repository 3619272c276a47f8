"""Near-duplicate document detection, using connected components of documents with similar word-shingle sets.

1. Documents with identical shingle sets are deduplicated, so any number of exact copies costs one row.
2. Chosen Path trees over MinHash signatures generate candidate pairs among the distinct sets.
3. Candidates are verified on their full shingle sets, in tiles of bounded size. Connected candidates form a *group*
   and share their first-pass tiles, so a text is shuffled once regardless of how many trees produce it.

If the candidate ids are small enough to broadcast, only their texts are shuffled; otherwise all texts are shuffled
once. Each step's shuffle files are freed as soon as its result is materialised. Shingles and sets are identified by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
)

from onwing.llm import chosen_path, shingles, texts, union_find
from onwing.llm.documents import DOCUMENT_KEY, apply_document_results, document_key
from onwing.llm.workspace import MaterialisedTable, Workspace, materialise_result
from onwing.sources.scratch import short_lived_shuffles


@dataclass(frozen=True)
class DocumentSimilarity(chosen_path.ChosenPathForest):
    """Settings for near-duplicate document detection.

    Two documents match if their sets of ``shingle_words``-word shingles reach the Jaccard ``threshold``. Words are
    split on ASCII whitespace, with A to Z lower-cased. A text with fewer words is a single shingle.
    ``block_documents`` and ``block_bytes`` limit the average size of a block (half a tile) and don't affect results.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    block_documents: int = 512
    block_bytes: int = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: DocumentSimilarity = DocumentSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if that is the
    document's own id. A text that is null or has no words matches nothing. Duplicate rows get the same result.
    A component's id is null only if all of its document ids are null. Texts are compared in full, without truncation.
    """
    labelled = _with_representatives(
        _select_keyed_texts(docs, id_column, text_column), similarity
    )
    doc_id = col(DOCUMENT_KEY)["id"]
    component_id = col("keeper")["id"]
    is_kept = doc_id.eqNullSafe(component_id)
    return labelled.select(
        doc_id.alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: DocumentSimilarity = DocumentSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns.

    Near-duplicates are no longer similar once their shared passages have been removed. If the unmodified
    ``originals`` are given, a row whose text has changed is matched on both versions, and is kept only if it is the
    representative for both. Originals are ignored for null ids and for ids with several distinct original texts.
    """
    versions = _select_keyed_texts(docs, id_column, text_column).withColumn(
        "uncut", lit(False)
    )
    if originals is not None:
        versions = versions.unionByName(
            _find_changed_originals(
                versions, _select_keyed_texts(originals, id_column, text_column)
            )
        )
    keyed_versions = versions.select(
        col(DOCUMENT_KEY).withField("uncut", col("uncut")).alias(DOCUMENT_KEY), "text"
    )
    doc_key, representative_key = (
        col(name).dropFields("uncut") for name in (DOCUMENT_KEY, "keeper")
    )
    labelled = _with_representatives(keyed_versions, similarity)
    assignments = labelled.select(
        doc_key.alias(DOCUMENT_KEY),
        representative_key.alias("keeper"),
        f"{DOCUMENT_KEY}.uncut",
    )
    doc_stats = assignments.groupBy(DOCUMENT_KEY).agg(
        expr(f"every({DOCUMENT_KEY} = keeper) AS kept"),
        expr("count_if(NOT uncut) AS count"),
    )
    duplicates = materialise_result(
        doc_stats.where("NOT kept OR count > 1").drop("count")
    )

    def deduplicate(rows: DataFrame, result: Column) -> DataFrame:
        unique_rows = rows.where(result.isNull())
        if duplicates.table.where("kept").isEmpty():
            return unique_rows
        row_struct = struct("*")
        tied_rows = rows.where(result["kept"]).select(
            result[DOCUMENT_KEY].alias(DOCUMENT_KEY), row_struct.alias("whole")
        )
        deduplicated = tied_rows.groupBy(DOCUMENT_KEY).agg(
            min_by("whole", to_json("whole")).alias("whole")
        )
        return unique_rows.union(deduplicated.select("whole.*"))

    return apply_document_results(
        docs, document_key(id_column, text_column), duplicates, deduplicate
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(id_column, text_column), col(text_column).alias("text")
    )


def _find_changed_originals(keyed_texts: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the original ``text`` of each ``document`` whose text has changed."""
    original_texts = originals.selectExpr(
        f"{DOCUMENT_KEY}.id", f"{DOCUMENT_KEY}.text_hash", "text"
    )
    hashes = original_texts.groupBy("id").agg(
        F.min("text_hash").alias("uncut_hash"), F.max("text_hash").alias("other_hash")
    )
    with Workspace(keyed_texts.sparkSession) as workspace, short_lived_shuffles(
        keyed_texts.sparkSession
    ):
        unambiguous = workspace.store(
            hashes.where("uncut_hash = other_hash").drop("other_hash")
        )
        joined = unambiguous.attach_to(
            keyed_texts.select(DOCUMENT_KEY, f"{DOCUMENT_KEY}.id"), "id", [DOCUMENT_KEY]
        )
        changed = materialise_result(
            joined.where(f"{DOCUMENT_KEY}.text_hash != uncut_hash")
            .select("id", DOCUMENT_KEY)
            .distinct()
        )
    return changed.attach_to(original_texts, "id", ["text_hash"]).selectExpr(
        DOCUMENT_KEY, "text", "true AS uncut"
    )


def _with_representatives(
    keyed_texts: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and ``keeper``, the smallest document key in its component."""
    sketch_udf = texts.make_text_udf(
        keyed_texts.sparkSession,
        partial(
            shingles.sketch,
            shingle_words=similarity.shingle_words,
            n_tokens=similarity.n_tokens,
        ),
        "struct<n_shingles:bigint,set_id:bigint,tokens:array<smallint>>",
    )
    with Workspace(keyed_texts.sparkSession) as workspace, short_lived_shuffles(
        keyed_texts.sparkSession
    ):
        sketches = workspace.store(
            keyed_texts.select(DOCUMENT_KEY, sketch_udf("text").alias("sketch")).select(
                DOCUMENT_KEY, "sketch.*"
            )
        ).table
        by_set = sketches.where("n_shingles > 0").groupBy("set_id")
        has_copies = expr("count(*) > 1 AS has_copies")
        sets = workspace.store(
            by_set.agg(
                F.min(DOCUMENT_KEY).alias(DOCUMENT_KEY),
                first("tokens").alias("tokens"),
                has_copies,
            )
        )
        candidate_edges = workspace.store(
            chosen_path.generate_candidate_edges(sets, similarity, workspace)
        ).table
        groups = union_find.connected_components(candidate_edges, workspace)
        roots = _build_verified_components(
            _get_candidate_texts(keyed_texts, sets, groups, workspace),
            candidate_edges,
            similarity,
            workspace,
        )

        components = union_find.find(sketches.drop("tokens"), "set_id", roots)
        by_component = components.where("n_shingles > 0").groupBy("set_id")
        component_stats = by_component.agg(
            F.min(DOCUMENT_KEY).alias("keeper"), count("*").alias("size")
        )
        representatives = workspace.store(
            component_stats.where("size > 1").drop("size")
        )
        labelled = representatives.attach_to(
            components, "set_id", [DOCUMENT_KEY], "left"
        )
        return materialise_result(
            labelled.select(
                DOCUMENT_KEY,
                "n_shingles",
                coalesce("keeper", DOCUMENT_KEY).alias("keeper"),
            )
        ).table


def _get_candidate_texts(
    keyed_texts: DataFrame,
    sets: MaterialisedTable,
    groups: MaterialisedTable,
    workspace: Workspace,
) -> DataFrame:
    """Return (``set_id``, ``group``, ``text``) for one document per shingle set that has candidates.

    Only sets with copies can have duplicate rows, so the other texts skip deduplication and its shuffle.
    """
    members = groups.table.selectExpr(
        "explode(array(node, root)) AS set_id", "root AS group"
    ).distinct()
    candidate_sets = workspace.store(members.join(sets.table.drop("tokens"), "set_id"))
    candidate_docs = keyed_texts.join(candidate_sets.join_side, DOCUMENT_KEY)
    without_copies, with_copies = (
        candidate_docs.where(condition).select("set_id", "group", "text")
        for condition in ("NOT has_copies", "has_copies")
    )
    return workspace.store(without_copies.union(with_copies.distinct())).table


def _build_verified_components(
    candidates: DataFrame,
    candidate_edges: DataFrame,
    similarity: DocumentSimilarity,
    workspace: Workspace,
) -> MaterialisedTable:
    """Compute connected components of verified edges, covering every similar pair generated by a tree node.

    A small group is a single tile. A large group is first hash-partitioned into blocks twice, with different salts,
    which merges any large cluster of near-duplicates in linear time. After that, only candidate pairs that are still
    in different components need to be compared.
    """
    n_blocks = _required_block_count(
        count("*"), F.sum(octet_length("text")), similarity
    )
    large_groups = workspace.store(
        candidates.groupBy("group").agg(n_blocks.alias("blocks")).where("blocks > 1")
    )
    with_block_counts = large_groups.attach_to(candidates, "group", ["set_id"], "left")
    salted = with_block_counts.withColumn(
        "deal", expr("explode(if(blocks > 1, array(1, 2), array(1)))")
    )
    tiled = salted.withColumn(
        "tile", expr("xxhash64(group, deal, pmod(xxhash64(set_id, deal), blocks))")
    )
    roots = union_find.connected_components(
        _links_in_tiles(tiled, similarity), workspace
    )
    if not large_groups.n_rows:
        return roots

    large_group_members = with_block_counts.where("blocks > 1")
    text_sizes = large_group_members.selectExpr(
        "set_id", "group", "octet_length(text) AS size"
    )
    unresolved = _find_unresolved_groups(
        union_find.find(text_sizes, "set_id", roots, into="component"),
        candidate_edges,
        similarity,
        workspace,
    )
    if not unresolved.n_rows:
        return roots
    unresolved_texts = large_group_members.select("set_id", "text").join(
        unresolved.join_side, "set_id"
    )
    additional_edges = _links_in_tiles(
        _assign_comparison_tiles(unresolved_texts), similarity
    )
    return union_find.connected_components(
        additional_edges.union(union_find.components_to_edges(roots)), workspace
    )


def _required_block_count(
    n_documents: Column, n_bytes: Column, similarity: DocumentSimilarity
) -> Column:
    n_blocks = greatest(
        n_documents / similarity.block_documents, n_bytes / similarity.block_bytes
    )
    return least(ceil(n_blocks), n_documents)


def _find_unresolved_groups(
    labelled: DataFrame,
    candidate_edges: DataFrame,
    similarity: DocumentSimilarity,
    workspace: Workspace,
) -> MaterialisedTable:
    """Return the members of each subgroup (``circle``) whose shingle sets still need pairwise comparison.

    A subgroup holds the sets that one tree node paired as candidates, so the far ends of a candidate chain are never
    compared. If a group's subgroups overlap so much that they contain more pairs than the group itself, the whole
    group is used as a single subgroup instead.
    """
    node_subgroups = candidate_edges.selectExpr(
        "xxhash64(node, a) AS circle", "explode(array(a, b)) AS set_id"
    ).distinct()
    whole_groups = labelled.withColumn("circle", col("group"))
    members = workspace.store(
        node_subgroups.join(labelled, "set_id").unionByName(whole_groups)
    ).table
    split_groups = workspace.store(_summarise_split_groups(members, similarity)).table
    strategies = workspace.store(
        split_groups.groupBy("group").agg(
            expr("sum(if(is_whole, pairs, -pairs)) <= 0 AS take_whole")
        )
    )
    selected = strategies.attach_to(split_groups, "group", ["circle"]).where(
        "is_whole = take_whole"
    )
    layouts = workspace.store(
        selected.select("circle", "main", "blocks", "stray_blocks")
    )
    return workspace.store(
        layouts.attach_to(
            members.select("circle", "set_id", "component"), "circle", ["set_id"]
        )
    )


def _summarise_split_groups(
    members: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Summarise each distinct subgroup that spans multiple components.

    ``main`` is its largest component. ``blocks`` and ``stray_blocks`` are the block counts for it and for the rest.
    """
    component_stats = members.groupBy("group", "circle", "component").agg(
        expr("count(*) AS n"),
        expr("sum(size) AS size"),
        expr("bit_xor(set_id) AS digest"),
    )
    subgroup_stats = component_stats.groupBy("group", "circle").agg(
        expr("max(struct(n, size, component)) AS largest"),
        expr("sum(n) AS n"),
        expr("sum(size) AS size"),
        expr("bit_xor(digest) AS digest"),
    )
    split_groups = subgroup_stats.where("n > largest.n").withColumn(
        "is_whole", expr("circle = group")
    )
    return split_groups.dropDuplicates(["group", "is_whole", "digest"]).select(
        "group",
        "circle",
        "is_whole",
        expr("largest.component AS main"),
        expr("double(n - largest.n) * n AS pairs"),
        _required_block_count(col("largest.n"), col("largest.size"), similarity).alias(
            "blocks"
        ),
        _required_block_count(
            expr("n - largest.n"), expr("size - largest.size"), similarity
        ).alias("stray_blocks"),
    )


def _assign_comparison_tiles(rows: DataFrame) -> DataFrame:
    """Pair each block outside the main component with every block in its subgroup, one ``tile`` per pair."""
    block_expr = "if(component = main, stray_blocks + pmod(set_id, blocks), pmod(set_id, stray_blocks)) AS block"
    partner_expr = "explode(sequence(0, stray_blocks - 1 + if(component = main, 0, blocks))) AS partner"
    paired = rows.selectExpr("circle", "set_id", "text", block_expr, partner_expr)
    return paired.withColumn(
        "tile",
        expr("xxhash64(circle, least(block, partner), greatest(block, partner))"),
    )


def _links_in_tiles(tiled: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Cluster the documents in each ``tile`` by exact Jaccard similarity and return a spanning set of edges."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    shingle_words = similarity.shingle_words

    def cluster_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch["members"].flatten().flatten()
            offsets = texts.counts_to_offsets(
                batch["members"].value_lengths().to_numpy()
            ).tolist()
            roots = np.empty(len(ids), np.int64)
            for start, stop in zip(offsets, offsets[1:]):
                roots[start:stop] = start + shingles.cluster_by_jaccard(
                    contents[start:stop], shingle_words, threshold
                )
            yield chosen_path.build_root_edges(ids.to_numpy(), roots)

    tiles = tiled.groupBy("tile").agg(
        collect_list(struct("set_id", "text")).alias("members")
    )
    return tiles.select("members").mapInArrow(cluster_tiles, "a bigint, b bigint")
