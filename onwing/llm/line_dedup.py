"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles. Lines that match on a whole LSH band
share a bucket, candidate pairs within a bucket are verified by exact Jaccard similarity, and union-find merges
the verified pairs into connected components. Only the first occurrence in each component is kept.

Lines and shingles are identified by 64-bit hashes. If the ids of the candidate lines are small enough to
broadcast, only their texts are shuffled. Otherwise, all lines are shuffled once, and so are the documents.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product, starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from onwing.llm import union_find
from onwing.llm.documents import DOCUMENT_KEY, apply_document_results, document_key
from onwing.llm.workspace import MaterialisedTable, Workspace, materialise_result

_CONTROL_WHITESPACE = "\t\r\f\v"
# Characters are UTF-16 code units, which gives constant-time access to any shingle in a line.
_CHAR_BYTES = 2
# Hashes per exploded row. Wider rows amortise the per-row aggregation cost, but Spark won't compile any wider.
_HASHES_PER_ROW, _MOST_SHINGLES_PER_ROW = 96, 32
# Number of shingle permutations derived from one 64-bit hash, by rotating a different byte to the front.
_PERMUTATIONS_PER_HASH = 8
# Approximate maximum number of lines per comparison block.
_BLOCK_LINES = 256


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH settings for near-duplicate line detection.

    Two lines match if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``threshold``. A shorter line is a single shingle. A pair exactly at the threshold is compared with
    probability at least ``recall``, and more similar pairs with higher probability.

    The signature is a ``band_rows`` by ``grid_columns`` grid of MinHash values, and each band is a straight line
    through it. With a prime number of columns, two bands share at most one value, so a short signature yields
    many bands. More rows produce fewer false positives but require more columns.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    band_rows: int = 4
    grid_columns: int = 7
    recall: float = 0.99

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.band_rows, self.grid_columns) < 1
        ):
            raise ValueError(f"Invalid settings: {self}")

    @cached_property
    def bands(self) -> list[list[int]]:
        """Signature positions of each band. Bands are added until recall, computed by inclusion-exclusion, is met."""
        n_columns = self.grid_columns
        bands = []
        coefficients = Counter({frozenset(): 1})
        for slope, intercept in product(range(n_columns), repeat=2):
            bands.append(
                [
                    row * n_columns + (intercept + slope * row) % n_columns
                    for row in range(self.band_rows)
                ]
            )
            for positions, coef in list(coefficients.items()):
                coefficients[positions.union(bands[-1])] -= coef
            if (
                sum(
                    coef * self.threshold ** len(positions)
                    for positions, coef in coefficients.items()
                )
                <= 1 - self.recall
            ):
                return bands
        raise ValueError(f"The grid has too few columns for this recall: {self}")


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_removed",
) -> DataFrame:
    """Remove duplicate lines from each row's text and record the number removed in ``count_column``.

    Lines are split on ``\\n``, trimmed, and compared in full regardless of length. Blank lines are always kept.
    The retained occurrence is the earliest one in the document with the smallest id; ties between different texts
    with the same id are broken by text hash. Duplicate rows get the same result. A null text stays null, and a text
    with all its lines removed becomes empty.
    """
    key = document_key(id_column, text_column)
    lines = _explode_lines(docs, key, text_column)
    with Workspace(docs.sparkSession) as workspace:
        line_buckets = workspace.store(_compute_lsh_buckets(lines, similarity))
        members = workspace.store(_find_shared_buckets(line_buckets, workspace))
        weights = workspace.store(
            members.table.groupBy("line").agg(F.sum("count").alias("weight"))
        )
        occurrences = workspace.store(
            _find_candidate_occurrences(lines, line_buckets, weights, workspace)
        )
        roots = _cluster_similar_lines(
            workspace.store(_assign_bucket_leaders(members, weights, workspace)),
            occurrences,
            similarity,
            workspace,
        )
        removals = materialise_result(
            _find_duplicate_occurrences(occurrences, roots, workspace)
        )

    def apply_removals(df: DataFrame, result: Column) -> DataFrame:
        text = col(text_column)
        removed_lines = result["line_numbers"]
        return df.withColumns(
            {
                text_column: when(removed_lines.isNull(), text).otherwise(
                    _remove_lines(text, removed_lines)
                ),
                count_column: coalesce(array_size(removed_lines), lit(0)).cast("long"),
            }
        )

    return apply_document_results(docs, key, removals, apply_removals)


def _evaluate_once(value: Column) -> Column:
    """Force a single evaluation. Spark would otherwise recompute the column per use, or per row of a later explode."""
    return explode(array(value))


def _explode_lines(docs: DataFrame, key: Column, text_column: str) -> DataFrame:
    """Return (``document``, ``line_no``, ``content``, ``line``) per non-blank line; ``line`` is the content hash."""
    texts = docs.select(
        col(text_column).alias("whole"), _evaluate_once(key).alias(DOCUMENT_KEY)
    )
    raw_lines = texts.select(
        DOCUMENT_KEY, posexplode(split("whole", "\n")).alias("line_no", "raw")
    )
    trimmed = raw_lines.select(
        DOCUMENT_KEY, "line_no", _evaluate_once(_trim_line(col("raw"))).alias("content")
    )
    return trimmed.where("content != ''").withColumn(
        "line", _evaluate_once(xxhash64("content"))
    )


def _trim_line(line: Column) -> Column:
    # Trimming a character set scans the whole line, so only do it for lines that need it.
    trimmed = trim(line)
    needs_btrim = reduce(
        or_,
        [
            trimmed.startswith(char) | trimmed.endswith(char)
            for char in _CONTROL_WHITESPACE
        ],
    )
    return when(needs_btrim, btrim(line, lit(" " + _CONTROL_WHITESPACE))).otherwise(
        trimmed
    )


def _encode_utf16(content: str) -> str:
    return f"encode({content}, 'UTF-16BE')"


def _last_shingle_start(chars: str, similarity: LineSimilarity) -> str:
    return (
        f"greatest(length({chars}) - {similarity.shingle_chars * _CHAR_BYTES - 1}, 1)"
    )


def _hash_shingle_chunks(
    lines: DataFrame, similarity: LineSimilarity, shingles_per_row: int
) -> DataFrame:
    """Hash each line's shingles in fixed-size chunks, returning (``line``, ``start``, ``h0``, ``h1``, ...) per chunk.

    The last chunk overlaps the previous one, and a short line repeats its first shingle; neither affects the MinHash.
    Constant offsets into a non-nullable chunk keep the generated code small enough for the JVM to inline.
    """
    width = similarity.shingle_chars * _CHAR_BYTES
    offsets = range(0, shingles_per_row * _CHAR_BYTES, _CHAR_BYTES)
    encoded = lines.select(
        "line",
        _evaluate_once(F.expr(f"coalesce({_encode_utf16('content')}, X'')")).alias(
            "chars"
        ),
    )
    chunk_starts = encoded.withColumn(
        "final", F.expr(_last_shingle_start("chars", similarity))
    ).withColumn("start", F.expr(f"explode(sequence(1, final, {offsets.stop}))"))
    chunk_expr = f"substring(chars, greatest(least(start, final - {offsets[-1]}), 1), {offsets[-1] + width})"
    shingles = [
        f"substring(stretch, if(final > {offset}, {offset + 1}, 1), {width})"
        for offset in offsets
    ]
    hashes = [f"xxhash64({shingle}) AS h{i}" for i, shingle in enumerate(shingles)]
    return chunk_starts.withColumn("stretch", F.expr(chunk_expr)).selectExpr(
        "line", "start", *hashes
    )


def _compute_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one row per distinct line, with a ``repeated`` flag and its LSH bucket for each band.

    The recall guarantee requires independent permutations within a band, even for lines with few shingles. Each
    shingle hash is rehashed with extra seeds as needed, then rotated so that each byte in turn is most significant.
    Each permutation is reused in reverse for the next cell in the same grid row, since the two never share a band.
    """
    permutations_per_row = math.ceil(similarity.grid_columns / 2)
    rng = random.Random(0)
    seeds = [
        rng.getrandbits(63)
        for _ in range(
            (similarity.band_rows * permutations_per_row - 1) // _PERMUTATIONS_PER_HASH
        )
    ]
    shingle_indices = range(
        min(_MOST_SHINGLES_PER_ROW, max(2, _HASHES_PER_ROW // (len(seeds) + 1)))
    )
    rehash_templates = ["{}", *(f"xxhash64({{}} ^ {seed}L)" for seed in seeds)]
    hashes = [
        f"{template.format(f'h{i}')} AS h{i}_{hash_index}"
        for hash_index, template in enumerate(rehash_templates)
        for i in shingle_indices
    ]

    def build_minhash_expr(row: int, column: int) -> str:
        hash_index, rotation = divmod(
            row * permutations_per_row + column // 2, _PERMUTATIONS_PER_HASH
        )
        bits = rotation * (64 // _PERMUTATIONS_PER_HASH)
        rotate_template = (
            f"shiftleft({{0}}, {bits}) | shiftrightunsigned({{0}}, {64 - bits})"
            if bits
            else "{0}"
        )
        values = ", ".join(
            rotate_template.format(f"h{i}_{hash_index}") for i in shingle_indices
        )
        return f"max(greatest({values}))" if column % 2 else f"min(least({values}))"

    minhash_exprs = starmap(
        build_minhash_expr,
        product(range(similarity.band_rows), range(similarity.grid_columns)),
    )
    chunks = _hash_shingle_chunks(lines, similarity, len(shingle_indices)).selectExpr(
        "line", "start", *hashes
    )
    signatures = chunks.groupBy("line").agg(
        F.expr("count_if(start = 1) > 1 AS repeated"),
        *[
            F.expr(expr).alias(f"m{position}")
            for position, expr in enumerate(minhash_exprs)
        ],
    )
    buckets = [
        xxhash64(lit(i), *[f"m{position}" for position in band])
        for i, band in enumerate(similarity.bands)
    ]
    return signatures.select(
        "line",
        "repeated",
        *[bucket.alias(f"band{i}") for i, bucket in enumerate(buckets)],
    )


def _find_shared_buckets(
    line_buckets: MaterialisedTable, workspace: Workspace
) -> DataFrame:
    """Return (``bucket``, ``line``, ``count``) for buckets that contain more than one distinct line."""
    band_columns = line_buckets.table.drop("line", "repeated").columns
    unpivoted = line_buckets.table.unpivot("line", band_columns, "band", "bucket").drop(
        "band"
    )
    shared_buckets = workspace.store(
        unpivoted.groupBy("bucket").count().where("count > 1")
    )
    return shared_buckets.attach_to(unpivoted, "bucket", ["line"])


def _find_candidate_occurrences(
    lines: DataFrame,
    line_buckets: MaterialisedTable,
    weights: MaterialisedTable,
    workspace: Workspace,
) -> DataFrame:
    """Return occurrences of lines that are exact duplicates or share a bucket. Only the latter keep ``content``."""
    repeated = line_buckets.table.where("repeated").selectExpr(
        "line", "repeated", "false AS compared"
    )
    flags_by_line = repeated.union(
        weights.table.selectExpr("line", "false", "true")
    ).groupBy("line")
    candidates = workspace.store(
        flags_by_line.agg(
            *[F.max(name).alias(name) for name in ("repeated", "compared")]
        )
    )
    occurrences = candidates.attach_to(lines, "line", [DOCUMENT_KEY, "line_no"])
    return occurrences.selectExpr(
        DOCUMENT_KEY,
        "line_no",
        "line",
        "repeated",
        "if(compared, content, NULL) AS content",
    )


def _assign_bucket_leaders(
    members: MaterialisedTable, weights: MaterialisedTable, workspace: Workspace
) -> DataFrame:
    """Pair each ``line`` with the ``leader`` of each of its buckets, adding a comparison ``block`` and ``marks``.

    A bucket's leader is its highest-weight line, where weight is the total size of a line's buckets; the other lines
    are its followers. In a cluster of variants the leader is the original, which most of the others match. A leader
    is replicated to all of its blocks. ``marks`` is a bitmask of the buckets that the line shares with the leader,
    so followers with no common bit share no bucket.
    """
    leader = max_by("line", F.expr("weight + pmod(line, 65536) / 65536")).alias(
        "leader"
    )
    by_bucket = weights.attach_to(members.table, "line", ["bucket"]).groupBy("bucket")
    leaders = workspace.store(
        by_bucket.agg(leader, F.max("weight").alias("leader_weight"))
    )
    followers = leaders.attach_to(members.table, "bucket", ["line"]).where(
        "line != leader"
    )
    block_expr = f"pmod(line, ceil(leader_weight / {_BLOCK_LINES})) AS block"
    block_members = followers.selectExpr(
        "leader", block_expr, "bucket", "explode(array(leader, line)) AS line"
    )
    return block_members.groupBy("leader", "block", "line").agg(
        F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS marks")
    )


def _cluster_similar_lines(
    followers: MaterialisedTable,
    occurrences: MaterialisedTable,
    similarity: LineSimilarity,
    workspace: Workspace,
) -> MaterialisedTable:
    """Compute connected components of similar lines that share a bucket, without an all-pairs comparison.

    Each line is first compared with the leader of each of its buckets, which merges a cluster of variants in
    linear time. After that, only followers that are still in different components need to be compared.
    """
    texts = occurrences.table.where("content IS NOT NULL").select(
        "line", "content", "repeated"
    )
    texts = texts.where("repeated").distinct().union(texts.where("NOT repeated"))
    diffs = workspace.store(
        _compute_shingle_diffs(texts.join(followers.join_side, "line"), similarity)
    ).table
    leader_matches = diffs.where(
        _meets_threshold("size + leader_size", "size(changes)", similarity)
    )
    roots = union_find.connected_components(
        leader_matches.selectExpr("leader AS a", "line AS b"), workspace
    )

    cross_edges = _find_cross_component_edges(
        union_find.find(diffs, "line", roots, into="component"), similarity, workspace
    )
    return union_find.connected_components(cross_edges, workspace, so_far=roots)


def _compute_shingle_diffs(
    followers: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the shingle set sizes and symmetric difference (``changes``) for each (``leader``, ``line``) pair.

    Followers are collected into blocks of bounded size, and the leader is shingled once per block.
    """
    blocks = followers.groupBy("leader", "block").agg(
        F.expr("first(if(line = leader, content, NULL), true) AS leading"),
        F.expr(
            "collect_set(if(line = leader, NULL, struct(line, marks, content))) AS following"
        ),
    )
    shingled = blocks.withColumn(
        "theirs", _evaluate_once(_extract_shingles("leading", similarity))
    )
    shingled = shingled.withColumn(
        "leader_size", _evaluate_once(size(array_distinct("theirs")))
    )
    pairs = shingled.select("leader", "theirs", "leader_size", inline("following"))
    pairs = pairs.withColumn(
        "own", _evaluate_once(_extract_shingles("content", similarity))
    )
    pairs = pairs.withColumn("gained", _evaluate_once(array_except("own", "theirs")))
    pairs = pairs.withColumn("lost", _evaluate_once(array_except("theirs", "own")))
    size_expr = "leader_size + size(gained) - size(lost) AS size"
    return pairs.selectExpr(
        "leader",
        "line",
        "marks",
        "leader_size",
        size_expr,
        "concat(gained, lost) AS changes",
    )


def _extract_shingles(content: str, similarity: LineSimilarity) -> Column:
    starts = f"sequence(1, {_last_shingle_start('chars', similarity)}, {_CHAR_BYTES})"
    shingle_hash = (
        f"xxhash64(substring(chars, start, {similarity.shingle_chars * _CHAR_BYTES}))"
    )
    # Bind the encoded text to a lambda variable; as a column it would be copied for every shingle.
    return F.expr(
        f"transform(array({_encode_utf16(content)}), chars -> transform({starts}, start -> {shingle_hash}))[0]"
    )


def _meets_threshold(
    total_size: str, diff_size: str, similarity: LineSimilarity
) -> Column:
    """Check the Jaccard threshold for two sets, given their combined size and symmetric difference size."""
    return (
        F.expr(f"(({total_size}) - ({diff_size})) / (({total_size}) + ({diff_size}))")
        >= similarity.threshold
    )


def _find_cross_component_edges(
    labelled: DataFrame, similarity: LineSimilarity, workspace: Workspace
) -> DataFrame:
    """Return edges between components that contain similar followers of the same leader.

    Pairs within the leader's largest component are never generated. The symmetric difference of two lines equals
    that of their diffs against a common leader, so these short arrays give the exact similarity. Large sets of
    followers are compared block by block.
    """
    component_sizes = labelled.groupBy("leader", "component").count()
    leader_stats = component_sizes.groupBy("leader").agg(
        max_by("component", "count").alias("main"),
        ceil(F.sum("count") / _BLOCK_LINES).alias("blocks"),
        ceil((F.sum("count") - F.max("count")) / _BLOCK_LINES).alias("stray_blocks"),
    )
    unresolved = workspace.store(leader_stats.where("stray_blocks > 0")).attach_to(
        labelled, "leader", ["line"]
    )
    minority_followers = unresolved.where("component != main").selectExpr(
        "leader",
        "component AS a",
        "marks AS stray_marks",
        "size AS stray_size",
        "changes AS stray_changes",
        "pmod(line, stray_blocks) AS stray_block",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    all_followers = unresolved.selectExpr(
        "*",
        "pmod(line, blocks) AS block",
        "explode(sequence(0, stray_blocks - 1)) stray_block",
    )
    pairs = minority_followers.join(all_followers, ["leader", "block", "stray_block"])
    needs_comparison = F.expr(
        "(component = main OR component < a) AND marks & stray_marks != 0"
    )
    return (
        pairs.where(needs_comparison & _is_similar_pair(similarity))
        .selectExpr("a", "component AS b")
        .distinct()
    )


def _is_similar_pair(similarity: LineSimilarity) -> Column:
    """Check the exact similarity of two followers, after cheap length and prefix filters with no false negatives.

    The threshold bounds how many elements of ``changes`` can be missing from ``stray_changes``, so any prefix
    longer than that bound must overlap it.
    """
    total_size = "size + stray_size"
    size_delta = "size(changes) - size(stray_changes)"
    max_diff_size = f"ceil(({total_size}) * {(1 - similarity.threshold) / (1 + similarity.threshold)}D)"
    prefix_length = f"int(greatest({max_diff_size} + {size_delta}, 0) div 2 + 1)"
    prefix_filter = F.expr(
        f"{prefix_length} > size(changes) OR arrays_overlap(slice(changes, 1, {prefix_length}), stray_changes)"
    )
    diff_size = "size(changes) + size(stray_changes) - 2 * size(array_intersect(stray_changes, changes))"
    return (
        _meets_threshold(total_size, f"abs({size_delta})", similarity)
        & prefix_filter
        & _meets_threshold(total_size, diff_size, similarity)
    )


def _find_duplicate_occurrences(
    occurrences: MaterialisedTable, roots: MaterialisedTable, workspace: Workspace
) -> DataFrame:
    """Return the ``line_numbers`` to remove from each document: all but the first occurrence in each component."""
    labelled = union_find.find(occurrences.table.drop("content"), "line", roots)
    position = struct(DOCUMENT_KEY, "line_no")
    first_occurrences = workspace.store(
        labelled.groupBy("line").agg(F.min(position).alias("earliest"))
    )
    duplicates = first_occurrences.attach_to(
        labelled, "line", [DOCUMENT_KEY, "line_no"]
    ).where(position != col("earliest"))
    return duplicates.groupBy(DOCUMENT_KEY).agg(
        collect_set("line_no").alias("line_numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return transform(array(split(text, "\n")), join_remaining_lines)[0]
