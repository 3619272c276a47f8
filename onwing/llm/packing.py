"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

The packing plan is computed from the histogram of piece lengths alone (see ``configuration_lp``). It allocates
numbered slots to each length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from onwing import cluster
from onwing.llm import texts, tokenizing
from onwing.llm.configuration_lp import Pattern, plan_packing
from onwing.llm.workspace import materialise_result
from onwing.operators.skew import SkewedKeys

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

# Maximum number of ranking groups per shuffle partition for pieces of the same length.
_GROUPS_PER_PARTITION = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return one row per piece: the id, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library format. ``separator_id`` is appended to each
    document, so a null or empty text yields one token. A document longer than ``capacity`` tokens is split into
    full-length pieces, with the remainder in the first. ``ids`` holds little-endian unsigned 32-bit integers.
    Duplicate rows each produce their own pieces.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.Array) -> pa.Array:
        ids, offsets = tokenizing.shared_encoder(tokenizer_json.value).encode(batch)
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // capacity)
        piece_indices = texts.concat_ranges(0, n_pieces)
        stops = (
            np.repeat((token_counts - 1) % capacity + 1, n_pieces)
            + piece_indices * capacity
        )
        lengths = np.minimum(stops, capacity)
        id_bytes = (
            np.insert(ids, offsets[1:], separator_id).astype("<u4").view(np.uint8)
        )
        piece_ids = texts.bytes_to_arrow(
            id_bytes, ID_BYTES * texts.counts_to_offsets(lengths)
        )
        pieces = texts.to_struct_array(
            piece=piece_indices, start=stops - lengths, length=lengths, ids=piece_ids
        )
        return texts.to_list_array(pieces, texts.counts_to_offsets(n_pieces))

    tokenize_udf = texts.make_text_udf(
        spark,
        tokenize_batch,
        "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>",
    )
    return docs.select(id_column, tokenize_udf(text_column).alias("_pieces")).select(
        id_column, inline("_pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based and leave no gaps.

    ``length`` must be between 1 and ``capacity``. Every row gets its own slot, including duplicates. Pieces of equal
    length are ordered by a hash of all their columns, so the result is independent of input order and partitioning.
    """
    spark = pieces.sparkSession
    row_struct = struct("*")
    # Spark can't hash map columns, so serialise such rows to JSON first.
    row_hash = xxhash64(
        to_json(row_struct) if "map<" in pieces.schema.simpleString() else row_struct
    ).alias("lot")
    # Row ids are materialised with the rows, so a retried task sees the same values.
    row_id = xxhash64(monotonically_increasing_id()).alias("serial")
    materialised = materialise_result(
        pieces.select(
            col("length").cast("long"), row_hash, row_id, row_struct.alias("whole")
        )
    ).table
    histogram = _compute_length_histogram(materialised, capacity)
    slots, page_sizes = _build_slot_table(
        spark, plan_packing(histogram, capacity), histogram
    )

    ranked = _with_ranks(materialised, histogram).withColumn(
        "page_size", _lookup_by_length(page_sizes)
    )
    paged = ranked.withColumn("page", expr("rank DIV page_size"))
    assigned = paged.join(broadcast(slots), ["length", "page"]).where(
        "rank >= first_rank AND rank < stop_rank"
    )
    row_struct = col("whole").withField(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
    )
    row_struct = row_struct.withField(
        "offset", expr("first_offset + (rank - first_rank) % copies * length")
    )
    return assigned.select(row_struct.alias("whole")).select("whole.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, ``n_tokens``, and ``piece_offsets`` for masking."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    )
    sequences = grouped.withColumn(
        "ids", expr("aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))")
    )
    return sequences.selectExpr(
        "sequence_id",
        "ids",
        f"length(ids) DIV {ID_BYTES} n_tokens",
        "parts.offset piece_offsets",
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_table(
    spark: SparkSession, plan: Counter[Pattern], histogram: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the rank range for each length in each pattern, and the page size in ranks for each length.

    Pages are the bins of a range join. Each length has about as many pages as ranges, and a range is replicated to
    every page it overlaps, so each piece joins to only a few ranges. The table size depends on the capacity, not on
    the data volume.
    """
    rank_ranges = []
    next_rank = Counter()
    next_sequence = 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length, copies in pattern:
            rank_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * copies,
                    copies,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += count * copies
            offset += length * copies
        next_sequence += count
    column_names = [
        "length",
        "first_rank",
        "stop_rank",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    lengths, first_ranks, stop_ranks, *_ = columns = (
        np.array(rank_ranges, np.int64).reshape(-1, len(column_names)).T
    )
    page_sizes = np.maximum(
        histogram // np.maximum(np.bincount(lengths, minlength=len(histogram)), 1), 1
    )
    first_pages = first_ranks // page_sizes[lengths]
    n_pages = (stop_ranks - 1) // page_sizes[lengths] + 1 - first_pages
    slot_table = pa.table(
        [
            *np.repeat(columns, n_pages, axis=1),
            texts.concat_ranges(first_pages, n_pages),
        ],
        [*column_names, "page"],
    )
    return spark.createDataFrame(slot_table), page_sizes


def _with_ranks(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are split into hash ranges, ranked separately.

    A row with too many duplicates for one task is salted into its own consecutive groups, ordered after those ranges.
    """
    n_pieces = max(int(histogram.sum()), 1)
    rows_per_group = n_pieces / (
        _GROUPS_PER_PARTITION
        * cluster.get_shuffle_partitions(pieces.sparkSession, n_pieces)
    )
    n_groups = _lookup_by_length(np.ceil(histogram / rows_per_group))
    hash_range = floor((col("lot") / 2.0**64 + 0.5) * n_groups)
    salted_group = expr("array(1, lot, pmod(serial, n_parts))")
    group = when(col("n_parts") > 1, salted_group).otherwise(array(lit(0), hash_range))
    grouped = (
        SkewedKeys.find(pieces, ["lot"])
        .with_piece_counts(pieces, ["lot"], "n_parts")
        .withColumn("group", group)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    # Small enough to broadcast: one row per length, plus a few per shuffle partition.
    group_offsets = broadcast(
        grouped.groupBy("length", "group")
        .count()
        .withColumn("earlier", preceding_count)
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1
    )
    return grouped.join(group_offsets, ["length", "group"]).withColumn(
        "rank", col("earlier") + rank_in_group
    )


def _lookup_by_length(values: np.ndarray) -> Column:
    """Return the element of ``values`` indexed by each row's ``length``."""
    lookup_array = split(lit(",".join(map(str, values.astype(np.int64)))), ",").cast(
        "array<bigint>"
    )
    return lookup_array[col("length").cast("int")]
