"""Skew-tolerant window functions over groups of any size.

A standard window sends a whole group to one task, which stalls a job when one engine or model holds a
large share of the rows. :class:`OrderedGroups` splits such groups into consecutive segments, runs the
window on each segment, and carries the required state forward from the preceding segments. Results equal
those of the standard window. When no group is skewed, the plan is the standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from onwing import cluster
from onwing.functions import sql
from onwing.operators.skew import SkewedKeys, LookupTable, null_safe_join, key_hash
from onwing.sources.scratch import materialize, materialize_step

SEGMENT = "_segment"
IN_SPLIT_GROUP = "_in_cut_group"
FROM_END = "_from_end"

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_ORDER_TERM_PREFIX = "_order_term_"
_SAMPLES_PER_SEGMENT = 64


def _over_clause(
    partition_keys: Sequence[str], order: Sequence[str], frame: str
) -> str:
    partition_by = (
        f"PARTITION BY {sql.quote_all(partition_keys)}" if partition_keys else ""
    )
    order_by = f"ORDER BY {sql.quote_all(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


class Running(Enum):
    """Cumulative aggregates that can be carried across segment boundaries.

    Each has four SQL templates: the running value within a segment, a segment's total, the aggregate
    over the totals of preceding segments, and the expression that combines it with the running value.
    """

    COUNT = (
        "bigint(row_number() {over})",
        "count(*)",
        "sum({x})",
        "coalesce({earlier}, 0) + {own}",
    )
    SUM = (
        "sum({x}) {over}",
        "sum({x})",
        "sum({x})",
        "coalesce({earlier} + {own}, {earlier}, {own})",
    )
    MAX = ("max({x}) {over}", "max({x})", "max({x})", "greatest({earlier}, {own})")
    MIN = ("min({x}) {over}", "min({x})", "min({x})", "least({earlier}, {own})")
    LAST = (
        "last({x}, true) {over}",
        "max_by({x}, IF({x} IS NULL, NULL, {position}))",
        "last({x}, true)",
        "coalesce({own}, {earlier})",
    )

    def __init__(
        self, within_segment: str, of_segment: str, over_segments: str, combined: str
    ):
        self.within_segment = within_segment
        self.of_segment = of_segment
        self.over_segments = over_segments
        self.combined = combined


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Transformations return a new instance.

    ``order`` holds ascending SQL expressions that uniquely order the rows of a group. ``rows`` is the
    current result. ``cut_input`` holds the unmodified input columns of the split groups, or None if no
    group was split; aggregating it avoids recomputing earlier windows. ``all_small`` is true when every
    group fits in memory, which is not guaranteed for an unsplit group of a very large table.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    lookback: int = 0
    all_small: bool = True
    cut_input: DataFrame | None = None
    n_partitions: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int = 0
    ) -> OrderedGroups:
        """Detect and split skewed groups. ``lookback`` is the most preceding rows :meth:`trailing` may read."""
        skewed_keys = SkewedKeys.find(df, keys)
        unsplit = cls.uncut(df, keys, order, lookback)
        unsplit = replace(
            unsplit,
            all_small=skewed_keys.all_small,
            n_partitions=skewed_keys.n_partitions,
        )
        if not skewed_keys:
            return unsplit
        boundaries = unsplit._choose_cuts(skewed_keys)
        if boundaries.local.num_rows == 0:
            return unsplit
        segmented_df = unsplit._with_segments(boundaries)
        # Materialize the split groups, as they are read again to compute the state carried between segments.
        split_df = materialize(segmented_df.where(IN_SPLIT_GROUP))
        if not keys:
            return replace(unsplit, rows=split_df, cut_input=split_df)
        # A constant flag lets the optimiser prune the other groups from those reads, so their input is scanned once.
        other_df = sql.assign(
            segmented_df.where(f"NOT {IN_SPLIT_GROUP}"),
            {IN_SPLIT_GROUP: "false", SEGMENT: "0"},
        )
        return replace(unsplit, rows=split_df.unionByName(other_df), cut_input=split_df)

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int = 0
    ) -> OrderedGroups:
        """Create an instance without skew detection, for groups known to fit in one task each."""
        # Spark reuses a sort for the next window only if both are ordered by the same columns.
        columns = [
            term if term in df.columns else f"{_ORDER_TERM_PREFIX}{index}"
            for index, term in enumerate(order)
        ]
        order_exprs = {
            column: term for column, term in zip(columns, order) if column != term
        }
        return cls(sql.assign(df, order_exprs), tuple(keys), tuple(columns), lookback)

    @property
    def is_cut(self) -> bool:
        return self.cut_input is not None

    def result(self) -> DataFrame:
        return self.rows.drop(
            SEGMENT,
            IN_SPLIT_GROUP,
            *[name for name in self.order if name.startswith(_ORDER_TERM_PREFIX)],
        )

    def over(
        self,
        frame: str = "",
        within: Sequence[str] = (),
        order: Sequence[str] | None = None,
    ) -> str:
        """Build the per-segment ``OVER`` clause, with ``within`` as additional partition columns."""
        return _over_clause(
            [*self._segment_keys, *within],
            self.order if order is None else order,
            frame,
        )

    def assign(self, expressions: Mapping[str, str]) -> OrderedGroups:
        """Add or replace columns using expressions that depend only on the row's segment."""
        cut_input = self.cut_input.drop(*expressions) if self.is_cut else None
        return replace(
            self, rows=sql.assign(self.rows, expressions), cut_input=cut_input
        )

    def drop(self, *columns: str) -> OrderedGroups:
        return replace(self, rows=self.rows.drop(*columns))

    def trailing(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply windows, built with :meth:`over`, that read at most ``lookback`` preceding rows.

        Each segment is padded with the last rows of the previous one. These overlap rows are dropped afterwards.
        """
        df = transform(self.padded())
        return replace(
            self,
            rows=df.where(f"{FROM_END} IS NULL").drop(FROM_END) if self.is_cut else df,
        )

    def padded(self, source_df: DataFrame | None = None) -> DataFrame:
        """Repartition by segment, padding each segment with the last ``lookback`` rows of the previous one.

        Only these overlap rows have a non-null ``FROM_END``. They are read from ``source_df`` if given,
        which must be an earlier state of the split groups with all required columns.
        """
        if not self.is_cut:
            return self._spread(self.rows)
        source_df = self.rows.where(IN_SPLIT_GROUP) if source_df is None else source_df
        descending_order = ", ".join(f"{sql.quote(name)} DESC" for name in self.order)
        reverse_window = f"OVER (PARTITION BY {sql.quote_all(self._segment_keys)} ORDER BY {descending_order})"
        ranked_df = sql.assign(source_df, {FROM_END: f"row_number() {reverse_window}"})
        overlap_df = sql.assign(
            ranked_df.where(f"{FROM_END} <= {self.lookback}"),
            {SEGMENT: f"{SEGMENT} + 1"},
        )
        return self._spread(self.rows.unionByName(overlap_df, allowMissingColumns=True))

    def running(
        self, aggregates: Mapping[str, tuple[Running, str | None]]
    ) -> OrderedGroups:
        """Add running aggregates, given as ``{name: (kind, column)}``. Nulls are skipped."""
        if not aggregates:
            return self
        kinds = {name: kind for name, (kind, _) in aggregates.items()}
        inputs = {
            name: column and sql.quote(column)
            for name, (_, column) in aggregates.items()
        }
        over = self.over(CUMULATIVE_FRAME)
        windowed = self.assign(
            {
                n: kind.within_segment.format(x=inputs[n], over=over)
                for n, kind in kinds.items()
            }
        )
        if not self.is_cut:
            return windowed

        inputs_unmodified = all(
            column in (None, *self.cut_input.columns)
            for _, column in aggregates.values()
        )
        source_df = (
            self.cut_input if inputs_unmodified else self.rows.where(IN_SPLIT_GROUP)
        )
        preceding_window = _over_clause(self.keys, [SEGMENT], PRECEDING_ROWS_FRAME)
        total_exprs = {}
        carry_exprs = {}
        combined_exprs = {}
        for index, (name, kind) in enumerate(kinds.items()):
            carry_col = f"_carry_{index}"
            total_exprs[carry_col] = kind.of_segment.format(
                x=inputs[name], position=self._position
            )
            carry_exprs[carry_col] = (
                f"{kind.over_segments.format(x=carry_col)} {preceding_window}"
            )
            combined_exprs[name] = kind.combined.format(
                earlier=carry_col, own=sql.quote(name)
            )
        # Safe to broadcast: one row per segment of a skewed key, and the number of segments is bounded.
        carry_df = sql.assign(
            source_df.groupBy(*self._segment_keys).agg(
                *sql.alias_expressions(total_exprs)
            ),
            carry_exprs,
        )
        joined_df = null_safe_join(
            windowed.rows, broadcast(carry_df), self._segment_keys, "left"
        )
        return replace(
            windowed, rows=sql.assign(joined_df, combined_exprs).drop(*carry_exprs)
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group, as a bigint."""
        return self.running({name: (Running.COUNT, None)})

    def overall(self, aggregates: Mapping[str, str]) -> OrderedGroups:
        """Add whole-group aggregates of input columns, each given as one aggregate call."""
        over = self.over(order=())
        windowed = self.assign(
            {name: f"{call} {over}" for name, call in aggregates.items()}
        )
        if not self.is_cut or not aggregates:
            return windowed
        temp_cols = {name: f"_whole_{index}" for index, name in enumerate(aggregates)}
        agg_exprs = sql.alias_expressions(
            {temp_cols[name]: call for name, call in aggregates.items()}
        )
        keys = [*self.keys, IN_SPLIT_GROUP]
        # Safe to broadcast: one row per skewed key, and the number of skewed keys is bounded.
        joined_df = null_safe_join(
            windowed.rows,
            broadcast(self.cut_input.groupBy(*keys).agg(*agg_exprs)),
            keys,
            "left",
        )
        result_exprs = {
            name: f"IF({IN_SPLIT_GROUP}, {temp_cols[name]}, {sql.quote(name)})"
            for name in aggregates
        }
        return replace(
            windowed, rows=sql.assign(joined_df, result_exprs).drop(*temp_cols.values())
        )

    def overall_for_passes(self, aggregates: Mapping[str, str]) -> OrderedGroups:
        """Add whole-group aggregates like :meth:`overall`, for rows that need no other window and are read repeatedly.

        The rows are not shuffled if the aggregates can be broadcast. Otherwise they are shuffled once and materialized.
        """
        totals = LookupTable.of_growing(
            self.rows.groupBy(*map(sql.quote, self.keys)).agg(
                *sql.alias_expressions(aggregates)
            )
        )
        if totals.is_light:
            df = null_safe_join(
                self.rows.drop(*aggregates), broadcast(totals.table), self.keys, "left"
            )
        else:
            df = materialize_step(
                replace(self, rows=self._spread(self.rows)).overall(aggregates).rows
            )
        return replace(
            self,
            rows=df,
            cut_input=self.cut_input.drop(*aggregates) if self.is_cut else None,
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition with an explicit count. AQE would coalesce by byte size, but these windows are compute-heavy."""
        n_partitions = self.n_partitions or cluster.get_shuffle_partitions(
            df.sparkSession
        )
        return (
            df.repartition(n_partitions, *map(sql.quote, self._segment_keys))
            if self._segment_keys
            else df
        )

    @property
    def _segment_keys(self) -> tuple[str, ...]:
        """Window partition keys. The flag is redundant, but lets filters on it be pushed below the windows."""
        return (*self.keys, IN_SPLIT_GROUP, SEGMENT) if self.is_cut else self.keys

    @property
    def _position(self) -> str:
        return f"struct({sql.quote_all(self.order)})"

    def _choose_cuts(self, skewed_keys: SkewedKeys) -> LookupTable:
        """Return the sorted upper boundaries of each skewed key's segments.

        The boundaries come from a sample, which affects only how balanced the segments are. Every segment but
        the last contains its own sampled rows, and is therefore never shorter than the lookback.
        """
        samples_per_segment = max(
            self.lookback, min(_SAMPLES_PER_SEGMENT, skewed_keys.piece_rows)
        )
        stride = max(1, skewed_keys.piece_rows // samples_per_segment)
        positions_df = self.rows.selectExpr(
            *map(sql.quote, self.keys), f"{self._position} AS _position"
        )
        sample_df = positions_df.where(pmod(key_hash(["_position"]), lit(stride)) == 0)
        sample_df = skewed_keys.with_piece_counts(
            sample_df, self.keys, "_pieces"
        ).where("_pieces > 1")
        segment_ends_df = sql.assign(
            sample_df, {"_place": f"row_number() {self.over(order=['_position'])}"}
        )
        segment_ends_df = segment_ends_df.where(f"_place % {samples_per_segment} = 0")
        boundaries_df = segment_ends_df.groupBy(*self.keys).agg(
            expr("sort_array(collect_list(_position)) AS _cuts")
        )
        return LookupTable.of_bounded(boundaries_df.where("size(_cuts) > 0"))

    def _with_segments(self, boundaries: LookupTable) -> DataFrame:
        """Assign each row a segment number by binary search over its group's boundaries."""
        if self.keys:
            df = null_safe_join(
                self.rows, broadcast(boundaries.table), self.keys, "left"
            )
        else:
            df = self.rows.withColumn("_cuts", boundaries.table.scalar())
        df = sql.assign(
            df,
            {
                "_position": self._position,
                IN_SPLIT_GROUP: "_cuts IS NOT NULL",
                SEGMENT: "0",
            },
        )
        max_boundaries = pc.max(pc.list_value_length(boundaries.local["_cuts"])).as_py()
        for power in reversed(range(max_boundaries.bit_length())):
            step = 1 << power
            is_past_boundary = f"get(_cuts, {SEGMENT} + {step - 1}) < _position"
            df = sql.assign(
                df, {SEGMENT: f"{SEGMENT} + IF({is_past_boundary}, {step}, 0)"}
            )
        return df.drop("_cuts", "_position")


def with_rank(
    summary_df: DataFrame, order: Sequence[str], name: str = "rank_no"
) -> DataFrame:
    """Add a global 1-based row number to a computed table. Only a table measured as small is ranked in one task."""
    lookup = LookupTable.of(summary_df)
    if lookup.local is not None and lookup.local.num_rows <= cluster.task_rows(
        summary_df.sparkSession
    ):
        groups = OrderedGroups.uncut(lookup.table, (), order)
    else:
        groups = OrderedGroups.of(lookup.table, (), order)
    return groups.numbered(name).result()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key (nulls lowest), aggregating before the shuffle.

    Rows that tie on ``version_cols`` must be exact duplicates.
    """
    version_expr = f"struct({sql.quote_all(version_cols)})"
    agg_exprs = {
        name: f"max_by({sql.quote(name)}, {version_expr})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*sql.alias_expressions(agg_exprs))
