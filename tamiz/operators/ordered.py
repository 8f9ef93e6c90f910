"""Exact running aggregates and lead/lag values within groups of any size.

A window partitioned by group sends each entire group to one task. To avoid that skew, large groups
are first range-partitioned into slices of consecutive rows. Windows run within each slice, and a
small table with one row per slice carries the aggregates across slice boundaries. The boundaries
come from a sample, which only affects how balanced the slices are, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import names, quote
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.operators.sizing import MAX_SLICES, is_small, spread, task_rows
from tamiz.sources.workspace import materialize

# Every slice contains at least this many sampled rows, so this is also the maximum offset for `shifted`.
SAMPLES_PER_SLICE = 16

_UP_TO_ROW = "CURRENT ROW"
_BEFORE_ROW = "1 PRECEDING"
_WHOLE_GROUP = "UNBOUNDED FOLLOWING"
_PEER_ROWS_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class WindowAggregate:
    """The sum, min or max of an expression over a window frame from the start of the group to `end`."""

    function: str
    expression: str
    end: str


def running_aggregate(function: str, expression: str) -> WindowAggregate:
    """Define an aggregate over all rows up to and including the current row."""
    return WindowAggregate(function, expression, _UP_TO_ROW)


def preceding_aggregate(function: str, expression: str) -> WindowAggregate:
    """Define an aggregate over all rows before the current row; it is null for the first row."""
    return WindowAggregate(function, expression, _BEFORE_ROW)


def group_aggregate(function: str, expression: str) -> WindowAggregate:
    """Define an aggregate over the entire group."""
    return WindowAggregate(function, expression, _WHOLE_GROUP)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries for slicing large groups: `width` sort columns per boundary, up to `most` boundaries per group."""

    table: DataFrame
    group: list[str]
    width: int
    most: int

    def slice(self, df: DataFrame, order_by: list[str], descending: bool) -> DataFrame:
        """Add `_slice` by binary search for the number of boundaries at or below each row, one projection per step."""
        df = derive(
            df.join(F.broadcast(self.table), self.group, "left"),
            _slice="IF(_cuts IS NULL, NULL, 0)",
        )
        for step in (1 << bit for bit in reversed(range(self.most.bit_length()))):
            at_or_above_boundary = f"get(_cuts, _slice + {step - 1}) <= struct({names(order_by[: self.width])})"
            df = derive(
                df, _slice=f"IF({at_or_above_boundary}, _slice + {step}, _slice)"
            )
        return derive(df, _slice="-_slice" if descending else "_slice").drop("_cuts")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups. Created by `sort_within_groups`; chained operations share one shuffle."""

    frame: DataFrame
    group: list[str]
    by: list[str]
    descending: bool
    cuts: _SliceBoundaries | None = None

    @property
    def sliced(self) -> bool:
        """Whether any group is split into slices."""
        return self.cuts is not None

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including all columns added so far."""
        return self.frame.drop("_slice") if self.sliced else self.frame

    def alongside(
        self, df: DataFrame, group: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Sort another DataFrame with a similar distribution, reusing the slice boundaries. Only supports `totals`.

        `group` must include this instance's grouping columns, and `order_by` must start with columns matching its sort key.
        """
        if self.sliced:
            df = self.cuts.slice(materialize(df), list(order_by), self.descending)
        return replace(
            self,
            frame=df if self.sliced else spread(df, *group),
            group=list(group),
            by=list(order_by),
        )

    def subdivided(
        self,
        transform: Callable[[DataFrame, list[str]], DataFrame],
        subgroup_columns: Sequence[str],
    ) -> OrderedGroups:
        """Subdivide the groups by columns that `transform` adds. Only supports `totals`.

        `transform` runs after the shuffle, so it can safely increase the row count. It receives the DataFrame
        and its partition columns, which it must preserve and include in any grouping.
        """
        partition_columns = [*self.group, "_slice"] if self.sliced else self.group
        df, spark = self.frame, self.frame.sparkSession
        if not is_small(df):
            num_partitions = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                df.count() // task_rows(spark),
            )
            df = df.repartition(min(num_partitions, MAX_SLICES), *partition_columns)
        return replace(
            self,
            frame=transform(df, partition_columns),
            group=[*self.group, *subgroup_columns],
        )

    def derive(self, **expressions: str) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return replace(self, frame=derive(self.frame, **expressions))

    def totals(self, **aggregates: WindowAggregate) -> OrderedGroups:
        """Add one column per window aggregate."""
        local_exprs = {
            name: f"{agg.function}({agg.expression}) OVER ({self._window()} {_window_frame(agg.end)})"
            for name, agg in aggregates.items()
        }
        df = derive(self.frame, **local_exprs)
        if self.sliced:
            df = df.join(
                F.broadcast(self._carried(aggregates)), [*self.group, "_slice"], "left"
            )
            combined_exprs = {
                name: _combine_aggregates(agg, name, f"_carried_{name}")
                for name, agg in aggregates.items()
            }
            df = derive(df, **combined_exprs).drop(
                *(f"_carried_{name}" for name in aggregates)
            )
        return replace(self, frame=df)

    def shifted(self, **columns: tuple[str, int]) -> OrderedGroups:
        """Add a lead column for each (expression, offset) pair; a negative offset gives a lag."""
        max_offset = max(abs(offset) for _, offset in columns.values())
        if max_offset > SAMPLES_PER_SLICE:
            raise ValueError(
                f"offsets reach at most {SAMPLES_PER_SLICE} rows, not {max_offset}"
            )
        lead_exprs = {
            name: f"lead({expression}, {offset}) OVER ({self._window()})"
            for name, (expression, offset) in columns.items()
        }
        if not self.sliced:
            return self.derive(**lead_exprs)
        padded_df = union_by_name(
            [
                self.frame,
                self._border(max_offset, towards=-1),
                self._border(max_offset, towards=1),
            ]
        )
        return replace(
            self,
            frame=derive(padded_df, **lead_exprs)
            .filter("_borrowed IS NULL")
            .drop("_borrowed"),
        )

    def _window(self, reverse: bool = False) -> str:
        partition_columns = [*self.group, "_slice"] if self.sliced else self.group
        direction = "DESC" if self.descending != reverse else "ASC"
        return f"PARTITION BY {names(partition_columns)} ORDER BY {', '.join(f'{quote(c)} {direction}' for c in self.by)}"

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute the cross-slice aggregates to combine with each slice: one row per slice, at most about MAX_SLICES."""
        slice_totals_df = summarize(
            self.frame.filter("_slice IS NOT NULL"),
            [*self.group, "_slice"],
            **{
                name: f"{agg.function}({agg.expression})"
                for name, agg in aggregates.items()
            },
        )
        window = f"PARTITION BY {names(self.group)} ORDER BY _slice"
        carry_exprs = {}
        for name, agg in aggregates.items():
            frame_end = _WHOLE_GROUP if agg.end == _WHOLE_GROUP else _BEFORE_ROW
            carry_exprs[f"_carried_{name}"] = (
                f"{agg.function}({name}) OVER ({window} {_window_frame(frame_end)})"
            )
        return materialize(derive(slice_totals_df, **carry_exprs).drop(*aggregates))

    def _border(self, num_rows: int, towards: int) -> DataFrame:
        """Copy `num_rows` rows from one end of each slice into the adjacent slice, as padding for lead/lag."""
        row_number_expr = f"row_number() OVER ({self._window(reverse=towards > 0)})"
        edge_rows_df = derive(
            self.frame.filter("_slice IS NOT NULL"), _place=row_number_expr
        ).filter(f"_place <= {num_rows}")
        return derive(
            edge_rows_df.drop("_place"), _slice=f"_slice + {towards}", _borrowed="true"
        )


def sort_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> OrderedGroups:
    """Sort rows within groups. Rows that tie on `order_by` stay in one slice, so aggregate ties first to avoid skew."""
    group, order_by = list(group), list(order_by)
    if is_small(df):
        return OrderedGroups(spread(df, *group), group, order_by, descending)
    df = materialize(df)
    row_count = df.count()
    rows_per_slice = task_rows(df.sparkSession, row_count)
    unsliced = OrderedGroups(df, group, order_by, descending)
    if row_count <= rows_per_slice:
        return unsliced
    boundaries_df = materialize(_cuts(df, group, order_by, rows_per_slice))
    max_boundaries = boundaries_df.selectExpr("max(size(_cuts))").first()[0]
    if max_boundaries is None:
        return unsliced
    boundaries = _SliceBoundaries(boundaries_df, group, len(order_by), max_boundaries)
    return replace(
        unsliced, frame=boundaries.slice(df, order_by, descending), cuts=boundaries
    )


def with_midrank_sums(
    df: DataFrame, group: Sequence[str], order_by: str, /, **expressions: str
) -> DataFrame:
    """Add each expression's sum over the group's rows with a lower `order_by`, plus half its sum over tied rows.

    Rows are shuffled once, and ties do not need to be pre-aggregated. A frequent value becomes a slice
    boundary, and rows equal to a boundary form their own slice. That slice can be split across many
    tasks because its result depends only on per-slice totals.
    """
    groups = sort_within_groups(df, group, [order_by])

    def build_local_midrank_sum(expression: str, *partition_columns: str) -> str:
        window = f"PARTITION BY {names([*group, *partition_columns])} ORDER BY {quote(order_by)}"
        return f"sum({expression}) OVER ({window}) - sum({expression}) OVER ({window} {_PEER_ROWS_FRAME}) / 2"

    if not groups.sliced:
        return derive(
            groups.frame,
            **{
                name: build_local_midrank_sum(expression)
                for name, expression in expressions.items()
            },
        )

    with_boundaries_df = groups.frame.join(
        F.broadcast(groups.cuts.table), groups.group, "left"
    )
    sliced_df = derive(
        with_boundaries_df,
        _slice=f"2 * _slice - int(get(_cuts, _slice - 1) <=> struct({quote(order_by)}))",
    ).drop("_cuts")
    is_on_boundary = "_slice % 2 = 1"
    sum_exprs = {name: f"sum({expression})" for name, expression in expressions.items()}
    slice_totals_df = summarize(
        sliced_df.filter("_slice IS NOT NULL"), [*group, "_slice"], **sum_exprs
    )
    running_window = f"OVER (PARTITION BY {names(group)} ORDER BY _slice)"
    carry_exprs = {
        f"_carried_{name}": f"sum({name}) {running_window} - {name} / IF({is_on_boundary}, 2, 1)"
        for name in expressions
    }
    carry_df = materialize(derive(slice_totals_df, **carry_exprs).drop(*expressions))

    salt_expr = f"IF({is_on_boundary}, monotonically_increasing_id() DIV {task_rows(df.sparkSession)}, 0)"
    local_exprs = {
        name: f"IF({is_on_boundary}, 0, {build_local_midrank_sum(expression, '_slice', '_portion')})"
        for name, expression in expressions.items()
    }
    totals_df = derive(derive(sliced_df, _portion=salt_expr), **local_exprs).join(
        F.broadcast(carry_df), [*group, "_slice"], "left"
    )
    combined_exprs = {
        name: f"{name} + coalesce(_carried_{name}, 0)" for name in expressions
    }
    return derive(totals_df, **combined_exprs).drop("_slice", "_portion", *carry_exprs)


def _cuts(
    df: DataFrame, group: list[str], order_by: list[str], rows_per_slice: int
) -> DataFrame:
    """Sample sorted slice boundaries for each large group, at most about MAX_SLICES in total."""
    sample_df = df.select(*group, *order_by).sample(
        min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0
    )
    group_samples_df = summarize(
        sample_df, group, _drawn=f"sort_array(collect_list(struct({names(order_by)})))"
    )
    large_groups_df = group_samples_df.filter(
        f"size(_drawn) >= {2 * SAMPLES_PER_SLICE}"
    )
    boundary_indices = f"sequence(1, int(size(_drawn) DIV {SAMPLES_PER_SLICE}) - 1)"
    return derive(
        large_groups_df,
        _cuts=f"transform({boundary_indices}, i -> _drawn[i * {SAMPLES_PER_SLICE}])",
    ).drop("_drawn")


def _window_frame(frame_end: str) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"


def _combine_aggregates(
    agg: WindowAggregate, local_column: str, carry_column: str
) -> str:
    if agg.end == _WHOLE_GROUP:
        return f"coalesce({carry_column}, {local_column})"
    return _COMBINE_TEMPLATES[agg.function].format(local_column, carry_column)
