"""Row numbers and running aggregates over groups of any size.

A standard window processes a whole group in one task. Here the rows are partitioned into ranges
of roughly equal size, the window is evaluated per range, and a small carry-over table propagates
partial aggregates from earlier ranges to groups that span several.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    first,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from labloom.functions.columns import quoted, struct_sql
from labloom.functions.draws import uniform
from labloom.functions.frozen import serialize_value, deserialize_value
from labloom.operators.joins import deduplicate_by_key
from labloom.session import compute_task_count

RANGE_COLUMN = "_range"
MIN_RANGE_ROWS = 16_384
MAX_RANGE_ROWS = 500_000
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000
# Must differ from any seed used to sample the input by key upstream.
_SAMPLE_SEED = -1

_WINDOW_FRAMES = {
    "through": "UNBOUNDED PRECEDING AND CURRENT ROW",
    "before": "UNBOUNDED PRECEDING AND 1 PRECEDING",
    "all": "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Ranges:
    """Partition bounds that split rows by sort key into ranges of roughly equal size.

    Unlike with ``repartitionByRange``, the bounds are stored as literals, so a row is assigned to
    the same range across scans and task retries.
    """

    key: Column
    key_type: DataType
    bounds: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        row_count: int,
        num_tasks: int | None = None,
    ) -> "Ranges":
        """Select evenly spaced bounds from a sample of bounded size.

        The default number of ranges is tuned for narrow rows; pass ``num_tasks`` to override it.
        """
        key = expr(
            struct_sql({f"k{i}": quoted(name) for i, name in enumerate(columns)})
        )
        keys_df = df.select(key.alias("key"))
        num_tasks = num_tasks or compute_task_count(
            df.sparkSession, row_count, MIN_RANGE_ROWS, MAX_RANGE_ROWS
        )
        num_ranges, bounds = min(num_tasks, MAX_RANGES), []
        if num_ranges > 1:
            sample_fraction = (
                min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES) / row_count
            )
            sample_df = keys_df.filter(uniform(["key"], _SAMPLE_SEED) < sample_fraction)
            sorted_keys_df = sample_df.selectExpr(
                "sort_array(collect_set(key)) AS keys"
            )
            bounds_expr = transform(
                expr(f"sequence(1L, {num_ranges - 1})"),
                lambda i: serialize_value(
                    get("keys", (i * size("keys") / num_ranges).cast("int"))
                ),
            )
            bounds = sorted_keys_df.select(bounds_expr).first()[0]
        return cls(
            key, keys_df.schema["key"].dataType, [bound for bound in bounds if bound]
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Assign each row's ``_range`` by binary search, with one compiled projection per step."""
        df = df.withColumns({"_key": self.key, RANGE_COLUMN: lit(0)})
        for power in reversed(range(len(self.bounds).bit_length())):
            midpoints = self.bounds[2**power - 1 :: 2 ** (power + 1)]
            midpoint = get(
                deserialize_value(f"[{','.join(midpoints)}]", ArrayType(self.key_type)),
                RANGE_COLUMN,
            )
            in_upper_half = when(midpoint <= col("_key"), 1).otherwise(0)
            df = df.withColumn(RANGE_COLUMN, 2 * col(RANGE_COLUMN) + in_upper_half)
        return df.drop("_key")

    def partition(self, df: DataFrame) -> DataFrame:
        """Add ``_range`` and repartition to one partition per range."""
        return self.number(df).repartitionById(len(self.bounds) + 1, RANGE_COLUMN)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of a SQL expression within a group.

    ``span`` selects the window frame: rows through the current row, rows before it, or all rows.
    """

    function: Literal["sum", "min", "max"]
    value: str
    span: Literal["through", "before", "all"] = "through"


ROW_NUMBER = RunningAggregate("sum", "1L")


def add_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    outline: DataFrame | None = None,
    row_count: int | None = None,
    drop_copies: bool = False,
    sieve: Ranges | None = None,
) -> DataFrame:
    """Add ``aggregates`` within each ``by`` group, in ascending ``order_by`` order, nulls first.

    ``by`` and ``order_by`` together should form a unique key. The columns involved are scanned
    three more times to compute range bounds and carry-over values. If that is expensive,
    checkpoint ``df`` or pass a checkpoint of just those columns as ``outline``, and pass
    ``row_count`` if it is known.

    With ``drop_copies``, ``df`` may contain duplicates of the rows in ``outline`` and is
    deduplicated without an extra shuffle. If ``df`` also has rows missing from ``outline``, pass
    ranges fitted to all of ``df`` as ``sieve`` to filter those rows out in the same shuffle.
    """
    outline = df if outline is None else outline
    row_count = outline.count() if row_count is None else row_count
    ranges = sieve or Ranges.fit(outline, [*by, *order_by], row_count)
    group = [quoted(name) for name in by]
    order = [quoted(name) for name in order_by]

    window_exprs = {
        name: _window_aggregate(
            spec.function, spec.value, [RANGE_COLUMN, *group], order, spec.span
        )
        for name, spec in aggregates.items()
    }
    if sieve:
        windowed_df = _select_rows_by_keys(
            df, outline, [*by, *order_by], sieve
        ).withColumns(window_exprs)
    elif not drop_copies:
        windowed_df = ranges.partition(df).withColumns(window_exprs)
    elif set(aggregates.values()) == {ROW_NUMBER}:
        windowed_df = _deduplicate_and_number(
            ranges.partition(df), list(aggregates), [RANGE_COLUMN, *group], order
        )
    else:
        windowed_df = deduplicate_by_key(
            ranges.partition(df), [RANGE_COLUMN, *by, *order_by]
        ).withColumns(window_exprs)
    if not ranges.bounds:
        return windowed_df.drop(RANGE_COLUMN)

    carry_columns = {name: f"_carried_{index}" for index, name in enumerate(aggregates)}
    carry_df = _compute_range_carries(
        ranges.number(outline),
        {carry_columns[k]: v for k, v in aggregates.items()},
        group,
    )
    merged_exprs = {}
    for name, spec in aggregates.items():
        template = (
            "coalesce({0}, {1})"
            if spec.span == "all"
            else _MERGE_TEMPLATES[spec.function]
        )
        merged_exprs[name] = expr(template.format(carry_columns[name], quoted(name)))
    return (
        windowed_df.withColumn("_piece", struct(RANGE_COLUMN, *group))
        .join(broadcast(carry_df), "_piece", "left")
        .withColumns(merged_exprs)
        .drop("_piece", RANGE_COLUMN, *carry_columns.values())
    )


def assign_row_id(
    df: DataFrame, order_by: Sequence[str], offset: int = 0, **kwargs
) -> DataFrame:
    """Add a consecutive ``id`` from ``offset + 1`` in ``order_by`` order, unless ``id`` exists.

    ``kwargs`` are forwarded to :func:`add_running_aggregates`.
    """
    if "id" in df.columns:
        return df
    return add_running_aggregates(
        df, {"id": ROW_NUMBER}, order_by, **kwargs
    ).withColumn("id", col("id") + offset)


def _select_rows_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], ranges: Ranges
) -> DataFrame:
    """Keep one row of ``df`` per key in ``keys_df``, via a range-partitioned union, not a join."""
    packed_df = df.select(*keys, struct(*map(quoted, df.columns)).alias("_row"))
    union_df = ranges.partition(
        packed_df.unionByName(keys_df.select(*keys), allowMissingColumns=True)
    )
    merged_df = union_df.groupBy(RANGE_COLUMN, *keys).agg(
        first("_row", ignorenulls=True).alias("_row"),
        bool_or(isnull("_row")).alias("_wanted"),
    )
    return merged_df.filter("_wanted AND _row IS NOT NULL").select(
        "_row.*", RANGE_COLUMN
    )


def _deduplicate_and_number(
    df: DataFrame, output_columns: list[str], group: list[str], order: list[str]
) -> DataFrame:
    """Deduplicate and assign row numbers using a single window, with no aggregation."""
    over_clause = f"OVER (PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)})"
    row_numbers = dict.fromkeys(
        output_columns, expr(f"bigint(dense_rank() {over_clause})")
    )
    is_first = expr(f"rank() {over_clause} = row_number() {over_clause}")
    return (
        df.withColumns({**row_numbers, "_first": is_first})
        .filter("_first")
        .drop("_first")
    )


def _window_aggregate(
    function: str, value: str, group: list[str], order: list[str], span: str
) -> Column:
    partition = f"PARTITION BY {', '.join(group)}"
    frame = f"ORDER BY {', '.join(order)} ROWS BETWEEN {_WINDOW_FRAMES[span]}"
    return expr(f"{function}({value}) OVER ({partition} {frame})")


def _compute_range_carries(
    ranged_df: DataFrame, aggregates: Mapping[str, RunningAggregate], group: list[str]
) -> DataFrame:
    """Compute per-range carry-over aggregates for groups that span multiple ranges.

    Only a range's first and last groups can cross its bounds, giving at most two rows per range.
    """
    partials_df = ranged_df.groupBy(RANGE_COLUMN, *group).agg(
        *(
            expr(f"{spec.function}({spec.value})").alias(name)
            for name, spec in aggregates.items()
        )
    )
    # A group has at most MAX_RANGES partial aggregates. The always-true first term keeps
    # PARTITION BY valid when there are no grouping columns.
    partition_by = [f"{RANGE_COLUMN} >= 0", *group]
    carry_exprs = {
        "_pieces": _window_aggregate("count", "1", partition_by, [RANGE_COLUMN], "all")
    }
    for name, spec in aggregates.items():
        span = "all" if spec.span == "all" else "before"
        carry_exprs[name] = _window_aggregate(
            spec.function, name, partition_by, [RANGE_COLUMN], span
        )
    carry_df = partials_df.withColumns(carry_exprs).filter("_pieces > 1")
    return carry_df.select(struct(RANGE_COLUMN, *group).alias("_piece"), *aggregates)
