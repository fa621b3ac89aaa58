"""Checks for highly correlated or strongly associated column pairs.

Every metric is computed exactly over all rows, and all pairs share the same few scans.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, least, lit
from pyspark.sql.types import DataType

from labloom.frames import group_batches, create_dataframe
from labloom.functions.columns import (
    all_present,
    double_sql,
    number_sql,
    explode_rows_sql,
    text_sql,
    value_sql,
)
from labloom.operators.joins import lookup
from labloom.operators.moments import Moments, moments
from labloom.operators.profiling import profile
from labloom.operators.quantiles import cumulative, histograms
from labloom.session import run_concurrently
from labloom.workspace import checkpoint

MAX_ASSOCIATION = 0.9
# A value and its rank take 16 bytes, so this is 32 MB per task.
MAX_SHARED_RANKS = 2_000_000
COUNTED_BYTES = 64 * 2**20


def numeric_correlation(
    df: DataFrame, columns: Sequence[str], limit: float = MAX_ASSOCIATION
) -> DataFrame:
    """Compute pairwise Spearman correlations over rows that have a value in all ``columns``.

    Ties get their average rank. The correlation is null for a constant column.
    """
    columns, pairs = sorted(columns), []
    if len(columns) > 1:
        rank_moments = _rank_moments(df.filter(all_present(columns)), columns)
        stddevs = np.sqrt(rank_moments.mean_products.diagonal())
        for a, b in combinations(range(len(columns)), 2):
            scale = stddevs[a] * stddevs[b]
            corr = (
                float(np.clip(rank_moments.mean_products[a, b] / scale, -1, 1))
                if scale
                else None
            )
            names = {"column_a": columns[a], "column_b": columns[b]}
            pairs.append({**names, "row_count": rank_moments.rows, "correlation": corr})
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return _add_passed_flag(
        create_dataframe(df.sparkSession, pairs, schema), "correlation", limit
    )


def _rank_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the columns' ranks, scaled by the row count and centred on zero.

    Only distinct values are sorted. Measurements usually have low enough cardinality to send their
    ranks to every task. Only the highest-cardinality columns, which do not fit within
    ``MAX_SHARED_RANKS``, are ranked with a join.
    """
    names = [str(position) for position in range(len(columns))]
    values_df = df.selectExpr(*map(number_sql, columns)).toDF(*names)
    ranks = cumulative(histograms(values_df, names)).select(
        col("column_name").cast("int").alias("position"),
        "value",
        expr("(2 * through - `rows` - total) / total").alias("rank"),
        "rows",
    )
    ranks = checkpoint(ranks)
    cardinalities = dict(ranks.groupBy("position").count().collect())
    by_cardinality = sorted(cardinalities, key=cardinalities.get)
    running_totals = accumulate(map(cardinalities.get, by_cardinality))
    join_positions = [
        i
        for i, total in zip(by_cardinality, running_totals)
        if total > MAX_SHARED_RANKS
    ]
    for position in join_positions:
        name = names[position]
        column_ranks = (
            ranks.filter(col("position") == position)
            .drop("position")
            .toDF(name, "rank", "rows")
        )
        ranked_df = lookup(values_df, column_ranks, [name], "rows", small=False)
        values_df = ranked_df.withColumn(name, col("rank")).drop("rank")
    shared_ranks = (
        ranks.filter(~col("position").isin(join_positions)).drop("rows").toArrow()
    )
    return moments(values_df, names, _make_rank_lookup(shared_ranks, len(names)))


def _make_rank_lookup(
    ranks: pa.Table, width: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a function that maps a column's values to ranks, given the column's position.

    Columns with no entries in ``ranks`` pass through unchanged.
    """
    column_ranks = (
        ranks.filter(pc.field("position") == i).sort_by("value") for i in range(width)
    )
    lookups = [
        (table["value"].to_numpy(), table["rank"].to_numpy()) for table in column_ranks
    ]

    def lookup_ranks(position: int, values: np.ndarray) -> np.ndarray:
        sorted_values, value_ranks = lookups[position]
        return (
            value_ranks[np.searchsorted(sorted_values, values)]
            if len(sorted_values)
            else values
        )

    return lookup_ranks


def categorical_association(
    df: DataFrame, columns: Sequence[str], limit: float = MAX_ASSOCIATION
) -> DataFrame:
    """Compute the symmetric Theil's U (normalised mutual information) of each column pair.

    Missing values count as their own category. The association is null for two constant columns.
    """
    columns = sorted(columns)
    if len(columns) < 2:
        schema = "column_a string, column_b string, association double"
        return _add_passed_flag(
            create_dataframe(df.sparkSession, [], schema), "association", limit
        )

    # Pairing a column with itself gives its marginal entropy.
    pair_ids = {
        pair: pair_id
        for pair_id, pair in enumerate(
            combinations_with_replacement(range(len(columns)), 2)
        )
    }
    counts = (
        df.selectExpr(*_string_columns_sql(df, columns))
        .mapInArrow(
            partial(_pair_counts, pair_ids), "pair bigint, a string, b string, n bigint"
        )
        .groupBy("pair", "a", "b")
        .agg(F.sum("n").alias("count"))
    )
    entropy_sql = (
        "if(count(*) = 1, 0D, ln(sum(count)) - sum(count * ln(count)) / sum(count))"
    )
    entropies = (
        counts.groupBy("pair")
        .agg(expr(entropy_sql).alias("entropy"))
        .selectExpr("map_from_entries(collect_list((pair, entropy))) AS entropy")
    )
    pairs_sql = explode_rows_sql(
        {
            "column_a": text_sql(columns[a]),
            "column_b": text_sql(columns[b]),
            "apart": f"entropy[{pair_ids[a, a]}] + entropy[{pair_ids[b, b]}]",
            "joint": f"entropy[{pair_ids[a, b]}]",
        }
        for a, b in combinations(range(len(columns)), 2)
    )
    theils_u_sql = "try_divide(2 * (apart - joint), apart)"
    associations = entropies.selectExpr(pairs_sql).selectExpr(
        "column_a",
        "column_b",
        f"if({theils_u_sql} < 1e-9, 0D, {theils_u_sql}) AS association",
    )
    return _add_passed_flag(associations, "association", limit)


def _pair_counts(
    number_of: Mapping[tuple[int, int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count value co-occurrences for each column pair, in size-bounded chunks of a partition.

    ``number_of`` maps pairs of column positions to pair IDs. Columns are dictionary-encoded and
    counted by code, so each string is looked up once rather than once per pair.
    """
    for chunk in group_batches(batches, COUNTED_BYTES, lambda batch: batch.nbytes):
        columns = pa.Table.from_batches(chunk).columns
        encoded = [
            column.dictionary_encode("encode").combine_chunks() for column in columns
        ]
        codes = [column.indices.to_numpy().astype(np.int64) for column in encoded]
        for (a, b), pair_id in number_of.items():
            cardinality = len(encoded[b].dictionary)
            joint_codes, counts = np.unique(
                codes[a] * cardinality + codes[b], return_counts=True
            )
            yield pa.record_batch(
                {
                    "pair": np.full(len(joint_codes), pair_id),
                    "a": encoded[a].dictionary.take(joint_codes // cardinality),
                    "b": encoded[b].dictionary.take(joint_codes % cardinality),
                    "n": counts,
                }
            )


def mixed_association(
    df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    limit: float = MAX_ASSOCIATION,
) -> DataFrame:
    """Compute the correlation ratio of each numeric column with each categorical column.

    The ratio is the square root of between-category variance over total variance, using rows where
    the numeric value is present. Missing categorical values count as their own category. The
    association is null for a constant numeric column.
    """
    pair_schema = "category_column string, numeric_column string, row_count bigint"
    if not categories or not numbers:
        empty_df = create_dataframe(
            df.sparkSession, [], f"{pair_schema}, association double"
        )
        return _add_passed_flag(empty_df, "association", limit)

    column_stats = profile(df, numbers, _variance_aggregates).collect()
    pairs = [
        {"category_column": name, "numeric_column": stats.column_name, **stats.asDict()}
        for name in categories
        for stats in column_stats
    ]
    explained_df = _between_group_sum_of_squares(
        df, categories, {row.column_name: row.mean for row in column_stats}
    )
    ratio_sql = "sqrt(try_divide(explained, squares))"
    associations = (
        create_dataframe(df.sparkSession, pairs, f"{pair_schema}, squares double")
        .join(broadcast(explained_df), ["category_column", "numeric_column"], "left")
        .withColumn("association", expr(f"if({ratio_sql} < 1e-6, 0D, {ratio_sql})"))
    )
    return _add_passed_flag(
        associations.drop("explained", "squares"), "association", limit
    )


def _variance_aggregates(name: str, _: DataType) -> dict[str, str]:
    x = number_sql(name)
    has_variance = f"min({x}) < max({x}) AND var_pop({x}) < double('inf')"
    return {
        "row_count": f"count({x})",
        "mean": f"if({has_variance}, avg({x}), 0D)",
        "squares": f"if({has_variance}, var_pop({x}) * count({x}), NULL)",
    }


def _between_group_sum_of_squares(
    df: DataFrame, categories: Sequence[str], means: Mapping[str, float]
) -> DataFrame:
    """Return one row per column pair with its between-group sum of squares in ``explained``."""
    aliases = {f"x{position}": name for position, name in enumerate(means)}
    centred = (
        f"{number_sql(n)} - {double_sql(means[n])} AS {x}" for x, n in aliases.items()
    )
    unpivot_categorical_sql = explode_rows_sql(
        {"category_column": text_sql(name), "category": f"c{position}"}
        for position, name in enumerate(categories)
    )
    unpivot_numeric_sql = explode_rows_sql(
        {"numeric_column": text_sql(n), "explained": x} for x, n in aliases.items()
    )
    return (
        df.selectExpr(*_string_columns_sql(df, categories), *centred)
        .selectExpr(unpivot_categorical_sql, *aliases)
        .groupBy("category_column", "category")
        .agg(
            *(expr(f"try_divide(pow(sum({x}), 2), count({x})) AS {x}") for x in aliases)
        )
        .groupBy("category_column")
        .agg(*(expr(f"sum({x}) AS {x}") for x in aliases))
        .selectExpr("category_column", unpivot_numeric_sql)
    )


def feature_associations(
    df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    limit: float = MAX_ASSOCIATION,
) -> DataFrame:
    """Compute the ``association`` of every column pair using the ``method`` suited to its types."""
    methods = {
        "numeric_correlation": partial(numeric_correlation, df, numbers, limit),
        "categorical_association": partial(
            categorical_association, df, categories, limit
        ),
        "mixed_association": partial(mixed_association, df, categories, numbers, limit),
    }
    results = []
    for method, pairs_df in zip(
        methods, run_concurrently(df.sparkSession, list(methods.values()))
    ):
        column_a, column_b, *_, metric_col, passed_col = pairs_df.columns
        sorted_pair = least(column_a, column_b), greatest(column_a, column_b)
        results.append(
            pairs_df.select(lit(method), *sorted_pair, metric_col, passed_col)
        )
    output_columns = "method", "column_a", "column_b", "association", "passed"
    return reduce(DataFrame.union, results).toDF(*output_columns)


def _string_columns_sql(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL casting the columns to strings named ``c0``, ``c1`` and so on, for unpivoting."""
    values = (value_sql(name, df.schema[name].dataType) for name in columns)
    return [f"string({value}) AS c{position}" for position, value in enumerate(values)]


def _add_passed_flag(pairs_df: DataFrame, metric_col: str, limit: float) -> DataFrame:
    return pairs_df.withColumn(
        "passed", expr(f"(abs({metric_col}) > {double_sql(limit)}) IS NOT TRUE")
    )
