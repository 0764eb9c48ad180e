"""Add group-level statistics to each row as features.

Statistics are aggregated and joined back. A window function would shuffle each group into a
single task, and a categorical column may have as few as two distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.scalar import ratio
from riskloom.functions.sql import quote
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.columns import with_sql_columns, join_name
from riskloom.operators.joins import Lookup, attach
from riskloom.operators.rows import CATEGORY_COL, COLUMN_NAME_COL, melt_categories
from riskloom.operators.summaries import Measures, summarise


def with_group_statistic(
    df: DataFrame, keys: Sequence[str], column: str, statistic: str, output_col: str
) -> DataFrame:
    """Add the per-group ``statistic`` of ``column`` to each row. Rows with a null key get null."""
    summary_df = summarise(df, keys, Measures({column: [statistic]})).toDF(
        *keys, output_col
    )
    return attach(df, Lookup.compute(summary_df, keys))


def compute_peer_statistics(
    df: DataFrame,
    category_cols: Sequence[str],
    amount_cols: Sequence[str],
    statistic: str = "mean",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``statistic`` of each amount per category, for all category columns at once.

    The aggregated columns keep the names in ``amount_cols``.
    """
    keys = [*group_cols, COLUMN_NAME_COL, CATEGORY_COL]
    melted_df = melt_categories(df, category_cols, [*group_cols, *amount_cols])
    measures = Measures(dict.fromkeys(amount_cols, (statistic,)))
    return summarise(melted_df, keys, measures).toDF(*keys, *amount_cols)


def peer_ratio_names(
    category_cols: Sequence[str], amount_cols: Sequence[str]
) -> list[str]:
    """Return the names of the columns added by ``with_peer_ratios``, in order."""
    return [
        _ratio_name(category, amount)
        for amount in amount_cols
        for category in category_cols
    ]


def with_peer_ratios(df: DataFrame, means: CategoryTable) -> DataFrame:
    """Add ``{category}_{amount}_ratio``, the row's amount divided by its peer group mean."""
    amount_cols = list(means.fitted)

    # Apply one division expression over arrays. A separate expression for every pair would make
    # the generated method too large for the JVM to compile.
    def build_ratios_sql(category: str) -> str:
        amounts_sql = ", ".join(map(quote, amount_cols))
        means_sql = ", ".join(
            quote(_mean_name(category, amount)) for amount in amount_cols
        )
        return f"zip_with(array({amounts_sql}), array({means_sql}), (own, peer) -> {ratio('own', 'peer')})"

    array_exprs = {
        f"_ratios_{category}": build_ratios_sql(category) for category in means.columns
    }
    ratio_exprs = (
        f"{quote(array_col)}[{index}] AS {quote(_ratio_name(category, amount))}"
        for index, amount in enumerate(amount_cols)
        for array_col, category in zip(array_exprs, means.columns)
    )
    arrays_df = with_sql_columns(means.attach_to(df, _mean_name), array_exprs)
    return arrays_df.selectExpr(*map(quote, df.columns), *ratio_exprs)


def _mean_name(category: str, amount: str) -> str:
    return join_name("_peer_mean", category, amount)


def _ratio_name(category: str, amount: str) -> str:
    return join_name(category, amount, "ratio")
