"""State margins adjusted for product mix and sales month.

Each fact row's margin is modelled as the sum of market, product and month fixed effects, fitted by
revenue-weighted least squares. The market effects are partialled out on the cluster (the
Frisch-Waugh-Lovell theorem). The reduced system has one coefficient per product and per month,
with no limit on the number of either.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import month_start
from salesloom.functions.ratios import percent
from salesloom.functions.sums import sums
from salesloom.models.sparse_equations import SparseNormalEquations
from salesloom.operators.joins import join_materialised
from salesloom.schema import MARKET_COLUMNS
from salesloom.sources.storage import materialize

# IDs of a cell's two fixed-effect terms. Product IDs are even and month IDs are odd.
_TERM_IDS_SQL = "array(xxhash64(sub_category) & -2L, xxhash64(month) | 1L) AS terms"


def mix_adjusted_state_margins(sales: DataFrame) -> DataFrame:
    """Return each market's raw margin and its margin at the overall product and month mix."""
    grouped = sales.where("cost IS NOT NULL").groupBy(
        *MARKET_COLUMNS, "sub_category", month_start()
    )
    cells = materialize(grouped.agg(*sums("revenue", "gross_profit")), "margin-cells")
    cells = cells.selectExpr("*", _TERM_IDS_SQL)
    markets = materialize(_aggregate_market_mixes(cells), "market-mixes")
    group_cols = [*MARKET_COLUMNS, "total_revenue", "raw_margin_pct"]
    term_revenue = markets.selectExpr(
        *group_cols, "inline(arrays_zip(terms, values)) AS (id, revenue)"
    )
    adjusted_sql = (
        "raw_margin_pct - sum(effect * revenue) / total_revenue AS adjusted_margin_pct"
    )
    with_effects = join_materialised(
        term_revenue, _fit_fixed_effects(cells, markets), ["id"]
    )
    return with_effects.groupBy(*group_cols).agg(F.expr(adjusted_sql))


def _aggregate_market_mixes(cells: DataFrame) -> DataFrame:
    """Aggregate market totals, with revenue per term in the parallel arrays `terms` and `values`."""
    term_totals = (
        cells.withColumn("id", F.explode("terms"))
        .groupBy(*MARKET_COLUMNS, "id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
    )
    product_filter = "FILTER (WHERE id & 1 = 0)"
    markets = term_totals.groupBy(*MARKET_COLUMNS).agg(
        F.expr(f"sum(revenue) {product_filter} AS total_revenue"),
        percent(
            f"sum(profit) {product_filter}", f"sum(revenue) {product_filter}"
        ).alias("raw_margin_pct"),
        F.expr("collect_list((id, double(revenue) AS revenue)) AS mix"),
    )
    return markets.selectExpr("*", "mix.id AS terms", "mix.revenue AS values").drop(
        "mix"
    )


def _fit_fixed_effects(cells: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate the `effect` of each term `id`, in percentage points of margin.

    Product and month effects are each centred to a weighted mean of zero. Product-month totals add
    to the normal equations, and each market subtracts the part absorbed by its own fixed effect.
    """
    product_month_rows = cells.groupBy("terms").agg(
        F.expr("array(1D, 1D) AS values"),
        F.expr("double(sum(revenue)) AS weight"),
        F.expr("100 * double(sum(gross_profit)) AS pull"),
    )
    absorbed_rows = markets.selectExpr(
        "terms", "values", "-1 / double(total_revenue)", "-raw_margin_pct"
    )
    design_rows = materialize(
        product_month_rows.union(absorbed_rows), "margin-equations"
    )
    terms = (
        design_rows.selectExpr(
            "weight", "pull", "inline(arrays_zip(terms, values)) AS (id, value)"
        )
        .groupBy("id")
        .agg(
            F.expr("sum(greatest(weight, 0)) AS revenue"),
            F.expr("sum(pull * value) AS moment"),
            F.expr("sum(pull * pull / weight) FILTER (WHERE weight > 0) AS squares"),
        )
        .toArrow()
        .sort_by("id")
        .to_pandas()
    )
    equations = SparseNormalEquations(
        design_rows, terms.id.to_numpy(), terms.revenue.to_numpy()
    )
    effects = equations.solve(terms.moment.to_numpy(), terms.squares.sum())
    by_factor = terms.assign(earned=effects * terms.revenue).groupby(terms.id & 1)
    centred = effects - by_factor.earned.transform("sum") / by_factor.revenue.transform(
        "sum"
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"id": terms.id, "effect": centred})
    )
