"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.statistics import r_squared


def price_elasticity(clean_df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Regress log quantity on log price for each country and sub-category, in one aggregation.

    An elasticity of -0.5 means a 1% higher price is associated with a 0.5% lower quantity. Groups
    with fewer than `min_rows` rows or only one distinct price are excluded.
    """
    log_values_df = clean_df.filter("quantity > 0 AND unit_price > 0").selectExpr(
        "country", "sub_category", "ln(unit_price) AS x", "ln(quantity) AS y"
    )
    # Detect constant columns with min = max, since rounding error can make their variance nonzero.
    moments_df = log_values_df.groupBy("country", "sub_category").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("if(min(x) = max(x), 0, var_pop(x)) AS xx"),
        F.expr("if(min(y) = max(y), 0, covar_pop(x, y)) AS xy"),
        F.expr("if(min(y) = max(y), 0, var_pop(y)) AS yy"),
    )
    residual_variance_sql = "greatest(yy - xy * xy / xx, 0)"
    return moments_df.filter(f"n_rows >= {min_rows} AND xx > 0").select(
        "country",
        "sub_category",
        "n_rows",
        F.expr("xy / xx AS elasticity"),
        F.expr(
            f"sqrt(try_divide({residual_variance_sql}, (n_rows - 2) * xx)) AS elasticity_se"
        ),
        r_squared(residual_variance_sql, "yy").alias("r2"),
    )
