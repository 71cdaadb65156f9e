"""Test statistics and goodness-of-fit labels. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05

# R-squared thresholds: a fit is strong above the first, moderate above the second, otherwise weak.
STRONG_FIT, MODERATE_FIT = 0.7, 0.4

# The 0.975 quantiles of Student's t for 1 to 10 degrees of freedom, and of the standard normal.
_T_975 = (
    12.7062,
    4.3027,
    3.1824,
    2.7764,
    2.5706,
    2.4469,
    2.3646,
    2.3060,
    2.2622,
    2.2281,
)
_Z_975 = 1.959964


def r_squared(sse: str, sst: str) -> Column:
    """Compute R-squared as 1 - SSE/SST. A zero-variance target counts as a perfect fit."""
    return F.expr(f"if({sst} = 0, 1D, 1 - ({sse}) / ({sst}))")


def student_t_p_value(t_stat: str, dof: str) -> Column:
    """Compute the two-sided p-value for Student's t, or null if `t_stat` is null.

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark and
    runs in the JVM.
    """
    return F.expr(f"""CASE WHEN ({t_stat}) IS NOT NULL THEN double(try_reflect(
                'org.apache.commons.math3.special.Beta', 'regularizedBeta',
                double(({dof}) / (({dof}) + pow({t_stat}, 2))), double(({dof}) / 2), 0.5D))
            END""")


def student_t_critical_95(dof: str) -> Column:
    """Return the critical t value for a two-sided 95% confidence interval.

    Beyond the lookup table, uses a Cornish-Fisher expansion accurate to three significant figures.
    """
    z = _Z_975
    first_coef = (z**3 + z) / 4
    second_coef = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    quantiles = ", ".join(f"{quantile}D" for quantile in _T_975)
    return F.expr(
        f"""coalesce(get(array({quantiles}), int({dof}) - 1),
                     {z}D + try_divide({first_coef}D + try_divide({second_coef}D, {dof}), {dof}))"""
    )


def is_significant(p_value: str, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """Whether the p-value is below the level. A test that could not be made is not significant."""
    return F.expr(f"coalesce({p_value} < {alpha}D, false)")


def fit_label(r2: str) -> Column:
    """Label a fit as 'strong', 'moderate' or 'weak' based on its R-squared."""
    return F.expr(f"""CASE WHEN {r2} > {STRONG_FIT}D THEN 'strong'
                 WHEN {r2} > {MODERATE_FIT}D THEN 'moderate'
                 ELSE 'weak' END""")
