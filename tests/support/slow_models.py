"""In-memory reference implementations of the models, using pandas and NumPy."""

import math

import numpy as np
import pandas as pd

from salesloom.queries.definitions import load_sql_definition
from tests.support.compare import connect

# Sentinel for null keys, which pandas would otherwise drop in groupby.
NULL = "<null>"


def clean_rows(data_dir: str) -> pd.DataFrame:
    df = connect(data_dir).sql(load_sql_definition("clean_table_publish")).df()
    keys = ["customer_gender", "product_category", "country", "age_band"]
    return df.fillna(dict.fromkeys(keys, NULL))


def key_of(values: tuple) -> tuple:
    return tuple(None if value == NULL else value for value in values)


def monthly_series(df: pd.DataFrame, keys: list[str]) -> dict[tuple, np.ndarray]:
    monthly_df = df.groupby([*keys, "year_month"]).revenue.sum().round(2).reset_index()
    return {
        key_of(key): group.revenue.to_numpy() for key, group in monthly_df.groupby(keys)
    }


def t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by integrating the density in angular form."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate(upper_bound: float) -> float:
        return (
            upper_bound * weights @ np.sin(upper_bound * (nodes + 1) / 2) ** (dof - 1)
        )

    return float(integrate(math.atan2(math.sqrt(dof), abs(t))) / integrate(math.pi / 2))


def r2_and_mae(y: np.ndarray, fitted: np.ndarray) -> tuple[float, float]:
    return float(1 - np.mean((y - fitted) ** 2) / np.var(y)), float(
        np.abs(y - fitted).mean()
    )


def fit_line(y: np.ndarray) -> dict[str, float]:
    x = np.arange(1, len(y) + 1)
    slope, intercept = np.polyfit(x, y, 1)
    fitted = intercept + slope * x
    se = math.sqrt(
        ((y - fitted) ** 2).sum() / (len(y) - 2) / ((x - x.mean()) ** 2).sum()
    )
    r2, mae = r2_and_mae(y, fitted)
    p_value = t_p_value(slope / se, len(y) - 2)
    return dict(
        slope=slope, intercept=intercept, r2=r2, mae=mae, slope_se=se, p_value=p_value
    )


def least_squares(
    features: pd.DataFrame, y: pd.Series
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the minimum-norm least-squares coefficients, intercept and fitted values."""
    x = features.to_numpy(float)
    coefficients = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-11)[0]
    intercept = y.mean() - x.mean(0) @ coefficients
    return coefficients, intercept, intercept + x @ coefficients


def fit_demographic_model(df: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the segments with their `fitted` revenue, and the four regression coefficients."""
    categorical_columns = ["age_band", "customer_gender", "product_category"]
    totals = df.groupby([*categorical_columns, "sub_category"])[
        ["revenue", "quantity"]
    ].sum(min_count=1)
    segments = totals.dropna().reset_index()
    codes = (
        segments[categorical_columns]
        .replace(NULL, "None")
        .apply(lambda c: pd.factorize(c, sort=True)[0])
    )
    coefficients, _, fitted = least_squares(
        codes.assign(units=segments.quantity), segments.revenue
    )
    return segments.assign(fitted=fitted), coefficients


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = int(labels.sum())
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )
