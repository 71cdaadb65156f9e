"""Statistical models for cleaned sales: trends, structural breaks, forecasts, regressions, scoring.

Spark aggregates fact rows into sufficient statistics, such as monthly sums or co-moments. Data
collected to the driver is size-checked and never larger than the model itself.
"""
