"""Built-in queries over a data folder. Each is a function `(spark, data_dir) -> DataFrame`.

Queries read the folder's tables, call an operator, model or job, and return totals as doubles. Any
output is written to a new scratch folder; call the job directly to choose the location.
"""
