"""Pipeline jobs that chain operators and models, and own the tables and files they write.

Every job is idempotent: a rerun after an interruption or failure never loses or duplicates rows.
"""
