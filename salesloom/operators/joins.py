"""Null-safe, skew-aware joins on dimension columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.operators.bloom import might_contain
from salesloom.sources.storage import materialize

# Maximum uncompressed size, in bytes, of a lookup table that is broadcast in full.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# For larger lookups, at most _MAX_HOT_KEYS keys are treated as hot, so any key beyond the cap holds
# at most 1 / _MAX_HOT_KEYS of the rows. Hot keys are detected from a sample, with a minimum row
# count to filter out sampling noise.
_MAX_HOT_KEYS = 50_000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike Spark's, distinguishes (a, null) from (null, a)."""
    return F.expr(_fingerprint_sql(columns, seed))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the key columns using null-safe equality, so null keys match as in `groupBy`."""
    key_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def join_lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialise a computed lookup table, since it is read twice, and call `join_materialised`."""
    return join_materialised(facts, materialize(lookup_df, "lookup"), keys, how)


def join_materialised(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a materialised lookup table with one row per key, avoiding hot-key skew.

    Small tables are broadcast; large ones use `join_large_lookup`. `how` is 'inner', 'left',
    'left_semi' or 'left_anti'.
    """
    if _measure_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return join_null_safe(facts, F.broadcast(lookup_df), keys, how)
    return join_large_lookup(facts, lookup_df, keys, how)


def join_large_lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_materialised`, for a lookup table known to scale with the fact table.

    Hot keys use a broadcast join and the remaining keys use a sort-merge join. The choice of hot
    keys affects performance only, never the result.
    """
    hot_hashes = ", ".join(
        f"{value}L" for value in _find_hot_key_fingerprints(facts, keys)
    )
    is_hot = F.expr(
        f"{_fingerprint_sql(keys)} IN ({hot_hashes})" if hot_hashes else "false"
    )
    hot_df = join_null_safe(
        facts.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_df.unionByName(
        join_null_safe(facts.filter(~is_hot), lookup_df.hint("merge"), keys, how)
    )


def split_unmatched(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split facts into definite non-matches and join candidates for a materialised lookup table.

    A Bloom filter keeps most facts out of the shuffle when few of them match. Candidates are
    materialised because `join_large_lookup` reads them several times. All facts are returned as
    candidates if the key types differ, or if the lookup can be broadcast and so needs no shuffle.
    """
    keys_df = lookup_df.select(*keys)
    key_types_match = keys_df.dtypes == facts.select(*keys).dtypes
    if not key_types_match or _measure_size_bytes(keys_df) <= MAX_BROADCAST_BYTES:
        return facts.limit(0), facts
    may_match = might_contain(keys_df, fingerprint(keys))
    return facts.filter(~may_match), materialize(
        facts.filter(may_match), "join-candidates"
    )


def _fingerprint_sql(columns: Sequence[str], seed: int = 0) -> str:
    hash_args = ", ".join(f"isnull({column}), {column}" for column in columns)
    return f"xxhash64({seed}, {hash_args})"


def _measure_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size, which Parquet files understate due to dictionary encoding."""
    size_exprs = [str(16 * len(table.columns))]
    for name, dtype in table.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"zeroifnull(octet_length(string({name})))")
    return table.selectExpr(f"zeroifnull(sum(0L + {' + '.join(size_exprs)}))").first()[
        0
    ]


def _find_hot_key_fingerprints(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    sample_df = facts.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    hot_keys_df = (
        sample_df.groupBy(fingerprint(keys))
        .count()
        .filter(f"count >= {_MIN_SAMPLED_ROWS}")
    )
    return [row[0] for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)]
