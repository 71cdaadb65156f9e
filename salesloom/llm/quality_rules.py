"""Rule-based quality filtering at the document and host level.

If a host's documents mostly fail the rules, its remaining documents are rejected too. Raw failure
rates would block small hosts by chance, so each rate is shrunk towards the corpus mean using a beta
prior fitted to all hosts.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    with_document_keys,
    materialize_in_small_batches,
)
from salesloom.llm.hot_groups import join_salted
from salesloom.llm.words import (
    NON_BLANK,
    Words,
    split_words,
    expand_runs,
    slice_by_text_bytes,
)
from salesloom.sources.storage import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Failure conditions, as SQL predicates on a document's statistics.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 10 AND 20 * n_dup_lines > n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

_SYMBOLS = b"#*$%&|<>"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_RANGE = (2.0, 1_000.0)


def evaluate_quality_rules(
    documents: DataFrame,
    *,
    host: str | Column = "source",
    rules: Mapping[str, str] = RULES,
    max_host_failure_rate: float = 0.6,
) -> DataFrame:
    """Return one row per input row, with its `text_statistics` and rule results.

    `failed_rules` lists the rules the document fails. `host_failure_rate` is the smoothed fraction
    of its host's documents that fail any rule, and `host_blocked` is true if that rate exceeds the
    threshold. A document is `kept` if it passes every rule and its host is not blocked.

    Null texts have no words and so fail as too short. Texts are never truncated. Documents with a
    null host have no rate and are evaluated on the rules alone. Duplicate rows each count towards
    their host's rate and get identical results. A rate equal to the threshold does not block the
    host. Empty input produces empty output.
    """
    rule_exprs = [F.when(F.expr(condition), name) for name, condition in rules.items()]
    failed_rules = F.array_compact(F.array(*rule_exprs).cast("array<string>"))
    evaluated = materialize_in_small_batches(
        text_statistics(documents, host).withColumn("failed_rules", failed_rules),
        "rules",
    )
    rates = host_failure_rates(evaluated).select("host", "host_failure_rate")
    is_blocked = F.coalesce(
        F.col("host_failure_rate") > max_host_failure_rate, F.lit(False)
    )
    return (
        join_salted(evaluated, rates, ["host"], DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("host_blocked", is_blocked)
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_blocked"))
    )


def host_failure_rates(evaluated: DataFrame) -> DataFrame:
    """Count `documents` and `failures` per `host`, and compute the smoothed `host_failure_rate`."""
    counts = (
        evaluated.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(size(failed_rules) > 0) AS failures"),
        )
    )
    hosts = materialize(counts, "hosts")
    alpha, beta = _fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumn("host_failure_rate", rate)


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit the beta distribution of the hosts' true failure rates by the method of moments.

    Some of the variance between hosts is sampling noise. The excess (overdispersion) gives the
    correlation of documents within a host, which is 1 / (alpha + beta + 1) (Kleinman, 1973).
    """
    num_hosts, num_docs, failures, squared_sizes, squared_failures = hosts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(double(documents) * documents)",
        "sum(double(failures) * failures / documents)",
    ).first()
    if not num_hosts:
        return 1.0, 1.0
    mean = failures / num_docs
    variance = mean * (1 - mean)
    excess = squared_failures - num_docs * mean**2 - (num_hosts - 1) * variance
    max_excess = variance * (num_docs - squared_sizes / num_docs - (num_hosts - 1))
    lower, upper = _PRIOR_WEIGHT_RANGE
    weight = (
        min(max(max_excess / excess - 1, lower), upper)
        if min(excess, max_excess) > 0
        else upper
    )
    return mean * weight, (1 - mean) * weight


def text_statistics(documents: DataFrame, host: str | Column = "source") -> DataFrame:
    """Return `doc_id`, `text_hash`, `host` and five counts. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, and `n_symbols` counts the characters #*$%&|<>.
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words`
    counts the words covered by any trigram that occurs more than once in the text.
    """
    host_col = F.col(host) if isinstance(host, str) else host
    stats_ddl = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    df = with_document_keys(documents, host_col.cast("string").alias("host"))
    return df.mapInArrow(
        _compute_batch_statistics,
        f"doc_id long, text_hash long, host string, {stats_ddl}",
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words = split_words(batch["text"], NON_BLANK)
        lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOCUMENT_KEY_COLUMNS, "host")},
                "n_words": words.counts,
                "word_chars": words.sum_by_text(lengths),
                "n_symbols": [
                    len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
                ],
                "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
                "n_repeat_words": words.sum_by_text(_repeated_trigram_mask(words)),
            }
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Flag words in repeated trigrams, using dictionary encoding to avoid hash collisions."""

    def dictionary_encode(values) -> np.ndarray:
        return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

    word_ids, (text_ids, _) = dictionary_encode(words.values), expand_runs(words.counts)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    base = len(word_ids)
    bigrams = dictionary_encode(
        (text_ids[starts] * base + word_ids[starts]) * base + word_ids[starts + 1]
    )
    trigrams = dictionary_encode(bigrams * base + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(word_ids), np.bool_)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
