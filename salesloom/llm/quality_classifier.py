"""Classify document quality by comparing perplexity with trusted text in the same language.

Thresholds are quantiles of the cross-validated trusted texts, not of the corpus. The rejection rate
therefore tracks the fraction of low-quality documents, and a clean corpus is left intact.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.corpus import DOCUMENT_KEY_COLUMNS, with_document_keys
from salesloom.llm.hot_groups import join_salted
from salesloom.llm.language_model import (
    packed_training,
    perplexities,
    train_kneser_ney,
    unknown_word_perplexity,
)
from salesloom.operators.joins import join_materialised
from salesloom.session import SHUFFLE_CLEANUP_SETTINGS, with_settings
from salesloom.sources.storage import (
    materialize,
    scratch_path,
    temporary_scratch,
    temporary_table,
    write_parquet,
)

# Quantization steps per unit of log perplexity. Rounding up to a step keeps the histogram small.
_QUANTIZATION_STEPS = 1000

# Tukey's outer fence lies this many interquartile ranges above the third quartile.
_OUTLIER_FENCE_FACTOR = 3

# Minimum number of reference texts needed to estimate a language's spread and set its threshold.
_MIN_REFERENCE_TEXTS = 3


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = 3,
    folds: int = 2,
    quantile: float = 0.995,
) -> DataFrame:
    """Return each row's document keys, `lang`, `n_words`, `perplexity`, `max_perplexity`, `kept`.

    `trusted_ids` holds the `doc_id` of known good documents. The model is trained on all their
    distinct texts, which are flagged `in_training` because their perplexity is biased low. The same
    texts set the thresholds (see `compute_perplexity_thresholds`): they are split into `folds`,
    each scored by a model trained on the others. More folds cost more but approximate the full
    model better. Languages without a threshold are not filtered by perplexity. Null is treated as a
    separate language, but falls back to the highest threshold if it has none.

    Null or wordless texts have null perplexity and are rejected. If there is too little trusted
    text to set a threshold, every text with words is kept. Thresholds are inclusive. Texts are
    never truncated, and duplicate rows get identical results. Empty input produces empty output.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}.")
    metadata = materialize(
        with_document_keys(documents, F.col("lang").cast("string")).drop("text"),
        "listed",
    )
    trusted = metadata.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    trusted = materialize(trusted.select("text_hash", "lang").distinct(), "trusted")
    hashes = materialize(trusted.select("text_hash").distinct(), "trusted-hashes")

    training = join_materialised(
        with_document_keys(documents), hashes, ["text_hash"], "left_semi"
    )
    training = training.dropDuplicates(["text_hash"])
    with with_settings(
        documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS
    ), ExitStack() as stack:
        training = stack.enter_context(temporary_table(training, "training"))
        held_out = [
            _held_out_perplexities(training, order, fold, folds)
            for fold in range(folds)
        ]
        with packed_training(documents.sparkSession, release=stack.close) as store:
            model = train_kneser_ney(training, order)
    oov_perplexity = unknown_word_perplexity(model)
    scores = perplexities(documents, model, release=store.remove_up_to)
    training_flags = hashes.withColumn("seen", F.lit(True))
    scores = scores.join(training_flags, "text_hash", "left").selectExpr(
        "text_hash",
        "n_words",
        "if(n_words > 0, perplexity, null) AS perplexity",
        "seen IS NOT NULL AS in_training",
    )
    scores = materialize(scores, "scores")

    reference = trusted.join(reduce(DataFrame.unionByName, held_out), "text_hash")
    thresholds = compute_perplexity_thresholds(
        reference, quantile, unknown=oov_perplexity
    )
    thresholds = materialize(thresholds, "limits")
    (max_threshold,) = thresholds.agg(F.max("max_perplexity")).first()
    threshold = F.coalesce(
        "max_perplexity", F.when(F.isnull("lang"), F.lit(max_threshold))
    )
    scored = join_salted(metadata, scores, ["text_hash"], ["doc_id"])
    return (
        join_materialised(scored, thresholds, ["lang"], "left")
        .withColumn("max_perplexity", threshold)
        .withColumn(
            "kept",
            F.expr("n_words > 0 AND coalesce(perplexity <= max_perplexity, true)"),
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "lang",
            "n_words",
            "perplexity",
            "max_perplexity",
            "kept",
            "in_training",
        )
    )


def compute_perplexity_thresholds(
    reference: DataFrame, quantile: float, *, unknown: float | None = None
) -> DataFrame:
    """Compute `max_perplexity` for each `lang` from the `perplexity` of its reference texts.

    The threshold starts at the given quantile. Small samples estimate the tail poorly, so a margin
    raises it to Tukey's outer fence, on a log scale. The margin extends at most halfway to
    `unknown`, the out-of-vocabulary (OOV) perplexity. Languages with too few texts are omitted.
    """
    steps = reference.select(
        "lang", F.ceil(F.log("perplexity") * _QUANTIZATION_STEPS).alias("step")
    )
    levels = {"low": 0.25, "high": 0.75, "tail": quantile}
    lang_quantiles = _compute_quantiles(steps.filter("step IS NOT NULL"), levels)
    outer_fence = F.expr(f"high + {_OUTLIER_FENCE_FACTOR} * (high - low)")
    midpoint = (
        F.col("tail") + F.log(F.lit(unknown).cast("double")) * _QUANTIZATION_STEPS
    ) / 2
    threshold = F.greatest("tail", F.least(outer_fence, midpoint))
    return lang_quantiles.filter(F.col("texts") >= _MIN_REFERENCE_TEXTS).select(
        "lang", F.exp(threshold / _QUANTIZATION_STEPS).alias("max_perplexity")
    )


def _held_out_perplexities(
    texts: DataFrame, order: int, fold: int, folds: int
) -> DataFrame:
    """Compute the `perplexities` of one fold with a temporary model trained on the other folds."""
    spark = texts.sparkSession
    in_fold = F.pmod("text_hash", F.lit(folds)) == fold
    path = scratch_path(spark, "held-out")
    with temporary_scratch(spark), packed_training(spark):
        model = train_kneser_ney(texts.filter(~in_fold), order)
        return write_parquet(perplexities(texts.filter(in_fold), model, shards=1), path)


def _compute_quantiles(steps: DataFrame, levels: dict[str, float]) -> DataFrame:
    """Compute the number of `texts` and the named quantiles of `step` for each language."""
    quantile_exprs = (
        F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY step) AS {name}")
        for name, level in levels.items()
    )
    return steps.groupBy("lang").agg(F.count("*").alias("texts"), *quantile_exprs)
