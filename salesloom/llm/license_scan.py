"""Detect licence notices in documents using a positional inverted index.

The index stores each template word with its position and its inverse document frequency (IDF) in
the corpus. A template's *anchors* are the rarest words in its key phrases. Documents are
prefiltered on these anchors, which causes no false negatives. Their words are then joined to the
template postings and grouped by implied template start position to form candidate matches.
"""

import math
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.corpus import DOCUMENT_KEY_COLUMNS, with_document_keys
from salesloom.llm.license_templates import TEMPLATES, Template
from salesloom.llm.words import ALPHANUMERIC
from salesloom.operators.common import with_column_once
from salesloom.operators.joins import join_null_safe
from salesloom.sources.storage import materialize

_NUM_ANCHORS = 3

# Store IDF as integer thousandths so that scores do not depend on summation order.
_IDF_SCALE = 1000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.6,
) -> DataFrame:
    """Return the document keys, `n_words`, `matches`, `labels` and `score` for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A template
    matches when all its key phrases are at their expected positions and the aligned words account
    for at least `min_score` of its total IDF; that fraction is the match's `score`. Each match also
    has zero-based `start` and exclusive `end` word offsets, a `template` index and a `label`. A
    document's `labels` are distinct and sorted, and its `score` is the highest match score.

    Null or wordless texts have a word count of 0. Documents with no match get empty arrays and a
    score of 0. Texts are never truncated, all overlapping matches are returned, and duplicate rows
    get identical results. Empty input produces empty output.
    """
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    scanned = materialize(_find_license_words(documents, vocabulary), "license-words")
    index = _build_postings(templates, _compute_idf(scanned, vocabulary))
    anchors = sorted(set(index["anchors"].combine_chunks().flatten().to_pylist()))
    # Safe to broadcast: the index has one row per template word, regardless of corpus size.
    postings = F.broadcast(documents.sparkSession.createDataFrame(index))

    candidates = (
        with_column_once(
            scanned, "rare", F.array_intersect("found.word", F.lit(anchors))
        )
        .filter("size(rare) > 0")
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .select(*DOCUMENT_KEY_COLUMNS, "rare", F.inline("found"))
        .join(postings, "word")
        .filter(
            " AND ".join(
                f"array_contains(rare, anchors[{n}])" for n in range(_NUM_ANCHORS)
            )
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "template", "label", F.expr("position - place"))
        .agg(
            F.expr("min(position) AS start"),
            F.expr("max(position) + 1 AS end"),
            F.expr("sum(idf) / max(template_idf) AS score"),
            F.expr("count_if(is_key) = max(key_words) AS has_key_phrases"),
        )
    )
    match = F.struct("start", "end", "template", "label", "score")
    matches = (
        candidates.filter(F.col("has_key_phrases") & (F.col("score") >= min_score))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return (
        join_null_safe(scanned.drop("found"), matches, DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("matches", F.expr("coalesce(matches, array())"))
        .withColumn("labels", F.expr("array_sort(array_distinct(matches.label))"))
        .withColumn("score", F.expr("coalesce(array_max(matches.score), 0D)"))
    )


def _find_license_words(documents: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Compute `n_words` and `found` (licence words and their positions) in a single text scan."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(ALPHANUMERIC), 0)
    positions = F.transform(
        "words", lambda word, position: F.when(word.isin(vocabulary), position)
    )
    found = F.transform(
        F.array_compact(positions),
        lambda pos: F.struct(
            pos.cast("long").alias("position"), F.get("words", pos).alias("word")
        ),
    )
    return with_column_once(with_document_keys(documents), "words", words).select(
        *DOCUMENT_KEY_COLUMNS,
        F.size("words").cast("long").alias("n_words"),
        found.alias("found"),
    )


def _compute_idf(scanned: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Compute each licence word's smoothed IDF over all documents. Values are always positive."""
    doc_words = scanned.select(F.explode(F.array_distinct("found.word")).alias("word"))
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    num_docs = scanned.count()
    return {
        word: round(
            _IDF_SCALE * (1 + math.log((1 + num_docs) / (1 + doc_freqs.get(word, 0))))
        )
        for word in vocabulary
    }


def _build_postings(templates: Sequence[Template], idf: dict[str, int]) -> pa.Table:
    rows = []
    for template_index, template in enumerate(templates):
        words = list(template.words())
        key_words = [word for word, is_key in words if is_key]
        if not key_words:
            raise ValueError(
                f"A template needs a key phrase in braces: {template.text!r}"
            )
        words_by_rarity = sorted(set(key_words), key=lambda word: (-idf[word], word))
        template_fields = {
            "template": template_index,
            "label": template.label,
            "anchors": (words_by_rarity * _NUM_ANCHORS)[:_NUM_ANCHORS],
            "key_words": len(key_words),
            "template_idf": sum(idf[word] for word, _ in words),
        }
        rows += [
            {
                "word": word,
                "place": position,
                "is_key": is_key,
                "idf": idf[word],
                **template_fields,
            }
            for position, (word, is_key) in enumerate(words)
        ]
    return pa.Table.from_pylist(rows)
