"""Tag logged user questions with the dimensions and measures they mention."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.sqltext import inline_table
from musterbook.functions.words import most_words, words
from musterbook.metrics.definitions import METRIC_VIEWS
from musterbook.metrics.model import Dimension, Measure, MetricView
from musterbook.operators.joins import broadcast_if_small


def get_field_terms(field: Dimension | Measure) -> list[str]:
    """Return a field's name and synonyms, lower-cased and with underscores replaced by spaces."""
    return sorted(
        {
            term.replace("_", " ").lower()
            for term in (field.name, *field.wording.synonyms)
        }
    )


def build_vocabulary(
    views: Iterable[MetricView] = METRIC_VIEWS,
) -> list[tuple[str, str]]:
    """Return the distinct (term, field name) pairs across the metric views."""
    return sorted(
        {
            (term, field.name)
            for view in views
            for field in view.fields
            for term in get_field_terms(field)
        }
    )


def tag_questions(
    questions: DataFrame,
    vocabulary: Iterable[tuple[str, str]] | None = None,
    by: Sequence[str] = ("conv_id",),
    text_column: str = "text",
) -> DataFrame:
    """Count the mentions of each term per group of questions, given a vocabulary of (term, field) pairs.

    A term matches consecutive whole words, and overlapping matches all count. A term that maps to several fields
    is reported for each and flagged as ``ambiguous``. The join key is each term's first word, so the cost scales
    with the text rather than the vocabulary, and only matches are shuffled.
    """
    pairs = sorted(set(build_vocabulary() if vocabulary is None else vocabulary))
    field_counts = Counter(term for term, _ in pairs)
    entries = [(term, field, field_counts[term] > 1) for term, field in pairs]
    terms_df = (
        inline_table(
            questions.sparkSession,
            entries,
            term="STRING",
            field="STRING",
            ambiguous="BOOLEAN",
        )
        .withColumn("_phrase", words("term"))
        .withColumn("_word", F.get("_phrase", 0))
    )
    max_term_words = max(map(most_words, field_counts), default=1)
    return (
        questions.select(*by, words(text_column).alias("_words"))
        .select("*", F.posexplode_outer("_words").alias("_position", "_word"))
        .select(
            *by,
            "_word",
            F.slice("_words", F.col("_position") + 1, max_term_words).alias("_onward"),
        )
        .join(broadcast_if_small(terms_df), "_word")
        .where(F.slice("_onward", 1, F.size("_phrase")) == F.col("_phrase"))
        .groupBy(*by, "term", "field")
        .agg(F.count("*").alias("mentions"), F.bool_or("ambiguous").alias("ambiguous"))
    )
