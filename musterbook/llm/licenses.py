"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to its occurrences in the templates. Each hit votes for a *diagonal*: its
position in the document minus its position in the template. An exact copy puts all its votes on one diagonal, while
inserting or deleting a word shifts the remaining votes to an adjacent one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.llm.corpus import select_texts
from musterbook.llm.license_templates import TEMPLATES, Template

# Java's regex engine tests character ranges in order, so the most frequent come first.
WORD_PATTERN = "[a-z\x80-\U0010ffffA-Z0-9]+"
# Limits the total size of the templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 500_000


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``label``, ``exact``, ``start``, ``end`` and ``similarity``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Word positions are zero-based and
    ``end`` is exclusive. Diagonals within the template's maximum edit distance of each other are merged into a span,
    which is then verified against the template. ``similarity`` is one minus the word-level edit distance normalized
    by template length, and must be at least ``min_similarity``, or 1 for an exact template. Only hits are shuffled,
    never full texts.
    """
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if (
        not word_counts
        or min(word_counts) == 0
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Every template needs a word, and together they may have {MAX_TEMPLATE_WORDS:,}."
        )
    templates_df = _build_template_table(
        docs.sparkSession, templates, ngram_size, min_similarity
    )
    ngram_sizes = sorted({min(ngram_size, length) for length in word_counts})
    spans = _merge_diagonals(
        _find_diagonals(select_texts(docs), templates_df, ngram_sizes)
    )
    return _select_best_spans(
        _verify_spans(
            spans.join(
                F.broadcast(templates_df.select("template", "label", "exact", "words")),
                "template",
            )
        )
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Aggregate the matches from :func:`license_spans` per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover exact templates only, ``labels`` covers all
    templates, and ``score`` is the highest similarity. Labels are deduplicated, sorted and comma-separated. Documents
    with no matches, including null or empty texts, get empty labels, null positions and a score of 0. Rows that share
    an id are treated as one document and each get its result. Rows with a null id are dropped, and other columns are
    ignored.
    """

    def when_exact(col_name: str) -> Column:
        return F.when(F.col("exact"), F.col(col_name))

    def concat_distinct(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    spans = license_spans(docs, templates)
    match_stats = spans.groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"),
        F.min(when_exact("start")).alias("first_word"),
        F.max(when_exact("start")).alias("last_word"),
        concat_distinct(when_exact("label")).alias("base_labels"),
        concat_distinct(F.col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    word_counts = select_texts(docs).select(
        "doc_id",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return word_counts.join(match_stats, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _ngram_hash(start: Column, size: int) -> Column:
    """Hash the ``size`` words beginning at ``start``. An n-gram that runs past the end of the text never matches."""
    return F.xxhash64(
        F.lit(size), *(F.get("words", start + offset) for offset in range(size))
    )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    min_similarity: float,
) -> DataFrame:
    """Build a DataFrame of templates with their ``words``, n-gram ``size`` and maximum edit distance (``edits``)."""
    rows = (
        F.struct(*map(F.lit, (template_id, *template)))
        for template_id, template in enumerate(templates)
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("template", *Template._fields)
    )
    length = F.size(_words())
    max_edits = F.when(F.col("exact"), 0).otherwise(
        F.floor(length * (1 - min_similarity) + 1e-9).cast("int")
    )
    size = F.least(length, F.lit(ngram_size))
    return templates_df.withColumns(
        {"words": _words(), "length": length, "size": size, "edits": max_edits}
    )


def _find_diagonals(
    texts: DataFrame, templates_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return each diagonal's vote count, first and last hit positions, and the context words a span could cover."""
    doc_pos = F.col("place")
    template_pos = F.col("at")
    diagonal = F.col("diagonal")
    max_edits = F.col("edits")
    ngram_index = templates_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size")))
    )
    ngram = F.coalesce(
        *(
            F.when(F.col("size") == size, _ngram_hash(template_pos, size))
            for size in ngram_sizes
        )
    )
    ngram_index = ngram_index.select(
        ngram.alias("gram"), "template", "at", "length", "size", "edits"
    )

    positions = texts.select("doc_id", _words().alias("words"))
    positions = positions.withColumn(
        "place",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
    )
    doc_ngrams = positions.withColumn(
        "gram",
        F.explode(F.array(*(_ngram_hash(doc_pos, size) for size in ngram_sizes))),
    )
    hits = doc_ngrams.join(F.broadcast(ngram_index), "gram").withColumn(
        "diagonal", doc_pos - template_pos
    )
    context_start = F.greatest(diagonal - max_edits, F.lit(0))
    context = F.array_join(
        F.slice("words", context_start + 1, F.col("length") + 3 * max_edits), " "
    )
    hits = hits.withColumns({"begin": context_start, "around": context})
    return hits.groupBy(
        "doc_id", "template", "length", "size", "edits", "diagonal", "begin", "around"
    ).agg(
        F.count("*").alias("votes"),
        F.min(doc_pos).alias("first"),
        F.max(doc_pos).alias("last"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidate spans and keep those with enough votes.

    The vote threshold relies on each edit invalidating at most ``size`` of the template's n-grams.

    Diagonals at most ``edits`` apart form a ``region``. A spurious hit near a notice would widen its span, so narrower
    bands within each region, with maximum gaps of 0, 1, 3, 7 and so on, also produce candidates.
    """
    diagonal, length, size, max_edits, gap = map(
        F.col, ("diagonal", "length", "size", "edits", "gap")
    )
    region_window = Window.partitionBy("doc_id", "template").orderBy(diagonal)
    regions = diagonals.withColumn(
        "gap", diagonal - F.lag(diagonal).over(region_window)
    )
    regions = regions.withColumn(
        "region", F.count_if(gap > max_edits).over(region_window)
    )
    max_gaps = (
        F.least(max_edits, F.lit(2**power - 1))
        for power in range(MAX_TEMPLATE_WORDS.bit_length() + 1)
    )
    bands = regions.withColumn("reach", F.explode(F.array_distinct(F.array(*max_gaps))))
    band_window = Window.partitionBy("doc_id", "template", "reach").orderBy(diagonal)
    bands = bands.withColumn("band", F.count_if(gap > F.col("reach")).over(band_window))
    spans = bands.groupBy(
        "doc_id", "template", "region", "reach", "band", length, size, max_edits
    ).agg(
        F.sum("votes").alias("votes"),
        F.min(F.struct("first", diagonal, "begin", "around")).alias("opening"),
        F.max(F.struct("last", diagonal)).alias("closing"),
    )
    return spans.where(F.col("votes") >= length - size + 1 - size * max_edits).select(
        "doc_id",
        "template",
        "region",
        length,
        max_edits,
        "opening.begin",
        "opening.around",
        F.greatest("opening.diagonal", F.lit(0)).alias("start"),
        (F.col("closing.diagonal") + length).alias("end"),
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Filter and score spans by word-level Levenshtein distance, computed by encoding each word as one character."""

    def encode_words(words: Column | str) -> Column:
        code_points = F.transform(
            words,
            lambda word: F.lpad(
                F.hex(0x10000 + F.array_position("words", word)), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")

    start = F.col("start")
    distance = F.col("distance")
    span_words = F.slice(
        F.split("around", " "),
        start - F.col("begin") + 1,
        F.greatest(F.col("end") - start, F.lit(0)),
    )
    scored = spans.withColumns(
        {
            "found": span_words,
            "distance": F.levenshtein(encode_words(span_words), encode_words("words")),
        }
    )
    return scored.where(distance <= F.col("edits")).select(
        "doc_id",
        "label",
        "exact",
        start.cast("long"),
        (start + F.size("found")).cast("long").alias("end"),
        (1 - distance / F.col("length")).alias("similarity"),
        "template",
        "region",
        "edits",
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans in a region that start within ``edits`` words of each other, keeping the most similar."""
    start, rank = F.col("start"), F.col("rank")
    ranked = spans.distinct().withColumn(
        "rank", F.struct(-F.col("similarity"), start, -F.col("end"))
    )
    ranked = ranked.withColumn(
        "rivals",
        F.collect_list(rank).over(Window.partitionBy("doc_id", "template", "region")),
    )
    has_better_match = F.exists(
        "rivals",
        lambda other: (other < rank)
        & (F.abs(other["start"] - start) <= F.col("edits")),
    )
    return ranked.where(~has_better_match).select(
        "doc_id", "label", "exact", "start", "end", "similarity"
    )
