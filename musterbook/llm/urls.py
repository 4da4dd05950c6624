"""URL filtering with allow/block rules, falling back to a per-host path template tree. Uses only built-in functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import skew_join, union_all
from musterbook.session import materialize

ALLOW, BLOCK, WILDCARD = "allow", "block", "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches long hexadecimal IDs (with or without dashes) and numbers.
_VARIABLE_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for inferring and rejecting path templates.

    A segment becomes a wildcard if it occurs in fewer than ``min_pages`` pages under the same parent template.
    Sibling branches with at least ``min_labels`` labels are merged if their bad-page rate is within ``max_z`` standard
    errors of the pooled rate of the siblings in the same bucket (good, mixed or bad). Tree depth is not limited.

    Purity is a template's bad-page rate, smoothed with ``prior_weight`` pseudo-counts at the global rate (capped at
    0.5). A template is rejected when its purity reaches ``reject_purity``, so the prior alone never rejects one.
    """

    min_pages: int = 3
    min_labels: int = 3
    max_z: float = 2.0
    prior_weight: float = 4.0
    reject_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row.

    The longest matching rule determines the verdict, with ties going to the first. Unmatched pages are blocked if
    their template is rejected. Labels come from the matching rule, falling back to ``is_bad``; null means unlabelled.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. URLs that are null or lack
    ``://`` are grouped under an empty host and path. Duplicate rows and rows with a null ID are all counted and
    returned. Other columns are ignored. A host's rows are never collected into a single task.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    label = (F.lit(None) if is_bad is None else is_bad).cast("boolean")
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), label.alias("is_bad")
    )
    with_rules = parsed.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "shape": F.regexp_replace("path", _VARIABLE_PATTERN, WILDCARD),
        }
    )
    with_rules = materialize(
        with_rules.withColumn(
            "is_bad", F.coalesce(F.col("fit.verdict") == BLOCK, "is_bad")
        )
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    scored = skew_join(
        with_rules, _infer_path_templates(with_rules, settings), ["host", "shape"]
    )
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def is_junk_page(
    html: Column, min_characters: int = 200, max_symbol_ratio: float = 0.05
) -> Column:
    """Return a weak label that flags pages with too little visible text or too many symbols. Null for null HTML."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;", ""
    )
    symbol_count = F.regexp_count(visible_text, F.lit(r"[#*$%&|<>]"))
    char_count = F.length(F.replace(visible_text, F.lit(" ")))
    return (char_count < min_characters) | (
        symbol_count > max_symbol_ratio * char_count
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    path = F.col("path")
    candidates = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        candidates.append(F.when(is_match, result))
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _infer_path_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``template`` and ``purity`` for each ``host`` and ``shape`` (a path with numbers and IDs masked)."""
    counts = (
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    # Paths start with a slash, so drop the empty first element of the split.
    initial_columns = {
        "segments": _drop_leading_segments(F.split("shape", "/"), 1),
        "template": F.lit(""),
    }
    shapes = materialize(
        pages.groupBy("host", "shape").agg(*counts).withColumns(initial_columns)
    )
    total_labelled, total_bad = shapes.agg(F.sum("labelled"), F.sum("bad")).first()
    is_complete = F.size("segments") == 0
    completed = [shapes.where(is_complete)]
    while not (pending := shapes.where(~is_complete)).isEmpty():
        shapes = materialize(
            _extend_templates(
                materialize(_skip_common_prefix(pending, settings)), settings
            )
        )
        completed.append(shapes.where(is_complete))
    shapes = union_all(completed)
    prior = min(total_bad / total_labelled, 0.5) if total_labelled else 0.0
    purity = (F.sum("bad") + prior * settings.prior_weight) / (
        F.sum("labelled") + settings.prior_weight
    )
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return skew_join(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _drop_leading_segments(segments: Column, count: Column | int) -> Column:
    return F.slice(segments, count + 1, F.size(segments))


def _skip_common_prefix(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume non-branching levels in one step, to avoid one pass per segment on long paths.

    Extends each template with the common prefix of its shapes' remaining segments. If the template has too few
    pages, all remaining segments become wildcards instead.
    """
    segments = F.col("segments")
    node_keys = ["host", "template"]
    segment_matches = F.zip_with(
        F.min(segments), F.max(segments), lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(segment_matches, False), False).cast("int") - 1
    )
    nodes = shapes.groupBy(*node_keys).agg(
        (F.sum("pages") < settings.min_pages).alias("rare"),
        prefix_length.alias("common"),
    )
    wildcards = F.array_repeat(F.lit(WILDCARD), F.size(segments))
    next_segments = F.when(F.col("rare"), wildcards).otherwise(
        F.slice(segments, 1, F.col("common"))
    )
    updates = {
        "template": F.concat_ws("/", "template", next_segments),
        "segments": _drop_leading_segments(segments, F.size(next_segments)),
    }
    return (
        skew_join(shapes, nodes, node_keys).withColumns(updates).drop("rare", "common")
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by one level: the literal segment, a wildcard, or the name of its merged sibling group."""
    segment, page_count, label_count, bad_count = map(
        F.col, ("segment", *_COUNT_COLUMNS)
    )
    shapes = shapes.withColumns(
        {
            "segment": F.get("segments", 0),
            "segments": _drop_leading_segments(F.col("segments"), 1),
        }
    )
    pending = shapes.where(segment.isNotNull())
    branch_keys = ["host", "template", "segment"]
    branches = pending.groupBy(*branch_keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    has_min_support = (page_count >= settings.min_pages) & (
        label_count >= max(settings.min_labels, 1)
    )
    branches = branches.withColumn(
        "leaning", F.round(F.try_divide(2 * bad_count, label_count))
    )

    sibling_keys = ["host", "template", "leaning"]
    pool_name = F.when(
        F.count("*") > 1, F.format_string("{%s..%s}", F.min(segment), F.max(segment))
    )
    bad_rate = F.sum(bad_count) / F.sum(label_count)
    pools = (
        branches.where(has_min_support)
        .groupBy(*sibling_keys)
        .agg(pool_name.alias("pool"), bad_rate.alias("share"))
    )
    expected_bad = label_count * F.col("share")
    is_similar = F.abs(bad_count - expected_bad) <= settings.max_z * F.sqrt(
        expected_bad * (1 - F.col("share"))
    )
    merged_name = F.when(has_min_support & is_similar, F.col("pool"))
    next_segment = F.when(page_count < settings.min_pages, WILDCARD).otherwise(
        F.coalesce(merged_name, segment)
    )
    segment_lookup = skew_join(branches, pools, sibling_keys, "left").select(
        *branch_keys, next_segment.alias("step")
    )

    extended = skew_join(pending, segment_lookup, branch_keys).withColumn(
        "template", F.concat("template", F.lit("/"), "step")
    )
    return (
        extended.drop("step")
        .unionByName(shapes.where(segment.isNull()))
        .drop("segment")
    )
