"""A target's saved configuration: its table mapping and the as-of date and rules of its views.

Jobs that run against a target reuse this configuration, so only explicitly overridden settings change.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from enum import Enum

from pyspark.sql import SparkSession

from musterbook.rules import DEFAULT_RULES, REPORT_DATE, Rules
from musterbook.sources.mapping import Source, Tables, resolve_tables
from musterbook.sources.target import Target, TargetLike, open_target

_SETTINGS_VIEW = "view_settings"


class Kept(Enum):
    """Sentinel for a date or rules argument: use the target's published value, or the default if it has none."""

    AS_PUBLISHED = "as published"


AS_PUBLISHED = Kept.AS_PUBLISHED

# A date of None makes views use the current date at query time.
ViewDate = date | None | Kept
ViewRules = Rules | Kept


@dataclass(frozen=True)
class Setup:
    target: Target
    tables: Tables
    as_of: date | None = REPORT_DATE
    rules: Rules = DEFAULT_RULES

    def save_settings(self) -> None:
        settings = {
            "as_of": self.as_of and self.as_of.isoformat(),
            "rules": asdict(self.rules),
        }
        self.target.publish_note(
            _SETTINGS_VIEW, settings, "The date and the rules of the roster view"
        )


def open_setup(
    spark: SparkSession,
    source: Source,
    target: TargetLike,
    as_of: ViewDate = AS_PUBLISHED,
    rules: ViewRules = AS_PUBLISHED,
) -> Setup:
    """Load the target's saved setup, applying any ``as_of`` or ``rules`` override.

    Falls back to ``source`` if the target has no table mapping.
    """
    target = open_target(spark, target)
    saved_settings = target.note(_SETTINGS_VIEW) or {
        "as_of": REPORT_DATE.isoformat(),
        "rules": {},
    }
    if as_of is AS_PUBLISHED:
        as_of = saved_settings["as_of"] and date.fromisoformat(saved_settings["as_of"])
    if rules is AS_PUBLISHED:
        rules = Rules(**saved_settings["rules"])
    return Setup(target, resolve_tables(target, source), as_of, rules)
