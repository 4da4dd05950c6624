"""Configurable business rules for interpreting an organization's HR data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

# The end of the last reporting year. Jobs default to a fixed date so that reruns are reproducible.
REPORT_DATE = date(2025, 12, 31)


class ServiceLine(NamedTuple):
    """A business segment and its inclusive range of department codes, compared as strings."""

    first_deptid: str
    last_deptid: str
    name: str


# Job family codes for nurses and for all patient-care staff.
NURSING_FAMILIES = ("NRS", "NURS", "NURSING")
CLINICAL_FAMILIES = (
    "NRS",
    "NURS",
    "NURSING",
    "THR",
    "THER",
    "THERAPY",
    "AID",
    "AIDE",
    "CLIN",
    "CLINICAL",
)

# Department ranges for the service lines of a home-care employer.
SERVICE_LINES = (
    ServiceLine("100", "199", "Home Health"),
    ServiceLine("200", "299", "Hospice"),
    ServiceLine("300", "399", "Pharmacy"),
)


@dataclass(frozen=True)
class Rules:
    """Business rules that parameterize the views and all downstream metrics and reports.

    Attributes:
        clinical_families: job families classified as 'Clinical'.
        service_lines: ordered department ranges; the first match determines the service line.
        other_service_line: the fallback service line for departments outside every range.
        pay_periods: number of benefit deductions per year.
        undated_band: age or tenure band to use when the date is missing; None means the top band.
        enrolled_only: whether the benefits view excludes waived and terminated elections.
        effective_dated: whether the roster selects the rows effective on its as-of date. If False, it joins
            every history row with effseq 0, matching legacy reports that predate effective dating.
    """

    clinical_families: tuple[str, ...] = CLINICAL_FAMILIES
    service_lines: tuple[ServiceLine, ...] = SERVICE_LINES
    other_service_line: str = "Corporate"
    pay_periods: int = 26
    undated_band: str | None = None
    enrolled_only: bool = True
    effective_dated: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "clinical_families", tuple(self.clinical_families))
        object.__setattr__(
            self,
            "service_lines",
            tuple(ServiceLine(*line) for line in self.service_lines),
        )

    @property
    def service_line_names(self) -> list[str]:
        """The distinct service line names, including the fallback."""
        return list(
            dict.fromkeys(
                [*(name for _, _, name in self.service_lines), self.other_service_line]
            )
        )


DEFAULT_RULES = Rules()

# Reproduces reports that ignore effective dates and have no service lines configured.
LITERAL_RULES = Rules(
    effective_dated=False, service_lines=(), other_service_line="Unassigned"
)
