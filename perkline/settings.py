"""Business parameters of the reports.

The reports never hard-code channel names, plan names or the report date; they
take a ``ReportSettings``.  ``DEPLOYMENT`` holds the values the production
refresh runs with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ReportSettings:
    # Report date: the last day a snapshot covers, and the cut-off of
    # "as of today" logic.  Fixed, so a rerun gives the same tables.
    as_of: dt.date = dt.date(2024, 12, 15)
    # First day of the daily measurements of the sources.
    monitored_from: dt.date = dt.date(2022, 1, 1)
    # The partner channel that the partner and finance reports are about.
    partner_channel: str = "MERIDIAN"
    # The same partner as it appears in the API call log.
    partner_api_channel: str = "MRD"
    # The app channel whose voucher rows report the user's brand instead.
    brand_channel: str = "org.kestrel.app"
    # Test plans left out of the retry funnel.
    excluded_plans: tuple[str, ...] = ("Sandbox Rewards", "Pilot Perks")
    # Days without a purchase before a user counts as inactive or dormant.
    inactivity_days: int = 30
    # The day on which buyers are scored for their risk to stop, and the days without a purchase that count as stopping.
    lapse_as_of: dt.date = dt.date(2024, 9, 15)
    lapse_days: int = 90
    # The currency in which account profiles sum the spend.
    profile_currency: str = "GBP"
    # Instant used by the point-in-time card ownership report.
    ownership_instant: dt.datetime = field(
        default_factory=lambda: dt.datetime(2024, 6, 30, 12, 0, 0)
    )

    def with_(self, **changes) -> "ReportSettings":
        return replace(self, **changes)


DEPLOYMENT = ReportSettings()
