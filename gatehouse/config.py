"""Business constants of the venue, gathered in one frozen object.

Operators never read the clock: report dates (``as_of``) are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class VenueRules:
    # Business day of the venue.
    zone: str = "America/New_York"
    # Channels the venue operates itself: web shop, internal booking, POS, kiosk.
    own_channels: tuple[str, ...] = ("sch-web", "sch-internal-booking", "sch-pos", "sch-kiosk")
    # Channels that count as walk-in retail.
    box_office_channels: tuple[str, ...] = ("sch-pos", "sch-kiosk")
    web_channel: str = "sch-web"
    group_channel: str = "sch-internal-booking"
    # A shop price further than this from the base price counts as repriced.
    price_tolerance: float = 0.01
    # A ticket checked in more often than this is a scanner issue.
    scan_alert_threshold: int = 5
    scan_lookback_days: int = 7
    # Tickets younger than this are not yet counted as no-shows.
    no_show_age_days: int = 7
    # The legacy system stopped selling on this day.
    legacy_cutover: date = date(2025, 7, 9)
    budget_year: int = 2026
    freshness_hours: float = 26.0
    # Price below which a shop's early sales look like partner rates.
    hidden_partner_price: float = 43.0


DEFAULT_RULES = VenueRules()
