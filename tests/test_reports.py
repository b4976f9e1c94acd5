"""Morning report and daily series semantics on small made-up fact rows."""

from __future__ import annotations

from datetime import date

import pytest

from gatehouse.operators import revenue
from tests.builders import frame

FACT = (
    "ticket_id string, transaction_id string, purchase_date date, checkin_date date, is_complimentary boolean, "
    "gross_price double, net_price double, event_name string, channel_group string, ticket_category string, "
    "was_redeemed boolean, event_date date"
)
AS_OF = date(2026, 11, 16)


def row(tid, pd, paid=True, gross=30.0, net=24.0, **kw):
    base = {"ticket_id": tid, "transaction_id": f"x{tid}", "purchase_date": pd, "is_complimentary": not paid,
            "gross_price": gross if paid else 0.0, "net_price": net if paid else 0.0, "event_name": "Show",
            "channel_group": "Web Sales", "ticket_category": "adult", "was_redeemed": False}
    base.update(kw)
    return base


def test_iso_week_keys(spark):
    combined = frame(spark, "activity_date date, tickets_sold bigint, orders bigint, gross_revenue double, "
                            "net_revenue double, total_checkins bigint, budgeted_tickets_sold bigint, "
                            "budgeted_redemptions bigint, budgeted_net_revenue double, event_tickets bigint, "
                            "event_paid bigint, event_redeemed bigint, event_redemption_rate double",
                     [{"activity_date": "2027-01-01"}])
    r = revenue.yoy_weekly_comparison(combined).first()
    assert (r.iso_year, r.iso_week, r.weekday, r.day_name, r.sort_key) == (2026, 53, 6, "Friday", 536)


def test_redemption_vs_sales_zero_fills_and_handles_an_empty_range(spark):
    fact = frame(spark, FACT, [row("a", "2026-10-02", checkin_date="2026-10-03", was_redeemed=True)])
    out = {r.day: r for r in revenue.redemption_vs_sales(fact, date(2026, 10, 1), date(2026, 10, 3)).collect()}
    assert [out[d].tickets_sold for d in sorted(out)] == [0, 1, 0]
    assert out[date(2026, 10, 3)].surplus == 1
    assert revenue.redemption_vs_sales(fact, date(2026, 10, 5), date(2026, 10, 1)).count() == 0


def test_trailing_averages_count_missing_days_as_zero(spark):
    combined = frame(spark, "activity_date date, tickets_sold bigint, net_revenue double, total_checkins bigint",
                     [{"activity_date": "2026-01-01", "tickets_sold": 7, "net_revenue": 70.0, "total_checkins": 14},
                      {"activity_date": "2026-01-08", "tickets_sold": 14, "net_revenue": None, "total_checkins": None}])
    out = {r.activity_date: r for r in revenue.trailing_7day_averages(combined).collect()}
    assert out[date(2026, 1, 1)].tickets_7d_avg == 1.0 and out[date(2026, 1, 1)].net_7d_avg == 10.0
    assert out[date(2026, 1, 8)].tickets_7d_avg == 2.0 and out[date(2026, 1, 8)].checkins_7d_avg == 0.0
