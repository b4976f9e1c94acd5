"""The ordered pricing, partner, channel-group and cash-state rules, one case per rule."""

from __future__ import annotations

import pytest

from gatehouse.operators import tickets
from tests.builders import partner, table, ticket, ticket_type, transaction


def priced(spark, ticket_rows, types=None, partners=None, txs=None):
    return {
        r["ticket_id"]: r.asDict()
        for r in tickets.price_and_classify_tickets(
            table(spark, "raw_tickets", ticket_rows),
            table(spark, "raw_transactions", txs or [transaction()]),
            table(spark, "ticket_types", types if types is not None else [ticket_type()]),
            table(spark, "partners", partners if partners is not None else [partner()]),
        ).collect()
    }


def test_gross_comes_from_the_type_and_falls_back_to_the_paid_price(spark):
    out = priced(spark, [ticket(ticket_id="a"), ticket(ticket_id="b", ticket_type_id="unknown", real_price=19.0)],
                 types=[ticket_type(base_price=30.0)])
    assert out["a"]["gross_price"] == 30.0
    assert out["b"]["gross_price"] == 19.0


def test_inactive_type_is_ignored(spark):
    out = priced(spark, [ticket(real_price=21.0)], types=[ticket_type(base_price=30.0, is_active=False)])
    assert out["t1"]["gross_price"] == 21.0


@pytest.mark.parametrize(
    "gross,mult_adult,mult_other,category,expected",
    [(26.0, 1.0, 0.7, "adult", 26.0), (50.0, 0.8, 0.7, "child", 35.0), (26.0, 0.8, 0.7, "adult", 20.8),
     (0.0, 0.8, 0.7, "adult", 0.0), (40.0, None, None, "adult", 40.0)],
)
def test_partner_net_uses_the_category_multiplier(spark, gross, mult_adult, mult_other, category, expected):
    out = priced(
        spark,
        [ticket(sales_channel_id="sch_p1", real_price=gross)],
        types=[ticket_type(base_price=gross, ticket_category=category)],
        partners=[partner(net_multiplier_adult=mult_adult, net_multiplier_other=mult_other)],
    )
    assert out["t1"]["net_price"] == pytest.approx(expected)
    assert out["t1"]["partner_name"] == "Partner One"
    assert out["t1"]["partner_type"] == "ota"
    assert out["t1"]["channel_group"] == ("Comp" if gross == 0 else "OTA")


def test_repriced_own_channel_sale_is_an_unattributed_partner(spark):
    out = priced(spark, [ticket(undershop_id="us_1", real_price=20.0)], types=[ticket_type(base_price=26.0)],
                 partners=[])
    row = out["t1"]
    assert (row["partner_name"], row["partner_type"]) == ("Unattributed Partner", "unattributed")
    assert row["net_price"] == 20.0
    assert row["channel_group"] == "Unattributed Partner"


@pytest.mark.parametrize("real,base,repriced", [(26.01, 26.0, True), (49.01, 49.0, False), (26.0, 26.0, False)])
def test_the_price_tolerance_is_tested_in_doubles(spark, real, base, repriced):
    out = priced(spark, [ticket(undershop_id="us_1", real_price=real)], types=[ticket_type(base_price=base)],
                 partners=[])
    assert (out["t1"]["partner_type"] == "unattributed") is repriced


def test_unmapped_channel_without_reprice_is_unknown(spark):
    out = priced(spark, [ticket(sales_channel_id="sch_zz")], partners=[])
    assert out["t1"]["partner_name"] is None
    assert out["t1"]["partner_type"] == "unknown"
    assert out["t1"]["channel_group"] == "Other"


def test_comp_flag_is_null_when_gross_is_null(spark):
    out = priced(spark, [ticket(ticket_type_id="none", real_price=None)], partners=[])
    assert out["t1"]["is_complimentary"] is None
    assert out["t1"]["gross_price"] is None


@pytest.mark.parametrize(
    "channel,name,partner_type,expected",
    [
        ("sch-pos", "Adult", None, "Retail / Box Office"),
        ("sch-kiosk", "Annual Pass", None, "Retail / Box Office"),
        ("sch_p1", "Annual Pass", "ota", "OTA"),
        ("sch-web", "Annual Pass", None, "Passes"),
        ("sch-web", "Gift Card", None, "Vouchers"),
        ("sch-internal-booking", "Voucher", None, "Vouchers"),
        ("sch-internal-booking", "Adult", None, "Groups"),
        ("sch-web", "Adult", None, "Web Sales"),
        (None, "Adult", None, "Other"),
    ],
)
def test_channel_group_first_match_wins(spark, channel, name, partner_type, expected):
    partners = [partner(sales_channel_id="sch_p1", partner_type=partner_type)] if partner_type else []
    out = priced(spark, [ticket(sales_channel_id=channel, ticket_type_id="none", ticket_name=name, real_price=10.0)],
                 partners=partners)
    assert out["t1"]["channel_group"] == expected


@pytest.mark.parametrize(
    "status,gross,expected",
    [("REFUND", 10.0, "refund"), ("POS-CANCELED", 10.0, "refund"), ("DISPUTE", 10.0, "dispute"),
     ("AWAITING", 10.0, "pending"), (None, 0.0, "comp"), ("EXTERNAL", 0.0, "partner_settlement"),
     ("RECEIVED", 10.0, "collected"), (None, 10.0, "collected")],
)
def test_cashflow_status(spark, status, gross, expected):
    out = priced(spark, [ticket(ticket_type_id="none", real_price=gross)],
                 txs=[transaction(payment_status=status)], partners=[])
    assert out["t1"]["cashflow_status"] == expected


def test_ticket_without_order_has_null_payment_and_counts_as_comp_when_free(spark):
    out = priced(spark, [ticket(transaction_id="missing", ticket_type_id="none", real_price=0.0)], partners=[])
    assert out["t1"]["cashflow_status"] == "comp"
