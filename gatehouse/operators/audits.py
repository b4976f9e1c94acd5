"""Data audits over whole tables: pricing, channels, shops and event offers.

These answer questions the venue's staff asked of samples by hand (do shops
reprice, which channel ids are unknown, which ticket types vary in price), as
aggregates over every current row.  Hot groups (the walk-in channel may hold a
large share of all tickets) are combined map-side before any shuffle, and the
"first n" samples keep at most n rows per group in every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import DEFAULT_RULES, VenueRules
from gatehouse.functions.categories import seed_category, webhook_category
from gatehouse.functions.expressions import money, money_mean, safe_div

DIRECT = "DIRECT"
NO_SHOP = "(none)"


def price_variance(latest: DataFrame) -> DataFrame:
    """Ticket types sold at more than one real price through more than one shop.

    A missing shop counts as one shop, shown as ``DIRECT``.
    """
    per_shop = (
        latest.filter(F.col("ticket_type_id").isNotNull())
        .groupBy("ticket_type_id", "undershop_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.collect_set("real_price").alias("prices"))
    )
    per_type = per_shop.groupBy("ticket_type_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("prices")))).alias("prices"),
        F.count(F.lit(1)).alias("shop_count"),
        F.sort_array(
            F.collect_list(
                F.struct(F.coalesce(F.col("undershop_id"), F.lit(DIRECT)).alias("shop"), F.col("tickets"))
            )
        ).alias("shop_counts"),
    )
    return per_type.filter((F.size("prices") > 1) & (F.col("shop_count") > 1))


def _shop_means(rows: DataFrame, source: str) -> DataFrame:
    mean_real = money_mean("real_price")
    mean_regular = money_mean("regular_price")
    return rows.groupBy(F.coalesce(F.col("undershop_id"), F.lit(DIRECT)).alias("shop")).agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        mean_real.alias("mean_real"),
        mean_regular.alias("mean_regular"),
        F.when(mean_regular > 0, (mean_regular - mean_real) * 100 / mean_regular).otherwise(F.lit(0.0)).alias(
            "discount_pct"
        ),
    )


def shop_price_summary(latest_tickets: DataFrame, latest_transactions: DataFrame) -> DataFrame:
    """Per storefront (NULL is ``DIRECT``), for tickets and orders: mean real and regular price."""
    cols = ["source", "shop", "rows", "mean_real", "mean_regular", "discount_pct"]
    return _shop_means(latest_tickets, "tickets").select(cols).unionByName(
        _shop_means(latest_transactions, "transactions").select(cols)
    )


LINE_ITEM = "array<struct<_id: string, price: double, netPrice: double>>"


def line_item_price_gaps(latest_transactions: DataFrame, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Order line items per shop: price minus net price, and how many differ."""
    items = latest_transactions.select(
        F.coalesce(F.col("undershop_id"), F.lit(DIRECT)).alias("shop"),
        F.explode(F.from_json("tickets_json", LINE_ITEM)).alias("item"),
    )
    gap = F.col("item.price") - F.col("item.netPrice")
    return items.groupBy("shop").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.abs(gap) > rules.price_tolerance).alias("differing"),
        money_mean(gap).alias("mean_gap"),
        money_mean(F.when(F.col("item.price") > 0, gap * 100 / F.col("item.price"))).alias("mean_gap_pct"),
    )


def pricing_diagnosis(latest: DataFrame) -> DataFrame:
    """One verdict: do real prices differ from regular prices in direct or shop sales?"""
    direct = F.col("undershop_id").isNull()
    same = F.col("real_price") == F.col("regular_price")
    totals = latest.agg(
        F.count_if(direct).alias("direct_tickets"),
        F.count_if(~direct).alias("shop_tickets"),
        F.count_if(direct & same).alias("_ds"),
        F.count_if(~direct & same).alias("_ss"),
    )
    d = safe_div("_ds", "direct_tickets")
    s = safe_div("_ss", "shop_tickets")
    d_all = d.isNull() | (d == 1.0)
    s_all = s.isNull() | (s == 1.0)
    verdict = (
        F.when(d_all & s_all, F.lit("none differ"))
        .when(d_all, F.lit("only shops differ"))
        .otherwise(F.lit("direct differs"))
    )
    return totals.select(
        "direct_tickets", "shop_tickets", d.alias("direct_same_share"), s.alias("shop_same_share"), verdict.alias("verdict")
    )


def first_n(rows: DataFrame, keys: list, order: list, n: int) -> DataFrame:
    """The first ``n`` rows per group by ``order``, numbered from 1 in ``rank``.

    Planned as a window group limit: every map task keeps at most ``n`` rows per
    group before the shuffle, so a hot group costs no more than a small one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def sample_per_group(latest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest-created tickets per channel (NULL is its own group)."""
    return first_n(latest, ["sales_channel_id"], [F.col("created_at"), F.col("ticket_id")], n).select(
        "sales_channel_id", F.col("rank").cast("int").alias("rank"), "ticket_id", "undershop_id", "real_price",
        "created_at",
    )


def channel_shop_matrix(latest: DataFrame, samples: int = 5) -> DataFrame:
    """Tickets per (channel, shop) with channel totals and the first sample prices."""
    rows = latest.select(
        "sales_channel_id", F.coalesce(F.col("undershop_id"), F.lit(NO_SHOP)).alias("shop"),
        "created_at", "ticket_id", "real_price",
    )
    counts = rows.groupBy("sales_channel_id", "shop").agg(F.count(F.lit(1)).alias("tickets"))
    firsts = first_n(rows, ["sales_channel_id", "shop"], [F.col("created_at"), F.col("ticket_id")], samples)
    sample = firsts.groupBy("sales_channel_id", "shop").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "real_price"))), lambda s: s["real_price"]
        ).alias("sample_prices")
    )
    channel_total = F.sum("tickets").over(Window.partitionBy("sales_channel_id"))
    # eqNullSafe keeps the NULL channel, which the report shows as its own row.
    joined = counts.join(
        sample,
        counts["sales_channel_id"].eqNullSafe(sample["sales_channel_id"]) & (counts["shop"] == sample["shop"]),
        "left",
    ).select(counts["sales_channel_id"], counts["shop"], "tickets", "sample_prices")
    return joined.select("sales_channel_id", "shop", "tickets", channel_total.alias("channel_total"), "sample_prices")


def hidden_partner_sales(matrix: DataFrame, rules: VenueRules = DEFAULT_RULES) -> DataFrame:
    """Shops under the web or internal-booking channel whose early prices look like partner rates."""
    known = F.filter("sample_prices", lambda x: x.isNotNull())
    avg = F.try_divide(F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x), F.size(known).cast("double"))
    return (
        matrix.filter(
            F.col("sales_channel_id").isin(rules.web_channel, rules.group_channel) & (F.col("shop") != NO_SHOP)
        )
        .select("sales_channel_id", "shop", "tickets", avg.alias("avg_sample_price"))
        .filter(F.col("avg_sample_price") < rules.hidden_partner_price)
    )


def missing_channel_report(latest: DataFrame) -> DataFrame:
    """Share of tickets with no sales channel, per shop they came through.

    All tickets are grouped in one pass (tickets with a channel form one extra
    group), so the total needs no second scan.
    """
    missing = F.col("sales_channel_id").isNull() | (F.col("sales_channel_id") == "")
    groups = latest.groupBy(
        F.when(missing, F.lit(True)).alias("_missing"),
        F.when(missing, F.coalesce(F.col("undershop_id"), F.lit(NO_SHOP))).alias("shop"),
    ).agg(F.count(F.lit(1)).alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy())
    return groups.select("_missing", "shop", "tickets", (F.col("tickets") / total).alias("share_of_all")).filter(
        F.col("_missing").isNotNull()
    ).drop("_missing")


def channel_frequencies(latest: DataFrame) -> DataFrame:
    """Ticket counts per non-empty channel id and per non-empty shop id."""
    ids = latest.select(
        F.explode(
            F.array(
                F.struct(F.lit("channel").alias("kind"), F.col("sales_channel_id").alias("id")),
                F.struct(F.lit("shop").alias("kind"), F.col("undershop_id").alias("id")),
            )
        ).alias("k")
    ).select("k.*")
    return (
        ids.filter(F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .orderBy(F.col("tickets").desc(), "kind", "id")
    )


def match_partner_ids(partners: DataFrame, latest: DataFrame) -> DataFrame:
    """Each partner id, with and without its ``sch_`` prefix, among seen channels and shops."""
    ids = partners.select("sales_channel_id").distinct()
    pid = F.col("sales_channel_id")
    candidates = ids.select(
        pid,
        F.explode(
            F.when(pid.startswith("sch_"), F.array(pid, F.substring(pid, 5, 1 << 20))).otherwise(F.array(pid))
        ).alias("candidate"),
    )
    as_channel = latest.groupBy(F.col("sales_channel_id").alias("candidate")).agg(F.count(F.lit(1)).alias("c"))
    as_shop = latest.groupBy(F.col("undershop_id").alias("candidate")).agg(F.count(F.lit(1)).alias("s"))
    joined = candidates.join(as_channel, "candidate", "left").join(as_shop, "candidate", "left")
    out = joined.groupBy("sales_channel_id").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("as_channel"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("as_shop"),
    )
    return out.withColumn(
        "status", F.when((F.col("as_channel") > 0) | (F.col("as_shop") > 0), "found").otherwise("not found")
    )


def offered_ticket_types(event_docs: DataFrame) -> DataFrame:
    """Every ticket-type element offered by an event document, with its position."""
    return event_docs.select(
        "event_id", "fetched_at", F.posexplode("ticket_types").alias("pos", "tt")
    ).select("event_id", "fetched_at", "pos", "tt.*")


def ticket_type_catalog(event_docs: DataFrame) -> DataFrame:
    """Per offered type id: first-seen name, price and event; events and occurrences."""
    first = F.min(F.struct("fetched_at", "event_id", "pos", "name", "price"))
    return (
        offered_ticket_types(event_docs)
        .filter(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("ticket_type_id"))
        .agg(first.alias("f"), F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("occurrences"))
        .select(
            "ticket_type_id",
            F.col("f.name").alias("first_name"),
            F.col("f.price").alias("first_price"),
            F.col("f.event_id").alias("first_event_id"),
            "events",
            "occurrences",
        )
    )


def base_price_conflicts(event_docs: DataFrame) -> DataFrame:
    """Ticket-type names (exact text) whose price differs between events."""
    return (
        offered_ticket_types(event_docs)
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("price")).alias("prices"), F.count_distinct("event_id").alias("events"))
        .filter(F.size("prices") > 1)
    )


def ticket_type_categories(ticket_types: DataFrame, event_docs: DataFrame) -> DataFrame:
    """Every distinct (name, price) categorised under both rule sets."""
    names = ticket_types.select("ticket_name", "base_price").unionByName(
        offered_ticket_types(event_docs).select(F.col("name").alias("ticket_name"), F.col("price").alias("base_price"))
    ).distinct()
    return names.select(
        "ticket_name",
        "base_price",
        webhook_category("ticket_name", "base_price").alias("webhook_category"),
        seed_category("ticket_name").alias("seed_category"),
    )


def dimension_key_check(partners, ticket_types, venue_events, event_docs) -> DataFrame:
    """Dimension keys that occur more than once, with how many of their rows are active."""

    def dupes(df: DataFrame, name: str, key: str, active) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(active).alias("active_rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(name).alias("dimension"), "key", "rows", "active_rows")
        )

    return (
        dupes(partners, "partners", "sales_channel_id", F.col("is_active"))
        .unionByName(dupes(ticket_types, "ticket_types", "ticket_type_id", F.col("is_active")))
        .unionByName(dupes(venue_events, "venue_events", "event_id", F.col("is_active")))
        .unionByName(dupes(event_docs, "event_docs", "event_id", F.lit(True)))
    )
