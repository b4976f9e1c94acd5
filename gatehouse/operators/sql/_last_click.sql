-- uses: decode_web_purchases
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY report_date DESC NULLS LAST, source DESC NULLS LAST, medium DESC NULLS LAST, campaign DESC NULLS LAST,
      default_channel_group DESC NULLS LAST, device_category DESC NULLS LAST, country DESC NULLS LAST,
      city DESC NULLS LAST, items_purchased DESC NULLS LAST, purchase_revenue DESC NULLS LAST
  ) AS rn
  FROM decode_web_purchases
) WHERE rn = 1
