-- uses: _last_click
SELECT transaction_id, report_date, source, medium, campaign, default_channel_group FROM _last_click
