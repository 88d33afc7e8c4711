-- uses: dm_month_profit_by_name
FROM dm_month_profit_by_name
