SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market_code ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT market_code, trade_date, count(*) FILTER (move > 0) AS advancers, count(*) FILTER (move < 0) AS decliners,
        count(*) FILTER (move = 0) AS unchanged,
        coalesce(sum(turnover) FILTER (move > 0), 0) / nullif(sum(turnover), 0) AS advancing_turnover_share
    FROM (SELECT *, round(daily_return, 9) AS move FROM priced_bars WHERE priced_no > 1)
    GROUP BY ALL
)
