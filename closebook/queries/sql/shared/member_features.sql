-- The core features of the universe's members.
SELECT snapshot_date, member.instrument_id, symbol, bar_no, member.adj_close,
    ret_5d, ret_20d, ret_60d, vol_20d, adv_20d, breakout_20d
FROM universe_rows AS member
JOIN bar_features AS bar ON bar.instrument_id = member.instrument_id AND trade_date = snapshot_date
WHERE included_flag
