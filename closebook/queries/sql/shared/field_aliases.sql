-- Each API's fields with their kind, whether they are required, and their aliases in order of priority.
SELECT api_name, kind, required, split_part(names, '/', 1) AS field,
    unnest(string_split(names, '/')) AS json_key, generate_subscripts(string_split(names, '/'), 1) AS priority
FROM (
    SELECT unnest(string_split(apis, ' ')) AS api_name, kind, required, names
    FROM (VALUES
        ('daily_price index_daily calendar_range', 'date', true, 'trade_date/date/trd_dd'),
        ('daily_price index_daily', 'number', true, 'open/open_price'),
        ('daily_price index_daily', 'number', true, 'high/high_price'),
        ('daily_price index_daily', 'number', true, 'low/low_price'),
        ('daily_price index_daily', 'number', true, 'close/close_price'),
        ('daily_price index_daily', 'number', false, 'turnover/trd_value'),
        ('daily_price instrument_master', 'text', true, 'market_code/market/mrkt'),
        ('daily_price', 'text', true, 'symbol/ticker/isu_cd'),
        ('daily_price', 'integer', true, 'volume/vol'),
        ('daily_price', 'number', false, 'market_cap/mkt_cap'),
        ('daily_price', 'integer', false, 'shares_outstanding/listed_shares'),
        ('daily_price', 'text', false, 'asset_type/asset'),
        ('instrument_master', 'text', true, 'symbol/ticker/isu_cd/short_code'),
        ('instrument_master', 'text', true, 'name_kr/name/kor_name/itms_nm'),
        ('instrument_master', 'text', true, 'asset_type/asset/instrument_type'),
        ('instrument_master', 'text', true, 'listing_status/status'),
        ('instrument_master', 'flag', true, 'is_tradable/tradable/trade_flag'),
        ('instrument_master', 'date', false, 'listing_date/list_date'),
        ('instrument_master', 'date', false, 'delisting_date/delist_date'),
        ('instrument_master', 'flag', false, 'is_etf/etf_flag'),
        ('instrument_master', 'text', false, 'underlying_index'),
        ('instrument_master', 'text', false, 'etf_category/category'),
        ('instrument_master', 'text', false, 'leverage_type'),
        ('instrument_master', 'text', false, 'management_company/manager'),
        ('instrument_master', 'number', false, 'expense_ratio'),
        ('corporate_actions', 'text', true, 'symbol/ticker/stock_code/stck_cd'),
        ('corporate_actions', 'text', true, 'event_type/action_type/report_nm/report_name'),
        ('corporate_actions', 'date', false, 'announce_date/disclosure_date/rcept_dt'),
        ('corporate_actions', 'date', false, 'ex_date/ex_dividend_date/bas_dt'),
        ('corporate_actions', 'date', false, 'effective_date/payment_date/stlm_dt'),
        ('corporate_actions', 'number', false, 'ratio_value/ratio/stock_ratio/split_ratio'),
        ('corporate_actions', 'number', false, 'cash_value/amount/cash_amt/div_amt'),
        ('index_daily', 'text', true, 'index_code/idx_cd/code'),
        ('index_daily', 'text', true, 'index_name/name/idx_nm'),
        ('index_daily', 'text', true, 'index_family/family/idx_family'),
        ('index_daily', 'integer', false, 'volume/vol'),
        ('calendar_range', 'flag', true, 'is_open/open_flag'),
        ('calendar_range', 'text', false, 'market_scope/market'),
        ('calendar_range', 'time', false, 'open_time/market_open'),
        ('calendar_range', 'time', false, 'close_time/market_close'),
        ('calendar_range', 'flag', false, 'is_half_day/half_day'),
        ('calendar_range', 'date', false, 'prev_trade_date/prev_open_date'),
        ('calendar_range', 'date', false, 'next_trade_date/next_open_date')
    ) AS fields (apis, kind, required, names)
)
