-- The labels that stand for another event type.
FROM (VALUES
    ('STOCK_SPLIT', 'SPLIT'), ('액면분할', 'SPLIT'),
    ('STOCK_CONSOLIDATION', 'REVERSE_SPLIT'), ('액면병합', 'REVERSE_SPLIT'),
    ('무상증자', 'BONUS_ISSUE'),
    ('유상증자', 'RIGHTS_ISSUE'),
    ('CASH_DIVIDEND', 'DIVIDEND_CASH'), ('DIVIDEND', 'DIVIDEND_CASH'), ('현금배당', 'DIVIDEND_CASH'),
    ('STOCK_DIVIDEND', 'DIVIDEND_STOCK'), ('주식배당', 'DIVIDEND_STOCK')
) AS aliases (spelling, meaning)
