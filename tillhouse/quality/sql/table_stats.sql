WITH cells AS (
    SELECT 'customer' AS table_name, *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM accounts)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM products)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM lines)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    WHERE column_name != 'order_no'
),
typed AS (
    SELECT *,
        if(cell.type IN ('INTEGER', 'BIGINT', 'DOUBLE'), cell.text, NULL)::DOUBLE AS number,
        if(cell.type IN ('DATE', 'TIMESTAMP'), cell.text, NULL)::TIMESTAMP AS moment,
        if(cell.type = 'VARCHAR', cell.text, NULL) AS words
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time,
    min(words) AS min_text, max(words) AS max_text
FROM typed GROUP BY ALL
