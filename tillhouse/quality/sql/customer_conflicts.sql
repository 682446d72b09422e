SELECT customer_id, row_count, concat_ws(',', *COLUMNS(* EXCLUDE (customer_id, row_count)))
    AS conflicts
FROM (
    SELECT customer_id, count(*) AS row_count,
        if(
            count(DISTINCT [COLUMNS(* EXCLUDE (customer_id))]) > 1,
            first(alias(COLUMNS(* EXCLUDE (customer_id)))),
            NULL
        )
    FROM accounts GROUP BY customer_id
)
WHERE conflicts != ''
