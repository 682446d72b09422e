SELECT *, first(label) OVER (
    PARTITION BY column_name, stem ORDER BY row_count DESC, label
) AS suggested_label
FROM (
    SELECT column_name, label,
        regexp_replace(regexp_replace(
            translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ ''-]', '', 'g'
        ), 's$', '') AS stem,
        count(*) AS row_count
    FROM raw_product
    UNPIVOT (label FOR column_name IN (masterCategory, subCategory, articleType, baseColour, usage))
    GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY column_name, stem) > 1
