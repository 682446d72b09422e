WITH known AS (
    SELECT ['id', 'gender', 'masterCategory', 'subCategory', 'articleType', 'baseColour',
        'season', 'year', 'usage', 'productDisplayName'] AS names
),
layouts AS (SELECT *, (SELECT names FROM known) AS names FROM feed_lines WHERE line_no = 1)
SELECT header.file_name,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN header.fields IF name != '' AND NOT list_contains(names, name)]
    )), ','), '') AS added_columns,
    coalesce(array_to_string(list_sort(
        [name FOR name IN names IF NOT list_contains(header.fields, name)]
    ), ','), '') AS missing_columns,
    count(record.line_no) AS data_lines,
    count(*) FILTER (len(record.fields) < len(header.fields)) AS short_lines,
    count(*) FILTER (len(record.fields) > len(header.fields)) AS long_lines
FROM layouts AS header
LEFT JOIN feed_lines AS record ON record.file_name = header.file_name AND record.line_no != 1
GROUP BY header.file_name, header.fields, names
