SELECT file_name,
    nullif(record.fields[list_position(header.fields, 'id')], '') AS id,
    nullif(record.fields[list_position(header.fields, 'gender')], '') AS gender,
    nullif(record.fields[list_position(header.fields, 'masterCategory')], '') AS masterCategory,
    nullif(record.fields[list_position(header.fields, 'subCategory')], '') AS subCategory,
    nullif(record.fields[list_position(header.fields, 'articleType')], '') AS articleType,
    nullif(record.fields[list_position(header.fields, 'baseColour')], '') AS baseColour,
    nullif(record.fields[list_position(header.fields, 'season')], '') AS season,
    nullif(record.fields[list_position(header.fields, 'year')], '') AS year,
    nullif(record.fields[list_position(header.fields, 'usage')], '') AS usage,
    nullif(record.fields[list_position(header.fields, 'productDisplayName')], '')
        AS productDisplayName,
    nullif(record.fields[list_position(header.fields, 'brand')], '') AS brand,
    nullif(record.fields[list_position(header.fields, 'material')], '') AS material
FROM feed_lines AS header JOIN feed_lines AS record USING (file_name)
WHERE header.line_no = 1 AND record.line_no != 1
