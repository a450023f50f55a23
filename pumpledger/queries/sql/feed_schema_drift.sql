WITH outer_fields AS (
    SELECT brand, feed_date, entry_number, member.key AS name, member.type, member.value
    FROM file_entries, json_each(entry) member
    WHERE json_type(entry) = 'OBJECT'),
fields AS (
    SELECT * EXCLUDE (value) FROM outer_fields
    UNION ALL
    SELECT brand, feed_date, entry_number, name || '.' || member.key, member.type
    FROM outer_fields o, json_each(o.value) member
    WHERE o.type = 'OBJECT')
SELECT brand AS retailer, name AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT (feed_date, entry_number)) AS entry_count, count(DISTINCT feed_date) AS file_count,
       min(feed_date) AS first_date, max(feed_date) AS last_date, max(feed_date) = max(latest) AS in_latest
FROM fields
JOIN (SELECT brand, max(feed_date) AS latest FROM file_entries GROUP BY brand) USING (brand)
GROUP BY ALL
