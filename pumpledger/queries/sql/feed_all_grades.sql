SELECT brand AS retailer, feed_date, entry_number, site_id, member.key AS grade,
       try_cast(trim(member.value ->> '$') AS DECIMAL(10, 3)) AS price,
       member.key IN ('E10', 'B7', 'E5', 'SDV') AS is_standard
FROM file_entries, json_each(entry, '$.prices') member
WHERE json_type(entry, '$.prices') = 'OBJECT' AND price > 0
