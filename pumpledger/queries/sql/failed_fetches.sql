SELECT retailer, target_date, count(*) OVER feed AS attempts, http_status AS last_status, reason
FROM judged_responses
WINDOW feed AS (PARTITION BY file_path)
QUALIFY count(reason) OVER feed = attempts
    AND row_number() OVER (feed ORDER BY fetched_at DESC, response_id DESC) = 1
