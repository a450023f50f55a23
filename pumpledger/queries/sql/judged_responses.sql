-- Fetch attempts with the path that they would land at, and why they can't.
SELECT *, retailer || strftime(target_date, '/%Y_%m_%d.json') AS file_path,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'error_status'
            WHEN json_valid(body) IS NOT TRUE THEN 'not_json' END AS reason
FROM feed_responses
