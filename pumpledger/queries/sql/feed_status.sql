WITH best AS (
    SELECT retailer, target_date, http_status, CASE WHEN reason IS NULL THEN body END AS document
    FROM judged_responses
    QUALIFY row_number() OVER (
        PARTITION BY retailer, target_date ORDER BY reason IS NULL DESC, fetched_at DESC, response_id DESC) = 1),
judged AS (
    SELECT *, coalesce(json_array_length(document -> [k FOR k IN json_keys(document) IF lower(k) = 'stations'][1]), 0)
              = 0 AS failed
    FROM best),
fetches AS (
    SELECT retailer, count(*) AS days_fetched, count(*) FILTER (failed) AS days_failed, max(target_date) AS last_fetch,
           last(failed ORDER BY target_date) AS failed, last(http_status ORDER BY target_date) AS last_status
    FROM judged
    GROUP BY retailer),
loads AS (SELECT retailer_brand AS retailer, max(extraction_date) AS last_loaded_day FROM stage_prices GROUP BY ALL)
SELECT retailer,
       CASE WHEN is_active IS NULL THEN 'unconfigured'
            WHEN NOT is_active THEN 'paused'
            WHEN last_status IN (401, 403) THEN 'blocked'
            WHEN failed THEN 'failing'
            WHEN max(greatest(last_loaded_day, last_fetch)) OVER () - last_loaded_day <= 3 THEN 'healthy'
            ELSE 'silent' END AS status,
       coalesce(days_fetched, 0) AS days_fetched, coalesce(days_failed, 0) AS days_failed, last_loaded_day
FROM retailers FULL JOIN fetches USING (retailer) FULL JOIN loads USING (retailer)
