SELECT file_path, response_id, response_id IS NOT NULL AND landed_at IS NOT NULL AS replaced,
       strlen(coalesce(best.body, feed_files.body)) AS body_bytes
FROM (SELECT * FROM judged_responses
      WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, response_id DESC) = 1) best
FULL JOIN feed_files USING (file_path)
