SELECT file_path, retailer, feed_date, reason FROM opened_files WHERE reason IS NOT NULL
