SELECT site_id,
       CAST(COUNT(*) FILTER (WHERE time_parse_failed) AS BIGINT) AS failed_times,
       CAST(COUNT(*) FILTER (WHERE raw_time IS NULL) AS BIGINT) AS missing_times,
       CAST(COUNT(*) FILTER (WHERE item_desc IS NULL OR item_desc NOT IN (SELECT item_name FROM dim_items)) AS BIGINT) AS unmatched_items,
       CAST(COUNT(*) FILTER (WHERE total <= 0) AS BIGINT) AS non_positive_totals
FROM staged GROUP BY site_id
