WITH v AS (
  SELECT site_id, hour, COUNT(DISTINCT (bill_number, date)) AS visits FROM staged WHERE time_s IS NOT NULL GROUP BY ALL
), d AS (SELECT site_id, COUNT(DISTINCT date) AS active_days FROM staged GROUP BY ALL)
SELECT v.site_id, v.hour, CAST(v.visits AS BIGINT) AS visits, v.visits / d.active_days AS avg_bills_per_day
FROM v JOIN d USING (site_id)
