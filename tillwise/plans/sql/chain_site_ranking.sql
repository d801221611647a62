WITH k AS (
  SELECT site_id, CAST(COALESCE(SUM(CAST(total AS DECIMAL(18, 4))), 0) AS DOUBLE) AS revenue,
         COUNT(DISTINCT bill_number) AS bills
  FROM staged GROUP BY site_id
), busy AS (
  SELECT site_id, COUNT(*) FILTER (WHERE min_staff >= 2) AS busy_slots FROM slot_staff GROUP BY site_id
)
SELECT k.site_id, k.revenue, CAST(k.bills AS BIGINT) AS bills,
       COALESCE(k.revenue / NULLIF(k.bills, 0), 0) AS revenue_per_bill,
       CAST(COALESCE(b.busy_slots, 0) AS BIGINT) AS busy_slots,
       CAST(rank() OVER (ORDER BY k.revenue DESC) AS INTEGER) AS revenue_rank
FROM k LEFT JOIN busy b USING (site_id)
