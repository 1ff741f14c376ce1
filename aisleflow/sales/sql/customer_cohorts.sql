WITH lines AS (SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS cohort_week FROM {{dated_lines}})
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    sum(sales_retail) AS revenue
FROM lines JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
    USING (cohort_week)
GROUP BY 1, 2, cohort_size
