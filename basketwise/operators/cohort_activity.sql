WITH 
active AS (SELECT DISTINCT customer_id, invoice_month FROM sales),
cohorts AS (SELECT customer_id, min(invoice_month) AS cohort_month FROM active GROUP BY customer_id),
activity AS (
    SELECT a.customer_id, c.cohort_month, a.invoice_month AS purchase_month,
           CAST((year(a.invoice_month) - year(c.cohort_month)) * 12
                + (month(a.invoice_month) - month(c.cohort_month)) + 1 AS INTEGER) AS cohort_month_number
    FROM active a JOIN cohorts c USING (customer_id)
),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
cells AS (
    SELECT r.cohort_month, r.cohort_month_number, s.cohort_customers, r.retained_customers,
           (20000 * CAST(r.retained_customers AS HUGEINT) + s.cohort_customers)
               // (2 * CAST(s.cohort_customers AS HUGEINT)) AS rate_hundredths
    FROM (SELECT cohort_month, cohort_month_number, count(DISTINCT customer_id) AS retained_customers
          FROM activity GROUP BY cohort_month, cohort_month_number) r
    JOIN sizes s ON r.cohort_month = s.cohort_month
)
SELECT * FROM activity
