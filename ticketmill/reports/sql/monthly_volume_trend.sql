WITH months AS (
    SELECT product_area, date_trunc('month', created_at)::DATE AS month_start, count(*) AS tickets
    FROM {{processed}} WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT this.product_area, this.month_start, this.tickets,
       coalesce(max(other.tickets) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH),
           0) AS previous_month,
       coalesce(max(other.tickets) FILTER (other.month_start = this.month_start - INTERVAL 1 YEAR), 0) AS previous_year,
       (this.tickets - previous_month) / nullif(previous_month, 0) AS growth,
       (sum(other.tickets) FILTER (year(other.month_start) = year(this.month_start)))::BIGINT AS year_to_date
FROM months AS this
JOIN months AS other ON other.product_area IS NOT DISTINCT FROM this.product_area
    AND other.month_start <= this.month_start
GROUP BY this.product_area, this.month_start, this.tickets
