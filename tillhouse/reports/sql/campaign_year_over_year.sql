-- Each campaign day per category, against the five weeks before it and the year before.
WITH calendar AS (
    SELECT make_date(year, 11, unnest(range(1, 31))) AS sale_date
    FROM (SELECT DISTINCT year(sale_date) AS year FROM ${dated_facts})
), campaigns AS (
    SELECT sale_date AS campaign_date FROM calendar WHERE ${on_campaign_day}
), figures AS (
    SELECT campaign_date, product_category,
        count(*) FILTER (sale_date = campaign_date) AS transactions,
        coalesce(sum(purchase_amount) FILTER (sale_date = campaign_date), 0)::DOUBLE AS revenue,
        coalesce(sum(purchase_amount) FILTER (campaign_date - sale_date > 7), 0) / 28 AS usual_revenue,
        coalesce(sum(purchase_amount) FILTER (campaign_date - sale_date BETWEEN 1 AND 7), 0) / 7 AS run_up
    FROM ${dated_facts}
    JOIN campaigns ON sale_date BETWEEN campaign_date - 35 AND campaign_date
    LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT this.* EXCLUDE (run_up), this.revenue / nullif(this.usual_revenue, 0) AS revenue_lift,
    this.run_up / nullif(this.usual_revenue, 0) AS run_up_lift,
    this.revenue / nullif(prior.revenue, 0) - 1 AS growth
FROM figures this
LEFT JOIN figures prior ON prior.product_category IS NOT DISTINCT FROM this.product_category
    AND year(prior.campaign_date) = year(this.campaign_date) - 1
