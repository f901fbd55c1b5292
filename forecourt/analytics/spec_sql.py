"""DuckDB reference queries that define the expected output of the business reports from the source tables."""

from forecourt.plans.spec_sql import (
    COMPLETE_SALES,
    REVENUE_SALES,
    IS_DUPLICATE,
    PRICE_CLASS,
    SERVICE_YEAR,
    STRICT_DOB,
    STRICT_PRICE,
    STRICT_TYPE,
    qualify_top_row,
    priority_case,
    normalise_place,
    normalise_place_or_unknown,
    total,
    trim,
)

REVENUE_CUBE = f"""
    SELECT sale_year, class, model, count(*) AS units, {total("price")} AS total
    FROM (SELECT *, year(invoice_date)::INT AS sale_year FROM ({COMPLETE_SALES}))
    GROUP BY CUBE (sale_year, class, model) HAVING count(*) > 0"""

REVENUE_TREND = f"""
    WITH sold AS (
        SELECT model, date_trunc('month', invoice_date) AS sale_month, price FROM ({COMPLETE_SALES})
    ), calendar AS (
        SELECT model, unnest(generate_series(min(sale_month), (SELECT max(sale_month) FROM sold),
                                             INTERVAL 1 MONTH)) AS sale_month
        FROM sold GROUP BY model
    ), monthly AS (
        SELECT model, sale_month, {total("price")} AS total
        FROM calendar LEFT JOIN sold USING (model, sale_month) GROUP BY ALL
    )
    SELECT model, strftime(sale_month, '%Y-%m') AS periode, total,
           lag(total) OVER history AS previous_total,
           lag(total, 12) OVER history AS last_year_total,
           (sum(total) OVER (PARTITION BY model, year(sale_month) ORDER BY sale_month))::BIGINT
               AS year_to_date,
           (total - last_year_total) / nullif(last_year_total, 0) AS growth
    FROM monthly WINDOW history AS (PARTITION BY model ORDER BY sale_month)"""

REVENUE_BY_REGION = f"""
    WITH moves AS (
        SELECT *, created_at::DATE AS moved_on
        FROM customer_addresses_raw WHERE created_at IS NOT NULL
        {qualify_top_row("customer_id, created_at::DATE", "created_at", "id", "city", "province")}
    ), located AS (
        SELECT year(invoice_date)::INT AS sale_year, {normalise_place_or_unknown("province")} AS province,
               {normalise_place_or_unknown("city")} AS city, price
        FROM ({REVENUE_SALES}) s
        ASOF LEFT JOIN moves m ON m.customer_id = s.customer_id AND invoice_date >= moved_on
        WHERE invoice_date IS NOT NULL
    )
    SELECT sale_year, province, city, count(*) AS units, {total("price")} AS total
    FROM located GROUP BY ALL"""

REVENUE_BY_AGE = f"""
    SELECT coalesce(kind, 'UNKNOWN') AS customer_type,
           if(kind = 'INDIVIDUAL' AND born <= invoice_date,
              (strftime(invoice_date, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT)
                  // 100000 * 10,
              -1) AS age_from,
           {PRICE_CLASS} AS class, count(*) AS units, {total("price")} AS total
    FROM ({REVENUE_SALES})
    LEFT JOIN (SELECT id, {STRICT_DOB} AS born, {STRICT_TYPE} AS kind FROM customers_raw)
        ON id = customer_id
    GROUP BY ALL"""

CUSTOMER_OVERVIEW = f"""
    WITH buying AS (
        SELECT customer_id AS id, {total("1 - is_duplicate")} AS purchases,
               {total("is_duplicate")} AS flagged_sales,
               {total("amount", "is_duplicate = 0")} AS revenue, max(invoice_date) AS last_invoice
        FROM (SELECT *, {STRICT_PRICE} AS amount, {IS_DUPLICATE} AS is_duplicate FROM sales_raw)
        GROUP BY 1
    ), servicing AS (
        SELECT customer_id AS id, count(service_ticket) AS visits, max(service_date) AS last_visit
        FROM after_sales_raw GROUP BY 1
    ), homes AS (
        SELECT customer_id, city FROM customer_addresses_raw
        {qualify_top_row("customer_id", "created_at", "id", "city")}
    )
    SELECT id, name, {STRICT_DOB} AS dob, {STRICT_TYPE} AS customer_type,
           coalesce(purchases, 0) AS purchases, coalesce(flagged_sales, 0) AS flagged_sales,
           coalesce(revenue, 0) AS revenue, coalesce(visits, 0) AS service_count,
           greatest(last_invoice, last_visit) AS last_activity, {normalise_place("city")} AS city
    FROM customers_raw LEFT JOIN buying USING (id) LEFT JOIN servicing USING (id)
    LEFT JOIN homes ON customer_id = id"""

TOP_SERVICE_CUSTOMERS = f"""
    WITH counts AS (
        SELECT {SERVICE_YEAR} AS periode, customer_id, count(*) AS count_service,
               count(DISTINCT vin) AS vehicles
        FROM after_sales_raw
        WHERE service_ticket IS NOT NULL AND customer_id IS NOT NULL AND service_date IS NOT NULL
        GROUP BY ALL
    ), homes AS (
        SELECT customer_id, province FROM customer_addresses_raw
        {qualify_top_row("customer_id", "created_at", "id", "province")}
    ), located AS (
        SELECT counts.*, {normalise_place_or_unknown("province")} AS province
        FROM counts LEFT JOIN homes USING (customer_id)
    )
    SELECT periode, province,
           (row_number() OVER (PARTITION BY periode, province
                               ORDER BY count_service DESC, customer_id))::INT AS rank_no,
           customer_id, name AS customer_name, count_service, vehicles
    FROM located LEFT JOIN customers_raw ON id = customer_id
    QUALIFY rank_no <= 10"""

VEHICLE_REGISTER = f"""
    WITH sold AS (
        SELECT vin, count(*) AS sales, min(invoice_date) AS first_sold FROM sales_raw GROUP BY vin
    ), visits AS (
        SELECT vin, true AS is_ticket, service_date, upper({trim("service_type")}) AS kind,
               service_date - lag(service_date) OVER (PARTITION BY vin ORDER BY service_date) AS gap
        FROM after_sales_raw
    )
    SELECT vin, coalesce(sales, 0) AS sale_rows, first_sold, count(is_ticket) AS ticket_rows,
           count(*) FILTER (WHERE kind = 'PM') AS pm_rows,
           count(*) FILTER (WHERE kind = 'GR') AS gr_rows,
           count(*) FILTER (WHERE kind = 'BP') AS bp_rows,
           count(DISTINCT service_date) AS visit_days, min(service_date) AS first_visit,
           max(service_date) AS last_visit, nullif(max(gap), 0)::INT AS longest_gap_days
    FROM sold FULL JOIN visits USING (vin) WHERE vin IS NOT NULL GROUP BY ALL"""

PRIORITY_TRANSITIONS = f"""
    WITH yearly AS (
        SELECT vin, year(service_date) AS service_year, {priority_case("count(*)")} AS priority
        FROM after_sales_raw
        WHERE service_ticket IS NOT NULL AND vin IS NOT NULL AND service_date IS NOT NULL
        GROUP BY ALL
    ), moves AS (
        SELECT coalesce(b.service_year, a.service_year + 1) AS to_year,
               coalesce(a.priority, 'NONE') AS from_priority,
               coalesce(b.priority, 'NONE') AS to_priority
        FROM yearly a FULL JOIN yearly b ON a.vin = b.vin AND a.service_year + 1 = b.service_year
    )
    SELECT printf('%04d', to_year) AS periode, from_priority, to_priority, count(*) AS vehicles
    FROM moves
    WHERE to_year > (SELECT min(service_year) FROM yearly)
      AND to_year <= (SELECT max(service_year) FROM yearly)
    GROUP BY ALL"""

COHORT_RETENTION = """
    WITH vehicles AS (
        SELECT vin, min(invoice_date) AS sold_on, strftime(min(invoice_date), '%Y-%m') AS cohort
        FROM sales_raw WHERE vin IS NOT NULL AND invoice_date IS NOT NULL GROUP BY vin
    )
    SELECT cohort, ((service_date - sold_on) // 365 + 1)::INT AS ownership_year, cohort_vehicles,
           count(DISTINCT vin) AS serviced_vehicles,
           count(DISTINCT vin) / cohort_vehicles AS retention
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_vehicles FROM vehicles)
    JOIN after_sales_raw USING (vin)
    WHERE service_date >= sold_on
    GROUP BY 1, 2, 3"""
