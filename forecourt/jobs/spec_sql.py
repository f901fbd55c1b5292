"""DuckDB reference queries that compute each job's expected output from the source tables."""

from forecourt.plans.spec_sql import (
    REVENUE_SALES,
    FOLDED_CITY,
    FOLDED_PROVINCE,
    INVOICE_MONTH,
    IS_DUPLICATE,
    LENIENT_DOB,
    LENIENT_PRICE,
    LENIENT_TYPE,
    PRICE_CLASS,
    SERVICE_YEAR,
    STANDARD_CITY,
    STANDARD_PROVINCE,
    STRICT_DOB,
    STRICT_PRICE,
    STRICT_TYPE,
    fold,
    qualify_top_row,
    priority_case,
    normalise_place,
    total,
    trim,
)

RAW_LOAD_METRICS = f"""
    WITH judged(table_name, too_long, cells) AS (
        SELECT 'customers_raw', length(name) > 100 OR length(dob) > 20,
               [id::TEXT, name, dob, created_at::TEXT]
        FROM customers_raw
        UNION ALL
        SELECT 'sales_raw', length(vin) > 20 OR length(model) > 50 OR length(price) > 20,
               [vin, customer_id::TEXT, model, invoice_date::TEXT, price, created_at::TEXT]
        FROM sales_raw
        UNION ALL
        SELECT 'after_sales_raw',
               length(service_ticket) > 20 OR length(vin) > 20 OR length(model) > 50
                   OR length(service_type) > 10,
               [service_ticket, vin, customer_id::TEXT, model, service_date::TEXT, service_type,
                created_at::TEXT]
        FROM after_sales_raw
    )
    SELECT table_name,
           count(cells) FILTER (WHERE too_long IS NOT TRUE) AS row_count,
           count(cells) FILTER (WHERE too_long) AS refused_rows,
           {total("len(cells) - list_count(cells)", "too_long IS NOT TRUE")} AS null_cells
    FROM (VALUES ('customers_raw'), ('sales_raw'), ('after_sales_raw'), ('customer_addresses_raw'))
        AS layer(table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name"""

STRICT_CUSTOMERS = f"""
    SELECT id, name, {STRICT_DOB} AS dob, {STRICT_TYPE} AS customer_type, created_at
    FROM customers_raw"""

LENIENT_CUSTOMERS = f"""
    SELECT id, name, {LENIENT_DOB} AS dob, {LENIENT_TYPE} AS customer_type, created_at
    FROM customers_raw"""

STRICT_SALES = f"""
    SELECT vin, customer_id, model, invoice_date, {STRICT_PRICE} AS price,
           {IS_DUPLICATE} AS is_duplicate_flag, created_at
    FROM sales_raw"""

LENIENT_SALES = f"""
    SELECT vin, customer_id, model, invoice_date, {LENIENT_PRICE} AS price,
           {IS_DUPLICATE} AS is_duplicate_flag, created_at
    FROM sales_raw"""

STRICT_TICKETS = """
    SELECT t.* EXCLUDE (created_at), (s.vin IS NULL)::INT AS is_orphan_vin, t.created_at
    FROM after_sales_raw t LEFT JOIN sales_raw s ON s.vin = t.vin"""

LENIENT_TICKETS = """
    SELECT *, (NOT EXISTS (FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM t.vin))::INT
                  AS is_orphan_vin
    FROM after_sales_raw t"""

STANDARDIZED_ADDRESSES = f"""
    SELECT id, customer_id, address, {STANDARD_CITY} AS city, {STANDARD_PROVINCE} AS province,
           created_at
    FROM customer_addresses_raw"""

LENIENT_LAYER_METRICS = f"""
    SELECT 'customers_clean' AS table_name, 'rows' AS metric, count(*) AS row_count
    FROM customers_raw
    UNION ALL SELECT 'sales_clean', 'rows', count(*) FROM sales_raw
    UNION ALL SELECT 'after_sales_clean', 'rows', count(*) FROM after_sales_raw
    UNION ALL SELECT 'customer_addresses_clean', 'rows', count(*) FROM customer_addresses_raw
    UNION ALL SELECT 'customers_clean', 'COMPANY', count(*)
    FROM customers_raw WHERE {LENIENT_TYPE} = 'COMPANY'
    UNION ALL SELECT 'customers_clean', 'INDIVIDUAL', count(*)
    FROM customers_raw WHERE {LENIENT_TYPE} = 'INDIVIDUAL'
    UNION ALL SELECT 'sales_clean', 'duplicates', {total("is_duplicate_flag")}
    FROM ({LENIENT_SALES})
    UNION ALL SELECT 'after_sales_clean', 'orphans', {total("is_orphan_vin")}
    FROM ({LENIENT_TICKETS})"""

_SALES_CANDIDATES = f"""
    SELECT {INVOICE_MONTH} AS periode, {PRICE_CLASS} AS class, model, sum(price)::BIGINT AS total
    FROM ({REVENUE_SALES}) GROUP BY ALL"""

MONTHLY_REVENUE = f"""
    SELECT * FROM ({_SALES_CANDIDATES})
    WHERE periode IS NOT NULL AND total IS NOT NULL AND length(model) <= 50"""

_ACTIVITY_CANDIDATES = f"""
    SELECT {SERVICE_YEAR} AS periode, t.vin, c.name AS customer_name,
           concat_ws(', ', a.address, a.city, a.province) AS address,
           count(service_ticket)::INT AS count_service,
           {priority_case("count(service_ticket)")} AS priority
    FROM ({STRICT_TICKETS}) t
    LEFT JOIN customers_raw c ON c.id = t.customer_id
    LEFT JOIN ({STANDARDIZED_ADDRESSES}) a ON a.customer_id = t.customer_id
    GROUP BY 1, 2, 3, a.address, a.city, a.province"""

YEARLY_ACTIVITY = f"""
    SELECT * FROM ({_ACTIVITY_CANDIDATES})
    WHERE periode IS NOT NULL AND length(vin) <= 20 AND length(address) <= 500
      AND coalesce(length(customer_name), 0) <= 100"""

ACTIVITY_AT_LATEST_ADDRESS = f"""
    WITH latest AS (
        SELECT * FROM customer_addresses_raw
        {qualify_top_row("customer_id", "created_at", "id", "address", "city", "province")}
    ), homes AS (
        SELECT customer_id, concat_ws(', ', address, {STANDARD_CITY}, {STANDARD_PROVINCE}) AS home
        FROM latest
    )
    SELECT {SERVICE_YEAR} AS periode, vin, t.customer_id, c.name AS customer_name,
           coalesce(nullif(home, ''), 'No address on file') AS address,
           count(service_ticket)::INT AS count_service,
           {priority_case("count(service_ticket)")} AS priority
    FROM after_sales_raw t
    LEFT JOIN customers_raw c ON c.id = t.customer_id
    LEFT JOIN homes ON homes.customer_id = t.customer_id
    WHERE vin IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL"""

MART_VIOLATIONS = f"""
    WITH counted AS (
        SELECT 'dm_sales_summary' AS mart,
               unnest(['periode_null', 'model_null', 'total_null', 'model_too_long']) AS rule_name,
               count(*) AS candidate_rows,
               unnest([count(*) - count(periode), count(*) - count(model), count(*) - count(total),
                       count(*) FILTER (WHERE length(model) > 50)]) AS violations
        FROM ({_SALES_CANDIDATES})
        UNION ALL
        SELECT 'dm_aftersales_activity',
               unnest(['periode_null', 'vin_null', 'vin_too_long', 'customer_name_too_long',
                       'address_too_long']),
               count(*),
               unnest([count(*) - count(periode), count(*) - count(vin),
                       count(*) FILTER (WHERE length(vin) > 20),
                       count(*) FILTER (WHERE length(customer_name) > 100),
                       count(*) FILTER (WHERE length(address) > 500)])
        FROM ({_ACTIVITY_CANDIDATES})
    )
    SELECT *, (sum(violations) OVER (PARTITION BY mart) = 0)::INT AS published FROM counted"""

MART_PREVIEWS = f"""
    SELECT * FROM (
        SELECT 'dm_sales_summary' AS mart,
               row_number() OVER (ORDER BY periode, class, model)::INT AS row_no, *
        FROM ({MONTHLY_REVENUE})
        UNION ALL BY NAME
        SELECT 'dm_aftersales_activity' AS mart,
               row_number() OVER (ORDER BY periode, priority DESC, count_service DESC, vin,
                                           customer_name NULLS FIRST, address)::INT AS row_no, *
        FROM ({YEARLY_ACTIVITY})
    ) WHERE row_no <= 10"""

TABLE_SIZES = f"""
    SELECT 'customers_clean' AS table_name, count(*) AS "rows" FROM customers_raw
    UNION ALL SELECT 'sales_clean', count(*) FROM sales_raw
    UNION ALL SELECT 'after_sales_clean', count(*) FROM ({STRICT_TICKETS})
    UNION ALL SELECT 'customer_addresses_clean', count(*) FROM customer_addresses_raw
    UNION ALL SELECT 'dm_sales_summary', count(*) FROM ({MONTHLY_REVENUE})
    UNION ALL SELECT 'dm_aftersales_activity', count(*) FROM ({YEARLY_ACTIVITY})"""


def _before_last_month(
    query: str, cut_off_table: str, timestamp_columns: dict[str, str]
) -> str:
    """Wrap ``query`` to exclude input rows entered in or after the latest entry month of ``cut_off_table``."""
    cut_off = f"(SELECT date_trunc('month', max(created_at)) FROM {cut_off_table})"
    filtered_ctes = ", ".join(
        f"old_{table} AS (FROM {table} WHERE ({column} >= {cut_off}) IS NOT TRUE)"
        for table, column in timestamp_columns.items()
    )
    alias_ctes = ", ".join(
        f"{table} AS (FROM old_{table})" for table in timestamp_columns
    )
    return f"WITH {filtered_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


REVENUE_CHANGES = f"""
    SELECT periode, class, model, earlier.total AS old_total, later.total AS new_total,
           CASE WHEN old_total IS NULL THEN 'inserted' WHEN new_total IS NULL THEN 'deleted'
                ELSE 'updated' END AS outcome
    FROM ({_before_last_month(MONTHLY_REVENUE, "sales_raw", {"sales_raw": "created_at"})}) earlier
    FULL JOIN ({MONTHLY_REVENUE}) later USING (periode, class, model)
    WHERE earlier.total IS DISTINCT FROM later.total"""

_ENTRY_TIMES = {
    "customers_raw": "created_at",
    "sales_raw": "created_at",
    "after_sales_raw": "created_at",
    "customer_addresses_raw": "ingested_at",
}

ACTIVITY_CHANGES = f"""
    SELECT * EXCLUDE (sign), sum(sign)::INT AS delta
    FROM (
        SELECT *, 1 AS sign FROM ({YEARLY_ACTIVITY})
        UNION ALL
        SELECT *, -1 FROM ({_before_last_month(YEARLY_ACTIVITY, "after_sales_raw", _ENTRY_TIMES)})
    )
    GROUP BY ALL HAVING sum(sign) <> 0"""

ADDRESS_PERIODS = f"""
    WITH tidied AS (
        SELECT customer_id, created_at, id, {trim("address")} AS address, {normalise_place("city")} AS city,
               {normalise_place("province")} AS province
        FROM customer_addresses_raw WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    ), moments AS (
        SELECT *, [address, city, province] AS place FROM tidied
        {qualify_top_row("customer_id, created_at", "id", "address", "city", "province")}
    ), openers AS (
        SELECT * FROM moments
        QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_id ORDER BY created_at)
    )
    SELECT customer_id, (row_number() OVER timeline)::INT AS version_no, address, city, province,
           created_at AS valid_from, lead(created_at) OVER timeline AS valid_to,
           (lead(created_at) OVER timeline IS NULL)::INT AS is_current
    FROM openers WINDOW timeline AS (PARTITION BY customer_id ORDER BY created_at)"""

SURVIVING_ENTRIES = f"""
    SELECT *, count(*) OVER (PARTITION BY vin, customer_id, model, invoice_date) AS entries
    FROM (SELECT * REPLACE ({STRICT_PRICE} AS price) FROM sales_raw)
    {qualify_top_row("vin, customer_id, model, invoice_date", "created_at", "price")}"""

RESOLVED_ORPHANS = """
    SELECT service_ticket, vin, created_at, resolved_at,
           (resolved_at::DATE - created_at::DATE)::INT AS days_orphaned
    FROM after_sales_raw
    JOIN (
        SELECT vin, min(created_at) AS resolved_at FROM sales_raw
        GROUP BY vin HAVING count(created_at) = count(*)
    ) USING (vin)
    WHERE created_at < resolved_at"""

NUMBERED_WORKLIST = f"""
    SELECT *, row_number() OVER (
               PARTITION BY periode
               ORDER BY list_position(['HIGH', 'MED', 'LOW'], priority), count_service DESC,
                        last_visit DESC, vin) AS list_no
    FROM (
        SELECT {SERVICE_YEAR} AS periode, vin, count(service_ticket)::INT AS count_service,
               {priority_case("count(service_ticket)")} AS priority, max(service_date) AS last_visit
        FROM after_sales_raw WHERE vin IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
    )"""

COLLATED_REVENUE = f"""
    SELECT {INVOICE_MONTH} AS periode, {PRICE_CLASS} AS class, min(s.model) AS model,
           sum(price)::BIGINT AS total
    FROM (
        SELECT * REPLACE ({STRICT_PRICE} AS price) FROM sales_raw
        QUALIFY count(*) OVER (PARTITION BY customer_id, {fold("model")}, invoice_date) = 1
    ) s
    GROUP BY 1, 2, {fold("s.model")}
    HAVING periode IS NOT NULL AND total IS NOT NULL AND length(min(s.model)) <= 50"""

COLLATED_ACTIVITY = f"""
    SELECT * FROM (
        SELECT {SERVICE_YEAR} AS periode, min(t.vin) AS vin, min(c.name) AS customer_name,
               concat_ws(', ', min(street), min(city), min(province)) AS address,
               count(service_ticket)::INT AS count_service, {priority_case("count(service_ticket)")} AS priority
        FROM after_sales_raw t
        LEFT JOIN sales_raw s ON {fold("s.vin")} = {fold("t.vin")}
        LEFT JOIN customers_raw c ON c.id = t.customer_id
        LEFT JOIN (
            SELECT customer_id, address AS street, {FOLDED_CITY} AS city, {FOLDED_PROVINCE} AS province
            FROM customer_addresses_raw
        ) a ON a.customer_id = t.customer_id
        GROUP BY 1, {", ".join(map(fold, ["t.vin", "c.name", "street", "city", "province"]))}
    )
    WHERE periode IS NOT NULL AND length(vin) <= 20 AND length(address) <= 500
      AND coalesce(length(customer_name), 0) <= 100"""

_PUBLISHED_TABLE_QUERIES = {
    "customers_clean": STRICT_CUSTOMERS,
    "sales_clean": STRICT_SALES,
    "after_sales_clean": STRICT_TICKETS,
    "customer_addresses_clean": STANDARDIZED_ADDRESSES,
    "dm_sales_summary": f"SELECT *, localtimestamp AS updated_at FROM ({MONTHLY_REVENUE})",
    "dm_aftersales_activity": f"SELECT *, localtimestamp AS updated_at FROM ({YEARLY_ACTIVITY})",
}

PUBLISHED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, column_no,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           row_count, row_count - filled[column_no] AS null_count
    FROM (SELECT *, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE {query})),
         (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)) FROM ({query}))),
         (SELECT count(*) AS row_count FROM ({query}))"""
    for name, query in _PUBLISHED_TABLE_QUERIES.items()
)

FIRST_LOADED_ROWS = """
    SELECT *, if(id IS NULL OR source_file IS NULL, 0, count(*) OVER same - 1) AS removed_rows
    FROM customer_addresses_raw
    WINDOW same AS (PARTITION BY id, source_file)
    QUALIFY id IS NULL OR source_file IS NULL
        OR row_number() OVER (
            same ORDER BY ingested_at, created_at, customer_id, address, city, province) = 1"""

CUSTOMERS_AFTER_ERASURE = f"""
    WITH judged AS (
        SELECT *, greatest(created_at::DATE,
                           (SELECT max(invoice_date) FROM sales_raw WHERE customer_id = c.id),
                           (SELECT max(service_date) FROM after_sales_raw WHERE customer_id = c.id)
                  ) AS last_activity,
               (SELECT count(*) FROM customer_addresses_raw WHERE customer_id = c.id) AS addresses
        FROM ({STRICT_CUSTOMERS}) c
    )
    SELECT id, if(erased, NULL, name) AS name, if(erased, NULL, dob) AS dob, last_activity,
           erased::INT AS is_erased, if(erased, 0, addresses) AS address_rows,
           if(erased, addresses, 0) AS deleted_addresses
    FROM (SELECT *, (last_activity < DATE '2024-01-01') IS TRUE AS erased FROM judged)"""
