"""Reference DuckDB queries over the source tables that define each quality report's expected output."""

from forecourt.plans.spec_sql import (
    INVOICE_MONTH,
    IS_DUPLICATE,
    LENIENT_DOB,
    LENIENT_PRICE,
    LENIENT_TYPE,
    SERVICE_YEAR,
    STANDARD_CITY,
    STANDARD_PROVINCE,
    STRICT_DOB,
    STRICT_PRICE,
    STRICT_TYPE,
    qualify_top_row,
    try_cast_integer,
    priority_case,
    normalise_place,
    total,
    trim,
)
from forecourt.schemas import ADDRESS_FILE, RAW_LAYER, TEXT


def _split_csv_fields(record_expr: str) -> str:
    """Build SQL that splits a well-formed CSV record into unquoted fields."""
    fields = (
        f"""regexp_extract_all({record_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN {fields}]"""


_REQUIRED_COLUMNS = "['id', 'customer_id', 'address', 'city', 'province', 'created_at']"

_FILE_HEADERS = f"""
    SELECT *, [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(header, name)] AS missing
    FROM (
        SELECT file_name, arrived_at, if(line <> '', {_split_csv_fields("line")}, []) AS header,
               (SELECT count(*) FROM address_file_records r
                WHERE r.file_name = f.file_name AND record_text <> '') AS record_count
        FROM (SELECT *, ltrim(header_line, chr(65279)) AS line FROM address_files) f
    )"""

HEADER_FINDINGS = f"""
    SELECT file_name, (file_name GLOB 'customer_address_*.csv')::INT AS is_address_file,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           len([name FOR name IN header IF NOT list_contains({_REQUIRED_COLUMNS}, name)])::INT
               AS extra_columns,
           (missing = [] AND places <> list_sort(places))::INT AS is_reordered, record_count
    FROM (
        SELECT *, [list_position(header, name) FOR name IN {_REQUIRED_COLUMNS}] AS places
        FROM ({_FILE_HEADERS})
    )"""

FEED_DAYS = rf"""
    WITH daily AS (
        SELECT *, try_strptime(file_name, 'customer_address_%Y%m%d.csv')::DATE AS feed_date
        FROM ({_FILE_HEADERS})
        WHERE regexp_full_match(file_name, 'customer_address_[0-9]{{8}}\.csv')
    ), calendar AS (
        SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE
                   AS feed_date
        FROM daily
    ), days AS (
        SELECT *, (SELECT count(*) FROM customer_addresses_raw
                   WHERE source_file = strftime(feed_date, 'customer_address_%Y%m%d.csv'))
                      AS stored_rows
        FROM calendar
    )
    SELECT feed_date,
           CASE WHEN file_name IS NULL THEN 'MISSING' WHEN missing <> [] THEN 'INCOMPLETE'
                WHEN stored_rows = 0 THEN 'NEW' ELSE 'SEEN' END AS status,
           (arrived_at::DATE - feed_date)::INT AS days_late,
           coalesce(record_count, 0) AS record_count, stored_rows
    FROM days LEFT JOIN daily USING (feed_date)"""

_NULL_MARKERS = [
    *"NA N/A n/a #N/A #NA <NA> NULL null None NaN nan -NaN -nan".split(),
    *"1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
    "#N/A N/A",
    "",
]
_RAW_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}_text"
    for name in ADDRESS_FILE.columns
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?"

# CTEs over archived files with complete headers: ``records`` has all records, ``firsts`` the first valid one per file and id.
WITH_PARSED_RECORDS = f"""
    WITH address_headers AS (
        SELECT * FROM ({_FILE_HEADERS}) WHERE file_name GLOB 'customer_address_*.csv'
    ), complete AS (
        SELECT file_name AS source_file, header,
               NOT EXISTS (FROM address_headers WHERE missing <> [] AND file_name < h.file_name)
                   AS before_stop
        FROM address_headers h WHERE missing = []
    ), split AS (
        SELECT complete.*, record_id, record_text,
               [if(list_contains({_NULL_MARKERS}, v), NULL, v) FOR v IN {_split_csv_fields("record_text")}]
                   AS fields
        FROM complete JOIN address_file_records ON file_name = source_file WHERE record_text <> ''
    ), typed AS (
        SELECT *, {try_cast_integer("id_text")} AS id, {try_cast_integer("customer_id_text")} AS customer_id,
               {trim("address_text")}[:255] AS address, ({normalise_place("city_text")})[:100] AS city,
               ({normalise_place("province_text")})[:100] AS province,
               CASE WHEN regexp_full_match(created_at_text, '{_TIMESTAMP_PATTERN}')
                         AND created_at_text NOT LIKE '0000%'
                    THEN try_cast(created_at_text AS TIMESTAMP) END AS created_at
        FROM (SELECT *, {_RAW_TEXT_COLUMNS} FROM split)
    ), records AS (
        SELECT *, CASE
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN id_text IS NOT NULL AND id IS NULL THEN 'bad_id'
                WHEN customer_id_text IS NOT NULL AND customer_id IS NULL THEN 'bad_customer_id'
                WHEN created_at_text IS NOT NULL AND created_at IS NULL THEN 'bad_created_at'
            END AS reason
        FROM typed
    ), firsts AS (
        SELECT * FROM records WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY source_file, id ORDER BY record_id) = 1
    )"""

RELOAD_EFFECTS = f"""{WITH_PARSED_RECORDS}, effects AS (
        SELECT coalesce(f.source_file, a.source_file) AS source_file, coalesce(f.id, a.id) AS id,
               CASE WHEN count(a.source_file) = 0 THEN 'added'
                    WHEN count(f.source_file) = 0 THEN 'withdrawn'
                    WHEN bool_or((f.customer_id, f.address, f.city, f.province, f.created_at)
                                 IS DISTINCT FROM
                                 (a.customer_id, a.address, a.city, a.province, a.created_at))
                        THEN 'changed'
                    ELSE 'unchanged' END AS effect
        FROM firsts f
        FULL JOIN (FROM customer_addresses_raw SEMI JOIN complete USING (source_file)) a
            ON a.source_file = f.source_file AND a.id IS NOT DISTINCT FROM f.id
        GROUP BY 1, 2
    )
    SELECT source_file, count(*) FILTER (WHERE effect = 'added') AS ids_added,
           count(*) FILTER (WHERE effect = 'changed') AS ids_changed,
           count(*) FILTER (WHERE effect = 'withdrawn') AS ids_withdrawn,
           count(*) FILTER (WHERE effect = 'unchanged') AS ids_unchanged
    FROM complete LEFT JOIN effects USING (source_file) GROUP BY source_file"""

SUSPECTED_DUPLICATES = f"""
    SELECT vin, customer_id, model, invoice_date, {LENIENT_PRICE} AS price
    FROM sales_raw QUALIFY {IS_DUPLICATE} = 1"""

ORPHAN_TICKETS = """
    SELECT service_ticket, vin, customer_id, model FROM after_sales_raw t
    WHERE NOT EXISTS (FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM t.vin)"""

REJECTED_VALUES = f"""
    SELECT 'customers_raw' AS table_name, id::TEXT AS row_key, 'dob' AS column_name,
           dob AS raw_value, if({trim("dob")} = '1900-01-01', 'sentinel', 'unparseable') AS reason
    FROM customers_raw WHERE {trim("dob")} <> '' AND {LENIENT_DOB} IS NULL
    UNION ALL
    SELECT 'sales_raw', vin, 'price', price, 'unparseable'
    FROM sales_raw WHERE price IS NOT NULL AND {LENIENT_PRICE} IS NULL"""

PRICE_OUTLIERS = f"""
    WITH priced AS (
        SELECT vin, model, invoice_date, {LENIENT_PRICE} AS price, year(invoice_date) AS sale_year
        FROM sales_raw WHERE model IS NOT NULL AND invoice_date IS NOT NULL
    ), medians AS (
        SELECT model, sale_year, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
        FROM priced WHERE price > 0 GROUP BY ALL
    )
    SELECT vin, model, invoice_date, price, median_price,
           CASE WHEN price <= 0 THEN 'not_positive'
                WHEN price > 5 * median_price::HUGEINT THEN 'too_high'
                WHEN 5 * price::HUGEINT < median_price THEN 'too_low' END AS finding
    FROM priced LEFT JOIN medians USING (model, sale_year)
    WHERE finding IS NOT NULL"""

TICKET_MISMATCHES = f"""
    WITH sold AS (
        SELECT * FROM sales_raw WHERE invoice_date IS NOT NULL
        {qualify_top_row("vin, invoice_date", "created_at", "customer_id", "model")}
    ), visits AS (
        SELECT * FROM after_sales_raw
        WHERE service_date IS NOT NULL AND vin IN (SELECT vin FROM sold)
    )
    SELECT service_ticket, t.vin, service_date, t.customer_id, t.model, s.customer_id AS owner_id,
           s.model AS sold_model, invoice_date,
           CASE WHEN invoice_date IS NULL THEN 'before_sale'
                WHEN t.customer_id <> s.customer_id THEN 'other_customer'
                WHEN upper({trim("t.model")}) <> upper({trim("s.model")}) THEN 'other_model'
           END AS finding
    FROM visits t ASOF LEFT JOIN sold s ON s.vin = t.vin AND service_date >= invoice_date
    WHERE finding IS NOT NULL"""

DUPLICATE_GROUPS = f"""
    SELECT customer_id, model, invoice_date, count(*) AS sale_rows,
           count(DISTINCT vin) AS distinct_vins,
           CASE WHEN distinct_vins = 1 AND count(vin) = sale_rows THEN 'SAME_VEHICLE'
                WHEN distinct_vins = sale_rows THEN 'DISTINCT_VEHICLES' ELSE 'MIXED' END AS kind,
           {total(STRICT_PRICE)} AS withheld_total,
           min(created_at) AS first_entered, max(created_at) AS last_entered
    FROM sales_raw GROUP BY customer_id, model, invoice_date HAVING count(*) > 1"""

NEAR_DUPLICATES = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, upper({trim("model")}) AS family FROM sales_raw
    )
    SELECT a.vin, a.customer_id, a.model, a.invoice_date, count(*) AS neighbours,
           min(abs(a.invoice_date - b.invoice_date))::INT AS nearest_days,
           (NOT bool_or(a.invoice_date = b.invoice_date AND a.model = b.model))::INT
               AS is_new_suspect
    FROM numbered a JOIN numbered b USING (customer_id, family)
    WHERE a.row_no <> b.row_no AND abs(a.invoice_date - b.invoice_date) <= 3
    GROUP BY a.row_no, a.vin, a.customer_id, a.model, a.invoice_date"""

FOLDED_DUPLICATES = f"""
    SELECT vin, customer_id, model, invoice_date, {IS_DUPLICATE} AS is_duplicate_exact,
           (count(*) OVER (PARTITION BY customer_id, lower(strip_accents(model)), invoice_date)
               > 1)::INT AS is_duplicate_folded
    FROM sales_raw"""

FOLDED_ORPHANS = """
    SELECT t.vin, ticket_rows, count(*) FILTER (WHERE s.vin = t.vin) AS exact_sales,
           count(s.vin) AS folded_sales, (count(s.vin) = 0)::INT AS is_orphan_vin
    FROM (SELECT vin, count(*) AS ticket_rows FROM after_sales_raw GROUP BY vin) t
    LEFT JOIN sales_raw s ON lower(strip_accents(s.vin)) = lower(strip_accents(t.vin))
    WHERE t.vin IS NOT NULL
    GROUP BY t.vin, ticket_rows"""

RULE_DIFFERENCES = f"""
    SELECT * FROM (
        SELECT 'customers_raw' AS table_name, id::TEXT AS row_key, 'dob' AS column_name,
               ({STRICT_DOB})::TEXT AS strict_value, ({LENIENT_DOB})::TEXT AS lenient_value
        FROM customers_raw
        UNION ALL
        SELECT 'customers_raw', id::TEXT, 'customer_type', {STRICT_TYPE}, {LENIENT_TYPE}
        FROM customers_raw
        UNION ALL
        SELECT 'sales_raw', vin, 'price', ({STRICT_PRICE})::TEXT, ({LENIENT_PRICE})::TEXT
        FROM sales_raw
        UNION ALL
        SELECT 'after_sales_raw', service_ticket, 'is_orphan_vin',
               if(EXISTS (FROM sales_raw s WHERE s.vin = t.vin), '0', '1'),
               if(EXISTS (FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM t.vin), '0', '1')
        FROM after_sales_raw t
        UNION ALL
        SELECT 'customer_addresses_raw', id::TEXT, 'city', {STANDARD_CITY}, city
        FROM customer_addresses_raw
        UNION ALL
        SELECT 'customer_addresses_raw', id::TEXT, 'province', {STANDARD_PROVINCE}, province
        FROM customer_addresses_raw
    ) WHERE strict_value IS DISTINCT FROM lenient_value"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {table.columns[0]}::TEXT AS key_value,
           count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM {table.name} whole_row GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL"""
    for table in RAW_LAYER
)

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, count(*) AS child_rows, count(*) - count(value) AS null_keys,
           count(value) FILTER (WHERE partners = 0) AS unmatched_rows,
           count(DISTINCT value) FILTER (WHERE partners = 0) AS unmatched_keys,
           count(*) FILTER (WHERE partners > 1) AS multi_matched_rows,
           {total("greatest(partners, 1)")} AS expanded_rows
    FROM (
        SELECT {child_key} AS value,
               (SELECT count(*) FROM {parent} p WHERE p.{parent_key} = c.{child_key}) AS partners
        FROM {child} c
    )"""
    for relationship, child, child_key, parent, parent_key in (
        ("sale_customer", "sales_raw", "customer_id", "customers_raw", "id"),
        ("ticket_customer", "after_sales_raw", "customer_id", "customers_raw", "id"),
        (
            "address_customer",
            "customer_addresses_raw",
            "customer_id",
            "customers_raw",
            "id",
        ),
        ("ticket_sale", "after_sales_raw", "vin", "sales_raw", "vin"),
        (
            "ticket_address",
            "after_sales_raw",
            "customer_id",
            "customer_addresses_raw",
            "customer_id",
        ),
    )
)


def _text_stats(column: str) -> str:
    return f"""
           count(*) FILTER (WHERE {trim(column)} = '') AS blank_count,
           count(*) FILTER (WHERE {trim(column)} NOT IN ('', {column})) AS padded_count,
           max(length({column}))::INT AS max_length"""


COLUMN_PROFILE = " UNION ALL BY NAME ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({field.name}) AS n FROM {table.name} GROUP BY {field.name}))
               AS top_count,
           {_text_stats(field.name) if field.type == TEXT else ""}
    FROM {table.name}""" for table in RAW_LAYER for field in table.fields)

FORMAT_PROFILE = """
    WITH typed(table_name, column_name, value) AS (
        SELECT 'customers_raw', 'dob', dob FROM customers_raw
        UNION ALL SELECT 'sales_raw', 'price', price FROM sales_raw
        UNION ALL SELECT 'sales_raw', 'vin', vin FROM sales_raw
        UNION ALL SELECT 'after_sales_raw', 'vin', vin FROM after_sales_raw
    )
    SELECT table_name, column_name,
           value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
                .regexp_replace('[a-z]', 'a', 'g') AS shape,
           count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
           min(value) AS example
    FROM typed WHERE value IS NOT NULL GROUP BY 1, 2, 3"""

REVENUE_BREAKDOWN = f"""
    SELECT coalesce({INVOICE_MONTH}, 'unknown') AS periode, count(*) AS sale_rows,
           count(*) - count(price) AS unpriced_rows, {total("is_duplicate")} AS duplicate_rows,
           {total("price")} AS gross_total,
           {total("price", "is_duplicate = 1")} AS duplicate_total,
           {total("price", "is_duplicate = 0 AND NOT is_assigned")} AS unassigned_total,
           {total("price", "is_duplicate = 0 AND is_assigned")} AS mart_total
    FROM (
        SELECT invoice_date, {STRICT_PRICE} AS price, {IS_DUPLICATE} AS is_duplicate,
               model IS NOT NULL AND invoice_date IS NOT NULL AS is_assigned
        FROM sales_raw
    ) GROUP BY 1"""

INFLATED_COUNTS = f"""
    SELECT {SERVICE_YEAR} AS periode, vin, count(*) AS ticket_rows,
           {priority_case("count(*)")} AS true_priority, sale_factor,
           {total("sale_factor * address_factor")} AS mart_count
    FROM (
        SELECT *, greatest(1, (SELECT count(*) FROM sales_raw s WHERE s.vin = t.vin)) AS sale_factor,
               greatest(1, (SELECT count(*) FROM customer_addresses_raw a
                            WHERE a.customer_id = t.customer_id)) AS address_factor
        FROM after_sales_raw t
        WHERE service_ticket IS NOT NULL AND vin IS NOT NULL AND service_date IS NOT NULL
    ) GROUP BY ALL HAVING mart_count > ticket_rows"""

RECOVERABLE_REVENUE = f"""
    WITH survivors AS (
        SELECT * FROM (
            SELECT * REPLACE ({STRICT_PRICE} AS price), {IS_DUPLICATE} AS is_duplicate FROM sales_raw
        ) {qualify_top_row("vin, customer_id, model, invoice_date", "created_at", "price")}
    )
    SELECT {INVOICE_MONTH} AS periode, {total("price", "is_duplicate = 0")} AS mart_total,
           {total("is_duplicate")} AS recoverable_units,
           {total("price", "is_duplicate = 1")} AS recoverable_total
    FROM survivors WHERE model IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1"""

CUSTOMER_TYPES = f"""
    SELECT 'strict' AS rule_set, {STRICT_TYPE} AS customer_type, count(*) AS customers
    FROM customers_raw GROUP BY 2
    UNION ALL SELECT 'lenient', {LENIENT_TYPE}, count(*) FROM customers_raw GROUP BY 2"""

ENTRY_DELAYS = """
    WITH entered(table_name, created_at, days) AS (
        SELECT 'sales_raw', created_at, created_at::DATE - invoice_date FROM sales_raw
        UNION ALL
        SELECT 'after_sales_raw', created_at, created_at::DATE - service_date FROM after_sales_raw
    )
    SELECT table_name, year(created_at)::INT AS entry_year,
           CASE WHEN days < 0 THEN 'in_advance' WHEN days = 0 THEN 'same_day'
                WHEN days <= 7 THEN 'within_week' WHEN days <= 31 THEN 'within_month'
                WHEN days <= 366 THEN 'within_year' ELSE 'later' END AS delay,
           count(*) AS row_count, max(days)::INT AS longest_days,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, entry_year) AS share
    FROM entered WHERE days IS NOT NULL GROUP BY 1, 2, 3"""
