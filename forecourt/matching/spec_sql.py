"""DuckDB reference SQL for place standardisation, run over the source tables.

DuckDB measures edit distance in bytes, so the other matchers are tested against brute force in Python.
"""

from forecourt.plans.spec_sql import normalise_place, trim

_NORMALISED_PLACE_COLUMNS = (
    f"lower({trim('city')}) AS city_form, lower({trim('province')}) AS province_form"
)

LISTED_PLACES = f"""
    WITH listed AS (SELECT *, {_NORMALISED_PLACE_COLUMNS} FROM place_names), matched AS (
        SELECT *,
               (SELECT min(city) FROM listed WHERE city_form = a.city_form) AS listed_city,
               (SELECT min(province) FROM listed WHERE province_form = a.province_form)
                   AS listed_province,
               EXISTS (FROM listed WHERE city_form = a.city_form AND province_form = a.province_form)
                   AS is_pair
        FROM (SELECT *, {_NORMALISED_PLACE_COLUMNS} FROM customer_addresses_raw) a
    )
    SELECT id, customer_id, coalesce(listed_city, {normalise_place("city")}) AS city,
           coalesce(listed_province, {normalise_place("province")}) AS province,
           CASE WHEN listed_city IS NULL THEN 'unknown_city'
                WHEN listed_province IS NULL THEN 'unknown_province'
                WHEN NOT is_pair THEN 'wrong_province' ELSE 'ok' END AS status
    FROM matched"""
