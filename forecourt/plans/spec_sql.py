"""SQL fragments shared by the ``spec_sql`` modules.

Those modules are DuckDB reference implementations of the jobs and reports, written for clarity rather
than scale. They share no code with the Spark plans, and the tests compare the results of the two.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_place(text: str) -> str:
    tokens = rf"regexp_extract_all({trim(text)}, '\pL+|\PL+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({title_cased}, '') END"


def normalise_place_or_unknown(text: str) -> str:
    return f"coalesce(nullif({normalise_place(text)}, ''), 'Unknown')"


def try_cast_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def priority_case(count: str) -> str:
    return f"CASE WHEN {count} > 10 THEN 'HIGH' WHEN {count} >= 5 THEN 'MED' ELSE 'LOW' END"


def total(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)::BIGINT"


def qualify_top_row(key: str, *order_by: str) -> str:
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) = 1"


def _parse_birth_date(
    text: str, day_month_pattern: str, date_formats: list[str]
) -> str:
    parse_exprs = []
    for date_format in date_formats:
        pattern = (
            date_format.replace("%Y", "[0-9]{4}")
            .replace("%m", day_month_pattern)
            .replace("%d", day_month_pattern)
        )
        parse_exprs.append(
            f"CASE WHEN regexp_full_match({text}, '{pattern}')"
            f" THEN try_strptime({text}, '{date_format}')::DATE END"
        )
    is_not_placeholder = f"{text} <> '1900-01-01' AND NOT contains({text}, '0000')"
    return f"CASE WHEN {is_not_placeholder} THEN coalesce({', '.join(parse_exprs)}) END"


def _customer_type(prefixes: str) -> str:
    return f"if(regexp_matches(upper(name), '^({prefixes}) '), 'COMPANY', 'INDIVIDUAL')"


def fold(text: str) -> str:
    return f"lower(strip_accents({text}))"


def _standardise_place(column: str, canonical_names: list[str], match_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name.lower()}' THEN '{name}'" for name in canonical_names
    )
    return f"CASE {match_expr} {when_clauses} ELSE upper({column}[1]) || lower({column}[2:]) END"


_DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y"]
STRICT_DOB = _parse_birth_date("dob", "[0-9]{2}", _DATE_FORMATS)
LENIENT_DOB = _parse_birth_date(trim("dob"), "[0-9]{1,2}", [*_DATE_FORMATS, "%m/%d/%Y"])
STRICT_TYPE = _customer_type("PT|CV|UD")
LENIENT_TYPE = _customer_type("PT|CV|UD|KOPERASI|YAYASAN")
STRICT_PRICE = try_cast_integer("trim(replace(price, '.', ''), ' ')")
LENIENT_PRICE = try_cast_integer(trim("replace(replace(price, '.', ''), ',', '')"))

# Canonical place names.
_CITIES = [
    "Jakarta Pusat",
    "Jakarta Utara",
    "Jakarta Selatan",
    "Jakarta Barat",
    "Jakarta Timur",
    "Tangerang Selatan",
]
_PROVINCES = ["DKI Jakarta", "Jawa Barat", "Jawa Tengah", "Jawa Timur"]
STANDARD_CITY = _standardise_place("city", _CITIES, "lower(city)")
STANDARD_PROVINCE = _standardise_place("province", _PROVINCES, "lower(province)")
FOLDED_CITY = _standardise_place("city", _CITIES, fold("city"))
FOLDED_PROVINCE = _standardise_place("province", _PROVINCES, fold("province"))

PRICE_CLASS = """
    CASE WHEN price >= 400000000 THEN 'HIGH' WHEN price >= 250000000 THEN 'MEDIUM'
         WHEN price >= 100000000 THEN 'LOW' ELSE 'UNKNOWN' END"""
IS_DUPLICATE = (
    "(count(*) OVER (PARTITION BY customer_id, model, invoice_date) > 1)::INT"
)
INVOICE_MONTH = "strftime(invoice_date, '%Y-%m')"
SERVICE_YEAR = "strftime(service_date, '%Y')"

REVENUE_SALES = f"""
    SELECT * REPLACE ({STRICT_PRICE} AS price) FROM sales_raw QUALIFY {IS_DUPLICATE} = 0"""

COMPLETE_SALES = f"""
    SELECT *, {PRICE_CLASS} AS class FROM ({REVENUE_SALES})
    WHERE price IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL"""
