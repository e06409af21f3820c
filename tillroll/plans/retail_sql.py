"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant is one query over the source tables registered as views
under their own names. The tests run them in DuckDB and compare the
result with the Spark job. Shared pieces are common table expressions
spelled once below.
"""

# Outer white space removed before raw text is read.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.\\d+)?') THEN TRY_CAST(split_part({t}, '.', 1) AS BIGINT) END)"


def _double(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN CAST('nan' AS DOUBLE) "
        f"WHEN lower({t}) = 'infinity' THEN CAST('inf' AS DOUBLE) END)"
    )


def _date(x: str) -> str:
    t = _trim(x)
    return f"TRY_CAST(NULLIF(regexp_extract({t}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})([ T]([01]?\\d|2[0-3]):[0-5]\\d(:[0-5]\\d([.,]\\d+)?)?\\s*(Z|UTC|[+-]\\d{{2}}:?\\d{{2}})?)?$', 1), '') AS DATE)"


def _epoch_date(seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({seconds} / 86400.0) AS INTEGER))"


def _tidy(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower(trim({x})), ' '), "
        "lambda w: upper(w[1]) || w[2:]), ' ')"
    )


_CUSTOMERS = """customers AS (
  SELECT NULLIF(customer_id, '') AS customer_id, NULLIF(customer_name, '') AS customer_name,
         NULLIF(state, '') AS state, NULLIF(city, '') AS city, NULLIF(postcode, '') AS postcode,
         NULLIF(street, '') AS street, NULLIF(loyalty_segment, '') AS loyalty_segment,
         NULLIF(units_purchased, '') AS units_purchased, NULLIF(valid_from, '') AS valid_from,
         NULLIF(valid_to, '') AS valid_to, """ + _int("NULLIF(customer_id, '')") + """ AS customer_key
  FROM customer_drop)"""

_SALES_SILVER = """sales_silver AS (
  SELECT c.customer_id, c.customer_name, c.loyalty_segment, c.units_purchased,
         s.product_name, s.order_date, s.total_price
  FROM customers c JOIN sale_records s ON c.customer_key = s.customer_id)"""

_ORDERS_SILVER = """orders_silver AS (
  SELECT c.customer_id, c.customer_name, c.state, c.city,
         o.order_number, o.order_datetime, o.number_of_line_items, o.promo_info
  FROM customers c JOIN sales_orders o ON c.customer_key = o.customer_id)"""

_DEDUPED = """deduped AS (SELECT DISTINCT * FROM sales_silver)"""

_GOLD = (
    """gold_read AS (
  SELECT """
    + _int("customer_id")
    + """ AS customer_id, """
    + _tidy("customer_name")
    + """ AS customer_name, loyalty_segment,
         """
    + _double("units_purchased")
    + """ AS units_purchased, product_name,
         """
    + _date("order_date")
    + """ AS order_date, """
    + _double("total_price")
    + """ AS total_price
  FROM deduped),
gold AS (
  SELECT customer_id, customer_name, loyalty_segment, units_purchased, product_name, order_date,
         total_price, CAST(year(order_date) AS INTEGER) AS order_year,
         strftime(order_date, '%m') AS order_month,
         CAST(round(TRY_CAST(CAST(total_price / NULLIF(units_purchased, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)
              AS DOUBLE) AS avg_price_per_unit
  FROM gold_read
  WHERE customer_id IS NOT NULL AND units_purchased IS NOT NULL AND NOT isnan(units_purchased)
    AND total_price IS NOT NULL AND NOT isnan(total_price) AND order_date IS NOT NULL)"""
)

_STATE_ROWS = (
    """state_rows AS (
  SELECT *, """
    + _epoch_date(_int("order_datetime"))
    + """ AS order_date,
         coalesce("""
    + _int("number_of_line_items")
    + """ > 2, false) AS is_large_order
  FROM orders_silver WHERE state IN ('CA', 'NY', 'TX', 'FL'))"""
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CUSTOMER_SALES_SILVER_SQL = _with(_CUSTOMERS, _SALES_SILVER) + "SELECT * FROM sales_silver"

CUSTOMER_ORDERS_SILVER_SQL = _with(_CUSTOMERS, _ORDERS_SILVER) + "SELECT * FROM orders_silver"

SALES_DUPLICATE_CHECK_SQL = _with(_CUSTOMERS, _SALES_SILVER) + """SELECT
  (SELECT count(*) FROM sales_silver) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_silver)) AS n_distinct,
  (SELECT count(*) FROM sales_silver) > (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_silver))
    AS has_duplicates"""

DEDUPE_SALES_SILVER_SQL = _with(_CUSTOMERS, _SALES_SILVER, _DEDUPED) + "SELECT * FROM deduped"

CUSTOMER_SALES_GOLD_SQL = _with(_CUSTOMERS, _SALES_SILVER, _DEDUPED, _GOLD) + "SELECT * FROM gold"

GOLD_REJECTS_SQL = _with(_CUSTOMERS, _SALES_SILVER, _DEDUPED) + """, checked AS (
  SELECT *, list_filter([
      CASE WHEN """ + _int("customer_id") + """ IS NULL THEN 'customer_id' END,
      CASE WHEN coalesce(isnan(""" + _double("units_purchased") + """), true) THEN 'units_purchased' END,
      CASE WHEN coalesce(isnan(""" + _double("total_price") + """), true) THEN 'total_price' END,
      CASE WHEN """ + _date("order_date") + """ IS NULL THEN 'order_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM deduped)
SELECT * FROM checked WHERE len(reasons) > 0"""

MONTHLY_SALES_BY_SEGMENT_SQL = _with(_CUSTOMERS, _SALES_SILVER, _DEDUPED, _GOLD) + """SELECT
  order_year, order_month, loyalty_segment, count(*) AS n_sales, sum(total_price) AS revenue
FROM gold GROUP BY ALL"""

ORDERS_BY_STATE_SQL = _with(_CUSTOMERS, _ORDERS_SILVER, _STATE_ROWS) + "SELECT * FROM state_rows"

STATE_ORDERS_SQL = ORDERS_BY_STATE_SQL + " WHERE state = 'CA'"

STATE_SUMMARY_SQL = _with(_CUSTOMERS, _ORDERS_SILVER, _STATE_ROWS) + """SELECT w.state,
  count(r.state) AS n_orders, count(r.state) FILTER (WHERE r.is_large_order) AS n_large_orders,
  count(DISTINCT r.customer_id) AS n_customers, min(r.order_date) AS first_order_date,
  max(r.order_date) AS last_order_date
FROM (VALUES ('CA'), ('NY'), ('TX'), ('FL')) w(state) LEFT JOIN state_rows r ON r.state = w.state
GROUP BY w.state"""

UNROUTED_ORDERS_BY_STATE_SQL = _with(_CUSTOMERS, _ORDERS_SILVER) + """SELECT state, count(*) AS n_orders
FROM orders_silver WHERE state IS NULL OR state NOT IN ('CA', 'NY', 'TX', 'FL') GROUP BY state"""

ORDERS_DUPLICATE_CHECK_SQL = _with(_CUSTOMERS, _ORDERS_SILVER) + """SELECT
  (SELECT count(*) FROM orders_silver) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_silver)) AS n_distinct,
  (SELECT count(*) FROM orders_silver) > (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_silver))
    AS has_duplicates"""

DUPLICATE_SALES_ROWS_SQL = _with(_CUSTOMERS, _SALES_SILVER) + """SELECT *, count(*) AS n_copies
FROM sales_silver GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_SALES_SQL = _with(_CUSTOMERS) + """SELECT s.customer_id, s.product_name, s.product_category, s.order_date,
  s.total_price, timezone('UTC', s.loaded_at) AS loaded_at
FROM sale_records s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_key = s.customer_id)"""

ORPHAN_ORDERS_SQL = _with(_CUSTOMERS) + """SELECT o.* FROM sales_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_key = o.customer_id)"""

REPEATED_CUSTOMER_IDS_SQL = _with(_CUSTOMERS) + """SELECT customer_key AS customer_id,
  count(*) AS n_rows,
  count(DISTINCT (customer_id, customer_name, state, city, postcode, street, loyalty_segment,
                  units_purchased, valid_from, valid_to)) AS n_distinct_rows
FROM customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) >= 2"""

LAYER_ROW_COUNTS_SQL = """SELECT 'customer_drop' AS table_name, count(*) AS n_rows FROM customer_drop
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
UNION ALL SELECT 'config_desired', count(*) FROM config_desired
UNION ALL SELECT 'config_actual', count(*) FROM config_actual
UNION ALL SELECT 'config_changes', count(*) FROM config_changes
UNION ALL SELECT 'account_users', count(*) FROM account_users
UNION ALL SELECT 'group_requests', count(*) FROM group_requests"""

CUSTOMER_ID_PARSE_SQL = """SELECT raw_customer_id, """ + _int("raw_customer_id") + """ AS customer_id, n_rows
FROM (SELECT NULLIF(customer_id, '') AS raw_customer_id, count(*) AS n_rows FROM customer_drop GROUP BY 1)"""

CUSTOMER_NAME_TIDY_SQL = """SELECT raw_customer_name, """ + _tidy("raw_customer_name") + """ AS customer_name, n_rows
FROM (SELECT NULLIF(customer_name, '') AS raw_customer_name, count(*) AS n_rows FROM customer_drop GROUP BY 1)"""

SALES_PRICE_PARSE_SQL = """SELECT raw_total_price, """ + _double("raw_total_price") + """ AS total_price, n_rows
FROM (SELECT total_price AS raw_total_price, count(*) AS n_rows FROM sale_records GROUP BY 1)"""

SALES_DATE_PARSE_SQL = """SELECT raw_order_date, d AS order_date, CAST(year(d) AS INTEGER) AS order_year,
  strftime(d, '%m') AS order_month, n_rows
FROM (SELECT raw_order_date, """ + _date("raw_order_date") + """ AS d, n_rows
      FROM (SELECT order_date AS raw_order_date, count(*) AS n_rows FROM sale_records GROUP BY 1))"""

ORDER_DATES_UTC_SQL = """SELECT raw_order_datetime, seconds, """ + _epoch_date("seconds") + """ AS order_date, n_rows
FROM (SELECT raw_order_datetime, """ + _int("raw_order_datetime") + """ AS seconds, n_rows
      FROM (SELECT order_datetime AS raw_order_datetime, count(*) AS n_rows FROM sales_orders GROUP BY 1))"""

LARGE_ORDER_FLAGS_SQL = """SELECT raw_number_of_line_items, n_items, coalesce(n_items > 2, false) AS is_large_order, n_rows
FROM (SELECT raw_number_of_line_items, """ + _int("raw_number_of_line_items") + """ AS n_items, n_rows
      FROM (SELECT number_of_line_items AS raw_number_of_line_items, count(*) AS n_rows
            FROM sales_orders GROUP BY 1))"""

# Timestamps come back as UTC wall-clock values, as Spark returns them.
LOAD_SALES_BRONZE_SQL = """SELECT customer_id, product_name, product_category, order_date, total_price,
  timezone('UTC', loaded_at) AS loaded_at
FROM sale_records"""

LOAD_ORDERS_BRONZE_SQL = "SELECT * FROM sales_orders"

SALES_LOAD_DELAY_SQL = """SELECT CAST(year(d) AS INTEGER) AS order_year, strftime(d, '%m') AS order_month,
  count(*) AS n_sales, count(*) FILTER (WHERE delay > 3) AS n_late,
  avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
FROM (SELECT d, CAST(DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) - d AS INTEGER) AS delay
      FROM (SELECT """ + _date("order_date") + """ AS d, loaded_at FROM sale_records))
GROUP BY 1, 2"""

# Row counts of the ten tables a full refresh stores.
REFRESH_ROW_COUNTS_SQL = _with(
    _CUSTOMERS, _SALES_SILVER, _ORDERS_SILVER, _DEDUPED, _GOLD, _STATE_ROWS
) + """SELECT 'sales_bronze' AS table_name, count(*) AS n_rows FROM sale_records
UNION ALL SELECT 'orders_bronze', count(*) FROM sales_orders
UNION ALL SELECT 'customers_bronze', count(*) FROM customer_drop
UNION ALL SELECT 'customers_sales_silver', count(*) FROM deduped
UNION ALL SELECT 'customers_orders_silver', count(*) FROM orders_silver
UNION ALL SELECT 'customers_sales_gold', count(*) FROM gold
UNION ALL SELECT 'customers_orders_ca_silver', count(*) FROM state_rows WHERE state = 'CA'
UNION ALL SELECT 'customers_orders_ny_silver', count(*) FROM state_rows WHERE state = 'NY'
UNION ALL SELECT 'customers_orders_tx_silver', count(*) FROM state_rows WHERE state = 'TX'
UNION ALL SELECT 'customers_orders_fl_silver', count(*) FROM state_rows WHERE state = 'FL'"""

CURRENT_CUSTOMERS_SQL = f"""SELECT id AS customer_id, customer_name, state, city, postcode, street, loyalty_segment,
  units_purchased, valid_from
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
          valid_from DESC NULLS LAST, customer_name DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST,
          postcode DESC NULLS LAST, street DESC NULLS LAST, loyalty_segment DESC NULLS LAST,
          units_purchased DESC NULLS LAST) AS rn
      FROM (SELECT {_int("customer_id")} AS id, nullif(COLUMNS(* EXCLUDE customer_id), '') FROM customer_drop)
      WHERE id IS NOT NULL AND valid_to IS NULL)
WHERE rn = 1"""

GOLD_SALES_BY_STATE_SQL = f"""SELECT order_year, order_month, c.state, count(*) AS n_sales, sum(total_price) AS revenue
FROM (SELECT DISTINCT customer_id, product_name, order_date, total_price, order_year, order_month
      FROM ({CUSTOMER_SALES_GOLD_SQL})) s
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON c.customer_id = s.customer_id
GROUP BY order_year, order_month, c.state"""

PROMOTION_USAGE_SQL = f"""SELECT p.promo_code, count(DISTINCT order_number) AS n_orders,
  count(DISTINCT CASE WHEN {_int("number_of_line_items")} > 2 THEN order_number END) AS n_large_orders,
  CAST(sum(p.promo_qty) AS BIGINT) AS total_qty, avg(p.promo_disc) AS avg_disc
FROM (SELECT order_number, number_of_line_items, unnest(promo_info) AS p
      FROM (SELECT DISTINCT ON (order_number) * FROM sales_orders))
GROUP BY p.promo_code"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH bought AS (
  SELECT DISTINCT customer_id, order_date, product_name FROM ({CUSTOMER_SALES_GOLD_SQL})
  WHERE total_price > 0 AND product_name IS NOT NULL
), baskets AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought)),
products AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n_baskets,
  count(*) * any_value(baskets.n)::DOUBLE / any_value(pa.n) / any_value(pb.n) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_name < b.product_name
JOIN products pa ON pa.product_name = a.product_name JOIN products pb ON pb.product_name = b.product_name, baskets
GROUP BY a.product_name, b.product_name HAVING count(*) * 10000 >= any_value(baskets.n)"""
