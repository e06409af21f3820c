"""Reference SQL (DuckDB dialect) of the customer jobs, over the source tables as views under their own names."""

from tillroll.plans.retail_sql import _date, _double, _int

# The version of each sale's date by comparing it with every version of its customer.
CUSTOMER_SALES_AS_OF_SQL = f"""WITH sales AS (
  SELECT DISTINCT customer_id, product_name, {_date("order_date")} AS order_date, {_double("total_price")} AS total_price
  FROM sale_records
), versions AS (
  SELECT {_int("customer_id")} AS id, {_date("valid_from")} AS since, {_date("valid_to")} AS until,
    nullif(COLUMNS(* EXCLUDE (customer_id, valid_to)), '')
  FROM customer_drop
), ranked AS (
  SELECT s.*, v.* EXCLUDE (id), row_number() OVER (
    PARTITION BY s.customer_id, product_name, order_date, total_price
    ORDER BY valid_from DESC NULLS LAST, customer_name DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST,
      postcode DESC NULLS LAST, street DESC NULLS LAST, loyalty_segment DESC NULLS LAST, units_purchased DESC NULLS LAST) AS place
  FROM sales s JOIN versions v ON s.customer_id = v.id
    AND (since IS NULL OR since <= order_date) AND (until IS NULL OR until > order_date)
  WHERE order_date IS NOT NULL AND total_price IS NOT NULL AND NOT isnan(total_price)
)
SELECT customer_id, product_name, order_date, total_price, customer_name, state, loyalty_segment, units_purchased, valid_from
FROM ranked WHERE place = 1"""
