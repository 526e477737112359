"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each query reads the landed tables as views under their own names. The SQL is written in the
plain form: a cross join where the job avoids one, one global window where the job ranks by
ranges, and every daily load recomputed where the job builds the history in one pass. That
makes it an independent check of the scaled plans. Shared steps are constants below.
"""

from __future__ import annotations

END = "TIMESTAMP '9999-12-31 23:59:59.999999'"
RUN = "TIMESTAMP '2024-07-01 00:00:00'"


def code(c: str) -> str:
    return f"upper(rtrim(substring({c}, 1, 10)))"


ISSUED_KEYS = f"""
issued_keys AS (
  SELECT customer_key, customer_nk, domain_cd, created_ts FROM customer_keys
  UNION ALL
  SELECT -1, 'UNKNOWN', '', {RUN} WHERE NOT EXISTS (SELECT 1 FROM customer_keys WHERE customer_key = -1)
  UNION ALL
  SELECT CAST((SELECT greatest(coalesce(max(customer_key), 0), 0) FROM customer_keys)
              + row_number() OVER (ORDER BY nk) AS BIGINT), nk, 'retail', {RUN}
  FROM (SELECT DISTINCT coalesce(trim(email), '') AS nk FROM raw_customers) c
  WHERE NOT EXISTS (SELECT 1 FROM customer_keys k WHERE k.domain_cd = 'retail' AND k.customer_nk = c.nk)
)"""

MULTI_KEYS = f"""
multi_keys AS (
  SELECT customer_key, customer_nk, domain_cd, created_ts FROM customer_keys
  UNION ALL
  SELECT -1, 'UNKNOWN', '', {RUN} WHERE NOT EXISTS (SELECT 1 FROM customer_keys WHERE customer_key = -1)
  UNION ALL
  SELECT CAST((SELECT greatest(coalesce(max(customer_key), 0), 0) FROM customer_keys)
              + row_number() OVER (ORDER BY role, nk) AS BIGINT), nk, dom, {RUN}
  FROM (SELECT DISTINCT 0 AS role, 'retail' AS dom, coalesce(trim(email), '') AS nk FROM raw_customers
        UNION
        SELECT DISTINCT 1, 'families', coalesce(trim(last_name), '') FROM raw_customers) c
  WHERE NOT EXISTS (SELECT 1 FROM customer_keys k WHERE k.domain_cd = c.dom AND k.customer_nk = c.nk)
)"""

DISC_CUSTOMER = f"""
disc_customer AS (
  SELECT coalesce(k.customer_key, -1) AS customer_key, {RUN} AS customer_update_dttm,
         c.id, c.first_name, c.last_name, c.email, c.extract_date, c.location,
         CAST(c.extract_date AS TIMESTAMP) AS last_update_ts
  FROM raw_customers c
  LEFT JOIN issued_keys k ON k.domain_cd = 'retail' AND k.customer_nk = coalesce(trim(c.email), '')
),
key_by_id AS (
  SELECT id, min(customer_key) AS customer_key
  FROM (SELECT *, max(extract_date) OVER (PARTITION BY id) AS latest FROM disc_customer)
  WHERE extract_date = latest GROUP BY id
)"""

DISC_ORDER = f"""
disc_order AS (
  SELECT o.id AS order_key, {RUN} AS order_update_dttm, k.customer_key, o.product_code AS product_cd,
         o.order_status, o.checkout_sum, o.delivery_address, o.unit_price, o.quantity,
         o.order_tstmp AS order_dttm, o.extract_date
  FROM raw_orders o LEFT JOIN key_by_id k ON k.id = o.customer_id
)"""

SUMMARIES = f"""
cust_summary AS (
  SELECT customer_key, {code('product_cd')} AS product_cd, max(order_dttm) AS valid_from, {END} AS valid_to,
         CAST(sum(DISTINCT quantity) AS BIGINT) AS customer_order_cnt,
         CAST(sum(checkout_sum) AS DECIMAL(28,2)) AS customer_order_amt
  FROM disc_order GROUP BY 1, 2
),
prod_groups AS (
  SELECT {code('c.product_code')} AS g_cd, lower(substring(c.product_name, 1, 200)) AS g_name,
         min(substring(c.product_name, 1, 200)) AS product_name, max(o.order_dttm) AS valid_from,
         CAST(sum(o.quantity) AS BIGINT) AS product_order_cnt,
         CAST(sum(o.checkout_sum) AS DECIMAL(28,2)) AS product_order_amt
  FROM raw_product_catalog c LEFT JOIN disc_order o ON o.product_cd = c.product_code
  GROUP BY 1, 2
),
prod_summary AS (
  SELECT g_cd AS product_cd, product_name, valid_from,
         CASE WHEN valid_from IS NOT NULL THEN {END} END AS valid_to, product_order_cnt, product_order_amt
  FROM prod_groups
)"""

HISTORIES = f"""
loads AS (SELECT DISTINCT extract_date AS d FROM raw_orders),
cust_loads AS (
  SELECT l.d, o.customer_key, {code('o.product_cd')} AS product_cd, max(o.order_dttm) AS valid_from,
         CAST(sum(DISTINCT o.quantity) AS BIGINT) AS cnt, CAST(sum(o.checkout_sum) AS DECIMAL(28,2)) AS amt
  FROM loads l JOIN disc_order o ON o.extract_date <= l.d
  GROUP BY l.d, o.customer_key, 3
),
cust_points AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_key, product_cd, valid_from ORDER BY d DESC) AS rn
                 FROM cust_loads) WHERE rn = 1
),
cust_starts AS (
  SELECT * FROM (SELECT customer_key, product_cd, valid_from, cnt, amt,
                        lag(cnt) OVER w AS pc, lag(amt) OVER w AS pa, row_number() OVER w AS k
                 FROM cust_points WINDOW w AS (PARTITION BY customer_key, product_cd ORDER BY valid_from))
  WHERE k = 1 OR pc IS DISTINCT FROM cnt OR pa IS DISTINCT FROM amt
),
cust_history AS (
  SELECT customer_key, product_cd, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY customer_key, product_cd ORDER BY valid_from), {END}) AS valid_to,
         cnt AS customer_order_cnt, amt AS customer_order_amt
  FROM cust_starts
),
prod_loads AS (
  SELECT l.d, {code('c.product_code')} AS product_cd, lower(substring(c.product_name, 1, 200)) AS g_name,
         min(substring(c.product_name, 1, 200)) AS product_name, max(o.order_dttm) AS valid_from,
         CAST(sum(o.quantity) AS BIGINT) AS cnt, CAST(sum(o.checkout_sum) AS DECIMAL(28,2)) AS amt
  FROM loads l JOIN raw_product_catalog c ON c.extract_date <= l.d
  LEFT JOIN disc_order o ON o.product_cd = c.product_code AND o.extract_date <= l.d
  GROUP BY l.d, 2, 3
),
prod_points AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_cd, product_name, valid_from ORDER BY d DESC) AS rn
                 FROM prod_loads WHERE valid_from IS NOT NULL) WHERE rn = 1
),
prod_starts AS (
  SELECT * FROM (SELECT product_cd, product_name, valid_from, cnt, amt,
                        lag(cnt) OVER w AS pc, lag(amt) OVER w AS pa, row_number() OVER w AS k
                 FROM prod_points WINDOW w AS (PARTITION BY product_cd, product_name ORDER BY valid_from))
  WHERE k = 1 OR pc IS DISTINCT FROM cnt OR pa IS DISTINCT FROM amt
),
prod_history AS (
  SELECT product_cd, product_name, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY product_cd, product_name ORDER BY valid_from), {END}) AS valid_to,
         cnt AS product_order_cnt, amt AS product_order_amt
  FROM prod_starts
)"""


def _list(entries: str, order: str) -> str:
    return (f"SELECT customer_key, rtrim(substring(string_agg(product_name || ',', '' ORDER BY {order}, product_name), "
            f"1, 1000), ',') AS top_ordered_products FROM {entries} GROUP BY customer_key")


def marts(cust: str, prod: str, descending: bool) -> str:
    """Favourites, suggestions, timeline and value over a customer and a product summary."""
    cnt_order = "customer_order_cnt DESC NULLS LAST" if descending else "customer_order_cnt ASC NULLS FIRST"
    prod_order = "product_order_cnt DESC NULLS LAST" if descending else "product_order_cnt ASC NULLS FIRST"
    return f"""
cur_cust AS (SELECT * FROM {cust} WHERE valid_from <= {RUN} AND {RUN} < valid_to),
cur_prod AS (SELECT * FROM {prod} WHERE valid_from <= {RUN} AND {RUN} < valid_to),
fav_ranked AS (SELECT customer_key, product_cd, rank() OVER (PARTITION BY customer_key ORDER BY {cnt_order}) AS r FROM cur_cust),
fav_entries AS (SELECT f.customer_key, p.product_name, p.product_order_cnt FROM fav_ranked f
                JOIN cur_prod p ON p.product_cd = f.product_cd WHERE f.r <= 3),
fav AS ({_list('fav_entries', prod_order)}),
spine AS (SELECT customer_key FROM issued_keys WHERE domain_cd = 'retail'),
untried AS (SELECT s.customer_key, p.product_name, p.product_order_cnt FROM spine s CROSS JOIN cur_prod p
            WHERE NOT EXISTS (SELECT 1 FROM {cust} c WHERE c.customer_key = s.customer_key AND c.product_cd = p.product_cd)),
untried_ranked AS (SELECT *, rank() OVER (PARTITION BY customer_key ORDER BY {prod_order}) AS r FROM untried),
untried_top AS (SELECT * FROM untried_ranked WHERE r <= 3),
rec AS ({_list('untried_top', prod_order)}),
tl AS (SELECT customer_key,
              CAST(date_diff('day', CAST(max(valid_from) AS DATE), CAST({RUN} AS DATE)) AS INT) AS last_order_days_ago,
              CAST((year(max(valid_from)) - year(min(valid_from))) * 12 + month(max(valid_from)) - month(min(valid_from)) AS INT)
                AS customer_for_month
       FROM {cust} GROUP BY customer_key),
spend AS (SELECT customer_key, CAST(sum(customer_order_amt) AS DECIMAL(38,2)) AS customer_value_amt
          FROM cur_cust GROUP BY customer_key),
val_ranked AS (SELECT customer_key, customer_value_amt,
                      rank() OVER (ORDER BY customer_value_amt ASC NULLS FIRST) AS r, count(*) OVER () AS n FROM spend),
val AS (SELECT customer_key, customer_value_amt,
               CASE WHEN n = 1 THEN 0.0 ELSE (r - 1) / (n - 1) END AS value_rank,
               CAST(CAST(CASE WHEN n = 1 THEN 0 ELSE (200 * (r - 1) + (n - 1)) // (2 * (n - 1)) END AS DECIMAL(4,0)) / 10
                    AS DECIMAL(3,1)) AS value_score
        FROM val_ranked),
profile AS (
  SELECT s.customer_key,
         'Last ordered ' || CAST(tl.last_order_days_ago AS VARCHAR) || ' days ago' AS last_order,
         'Has been customer for ' || CAST(tl.customer_for_month AS VARCHAR) || ' months' AS customer_since,
         'Customer value is ' || CAST(val.value_score AS VARCHAR) || '/ 10' AS customer_value,
         'Customer favourite products ' || fav.top_ordered_products AS customer_favourite_products,
         'Customer should try ' || rec.top_ordered_products AS everyonelse_favourite_products
  FROM spine s LEFT JOIN tl USING (customer_key) LEFT JOIN val USING (customer_key)
  LEFT JOIN fav USING (customer_key) LEFT JOIN rec USING (customer_key)
)"""


def with_ctes(*parts: str, select: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n" + select


PIPELINE = (ISSUED_KEYS, DISC_CUSTOMER, DISC_ORDER, SUMMARIES)

STATUS_TIMELINE = f"""
status_winners AS (
  SELECT customer_id, changed_at, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at
                                 ORDER BY extract_date DESC, event_id DESC, state DESC NULLS LAST) AS rn
    FROM customer_status_changes WHERE changed_at IS NOT NULL) WHERE rn = 1
),
status_starts AS (
  SELECT * FROM (SELECT *, lag(state) OVER w AS prev, row_number() OVER w AS k
                 FROM status_winners WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at))
  WHERE k = 1 OR prev IS DISTINCT FROM state
),
status_timeline AS (
  SELECT customer_id, state, changed_at AS valid_from,
         coalesce(lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at), {END}) AS valid_to
  FROM status_starts
)"""


def image_history(table: str, payload: list[str], winner: list[str], out: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in winner)
    cols = ", ".join(payload)
    distinct = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in payload)
    return f"""
{out}_points AS (
  SELECT id, CAST(extract_date AS TIMESTAMP) AS valid_from, {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extract_date ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1
),
{out}_starts AS (
  SELECT * FROM (SELECT *, row_number() OVER w AS k, ({distinct}) AS changed
                 FROM {out}_points WINDOW w AS (PARTITION BY id ORDER BY valid_from))
  WHERE k = 1 OR changed
),
{out} AS (
  SELECT id, {cols}, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from), {END}) AS valid_to
  FROM {out}_starts
)"""


CUSTOMER_IMAGE = image_history("raw_customers", ["first_name", "last_name", "email"],
                               ["email", "last_name", "first_name"], "customer_image")
ORDER_IMAGE = image_history("raw_orders", ["customer_id", "product_code", "order_status", "checkout_sum",
                                           "delivery_address", "unit_price", "quantity", "order_tstmp"],
                            ["order_status", "checkout_sum", "quantity", "customer_id", "product_code",
                             "delivery_address", "unit_price", "order_tstmp"], "order_image")

IMAGE_UP_TO_CUTOFF = image_history("(SELECT * FROM raw_customers WHERE extract_date <= DATE '2023-12-31')",
                                   ["first_name", "last_name", "email"], ["email", "last_name", "first_name"],
                                   "image_to_cutoff")

# The order row a payment is matched with: latest extract, then the greatest status, checkout
# sum and order time (NULL lowest), the same pick the jobs make among differing rows.
LATEST_ORDER = """
latest_order AS (
  SELECT id, order_tstmp, checkout_sum, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, order_status DESC NULLS LAST,
                                 checkout_sum DESC NULLS LAST, order_tstmp DESC NULLS LAST) AS rn
    FROM raw_orders) WHERE rn = 1
),
control AS (
  SELECT p.payment_tstmp AS payment_dttm, o.order_tstmp AS order_dttm, p.payment_amount,
         o.checkout_sum AS order_checkout_sum, o.order_status, p.id AS source_system_payment_id, p.extract_date
  FROM raw_payments p LEFT JOIN latest_order o ON o.id = p.order_id
)"""

# One row per order, from its latest extract.
ORDER_ROWS = """
order_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, order_status DESC NULLS LAST,
      checkout_sum DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST, product_code DESC NULLS LAST,
      delivery_address DESC NULLS LAST, unit_price DESC NULLS LAST, order_tstmp DESC, location DESC) AS rn
    FROM raw_orders) WHERE rn = 1
)"""

# Every day of the years in use has its own row; open periods end with the last of them.
PRICE_HISTORY = """
price_days AS (
  SELECT * FROM (
    SELECT product_code, d, unit_price, row_number() OVER (
      PARTITION BY product_code, d ORDER BY start_date DESC, extract_date DESC, unit_price DESC NULLS LAST) AS rn
    FROM (SELECT *, CAST(unnest(generate_series(start_date, least(coalesce(end_date, DATE '2030-12-31'),
                                DATE '2030-12-31'), INTERVAL 1 DAY)) AS DATE) AS d FROM raw_product_catalog)) WHERE rn = 1
),
price_starts AS (
  SELECT *, sum(CASE WHEN k > 1 AND pd = d - 1 AND pp IS NOT DISTINCT FROM unit_price THEN 0 ELSE 1 END)
    OVER (PARTITION BY product_code ORDER BY d) AS period
  FROM (SELECT *, lag(d) OVER w AS pd, lag(unit_price) OVER w AS pp, row_number() OVER w AS k
        FROM price_days WINDOW w AS (PARTITION BY product_code ORDER BY d))
),
price_history AS (
  SELECT product_code, unit_price, min(d) AS valid_from,
         CASE WHEN max(d) = DATE '2030-12-31' THEN DATE '9999-12-31' ELSE CAST(max(d) + 1 AS DATE) END AS valid_to
  FROM price_starts GROUP BY product_code, period, unit_price
)"""

CUSTOMER_DIMENSION = f"""
dim_instants AS (
  SELECT id, valid_from AS t FROM customer_image
  UNION SELECT s.customer_id, s.valid_from FROM status_timeline s
  WHERE s.valid_from > (SELECT min(valid_from) FROM customer_image i WHERE i.id = s.customer_id)
),
dim_values AS (
  SELECT d.id, d.t, coalesce(k.customer_key, -1) AS customer_key, i.first_name, i.last_name,
         regexp_replace(coalesce(trim(i.email), ''), '(?s)^(.{{3}})[^@]*(@.*)$', '\\1***\\2') AS email, s.state
  FROM dim_instants d JOIN customer_image i ON i.id = d.id AND i.valid_from <= d.t AND d.t < i.valid_to
  LEFT JOIN status_timeline s ON s.customer_id = d.id AND s.valid_from <= d.t AND d.t < s.valid_to
  LEFT JOIN issued_keys k ON k.domain_cd = 'retail' AND k.customer_nk = coalesce(trim(i.email), '')
),
customer_dimension AS (
  SELECT id, customer_key, first_name, last_name, email, state, t AS valid_from,
         coalesce(lead(t) OVER (PARTITION BY id ORDER BY t), {END}) AS valid_to
  FROM (SELECT *, row_number() OVER w AS k, lag(row(customer_key, first_name, last_name, email, state)) OVER w AS before
        FROM dim_values WINDOW w AS (PARTITION BY id ORDER BY t))
  WHERE k = 1 OR before IS DISTINCT FROM row(customer_key, first_name, last_name, email, state)
)"""

FEEDS = [("orders", "raw_orders"), ("payments", "raw_payments"), ("customers", "raw_customers"),
         ("product_catalog", "raw_product_catalog")]
LANDING_INVENTORY = " UNION ALL ".join(
    f"SELECT '{name}' AS feed, location,"
    r" TRY_CAST(regexp_extract(location, 'extract_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS extract_date,"
    f" count(*) AS row_count FROM {table} GROUP BY location" for name, table in FEEDS)


def _failures(name: str, query: str) -> str:
    return f"SELECT '{name}' AS test_name, CAST((SELECT count(*) FROM ({query})) AS BIGINT) AS failures"


def _unique(table: str, col: str) -> str:
    return f"SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"


DATA_TESTS = " UNION ALL ".join([
    _failures("customers.id.unique", _unique("raw_customers", "id")),
    _failures("customers.id.not_null", "SELECT 1 FROM raw_customers WHERE id IS NULL"),
    _failures("orders.id.unique", _unique("raw_orders", "id")),
    _failures("orders.id.not_null", "SELECT 1 FROM raw_orders WHERE id IS NULL"),
    _failures("orders.order_status.accepted",
              "SELECT DISTINCT order_status FROM raw_orders WHERE order_status IS NOT NULL AND order_status"
              " NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')"),
    _failures("payments.id.unique", _unique("raw_payments", "id")),
    _failures("payments.id.not_null", "SELECT 1 FROM raw_payments WHERE id IS NULL"),
    _failures("payments.payment_method.accepted",
              "SELECT DISTINCT payment_method FROM raw_payments WHERE payment_method IS NOT NULL AND payment_method"
              " NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')"),
    _failures("customer_profile.customer_key.unique", _unique("profile", "customer_key")),
    _failures("customer_profile.customer_key.not_null", "SELECT 1 FROM profile WHERE customer_key IS NULL"),
])

STAGED = "*, CAST(extract_date AS TIMESTAMP) AS last_update_ts"
STATUS_CUTOFF = "DATE '2024-03-31'"
IMAGE_CUTOFF = "DATE '2023-12-31'"

REFERENCE_SQL: dict[str, str] = {
    "stage_orders": f"SELECT {STAGED} FROM raw_orders",
    "stage_customers": f"SELECT {STAGED} FROM raw_customers",
    "stage_payments": f"SELECT {STAGED} FROM raw_payments",
    "stage_product_catalog": f"SELECT {STAGED} FROM raw_product_catalog",
    "natural_keys": ("SELECT id, extract_date, coalesce(trim(first_name), '') || '|' || coalesce(trim(last_name), '')"
                     " || '|' || coalesce(trim(email), '') AS natural_key FROM raw_customers"),
    "customer_reference": (r"SELECT customer_key, regexp_replace(customer_nk, '(?s)^(.{3})[^@]*(@.*)$', '\1***\2')"
                           " AS email FROM customer_keys WHERE domain_cd = 'retail'"),
    "customers_without_key": ("SELECT coalesce(trim(email), '') AS customer_nk, count(*) AS customer_rows,"
                              " min(extract_date) AS first_extract FROM raw_customers c WHERE NOT EXISTS ("
                              "SELECT 1 FROM customer_keys k WHERE k.domain_cd = 'retail'"
                              " AND k.customer_nk = coalesce(trim(c.email), '')) GROUP BY 1"),
    "issue_customer_keys": with_ctes(ISSUED_KEYS, select="SELECT * FROM issued_keys"),
    "issue_keys_multi_domain": with_ctes(MULTI_KEYS, select="SELECT * FROM multi_keys"),
    "light_integrated_customers": with_ctes(MULTI_KEYS, CUSTOMER_IMAGE, select=(
        "SELECT i.id, i.first_name, i.email, coalesce(r.customer_key, -1) AS customer_key,"
        " coalesce(f.customer_key, -1) AS family_key FROM customer_image i"
        " LEFT JOIN multi_keys r ON r.domain_cd = 'retail' AND r.customer_nk = coalesce(trim(i.email), '')"
        " LEFT JOIN multi_keys f ON f.domain_cd = 'families' AND f.customer_nk = coalesce(trim(i.last_name), '')"
        f" WHERE i.valid_from <= {RUN} AND {RUN} < i.valid_to")),
    "customer_image_delta_by_valid_from": with_ctes(IMAGE_UP_TO_CUTOFF, select=(
        f"SELECT {STAGED} FROM raw_customers WHERE CAST(extract_date AS TIMESTAMP) > coalesce("
        "(SELECT max(valid_from) FROM image_to_cutoff), TIMESTAMP '0001-01-01 00:00:00')")),
    "discover_customers": with_ctes(ISSUED_KEYS, DISC_CUSTOMER, select="SELECT * FROM disc_customer"),
    "discover_orders": with_ctes(ISSUED_KEYS, DISC_CUSTOMER, DISC_ORDER,
                                 select="SELECT * EXCLUDE (extract_date) FROM disc_order"),
    "discover_payments": with_ctes(ISSUED_KEYS, DISC_CUSTOMER, select=(
        f"SELECT p.id AS payment_key, {RUN} AS payment_update_dttm, p.payment_amount, k.customer_key,"
        " p.order_id AS order_key, p.payment_tstmp AS payment_dttm"
        " FROM raw_payments p LEFT JOIN key_by_id k ON k.id = p.customer_id")),
    "discover_product_catalog": (f"SELECT product_code AS product_cd, {RUN} AS order_update_dttm, product_name,"
                                 " unit_price, start_date, end_date FROM raw_product_catalog"),
    "customer_product_summary": with_ctes(*PIPELINE, select="SELECT * FROM cust_summary"),
    "product_summary": with_ctes(*PIPELINE, select="SELECT * FROM prod_summary"),
    "customer_product_summary_history": with_ctes(*PIPELINE, HISTORIES, select="SELECT * FROM cust_history"),
    "product_summary_history": with_ctes(*PIPELINE, HISTORIES, select="SELECT * FROM prod_history"),
    "customer_product_summary_as_of": with_ctes(*PIPELINE, HISTORIES, select=(
        "SELECT * FROM cust_history WHERE valid_from <= TIMESTAMP '2023-06-30 00:00:00'"
        " AND TIMESTAMP '2023-06-30 00:00:00' < valid_to")),
    "product_summary_as_of": with_ctes(*PIPELINE, HISTORIES, select=(
        "SELECT * FROM prod_history WHERE valid_from <= TIMESTAMP '2023-06-30 00:00:00'"
        " AND TIMESTAMP '2023-06-30 00:00:00' < valid_to")),
    "product_popularity_rank": with_ctes(*PIPELINE, select=(
        "SELECT product_cd, product_name, product_order_cnt, product_order_amt,"
        " CAST(rank() OVER (ORDER BY product_order_cnt ASC NULLS FIRST) AS INT) AS rank_asc,"
        " CAST(rank() OVER (ORDER BY product_order_cnt DESC NULLS LAST) AS INT) AS rank_desc"
        f" FROM prod_summary WHERE valid_from <= {RUN} AND {RUN} < valid_to")),
    "favourite_products": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False), select="SELECT * FROM fav"),
    "favourite_products_most_ordered": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", True),
                                                 select="SELECT * FROM fav"),
    "recommend_untried_products": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False),
                                            select="SELECT * FROM rec"),
    "recommend_untried_most_ordered": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", True),
                                                select="SELECT * FROM rec"),
    "customer_timeline": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False), select="SELECT * FROM tl"),
    "customer_value_rank": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False), select="SELECT * FROM val"),
    "customer_profile": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False),
                                  select="SELECT * FROM profile"),
    "customer_profile_most_ordered": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", True),
                                               select="SELECT * FROM profile"),
    "customer_profile_from_history": with_ctes(*PIPELINE, HISTORIES, marts("cust_history", "prod_history", False),
                                               select="SELECT * FROM profile"),
    "retail_warehouse_run": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False),
                                      select="SELECT * FROM profile"),
    "publish_customer_profile": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False),
                                          select="SELECT * FROM profile"),
    "duplicate_order_ids": "SELECT id, count(*) AS row_count FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
    "duplicate_payment_ids": "SELECT id, count(*) AS row_count FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
    "duplicate_customer_ids": ("SELECT id, count(*) AS row_count, count(DISTINCT extract_date) AS extract_count"
                               " FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"),
    "duplicate_catalogue_codes": (f"SELECT {code('product_code')} AS product_cd, count(*) AS row_count,"
                                  " count(DISTINCT product_code) AS spellings FROM raw_product_catalog"
                                  " GROUP BY 1 HAVING count(*) > 1"),
    "orders_missing_customer": "SELECT * FROM raw_orders WHERE customer_id IS NULL",
    "unlisted_order_statuses": ("SELECT order_status, count(*) AS row_count FROM raw_orders WHERE order_status IS NOT NULL"
                                " AND order_status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')"
                                " GROUP BY 1"),
    "unlisted_payment_methods": ("SELECT payment_method, count(*) AS row_count FROM raw_payments"
                                 " WHERE payment_method IS NOT NULL AND payment_method NOT IN"
                                 " ('credit_card', 'coupon', 'bank_transfer', 'gift_card') GROUP BY 1"),
    "orphan_orders": ("SELECT id, customer_id, order_tstmp, extract_date FROM raw_orders o WHERE customer_id IS NOT NULL"
                      " AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.customer_id)"),
    "orphan_payments": ("SELECT id, order_id, payment_amount, payment_tstmp, extract_date,"
                        " CASE WHEN order_id IS NULL THEN 'no order id' ELSE 'unknown order' END AS reason"
                        " FROM raw_payments p WHERE order_id IS NULL"
                        " OR NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)"),
    "uncatalogued_products": ("SELECT product_code, count(*) AS order_rows, CAST(sum(quantity) AS BIGINT) AS quantity_sum,"
                              f" {code('product_code')} IN (SELECT {code('product_code')} FROM raw_product_catalog"
                              f" WHERE product_code IS NOT NULL) AS normalized_match"
                              " FROM raw_orders o WHERE product_code IS NOT NULL AND NOT EXISTS ("
                              "SELECT 1 FROM raw_product_catalog c WHERE c.product_code = o.product_code) GROUP BY 1"),
    "normalized_product_codes": (f"SELECT product_code, {code('product_code')} AS product_cd,"
                                 r" regexp_matches(product_code, '[^\x{00}-\x{FF}]') AS non_latin,"
                                 " bool_or(cat) AS in_catalogue, bool_or(NOT cat) AS on_orders FROM ("
                                 "SELECT product_code, false AS cat FROM raw_orders UNION ALL"
                                 " SELECT product_code, true FROM raw_product_catalog) WHERE product_code IS NOT NULL"
                                 " GROUP BY 1"),
    "non_latin_product_names": ("SELECT product_code, product_name, count(*) AS row_count,"
                                r" regexp_extract(product_name, '([^\x{00}-\x{FF}])', 1) AS first_char"
                                r" FROM raw_product_catalog WHERE regexp_matches(product_name, '[^\x{00}-\x{FF}]')"
                                " GROUP BY 1, 2"),
    "quarantine_invalid_orders": (
        "SELECT id, extract_date, location, reasons FROM (SELECT o.id, o.extract_date, o.location,"
        " list_filter([CASE WHEN o.customer_id IS NULL THEN 'missing_customer' END,"
        " CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.customer_id)"
        " THEN 'unknown_customer' END,"
        " CASE WHEN o.order_status IS NOT NULL AND o.order_status NOT IN"
        " ('placed', 'shipped', 'completed', 'return_pending', 'returned') THEN 'unlisted_status' END],"
        " lambda x: x IS NOT NULL) AS reasons FROM raw_orders o) WHERE len(reasons) > 0"),
    "customer_current_rows": (
        "SELECT id, first_name, last_name, email, extract_date, extract_count FROM ("
        " SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, email DESC NULLS LAST,"
        " last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS rn,"
        " count(DISTINCT extract_date) OVER (PARTITION BY id) AS extract_count FROM raw_customers) WHERE rn = 1"),
    "customer_status_timeline": with_ctes(STATUS_TIMELINE, select="SELECT * FROM status_timeline"),
    "customer_status_as_of": with_ctes(STATUS_TIMELINE, select=(
        "SELECT * FROM status_timeline WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'"
        " AND TIMESTAMP '2024-01-01 00:00:00' < valid_to")),
    "backdated_status_merge": with_ctes(STATUS_TIMELINE, select="SELECT * FROM status_timeline"),
    "customer_status_history_incremental": with_ctes(STATUS_TIMELINE, select="SELECT * FROM status_timeline"),
    "customer_status_delta": f"SELECT * FROM customer_status_changes WHERE extract_date > {STATUS_CUTOFF}",
    "customer_source_image": f"SELECT {STAGED} FROM raw_customers",
    "payment_source_image": f"SELECT {STAGED} FROM raw_payments",
    "accumulate_staged_orders": f"SELECT {STAGED} FROM raw_orders",
    "customer_source_image_history": with_ctes(CUSTOMER_IMAGE, select="SELECT * FROM customer_image"),
    "order_source_image_history": with_ctes(ORDER_IMAGE, select="SELECT * FROM order_image"),
    "order_status_transitions": with_ctes(ORDER_IMAGE, select=(
        "SELECT id AS order_id, from_status, order_status AS to_status, valid_from AS changed_at,"
        " CAST(date_diff('day', CAST(since AS DATE), CAST(valid_from AS DATE)) AS INT) AS days_in_previous"
        " FROM (SELECT *, lag(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS since FROM"
        " (SELECT *, lag(order_status) OVER w AS from_status, row_number() OVER w AS n FROM order_image"
        " WINDOW w AS (PARTITION BY id ORDER BY valid_from)) WHERE n = 1 OR from_status IS DISTINCT FROM order_status)"
        " WHERE n > 1")),
    "order_status_as_of": with_ctes(ORDER_IMAGE, select=(
        "SELECT * FROM order_image WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'"
        " AND TIMESTAMP '2024-01-01 00:00:00' < valid_to")),
    "customer_image_delta_by_landing": (
        f"SELECT {STAGED} FROM raw_customers WHERE extract_date > coalesce("
        f"(SELECT max(extract_date) FROM raw_customers WHERE extract_date <= {IMAGE_CUTOFF}), DATE '0001-01-01')"),
    "register_landing_feeds": LANDING_INVENTORY,
    "product_price_history": with_ctes(PRICE_HISTORY, select="SELECT * FROM price_history"),
    "customer_dimension": with_ctes(ISSUED_KEYS, CUSTOMER_IMAGE, STATUS_TIMELINE, CUSTOMER_DIMENSION,
                                    select="SELECT * FROM customer_dimension"),
    "sales_star_schema": with_ctes(
        ISSUED_KEYS, CUSTOMER_IMAGE, STATUS_TIMELINE, CUSTOMER_DIMENSION, PRICE_HISTORY, ORDER_ROWS, select=(
            "SELECT o.id AS order_key, o.order_tstmp AS order_dttm, coalesce(c.customer_key, -1) AS customer_key,"
            " c.valid_from AS customer_valid_from, o.product_code, p.valid_from AS product_valid_from,"
            " p.unit_price AS list_price, o.order_status, o.quantity, o.unit_price, o.checkout_sum FROM order_rows o"
            " LEFT JOIN customer_dimension c ON c.id = o.customer_id AND c.valid_from = coalesce("
            "(SELECT max(valid_from) FROM customer_dimension v WHERE v.id = o.customer_id AND v.valid_from <= o.order_tstmp),"
            " (SELECT min(valid_from) FROM customer_dimension v WHERE v.id = o.customer_id))"
            " LEFT JOIN price_history p ON p.product_code = o.product_code"
            " AND p.valid_from <= CAST(o.order_tstmp AS DATE) AND CAST(o.order_tstmp AS DATE) < p.valid_to")),
    "monthly_product_sales": with_ctes(ORDER_ROWS, f"""
sales AS (
  SELECT CAST(date_trunc('month', order_tstmp) AS DATE) AS month, {code('product_code')} AS product_cd,
         count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(checkout_sum) AS DECIMAL(28,2)) AS sales_amt,
         count(*) FILTER (WHERE order_status = 'returned') AS returned_count
  FROM order_rows GROUP BY 1, 2
)""", select=(
        "SELECT s.*, CAST(s.sales_amt AS DOUBLE) / nullif(CAST(sum(s.sales_amt) OVER (PARTITION BY s.month) AS DOUBLE), 0)"
        " AS sales_share, b.sales_amt AS previous_amt FROM sales s LEFT JOIN sales b"
        " ON b.product_cd IS NOT DISTINCT FROM s.product_cd AND b.month + INTERVAL 1 MONTH = s.month")),
    "match_orphan_payments": with_ctes(ORDER_ROWS, """
paid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC NULLS LAST, order_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, payment_amount DESC NULLS LAST, payment_tstmp DESC NULLS LAST,
      payment_method DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM raw_payments) WHERE rn = 1
), open_orders AS (
  SELECT o.id, o.customer_id, o.order_tstmp, o.checkout_sum - coalesce(sum(p.payment_amount), 0) AS left_amt
  FROM order_rows o LEFT JOIN paid p ON p.order_id = o.id WHERE o.id IS NOT NULL
  GROUP BY o.id, o.customer_id, o.order_tstmp, o.checkout_sum
), orphans AS (
  SELECT * FROM paid p WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
), fits AS (
  SELECT p.id AS payment, o.id AS fitting, count(*) OVER (PARTITION BY o.id) AS rivals
  FROM orphans p JOIN open_orders o ON o.customer_id = p.customer_id AND o.left_amt = p.payment_amount
    AND o.left_amt > 0 AND o.order_tstmp <= p.payment_tstmp
)""", select=(
        "SELECT p.id AS payment_key, any_value(p.customer_id) AS customer_id, any_value(p.payment_amount) AS payment_amount,"
        " count(f.fitting) AS fitting_orders, CASE WHEN count(f.fitting) = 1 AND max(f.rivals) = 1 THEN max(f.fitting) END"
        " AS order_key FROM orphans p LEFT JOIN fits f ON f.payment IS NOT DISTINCT FROM p.id GROUP BY p.id")),
    "customer_lifetime_value": with_ctes(ISSUED_KEYS, DISC_CUSTOMER, ORDER_ROWS, select=(
        "SELECT customer_key, t AS valid_from, coalesce(lead(t) OVER w, " + END + ") AS valid_to,"
        " CAST(sum(n) OVER w AS BIGINT) AS order_count, CAST(sum(amt) OVER w AS DECIMAL(28,2)) AS lifetime_amt"
        " FROM (SELECT k.customer_key, o.order_tstmp AS t, count(*) AS n, sum(o.checkout_sum) AS amt"
        " FROM order_rows o JOIN key_by_id k ON k.id = o.customer_id WHERE k.customer_key IS NOT NULL GROUP BY 1, 2)"
        " WINDOW w AS (PARTITION BY customer_key ORDER BY t)")),
    "late_landing_report": " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, extract_date, count(*) AS rows,"
        f" count(*) FILTER (WHERE date_diff('day', CAST({col} AS DATE), extract_date) > 1) AS late_rows,"
        f" CAST(max(date_diff('day', CAST({col} AS DATE), extract_date)) AS INT) AS max_days_late"
        f" FROM {table} GROUP BY extract_date"
        for feed, table, col in [("orders", "raw_orders", "order_tstmp"), ("payments", "raw_payments", "payment_tstmp"),
                                 ("customer_status", "customer_status_changes", "changed_at")]),
    "retail_data_tests": with_ctes(*PIPELINE, marts("cust_summary", "prod_summary", False), select=(
        f"SELECT test_name, failures, failures = 0 AS passed FROM ({DATA_TESTS})")),
    "payment_control": with_ctes(LATEST_ORDER, select="SELECT * EXCLUDE (extract_date) FROM control"),
    "upsert_payment_control": with_ctes(LATEST_ORDER, select=(
        "SELECT * EXCLUDE (extract_date, latest) FROM (SELECT *, max(extract_date) OVER"
        " (PARTITION BY source_system_payment_id) AS latest FROM control) WHERE extract_date = latest")),
    "order_payment_balance": with_ctes(LATEST_ORDER, select=(
        "SELECT o.id AS order_id, o.checkout_sum, o.order_status, CAST(coalesce(p.payment_count, 0) AS BIGINT)"
        " AS payment_count, CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid_amount,"
        " CAST(CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) - o.checkout_sum AS DECIMAL(29,2)) AS balance"
        " FROM latest_order o LEFT JOIN (SELECT order_id, count(DISTINCT id) AS payment_count,"
        " sum(payment_amount) AS paid FROM (SELECT DISTINCT * FROM raw_payments) WHERE order_id IS NOT NULL"
        " GROUP BY order_id) p ON p.order_id = o.id")),
    "upsert_orders_by_extract": with_ctes(ISSUED_KEYS, DISC_CUSTOMER, DISC_ORDER, select=(
        "SELECT * EXCLUDE (extract_date, latest) FROM (SELECT *, max(extract_date) OVER (PARTITION BY order_key)"
        " AS latest FROM disc_order) WHERE extract_date = latest")),
}


HISTORY_KEYS = {"customer_source_image_history": ("customer_image", "id"),
                "customer_product_summary_history": ("cust_history", "customer_key, product_cd"),
                "product_summary_history": ("prod_history", "product_cd, product_name")}
REFERENCE_SQL["fold_stored_histories"] = with_ctes(*PIPELINE, HISTORIES, CUSTOMER_IMAGE, select=" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS version_count,"
    f" (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS key_count,"
    f" count(*) FILTER (valid_to = {END}) AS open_count FROM {table}" for name, (table, keys) in HISTORY_KEYS.items()))

REFERENCE_SQL["customer_identity_groups"] = with_ctes("""
RECURSIVE known AS (SELECT DISTINCT id, trim(email) AS email FROM main.raw_customers WHERE trim(email) <> ''),
reached AS (
  SELECT id AS start, id FROM known
  UNION
  SELECT r.start, other.id FROM reached r JOIN known own ON own.id = r.id JOIN known other ON other.email = own.email
),
persons AS (SELECT id, min(start) AS person_id FROM reached GROUP BY id)""", ISSUED_KEYS, select="""
SELECT customer_key, person_id, count(*) OVER (PARTITION BY person_id) AS key_count
FROM (SELECT DISTINCT k.customer_key, p.person_id FROM issued_keys k JOIN known c ON c.email = k.customer_nk
      JOIN persons p ON p.id = c.id WHERE k.domain_cd = 'retail')""")

AUDITED = {
    "raw_customers": ("main.raw_customers", ["first_name", "last_name", "email", "location"]),
    "raw_orders": ("main.raw_orders", ["product_code", "order_status", "delivery_address", "location"]),
    "raw_payments": ("main.raw_payments", ["payment_method", "location"]),
    "discover_customers": ("main.raw_customers", ["first_name", "last_name", "email", "location"]),
    "discover_orders": ("(SELECT *, product_code AS product_cd FROM main.raw_orders)",
                        ["product_cd", "order_status", "delivery_address"]),
    "light_integrated_customers": (f"(SELECT * FROM customer_image WHERE valid_from <= {RUN} AND {RUN} < valid_to)",
                                   ["first_name", "email"]),
    "customer_reference": ("(SELECT regexp_replace(customer_nk, '^(.{3})[^@]*(@.*)$', '\\1***\\2', 's') AS email"
                           " FROM multi_keys WHERE domain_cd = 'retail')", ["email"])}
REFERENCE_SQL["personal_data_audit"] = with_ctes(MULTI_KEYS, CUSTOMER_IMAGE, select=" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, '{domain}' AS domain_cd,"
    f" count(k.customer_key) AS exposed_rows, count(DISTINCT k.customer_key) AS exposed_keys FROM {table} t"
    f" JOIN multi_keys k ON k.domain_cd = '{domain}' AND k.customer_nk <> '' AND k.customer_nk = trim(t.{column})"
    for name, (table, columns) in AUDITED.items() for column in columns for domain in ("retail", "families")))

REFERENCE_SQL["erase_customer_data"] = with_ctes(ISSUED_KEYS, STATUS_TIMELINE, f"""
subjects AS (SELECT customer_id AS id FROM status_timeline WHERE valid_to = {END} AND state = 'closed'),
own_emails AS (SELECT trim(email) AS email FROM raw_customers WHERE trim(email) <> '' GROUP BY 1
               HAVING bool_and(id IN (SELECT id FROM subjects)))""", select="""
SELECT 'raw_customers' AS table_name, 'first_name' AS column_name, count(first_name) AS erased_values
FROM raw_customers WHERE id IN (SELECT id FROM subjects)
UNION ALL SELECT 'raw_customers', 'last_name', count(last_name) FROM raw_customers WHERE id IN (SELECT id FROM subjects)
UNION ALL SELECT 'raw_customers', 'email', count(*) FROM raw_customers WHERE trim(email) IN (SELECT email FROM own_emails)
UNION ALL SELECT 'raw_orders', 'delivery_address', count(delivery_address)
FROM raw_orders WHERE customer_id IN (SELECT id FROM subjects)
UNION ALL SELECT 'customer_keys', 'customer_nk', count(*) FROM issued_keys
WHERE domain_cd = 'retail' AND customer_nk IN (SELECT email FROM own_emails)""")

RELEASED = {"discover_customers": "disc_customer", "discover_orders": "disc_order", "discover_payments": "raw_payments",
            "discover_product_catalog": "raw_product_catalog", "customer_reference": "spine",
            "customer_product_summary": "cust_summary", "product_summary": "prod_summary", "payment_control": "raw_payments",
            "customer_profile": "spine"}


def _release(day: str, until: str, current: str) -> str:
    """Row counts of one release, over the feeds as they had landed by ``until``."""
    feeds = ",".join(f"{feed} AS (SELECT * FROM main.{feed} WHERE extract_date <= DATE '{until}')" for _, feed in FEEDS)
    spine = "spine AS (SELECT 1 FROM issued_keys WHERE domain_cd = 'retail')"
    return "SELECT * FROM (" + with_ctes(feeds, *PIPELINE, spine, select=" UNION ALL ".join(
        f"SELECT DATE '{day}' AS release_date, '{name}' AS table_name, count(*) AS row_count, {current} AS is_current"
        f" FROM {table}" for name, table in RELEASED.items())) + ")"


REFERENCE_SQL["warehouse_releases"] = (
    _release("2024-05-31", "2024-05-31", "false") + " UNION ALL " + _release("2024-07-01", "9999-12-31", "true"))


# Streams end in the same table as their batch counterparts once every file is processed.
# (Which new key a natural key gets from the key stream depends on arrival, so it has none.)
STREAM_SQL: dict[str, str] = {
    "customer_status_stream": REFERENCE_SQL["customer_status_timeline"],
    "orders_stream_upsert": REFERENCE_SQL["upsert_orders_by_extract"],
    "payment_control_stream": REFERENCE_SQL["upsert_payment_control"],
    "customer_product_summary_stream": REFERENCE_SQL["customer_product_summary"],
    "customer_profile_stream": REFERENCE_SQL["customer_profile"],
}


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, batch jobs and streams."""
    return {**REFERENCE_SQL, **STREAM_SQL}
