"""DuckDB SQL that defines the expected results of the ``purchases`` queries."""

from tallypoint.plans.inputs_sql import PURCHASES_CTE, PURCHASE_LOG_CTE

# Wrapping the ID in a list makes a null customer count as one buyer.
DISTINCT_BUYER_COUNT = "count(distinct [customer_id])"
ORDER_BY_POPULARITY = "order by popularity desc, product_id"

POPULARITY_CTE = f"{PURCHASES_CTE}, counts as (select product_id, {DISTINCT_BUYER_COUNT} as popularity from bought group by 1)"
KNOWN_BUYER_PAIRS_CTE = f"{PURCHASES_CTE}, pairs as (select distinct product_id, customer_id from bought where customer_id <> '')"


def _build_log_popularity_ctes(country: str) -> str:
    return f"""
{PURCHASE_LOG_CTE},
counts as (
    select product_id, {DISTINCT_BUYER_COUNT} as popularity, (select count(*) from logged) as input_rows,
           (sum(popularity) over ())::bigint as pair_count
    from logged where quantity > 0 and country = '{country}' group by 1)"""


POPULARITY_TOP_JOB = f"""
with {_build_log_popularity_ctes('United_Kingdom')}
select (row_number() over ({ORDER_BY_POPULARITY}))::int as position, * from counts qualify position <= 5"""

POPULARITY_LISTING_JOB = f"""
with {_build_log_popularity_ctes('Italy')}
select product_id, row_number() over (order by product_id) as position, * exclude (product_id) from counts"""

POPULARITY_REQUEST_BATCH = f"""
with {PURCHASES_CTE},
requests as (
    select request_id, try_cast(arguments[2] as bigint) as list_length, arguments[3] as scope,
           coalesce(len(arguments) = 3 and scope is not null and regexp_full_match(arguments[1], '[0-9]{{1,9}}')
                    and regexp_full_match(arguments[2], '[0-9]{{1,9}}'), false) as is_valid
    from run_requests where job_name = 'popularity'),
counts as (
    select request_id, list_length, product_id, {DISTINCT_BUYER_COUNT} as popularity
    from requests join bought on is_valid and (scope = 'all' or scope = country) group by all),
answers as (
    select *, row_number() over (
               partition by request_id order by if(list_length > 0, popularity, 0) desc, product_id) as position
    from counts qualify list_length = 0 or position <= list_length)
select request_id, coalesce(position, 0) as position,
       case when not is_valid then 'invalid' when position is null then 'empty' else 'ok' end as status,
       product_id, popularity
from requests left join answers using (request_id)"""

READ_TRANSACTIONS = f"""
with {PURCHASE_LOG_CTE}
select line_id, quantity is not null as is_valid, if(is_valid, product_id, null) as product_id, quantity,
       if(is_valid, customer_id, null) as customer_id, if(is_valid, country, null) as country
from logged"""

PURCHASE_LOG_AUDIT = f"""
with {PURCHASE_LOG_CTE}
select file_name, count(*) as line_count, count(*) filter (quantity is null) as bad_lines,
       count(*) filter (quantity is not null and field_count <> 8) as shifted_lines,
       count(*) filter (line_id > first_id) as repeated_lines,
       min(line_id) filter (quantity is null) as first_bad_line_id
from (select *, min(line_id) over (partition by line) as first_id from logged)
group by 1"""

ROW_COUNT = "select count(*) as row_count from purchases"

POSITIVE_PURCHASES = "select invoice_id, product_id, quantity, customer_id, country from purchases where quantity > 0"

COUNTRY_PURCHASES = f"{POSITIVE_PURCHASES} and country = 'Italy'"

PURCHASE_FUNNEL_COUNTS = """
select grouping(country) = 1 as is_total, country, count(*) as row_count,
       count(*) filter (quantity > 0) as positive_rows,
       count(distinct [product_id, customer_id]) filter (quantity > 0 and product_id is not null) as pair_count
from purchases group by grouping sets ((country), ())"""

PRODUCT_CUSTOMER_PAIRS = (
    f"with {PURCHASES_CTE} select distinct product_id, customer_id from bought"
)

PAIR_COUNT = f"select count(*) as pair_count from ({PRODUCT_CUSTOMER_PAIRS})"

PRODUCT_POPULARITY = f"with {POPULARITY_CTE} select * from counts"

TOP_PRODUCTS = f"""
with {POPULARITY_CTE}
select (row_number() over ({ORDER_BY_POPULARITY}))::int as position, * from counts qualify position <= 5"""

POPULARITY_LISTING = f"""
with {POPULARITY_CTE} select product_id, row_number() over (order by product_id) as position, popularity from counts"""

POPULARITY_REPORT = f"""
select position, product_id, 'Product ' || product_id || ' Popularity ' || popularity || '; ' as inline_text,
       'Product: ' || product_id || ', popularity: ' || popularity as line_text
from ({POPULARITY_LISTING})"""

PRODUCT_PURCHASE_COUNTS = f"""
with {PURCHASES_CTE} select product_id, count(*) as purchase_rows, count(*) - {DISTINCT_BUYER_COUNT} as repeat_rows from bought group by 1"""

TOP_PRODUCTS_BY_COUNTRY = f"""
with {PURCHASES_CTE},
counts as (select country, product_id, {DISTINCT_BUYER_COUNT} as popularity from bought where country is not null group by all)
select country, (row_number() over (partition by country {ORDER_BY_POPULARITY}))::int as position, product_id, popularity
from counts qualify position <= 5"""

POPULARITY_BY_COUNTRY = f"""
with {PURCHASES_CTE}, placed as (select * from bought where country is not null)
select country, product_id, {DISTINCT_BUYER_COUNT} as popularity,
       popularity / (select {DISTINCT_BUYER_COUNT} from placed o where o.country = p.country) as buyer_share,
       (select {DISTINCT_BUYER_COUNT} from placed o where o.product_id = p.product_id)
           / (select {DISTINCT_BUYER_COUNT} from placed) as overall_share
from placed p group by country, product_id"""

POPULARITY_INCREMENTAL_MERGE = f"""
with {PURCHASES_CTE}, {PURCHASE_LOG_CTE}
select product_id, {DISTINCT_BUYER_COUNT} filter (is_old) as popularity_before, {DISTINCT_BUYER_COUNT} as popularity,
       popularity - popularity_before as new_buyers
from (
    select product_id, customer_id, true as is_old from bought
    union all select product_id, customer_id, false from logged where quantity > 0)
group by 1"""

POPULARITY_FILE_WITHDRAWAL = f"""
with {PURCHASE_LOG_CTE}
select product_id, {DISTINCT_BUYER_COUNT} as popularity_before, {DISTINCT_BUYER_COUNT} filter (file_name not like '%2024-01-07%') as popularity,
       popularity_before - popularity as lost_buyers
from logged where quantity > 0 group by 1"""

MONTHLY_TOP_PRODUCTS = f"""
with {PURCHASES_CTE},
counts as (
    select date_trunc('month', sold_at)::date as month_start, product_id, {DISTINCT_BUYER_COUNT} as popularity
    from bought where sold_at is not null group by all),
ranked as (select *, row_number() over (partition by month_start {ORDER_BY_POPULARITY}) as position from counts)
select r.month_start, r.position::int as position, r.product_id, r.popularity, p.position as previous_position
from ranked r left join ranked p on p.product_id = r.product_id and p.month_start + interval 1 month = r.month_start
where r.position <= 5"""

ROLLING_POPULARITY = f"""
with {PURCHASES_CTE}
select product_id, window_end, {DISTINCT_BUYER_COUNT} as popularity
from (select *, sold_at::date + unnest(range(28))::int as window_end from bought)
where isodow(window_end) = 7 group by all"""

POPULARITY_NET_OF_RETURNS = """
select product_id, count(*) filter (most > 0) as popularity, count(*) filter (net > 0) as net_popularity
from (
    select product_id, max(quantity) as most, sum(quantity) as net
    from purchases where product_id is not null group by product_id, customer_id)
group by 1 having popularity > 0"""

SHARED_BUYER_PRODUCTS = f"""
with {KNOWN_BUYER_PAIRS_CTE},
shared as (
    select a.product_id, b.product_id as other_product_id, count(*) as shared_buyers
    from pairs a join pairs b on a.customer_id = b.customer_id and a.product_id <> b.product_id group by all)
select product_id,
       (row_number() over (partition by product_id order by shared_buyers desc, other_product_id))::int as position,
       other_product_id, shared_buyers
from shared qualify position <= 5"""

GREEDY_BUYER_COVER = f"""
with recursive {KNOWN_BUYER_PAIRS_CTE},
baskets as (select list(product_id) as products from pairs group by customer_id),
steps as (
    select 0 as pick, '' as product_id, 0::bigint as new_buyers, 0::bigint as reached_buyers, []::varchar[] as chosen
    union all (
        select pick + 1, candidate, count(*), reached_buyers + count(*), list_append(chosen, candidate)
        from steps, baskets, unnest(products) as offered(candidate)
        where pick < 10 and not list_has_any(products, chosen)
        group by pick, reached_buyers, chosen, candidate order by count(*) desc, candidate limit 1))
select * exclude (chosen) from steps where pick > 0"""
