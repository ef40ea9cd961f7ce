"""DuckDB SQL that defines the expected results of the ``streams`` queries once all input is processed."""

from tallypoint.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    PURCHASES_CTE,
    PURCHASE_LOG_CTE,
    POINTS_CTE,
    SITES_CTE,
    within_radius_sql,
)
from tallypoint.plans.purchases_sql import DISTINCT_BUYER_COUNT, ORDER_BY_POPULARITY

STREAM_LOG_POPULARITY = f"""
with {PURCHASE_LOG_CTE} select product_id, {DISTINCT_BUYER_COUNT} as popularity from logged where quantity > 0 group by 1"""

STREAM_FIRST_PURCHASES = f"""
with {PURCHASES_CTE} select product_id, customer_id, min(sold_at) as first_sold_at from bought group by all"""

STREAM_WEEKLY_TOP_PRODUCTS = f"""
with {PURCHASES_CTE},
counts as (
    select date_trunc('week', sold_at)::date as week_start, product_id, {DISTINCT_BUYER_COUNT} as popularity
    from bought where loaded_at <= sold_at + interval 168 hours group by all)
select week_start, (row_number() over (partition by week_start {ORDER_BY_POPULARITY}))::int as position,
       product_id, popularity
from counts qualify position <= 5"""

STREAM_UNCOVERED_ALERTS = f"""
with {POINTS_CTE}, {SITES_CTE}
select point_id, fleet_id, seen_at from points
where point_id not in (select point_id from points p join stands s on {within_radius_sql('p', 's', 150)})"""

STREAM_CLUSTER_WEIGHTS = f"""
with {ASSIGNMENTS_CTE}
select seen_at::date as seen_date, center_id, count(*) as point_count, max(distance) as max_distance,
       count(*) filter (distance > 150000) as uncovered_count
from assigned where seen_at is not null group by all"""

STREAM_FARTHEST_OUTLIERS = f"""
with {ASSIGNMENTS_CTE}
select place::int as position, point_id, distance, place <= 100 as is_outlier from assigned where place <= 101"""
