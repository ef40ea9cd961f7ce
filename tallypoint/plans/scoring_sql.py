"""DuckDB SQL that defines the expected results of the ``scoring`` queries."""

from tallypoint.plans.inputs_sql import ASSIGNMENTS_CTE, squared

PLANS_CTE = "plans as (select distinct plan_name from centers)"

CLUSTER_WEIGHTS = f"""
with {ASSIGNMENTS_CTE}
select center_id, count(point_id) as point_count from current_centers left join assigned using (center_id) group by 1"""

CLUSTER_PROFILES = f"""
with {ASSIGNMENTS_CTE}
select center_id, count(*) filter (place > 100) as member_count, count(*) filter (place <= 100) as outlier_count,
       max(distance) filter (place > 100) as radius, avg(distance) filter (place > 100) as mean_distance
from current_centers left join assigned using (center_id) group by 1"""

SHARD_FARTHEST_DISTANCES = f"""
with {ASSIGNMENTS_CTE}
select ((point_id % 16 + 16) % 16)::int as shard,
       (row_number() over (partition by shard order by place))::int as position, point_id, distance
from assigned qualify position <= 101"""

FARTHEST_POINT = f"""
with {ASSIGNMENTS_CTE}
select distinct on (plan_name) plan_name, point_id, center_id, distance
from per_plan order by plan_name, distance desc, point_id"""

KCENTER_OBJECTIVE = f"""
with {ASSIGNMENTS_CTE}, {PLANS_CTE},
sorted as (select plan_name, list(distance order by distance desc) as distances from per_plan group by 1)
select plan_name, z, (select count(*) from points) as point_count, distances[z + 1] as objective
from (select *, unnest([0, 1, 3, 100, 300]) as z from plans) left join sorted using (plan_name)"""

UNCOVERED_WEIGHT = f"""
with {ASSIGNMENTS_CTE}, {PLANS_CTE}
select plan_name, radius, count(*) filter (distance > radius) as uncovered_count,
       coalesce(sum(weight) filter (distance > radius), 0)::bigint as uncovered_weight,
       uncovered_weight <= 100 as is_feasible
from (select *, 1000 << unnest(range(16)) as radius from plans)
left join (select * from per_plan where weight >= 0) using (plan_name)
group by 1, 2"""

WEIGHTED_PLAN_RADIUS = f"""
with {ASSIGNMENTS_CTE}, {PLANS_CTE},
steps as (
    select plan_name, distance, sum(weight) over (partition by plan_name) as total,
           total - sum(weight) over (partition by plan_name order by distance) as beyond
    from (
        select plan_name, distance, weight from per_plan where weight >= 0
        union all select plan_name, 0, 0 from plans))
select distinct on (plan_name)
       plan_name, (total // 100)::bigint as allowed_weight, distance as radius, beyond::bigint as uncovered_weight
from steps where beyond <= total // 100 order by plan_name, distance"""

PLAN_REASSIGNMENT = f"""
with {ASSIGNMENTS_CTE}
select a.center_id as old_center_id, b.center_id as new_center_id, count(*) as point_count,
       count(*) filter (b.distance < a.distance) as closer_count,
       avg(a.distance) as mean_old_distance, avg(b.distance) as mean_new_distance
from assigned a join per_plan b on a.point_id = b.point_id and b.plan_name = 'proposed' group by 1, 2"""

CENTER_REMOVAL_IMPACT = f"""
with {ASSIGNMENTS_CTE},
reassigned as (
    select removed.center_id, min(sqrt({squared('p.features', 'c.features')})) as distance
    from points p, current_centers removed, current_centers c
    where c.center_id <> removed.center_id group by removed.center_id, point_id),
scores as (select center_id, list(distance order by distance desc)[101] as objective_without from reassigned group by 1)
select center_id, (select count(*) from assigned a where a.center_id = c.center_id) as moved_points,
       objective_without, (select distance from assigned where place = 101) as objective
from current_centers c left join scores using (center_id)"""
