"""DuckDB SQL that defines the expected results of the ``points`` queries."""

from tallypoint.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    LINE_POINTS_CTE,
    POINTS_CTE,
    SET_POINTS_CTE,
    SITES_CTE,
    is_usable,
    build_parsed_lines_cte,
    squared,
    within_radius_sql,
)

VECTORS_CTE = f"""
vectors as (select vec_id, label, embedding::double[] as features from embeddings where {is_usable('embedding', 64)})"""

READ_POINTS = f"""
with {build_parsed_lines_cte('vector_lines')}
select line_id, row_number() over (order by line_id) - 1 as position,
       case when features is null then 'not_numeric' when len(features) <> 7 then 'wrong_length' else 'ok' end
           as status,
       if(status = 'ok', features, null) as features
from parsed"""

POINT_FILE_AUDIT = f"""
with {build_parsed_lines_cte('point_files')}
select file_name, count(*) as line_count, count(*) - count(features) as bad_lines,
       min(len(features))::int as min_dimension, max(len(features))::int as max_dimension,
       count(distinct features) as distinct_points, bad_lines = 0 and min_dimension = max_dimension as is_usable
from parsed group by 1"""

WEIGHTED_POINTS = f"""
with {POINTS_CTE}
select point_id, case when p.point_id is null then 'bad_vector' when p.weight < 0 then 'bad_weight' else 'ok' end
           as status,
       if(status = 'ok', p.features[1], null) as x, if(status = 'ok', p.features[2], null) as y,
       if(status = 'ok', p.weight::double, null) as weight
from pickups left join points p using (point_id)"""

COLLAPSE_DUPLICATE_POINTS = f"""
with {LINE_POINTS_CTE} select min(line_id) as line_id, count(*) as weight from line_points group by features"""

SQUARED_DISTANCES = f"""
with {VECTORS_CTE},
scored as (
    select v.vec_id, {squared('v.features', 'q.features', 64)} as squared_distance
    from vectors v join vectors q on q.vec_id = (select min(vec_id) from vectors))
select vec_id, squared_distance from embeddings left join scored using (vec_id)"""

EUCLIDEAN_DISTANCES = f"""
with {VECTORS_CTE},
anchors as (select distinct on (label) * from vectors order by label, vec_id),
measured as (
    select v.vec_id, a.vec_id as anchor_id, sqrt({squared('v.features', 'a.features', 64)}) as distance
    from vectors v join anchors a using (label))
select vec_id, anchor_id, distance from embeddings left join measured using (vec_id)"""

PAIRWISE_DISTANCES = f"""
with {SET_POINTS_CTE}
select a.set_id, a.point_id as id_a, b.point_id as id_b, sqrt({squared('a.features', 'b.features', 3)}) as distance
from set_points a join set_points b on a.set_id = b.set_id and a.point_id < b.point_id"""

NEAREST_CENTER = (
    f"with {ASSIGNMENTS_CTE} select point_id, center_id, distance from assigned"
)

NEAREST_SITE = f"""
with {POINTS_CTE}, {SITES_CTE}
select distinct on (point_id) point_id, site_id, sqrt({squared('p.features', 's.features')}) as distance
from points p, stands s order by point_id, distance, site_id"""

UNCOVERED_POINTS = f"""
with {ASSIGNMENTS_CTE}
select point_id, features[1] as x, features[2] as y
from points where point_id not in (select point_id from assigned where distance <= 150000)"""

BALL_MEMBERS = f"""
with {POINTS_CTE}, {SITES_CTE}
select site_id, point_id, sqrt({squared('p.features', 's.features')}) as distance
from points p join stands s on {within_radius_sql('p', 's', 100)}"""

ISOLATED_POINTS = f"""
with {POINTS_CTE}
select a.point_id, (count(*) - 1)::int as neighbor_count
from points a join points b on {within_radius_sql('a', 'b', 50)} group by 1 having neighbor_count < 3"""

BALL_WEIGHTS = f"""
with {ASSIGNMENTS_CTE},
open as (
    select * replace (if(point_id in (select point_id from assigned where distance <= 50000), 0, weight) as weight)
    from points where weight >= 0)
select a.point_id, sum(b.weight)::bigint as ball_weight from open a join open b on {within_radius_sql('a', 'b', 50)} group by 1"""

DENSEST_BALL = f"""
with {POINTS_CTE}, weighted as (select * from points where weight >= 0)
select distinct on (a.fleet_id) a.fleet_id, a.point_id, sum(b.weight)::bigint as ball_weight, count(*) as ball_points
from weighted a join weighted b on a.fleet_id = b.fleet_id and {within_radius_sql('a', 'b', 50)}
group by 1, 2 order by a.fleet_id, ball_weight desc, a.point_id"""

VECTOR_BALL_MEMBERS = f"""
with {LINE_POINTS_CTE}, balls as (select *, 2.5 / pow(count(*) over (), 1 / 7) as radius from line_points)
select a.line_id as center_id, b.line_id as member_id, sqrt({squared('a.features', 'b.features', 7)}) as distance,
       center_id = member_id as is_center
from balls a join line_points b on b.features[1] between a.features[1] - 2 * radius and a.features[1] + 2 * radius
where distance <= radius"""

VECTOR_BALL_WEIGHTS = f"""
select center_id as line_id, count(*) as ball_weight, ball_weight - 1 as weight_without_center,
       row_number() over (order by count(*) desc, center_id) = 1 as is_densest
from ({VECTOR_BALL_MEMBERS}) group by center_id"""

RADIUS_COMPONENTS = f"""
with recursive {POINTS_CTE},
links as materialized (
    select a.point_id, b.point_id as other_id from points a join points b on {within_radius_sql('a', 'b', 50)}),
reached as (
    select point_id, point_id as origin from links group by point_id having min(other_id) = point_id
    union select other_id, origin from reached join links using (point_id))
select point_id, min(origin) as component_id, count(*) over (partition by min(origin)) as component_size
from reached group by 1"""
