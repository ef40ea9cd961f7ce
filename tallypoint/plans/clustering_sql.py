"""Reference implementations of the exact ``clustering`` queries, in recursive DuckDB SQL."""

from tallypoint.plans.inputs_sql import (
    LINE_POINTS_CTE,
    POINTS_CTE,
    SET_POINTS_CTE,
    build_parsed_lines_cte,
    squared,
    within_radius_sql,
)

BALANCED_SHARDS = "(select ceil(sqrt(count(*) / 111))::bigint from points)"


def _build_traversal_ctes(
    name: str, rows: str, dimension: int = 2, weight: str = "bigint"
) -> str:
    """Build farthest-first traversal CTEs over each ``part`` of ``rows (part, size, point_id, features, weight)``.

    ``<name>_steps`` holds every point's state after each iteration, and ``<name>`` holds the selected centers.
    """
    next_sq_dist = squared("features", "next.features", dimension)
    return f"""
{name}_steps as (
    select *, 0 as pick, 0 as owner, 'inf'::double as squared, null::double as gap, false as is_pick from ({rows})
    union all
    select part, size, point_id, features, weight, pick + 1, if({next_sq_dist} < squared or pick = 0, pick + 1, owner),
           least(squared, {next_sq_dist}), if(pick > 0, sqrt(next.squared), null), point_id = next.point_id
    from (
        select *, first({{'point_id': point_id, 'features': features, 'squared': squared}})
                      over (partition by part order by squared desc, point_id) as next
        from {name}_steps)
    where pick < size and next.squared > 0),
{name}_ends as (select * from {name}_steps qualify pick = max(pick) over (partition by part)),
{name} as (
    select p.part, p.pick, p.point_id, p.features, p.gap, sum(e.weight)::{weight} as weight, count(*) as point_count,
           sqrt(max(e.squared)) as radius
    from {name}_steps p join {name}_ends e on p.is_pick and e.part = p.part and e.owner = p.pick group by all)"""


def _build_initial_radius_ctes(rows: str, dimension: int | None) -> str:
    """Build ``problems``: the initial radius per problem in ``rows (problem, k, z, sort_key, point_id, features, weight)``."""
    return f"""
members as materialized (
    select *, row_number() over (partition by problem order by sort_key) as place,
           dense_rank() over (partition by problem order by first_seen) as distinct_place,
           count(*) over (partition by problem) as point_count
    from (select *, min(sort_key) over (partition by problem, features) as first_seen from ({rows}))),
early as (select * from members where distinct_place <= k + z + 1),
gaps as (
    select problem, k, z, point_count, greatest(a.place, b.place) as place,
           sqrt({squared('a.features', 'b.features', dimension)}) as gap
    from early a join early b using (problem, k, z, point_count)),
problems as materialized (
    select problem, k, z, point_count, min(gap) filter (gap > 0 and place <= k + z + 1) as early_gap,
           coalesce(early_gap, min(gap) filter (gap > 0), 0) / 2 as initial_radius
    from gaps group by problem, k, z, point_count)"""


def _build_radius_search_ctes(
    rows: str, alpha: int, dimension: int | None, weight: str = "bigint"
) -> str:
    """Build ``tried`` (radius guesses through the first success), ``solved`` (that guess) and ``chosen`` (its centers).

    Each recursive step of ``covers`` either adds a center or, after a failed guess, restarts with double the radius.
    """
    distance = f"sqrt({squared('w.features', 'c.features', dimension)})"
    return f"""
{_build_initial_radius_ctes(rows, dimension)},
covers as (
    select problem, k, z, features, weight, 1 as guess, initial_radius as radius, 0 as pick, 0::bigint as center,
           'inf'::double as gap, false as is_covered
    from problems join members using (problem, k, z)
    union all (
        with waiting as (select *, sum(if(is_covered, 0, weight)) over (partition by problem) as rest from covers),
        best as (
            select distinct on (problem) problem, place
            from covers w join members c using (problem, k)
            where not is_covered and pick < k and w.weight > 0 and {distance} <= {1 + 2 * alpha} * radius
            group by problem, place order by problem, sum(w.weight) desc, place)
        select problem, k, z, w.features, w.weight, guess, radius, pick + 1, place, least(gap, {distance}),
               is_covered or {distance} <= {3 + 4 * alpha} * radius
        from best join members c using (problem, place) join covers w using (problem, k, z)
        union all
        select problem, k, z, features, weight, guess + 1, 2 * radius, 0, 0, 'inf', false
        from waiting where pick = k and rest > z)),
tried as (
    select problem, k, z, guess, radius, pick as center_count, max(gap) filter (is_covered) as covered_radius,
           sum(if(is_covered, 0, weight))::{weight} as uncovered_weight
    from (select * from covers qualify pick = max(pick) over (partition by problem, guess)) group by all),
solved as (
    select *, radius as final_radius, guess as guesses
    from tried join problems using (problem, k, z) where uncovered_weight <= z),
chosen as (
    select solved.*, pick, point_id, features
    from solved
    join (select distinct problem, guess, pick, center as place from covers where pick > 0) using (problem, guess)
    join members using (problem, place))"""


def _build_two_round_ctes(points: str, settings: str, dimension: int = 2) -> str:
    """Build CTEs that solve ``settings (problem, k, z, shards)`` on coresets; ``served`` ranks all points, farthest first."""
    sharded = f"""
        select {{'problem': problem, 'shard': (point_id % shards + shards) % shards}} as part, k + z + 1 as size,
               point_id, features, 1 as weight
        from {points}, settings"""
    coreset_points = """
        select problem, k, z, [part.shard, pick] as sort_key, point_id, features, weight
        from coresets join settings on problem = part.problem"""
    return f"""
settings as ({settings}),
{_build_traversal_ctes('coresets', sharded, dimension)},
{_build_radius_search_ctes(coreset_points, alpha=2, dimension=dimension)},
served as (
    select *, row_number() over (partition by problem order by distance desc, point_id) as place
    from (
        select distinct on (problem, p.point_id) problem, z, p.point_id, c.point_id as center_point_id,
               sqrt({squared('p.features', 'c.features', dimension)}) as distance
        from {points} p, chosen c order by problem, p.point_id, distance, pick)),
scores as (select problem, distance as objective from served where place = z + 1)"""


def _select_set_objectives(rows: str, alpha: int) -> str:
    """Build a query for the fourth largest distance from each set in ``set_points`` to the centers fitted on its ``rows``."""
    return f"""
with recursive {_build_radius_search_ctes(f'select part as problem, 3 as k, 3 as z, * from ({rows})', alpha, dimension=3)}
select set_id, min(sqrt({squared('p.features', 'c.features', 3)})) as objective
from set_points p join chosen c on problem = set_id group by set_id, p.point_id
qualify row_number() over (partition by set_id order by objective desc) = 4"""


def _select_default_settings(shards: str) -> str:
    return f"select 0 as problem, 10 as k, 100 as z, {shards} as shards"


def _select_pickups_by(partition_key: str, size: int) -> str:
    return f"select {partition_key} as part, {size} as size, point_id, features, 1 as weight from points where part is not null"


def _select_set_problems(outlier_budgets: list[int]) -> str:
    return f"""
        select [set_id, z] as problem, 3 as k, z, point_id as sort_key, point_id, features, weight
        from (select *, unnest({outlier_budgets}) as z from set_points where weight >= 0)"""


USABLE_FILE_PROBLEMS = """
    select file_name as problem, 3 as k, 3 as z, line_id as sort_key, line_id as point_id, features, 1 as weight
    from parsed window file as (partition by file_name)
    qualify count(features) over file = count(*) over file and count(distinct len(features)) over file = 1"""

KCENTER_FILES_JOB = f"""
with recursive {build_parsed_lines_cte('point_files')}, {_build_radius_search_ctes(USABLE_FILE_PROBLEMS, alpha=0, dimension=None)}
select problem as file_name, pick, point_id as line_id, point_count, initial_radius, final_radius, guesses,
       covered_radius as objective
from chosen"""

TWO_ROUND_KCENTER_JOB = f"""
with recursive {LINE_POINTS_CTE}, numbered as (select line_id as point_id, features from line_points),
{_build_two_round_ctes('numbered', _select_default_settings('16'), dimension=7)}
select pick, point_id as line_id, (select count(*) from numbered) as point_count, initial_radius, final_radius,
       guesses, objective
from chosen left join scores using (problem)"""

LINE_POINTS_PROBLEM = """
    select 0 as problem, 10 as k, 100 as z, line_id as sort_key, line_id as point_id, features, 1 as weight
    from line_points"""

DIRECT_KCENTER_JOB = f"""
with recursive {LINE_POINTS_CTE}, {_build_radius_search_ctes(LINE_POINTS_PROBLEM, alpha=0, dimension=7)}
select c.pick, point_id as line_id, count(*) as ball_weight, point_count, initial_radius, final_radius, guesses,
       uncovered_weight as uncovered_count, covered_radius as objective
from chosen c join covers w on w.guess = c.guess and w.pick = c.pick - 1
where not is_covered and sqrt({squared('w.features', 'c.features', 7)}) <= final_radius group by all"""

TIME_DECAYED_PICKUPS = """
    select (point_id % 16 + 16) % 16 as part, 111 as size, point_id, features,
           weight / pow(2, least(greatest(datediff('month', loaded_at, date '2023-12-01'), 0), 12)) as weight
    from points where points.weight >= 0"""

TIME_DECAYED_CORESETS = "select 0 as problem, 10 as k, 100 as z, [part, pick] as sort_key, point_id, features, weight from picks"

RECENCY_WEIGHTED_KCENTER = f"""
with recursive {POINTS_CTE}, {_build_traversal_ctes('picks', TIME_DECAYED_PICKUPS, weight='double')},
{_build_radius_search_ctes(TIME_DECAYED_CORESETS, alpha=2, dimension=2, weight='double')},
gains as (
    select guess, pick, sum(if(is_covered, weight, 0)) as covered,
           covered - lag(covered) over (partition by guess order by pick) as newly_covered_weight
    from covers group by guess, pick)
select pick, point_id, newly_covered_weight, final_radius, uncovered_weight as final_uncovered_weight
from chosen join gains using (guess, pick)"""

KCENTER_SUMMARY = f"""
with recursive {POINTS_CTE}, {_build_two_round_ctes('points', _select_default_settings('16'))}
select (select count(*) from points) as point_count, k, z, 16 as shards, initial_radius, final_radius, guesses,
       objective
from solved left join scores using (problem)"""

CORESET_KCENTER_OUTLIERS = f"""
with recursive {POINTS_CTE}, {_build_two_round_ctes('points', _select_default_settings(BALANCED_SHARDS))}
select point_id, center_point_id, distance, place <= 100 as is_outlier from served"""

INITIAL_RADIUS = f"""
with {SET_POINTS_CTE}, {_build_initial_radius_ctes(_select_set_problems([3]), dimension=3)}
select problem[1] as set_id, point_count, initial_radius, early_gap is null as used_fallback from problems"""

WEIGHTED_KCENTER_OUTLIERS = f"""
with recursive {SET_POINTS_CTE}, {_build_radius_search_ctes(_select_set_problems([3]), alpha=0, dimension=3)}
select problem[1] as set_id, pick, point_id, final_radius, guesses, uncovered_weight from chosen"""

RADIUS_GUESS_TRACE = f"""
with recursive {SET_POINTS_CTE}, {_build_radius_search_ctes(_select_set_problems([0, 1, 3]), alpha=0, dimension=3)}
select problem[1] as set_id, z, guess::int as guess, radius, center_count, uncovered_weight from tried"""

UNIT_WEIGHT_SETS = (
    "select set_id as part, 7 as size, point_id, features, 1 as weight from set_points"
)

CORESET_PRICE = f"""
with recursive {SET_POINTS_CTE}, {_build_traversal_ctes('picks', UNIT_WEIGHT_SETS, dimension=3)},
direct as ({_select_set_objectives(f'select *, point_id as sort_key from ({UNIT_WEIGHT_SETS})', alpha=0)}),
reduced as ({_select_set_objectives('select part, pick as sort_key, point_id, features, weight from picks', alpha=2)})
select set_id, point_count, coreset_size, direct.objective as direct_objective, reduced.objective as coreset_objective,
       coreset_objective / nullif(direct_objective, 0) as ratio
from (select part as set_id, sum(weight)::bigint as point_count, count(*)::int as coreset_size from picks group by 1)
left join direct using (set_id) left join reduced using (set_id)"""

GREEDY_COVER = f"""
with recursive {POINTS_CTE}, weighted as (select * from points where weight >= 0),
pairs as materialized (
    select a.point_id as center, b.point_id, sqrt({squared('a.features', 'b.features')}) as distance
    from weighted a join weighted b on {within_radius_sql('a', 'b', 150)}),
steps as (
    select 0 as pick, 0::bigint as center, 0::bigint as ball_weight, point_id, weight, false as is_covered
    from weighted where weight > 0
    union all
    select s.pick + 1, best.center, best.ball_weight, s.point_id, s.weight, pairs.center is not null
    from steps s
    join (
        select pick, pairs.center, sum(weight)::bigint as ball_weight
        from steps join pairs using (point_id) where not is_covered and distance <= 50 and pick < 10
        group by 1, 2 order by 3 desc, 2 limit 1
    ) best using (pick)
    left join pairs on pairs.center = best.center and pairs.point_id = s.point_id
    where not s.is_covered)
select pick, center as point_id, ball_weight, sum(if(is_covered, weight, 0))::bigint as covered_weight,
       sum(if(is_covered, 0, weight))::bigint as uncovered_weight
from steps where pick > 0 group by pick, center, ball_weight"""

UNPARTITIONED_LINE_POINTS = "select 0 as part, 111 as size, line_id as point_id, features, 1 as weight from line_points"

FARTHEST_FIRST_CENTERS = f"""
with recursive {LINE_POINTS_CTE}, {_build_traversal_ctes('picks', UNPARTITIONED_LINE_POINTS, dimension=7)}
select pick, point_id as line_id, gap as distance from picks"""

FLEET_KCENTER = f"""
with recursive {POINTS_CTE}, {_build_traversal_ctes('picks', _select_pickups_by('fleet_id', 10))}
select part as fleet_id, pick, point_id, point_count, radius from picks"""

WEIGHTED_CORESET = f"""
with recursive {POINTS_CTE},
{_build_traversal_ctes('picks', _select_pickups_by(f'(point_id % {BALANCED_SHARDS} + {BALANCED_SHARDS}) % {BALANCED_SHARDS}', 111))}
select part::int as shard, pick, point_id, features[1] as x, features[2] as y, weight from picks"""

CORESET_ERROR_BY_SIZE = f"""
with recursive {POINTS_CTE}, {_build_traversal_ctes('picks', _select_pickups_by('(point_id % 16 + 16) % 16', 310))},
errors as (
    select part::int as shard, pick as pick_count, sqrt(max(squared)) as max_distance,
           avg(sqrt(squared)) as mean_distance
    from picks_steps where pick > 0 group by all)
select distinct on (shard, coreset_size) shard, coreset_size, pick_count, max_distance, mean_distance
from (select *, unnest([7, 11, 111, 310]) as coreset_size from errors)
where pick_count <= coreset_size order by shard, coreset_size, pick_count desc"""

WEEK_OF_ARRIVAL = "date_trunc('week', loaded_at)"

CORESET_MERGE = f"""
with recursive {POINTS_CTE}, {_build_traversal_ctes('weekly', _select_pickups_by(WEEK_OF_ARRIVAL, 111))},
{_build_traversal_ctes('merged', 'select 0 as part, 111 as size, point_id, features, weight from weekly')}
select pick, point_id, weight from merged"""
