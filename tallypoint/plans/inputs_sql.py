"""DuckDB common table expressions (CTEs) for the validated inputs in ``inputs``.

Each ``*_sql`` module holds reference SQL for its sibling query module, written for clarity rather
than scale. The tests compare each query's output with that of its reference SQL.
"""

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def is_usable(vector: str, dimension: int) -> str:
    """Build a SQL predicate that checks a vector has exactly ``dimension`` values, all finite."""
    return f"len({vector}) = {dimension} and len([v for v in {vector} if isfinite(v)]) = {dimension}"


def squared(left: str, right: str, dimension: int | None = 2) -> str:
    """Build SQL for the squared distance between two vectors, summed in index order; None allows any dimension."""
    if dimension is None:
        return f"list_reduce([(v[1] - v[2]) * (v[1] - v[2]) for v in list_zip({left}, {right})], lambda s, t: s + t)"
    diffs = [f"({left}[{axis}] - {right}[{axis}])" for axis in range(1, dimension + 1)]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def build_parsed_lines_cte(table: str) -> str:
    """Build the ``parsed`` CTE, which adds ``features`` to each line (null unless all fields are finite decimals)."""
    return f"""
parsed as (
    select *, case when numeric and list_bool_and([isfinite(v) for v in numbers]) then numbers end as features
    from (
        select *, regexp_full_match(line, '{DECIMAL_PATTERN}(,{DECIMAL_PATTERN})*') as numeric,
               [coalesce(try_cast(trim(f) as double), 'inf') + 0 for f in string_split(line, ',')] as numbers
        from {table}))"""


PURCHASES_CTE = (
    "bought as (select * from purchases where quantity > 0 and product_id is not null)"
)

PURCHASE_LOG_CTE = """
logged as (
    select line_id, file_name, line, len(f) as field_count, f[2] as product_id, f[-2] as customer_id, f[-1] as country,
           case when regexp_full_match(f[4], ' *[+-]?[0-9]{1,18} *') then try_cast(trim(f[4]) as bigint) end as quantity
    from (select *, string_split(line, ',') as f from purchase_log))"""

POINTS_CTE = f"points as (select * replace (coalesce(weight, 1) as weight) from pickups where {is_usable('features', 2)})"

SITES_CTE = f"stands as (select * from sites where {is_usable('features', 2)})"

SET_POINTS_CTE = f"""
set_points as (select * replace (coalesce(weight, 1) as weight) from point_sets where {is_usable('features', 3)})"""

LINE_POINTS_CTE = f"{build_parsed_lines_cte('vector_lines')}, line_points as (select * from parsed where len(features) = 7)"

# Assign each pickup to its nearest center, for every plan and for the current plan only.
ASSIGNMENTS_CTE = f"""
{POINTS_CTE},
centers as (select * from center_plans where {is_usable('features', 2)}),
current_centers as (select * from centers where plan_name = 'current'),
per_plan as (
    select distinct on (plan_name, point_id)
           p.*, plan_name, center_id, sqrt({squared('p.features', 'c.features')}) as distance
    from points p, centers c
    order by plan_name, point_id, distance, center_id),
assigned as (
    select *, row_number() over (order by distance desc, point_id) as place
    from per_plan where plan_name = 'current')"""


def within_radius_sql(left: str, right: str, radius: float) -> str:
    """Build a SQL predicate that checks the 2D points of two rows are at most ``radius`` apart."""
    a, b = f"{left}.features", f"{right}.features"
    return f"{b}[1] between {a}[1] - {2 * radius} and {a}[1] + {2 * radius} and sqrt({squared(a, b)}) <= {radius}"
