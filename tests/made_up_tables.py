"""Test data generators. All customers, invoices and malformed lines are synthetic."""

import datetime
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallypoint.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}

PRODUCTS = ["9", "10", "010", "7b", "7B", " 7B", "", "é", "é", "～", "\U0001f600"]
PRODUCTS += [f"P{i}" for i in range(40)]
CUSTOMERS = ["", " 1", "1", "1.0", *(f"c{i}" for i in range(250))]
COUNTRIES = [
    "Italy",
    "Italy",
    "United_Kingdom",
    "United_Kingdom",
    "italy",
    "Italy ",
    "",
    "all",
    "Türkiye",
    "a/b=c",
]
QUANTITY_TEXTS = [
    "1",
    "2",
    " 3 ",
    "+2",
    "004",
    "0",
    "-0",
    "-1",
    "2.0",
    "n/a",
    "",
    "٣",
    "\t1",
    "1\n",
]
QUANTITY_TEXTS += ["9" * 18, "9" * 19]
BROKEN_FIELDS = [
    "",
    " ",
    "NaN",
    "-inf",
    "1e999",
    "?",
    "1d",
    "0x1p3",
    "1_0",
    "١",
    "\t1",
    "1\n",
    ".",
    "1e",
    "--1",
    "1 1",
]
BROKEN_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [nan, 0.0],
    [0.0, inf],
    [-inf, 0.0],
    [1.0, None],
]
START_TIME = datetime.datetime(2023, 8, 20)


def get_arrow_schema(table_name):
    return pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )


def write_part(rows, data_dir, table_name, part_id):
    """Write one Parquet part file to a table's directory."""
    schema = get_arrow_schema(table_name)
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, path / f"part-{part_id}.parquet")


def write(tables, data_dir, parts=3):
    """Write every table and return the data directory. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        for part_id in range(parts):
            write_part(
                tables.get(table_name, [])[part_id::parts],
                data_dir,
                table_name,
                part_id,
            )
    return str(data_dir)


def generate_edge_case_rows(seed=7):
    """Return shuffled edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    generators = [
        purchases,
        purchase_log,
        pickups,
        sites,
        center_plans,
        vector_lines,
        point_files,
        point_sets,
        run_requests,
        embeddings,
    ]
    tables = {generate.__name__: generate(rng) for generate in generators}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def with_ids(rng, rows):
    """Prepend increasing IDs that start below zero, have gaps and end beyond a double's exact integer range."""
    ids = sorted(rng.sample(range(-50, 4 * len(rows)), len(rows) - 3)) + [
        2**62,
        2**62 + 1,
        2**63 - 1,
    ]
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def hot(rng, hot_value, other_values):
    """Simulate skew by returning ``hot_value`` a third of the time, otherwise one of ``other_values``."""
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def generate_timestamps(rng):
    """Return an event time (sometimes null or at a day boundary) and an arrival time (sometimes at the one-week lateness limit)."""
    day = START_TIME + datetime.timedelta(days=rng.choice([*range(75), 130, 131]))
    event_time = day + datetime.timedelta(
        microseconds=rng.choice([0, -1, rng.randrange(86_400_000_000)])
    )
    delay = datetime.timedelta(
        hours=rng.choice([0, 0, 1, -2, 168, 900]), microseconds=rng.choice([0, 0, 1])
    )
    return (event_time if rng.random() > 0.03 else None), event_time + delay


def purchases(rng):
    rows = []
    for i in range(1500):
        sold_at, loaded_at = generate_timestamps(rng)
        product = hot(rng, "BAG", [None, *PRODUCTS])
        customer = hot(rng, "wholesaler", [None, None, *CUSTOMERS])
        quantity = rng.choice([1, 1, 1, 2, 5, 40, 0, -1, -2, None, 2**62])
        country = rng.choice([None, *COUNTRIES])
        rows.append(
            (
                f"N{i // 3}",
                product,
                "a, b",
                quantity,
                sold_at,
                1.5,
                customer,
                country,
                loaded_at,
            )
        )
    return rows + rows[:60]


def purchase_log(rng):
    rows = []
    for _ in range(500):
        product = hot(rng, "BAG", [*PRODUCTS, "NEW"])
        customer = rng.choice(CUSTOMERS[:60])
        description = rng.choice(["mug"] * 9 + ["mug,4"])
        price = rng.choice(["1.5"] * 9 + ["1,5"])
        quantity = rng.choice(["1", rng.choice(QUANTITY_TEXTS)])
        fields = [
            "N1",
            product,
            description,
            quantity,
            "2024-01-01",
            price,
            customer,
            rng.choice(COUNTRIES),
        ]
        rows.append((rng.choice(["a.csv", "A.csv", "b.csv"]), ",".join(fields)))
    edge_case_lines = [
        "",
        "",
        "invoice,product,description,quantity",
        "a,b,c,7",
        ",,,1,,,,",
        "a;b",
    ]
    rows += [("odd.csv", line) for line in edge_case_lines]
    rows += [("again.csv", line) for file_name, line in rows if file_name == "b.csv"]
    return with_ids(rng, rows)


def position(rng):
    """Return a random position, usually on a lattice so that distances tie and fall exactly on ball boundaries."""
    draw = rng.random()
    if draw < 0.3:
        return [rng.choice([0.0, -0.0]), rng.choice([0.0, -0.0])]
    if draw < 0.65:
        x, y = rng.choice(
            [
                (0, 0),
                (-4096, 8192),
                (149_950, 0),
                (5e6, -5e6),
                (49_990, -20),
                (18_000, 4_000),
            ]
        )
        return [x + 10.0 * rng.randint(-14, 14), y + 10.0 * rng.randint(-14, 14)]
    if draw < 0.8:
        return [-70_000 + 50.0 * rng.randrange(70), 2_700.0]
    if draw < 0.96:
        return [rng.randint(-9000, 9000) * 1000.5, rng.randint(-9000, 9000) * 1000.5]
    return rng.choice([[1e30, -1e30], [-3e15, 7.0], [-3e15 + 50, 7.0], *BROKEN_VECTORS])


def pickups(rng):
    weights = [1, 1, 2, 3, 0, None, -1, 160]
    fleets = [None, 2, 3, 4, 5, -6]
    rows = [
        (
            hot(rng, 1, fleets),
            position(rng),
            rng.choice(weights),
            *generate_timestamps(rng),
        )
        for _ in range(900)
    ]
    rows += [(77, [3.0, 4.0], 0, *generate_timestamps(rng))] * 3 + [
        (78, [150_000.0, 0.0], 1, *generate_timestamps(rng))
    ]
    return with_ids(rng, rows)


def sites(rng):
    return with_ids(
        rng, [([60.0, 80.0],), ([-100.0, 0.0],), *[(position(rng),) for _ in range(60)]]
    )


def center_plans(rng):
    current_centers = [
        [0.0, 0.0],
        [-12.0, 5.0],
        [12.0, 5.0],
        [5e6, -5e6],
        [5e6, -5e6],
        [-9e7, 9e7],
        [nan, 0.0],
    ]
    plans = {
        "current": current_centers,
        "proposed": [[10.0, 0.0], [-10.0, 0.0], [4e6, -4e6], [-7e4, 0.0]],
        "Current": [[1.0, 1.0]],
        "unplaced": BROKEN_VECTORS,
    }
    return with_ids(
        rng,
        [(name, features) for name, centers in plans.items() for features in centers],
    )


def format_number_randomly(rng, value):
    return rng.choice(["{}", "{}", " {} ", "{:+}", "{:e}", "{:.3f}"]).format(value)


def vector_lines(rng):
    centers = [[rng.randint(-9, 9) * 100.0 for _ in range(7)] for _ in range(6)]
    lines = []
    for _ in range(700):
        center, spread = rng.choice(centers), rng.choice([1] * 199 + [5000])
        vector = hot(
            rng,
            [rng.choice([0.0, -0.0])] * 7,
            [[x + rng.randint(-2, 2) * spread for x in center]],
        )
        lines.append(",".join(format_number_randomly(rng, value) for value in vector))
    lines += [f"1,2,3,{field},5,6,7" for field in BROKEN_FIELDS] + [
        "1.,.5,-.5e1,1E2,1e-999,+0,007"
    ]
    lines += [
        "",
        "1,2,3",
        "1,2,3,4,5,6,7,",
        "1,2,3,4,5,6,7\n",
        ",".join(["1.25"] * 20_000),
    ]
    rng.shuffle(lines)
    return with_ids(rng, [(line,) for line in lines])


def generate_small_point_sets(rng, dimension):
    """Return point sets covering size skew, tied distances and degenerate cases."""

    def sample_lattice_points(count, step):
        return [
            [step * rng.choice([0, 1, 2, 3, 4, 40, 300]) for _ in range(dimension)]
            for _ in range(count)
        ]

    repeated_point = [1.5] * dimension
    signed_zeros = [[0.0] * dimension, [-0.0] * dimension] * 4
    return [
        sample_lattice_points(130, 0.1),
        sample_lattice_points(25, 1.0),
        sample_lattice_points(3, 0.7),
        [repeated_point],
        [repeated_point] * 9,
        signed_zeros + sample_lattice_points(12, 0.3),
    ]


def point_files(rng):
    points_by_file = {
        f"set{i}.txt": points
        for i, points in enumerate(generate_small_point_sets(rng, 2))
    }
    points_by_file |= {
        "line.txt": generate_small_point_sets(rng, 1)[1],
        "wide.txt": generate_small_point_sets(rng, 20)[0],
    }
    rows = [
        (name, ",".join(format_number_randomly(rng, value) for value in point))
        for name in points_by_file
        for point in points_by_file[name]
    ]
    rows += [("mixed.txt", "1,2"), ("mixed.txt", "1,2,3")]
    rows += [("blank.txt", "1,2"), ("blank.txt", ""), ("words.txt", "x,y")]
    return with_ids(rng, rows)


def point_sets(rng):
    weights = [1, 1, 1, 2, 5, 0, None, -1]
    indexed_sets = enumerate(generate_small_point_sets(rng, 3))
    rows = [
        (set_id, point, rng.choice(weights))
        for set_id, points in indexed_sets
        for point in points
    ]
    rows += [(-7, [float(x), 0.0, 0.0], 0) for x in range(5)] + [
        (8, features, 1) for features in BROKEN_VECTORS
    ]
    return with_ids(rng, rows)


def run_requests(rng):
    popularity_args = [
        ["4", "5", "all"],
        ["0", "003", "Italy"],
        ["4", "0", "Türkiye"],
        ["4", "0", "all"],
        ["1", "999999999", ""],
        ["4", "5", "Atlantis"],
        ["4", "1234567890", "all"],
        ["four", "5", "all"],
        ["4", "5\n", "all"],
        ["4", "5", None],
        ["4", "5"],
        None,
    ]
    clustering_args = [
        ["3", "3", "4"],
        ["03", "3", "4"],
        ["2", "0", "1"],
        ["4", "20", "7"],
        ["1", "999", "2"],
        ["0", "3", "4"],
        ["3", "-1", "4"],
        ["3", "3", "0"],
        ["3", None, "4"],
        ["3", "3", "10000"],
        ["3", "3", "4", "5"],
    ]
    rows = [("popularity", args) for args in popularity_args] + [
        ("two_round", args) for args in clustering_args
    ]
    return with_ids(
        rng, [("Popularity", popularity_args[0]), (None, clustering_args[0]), *rows]
    )


def embeddings(rng):
    rows = [
        ([rng.uniform(-1, 1) for _ in range(64)], hot(rng, 0, [None, 1, 2, 3]))
        for _ in range(80)
    ]
    invalid_vectors = [None, [0.5] * 63, [nan] + [0.5] * 63, [None] + [0.5] * 63]
    return with_ids(rng, [(vector, 1) for vector in invalid_vectors] + rows + rows[:5])
