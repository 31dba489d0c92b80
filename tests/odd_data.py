"""A small edge-case dataset. All rows and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TIME = pa.timestamp("us")
TEXT = pa.string()
FLOAT = pa.float32()
COLUMNS = {
    "ratings": {"user_id": ID, "movie_id": ID, "rating": FLOAT, "rated_at": TIME},
    "rating_events": {
        "event_id": ID,
        "user_id": ID,
        "movie_id": ID,
        "event_kind": TEXT,
        "rating": FLOAT,
        "rated_at": TIME,
        "logged_at": TIME,
    },
    "rating_lines": {"line_id": ID, "file_name": TEXT, "line_no": ID, "line": TEXT},
    "movie_lines": {"line_no": ID, "line": TEXT},
    "similarity_lines": {"line_id": ID, "line": TEXT},
    "user_factors": {"user_id": ID, "features": pa.list_(FLOAT)},
    "movie_factors": {"movie_id": ID, "features": pa.list_(FLOAT)},
    "shown_lists": {
        "list_id": ID,
        "user_id": ID,
        "shown_at": TIME,
        "recommendations": pa.list_(pa.struct({"movie_id": ID, "score": FLOAT})),
    },
}

USERS = [-5, 0, *range(1, 40), 2**40, 2**63 - 1]
MOVIES = [-(2**63), 0, *range(1, 45), 2**35]
RATINGS = [0.0, -1.0, 0.5, 1.0, 2.0, 2.0, 2.25, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 10.0]
INVALID_RATINGS = [None, math.nan, math.inf, -math.inf]
# Daylight saving time starts four days after this date in the test time zone.
START_TIME = datetime(2024, 3, 6)

EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "\t",
    ",,",
    "1",
    "1,2",
    "1;2;3.0",
    "007,+8,3.5e0",
    "-5,0,-1",
    "1,2, 4.0 ",
    "1, 2,4.0",
    "7.0,2,4.0",
    "1,2,.5",
    "1,3,5.",
    "1,2,NaN",
    "1,2,Infinity",
    "1,2,1e999",
    "1,2,3d",
    "1,2,0x1p1",
    "1,2,★★★",
    "١,2,3",
    "9223372036854775807,2,3",
    "9223372036854775808,2,3",
    '"3","4","2.5","x"',
    '"3,5",4,2.5',
    '3,a"b,c"d,2.5',
    '3,4,"2.5',
    '3,"4,2.5',
    '"3" ,4,2.5',
    '3,5," 2.5 "',
    '3,6,2.5,"never closed',
    '"","",""',
    "#3,4,2.5",
    "3,7,2.5," + "x" * 20_000,
    "3,8,2.5" + "," * 30_000,
    "UserId,MovieId,Rating",
]

EDGE_CASE_MOVIE_LINES = [
    "﻿1|With a byte order mark|Drama",
    "2|Zoé (1999)",
    " 3 |  padded  |",
    "4|",
    '5|"Quoted, with a comma"',
    "6",
    "",
    "|No id",
    "x7|Bad id",
    "7.0|Bad id",
    "99999999999999999999|Too many digits",
    "+008|Signed",
    "9|Same title",
    "10|Same title",
    "900|Never rated",
]

EDGE_CASE_SIMILARITY_LINES = [
    "",
    "((1, 2), (0.5",
    "((1, 2), (nan, 3))",
    "((1, 2), (1e999, 3))",
    "((2, 1), (0.5, 3))",
    "((2, 2), (0.5, 3))",
    "((1, None), (0.5, 3))",
    "((1, 99999999999999999999), (0.5, 3))",
    "((1, 2), (0.5, 3.0))",
    "((1, 2), (0.5, 3)) x",
    " ( (1,  3), (4e-05, 1) ) ",
    "((1,4),(4.0E-5,2))",
    "((1, 5), (0, 1))",
    "((1, 6), (1.0000000000000002, 2))",
    *["((3, 7), (0.875, 4))"] * 12,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme IDs, a hot movie key and one heavily duplicated row."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_user_id():
        return maybe_null(rng.choice(USERS))

    def random_movie_id():
        return maybe_null(7 if rng.random() < 0.2 else rng.choice(MOVIES))

    def random_rating():
        return rng.choice(INVALID_RATINGS if rng.random() < 0.05 else RATINGS)

    def random_timestamp():
        hours = rng.choice([0, 2, 6]) + 24 * rng.randrange(12)
        return START_TIME + timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))

    def random_vector():
        return [rng.choice([0, 0, 16, 32, 48, 64, 96]) / 64 for _ in range(8)]

    def random_recommendations():
        entries = [
            maybe_null({"movie_id": random_movie_id(), "score": random_rating()})
            for _ in range(rng.choice([0, 3, 12, 130]))
        ]
        return maybe_null(entries)

    ratings = [
        (
            random_user_id(),
            random_movie_id(),
            random_rating(),
            maybe_null(random_timestamp()),
        )
        for _ in range(900)
    ]
    ratings += rng.sample(ratings, 60) + [(3, 9, 4.0, START_TIME)] * 150
    ratings += [(100 + i, 200 + i % 20, 3.0, None) for i in range(30)]
    event_kinds = ["rate"] * 12 + ["retract"] * 4 + ["RATE", "skip", None]
    events = [
        (
            i,
            random_user_id(),
            random_movie_id(),
            rng.choice(event_kinds),
            random_rating(),
            maybe_null(random_timestamp()),
            random_timestamp(),
        )
        for i in range(900)
    ]
    events += rng.sample(events, 80) + [
        (900, 500, 600, "rate", 3.0, START_TIME, START_TIME)
    ]

    def make_valid_lines(count):
        return [
            f"{rng.choice(USERS)},{rng.choice(MOVIES)},{rng.choice(RATINGS)},0"
            for _ in range(count)
        ]

    files = {
        "plain.csv": [
            "UserId,MovieId,Rating",
            *make_valid_lines(400),
            *EDGE_CASE_RATING_LINES,
        ],
        "header looks like data.csv": ["1,2,3.0", "1,2,3.0", *make_valid_lines(50)],
        "_blank/head+er=100%é.csv": ["", *make_valid_lines(50)],
        "only_header.csv": ["UserId,MovieId,Rating"],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    lines += [
        ("no_header.csv", line_no, line)
        for line_no, line in enumerate(make_valid_lines(5), start=2)
    ]
    rng.shuffle(lines)

    pairs = [sorted(rng.sample(MOVIES, 2)) for _ in range(500)]
    similarities = [
        f"(({a}, {b}), ({rng.choice([0, -0.25, 0.5, 0.75, 0.875, 1.0])}, 3))"
        for a, b in pairs
    ]
    titles = [f"{movie_id}|Movie {movie_id}|Drama" for movie_id in MOVIES[:40]]
    shared_vector = random_vector()
    return {
        "ratings": ratings,
        "rating_events": events,
        "rating_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "movie_lines": list(enumerate(titles + EDGE_CASE_MOVIE_LINES, start=1))[::-1],
        "similarity_lines": list(enumerate(similarities + EDGE_CASE_SIMILARITY_LINES)),
        "user_factors": [
            (0, [0.0] * 8),
            (1, shared_vector),
            (999, shared_vector),
            *((user_id, random_vector()) for user_id in USERS[8:]),
        ],
        "movie_factors": [
            (0, [0.0] * 8),
            (1, shared_vector),
            (999, shared_vector),
            *((movie_id, random_vector()) for movie_id in MOVIES[6:]),
        ],
        "shown_lists": [
            (
                list_id,
                random_user_id(),
                maybe_null(random_timestamp()),
                random_recommendations(),
            )
            for list_id in range(120)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table of the dataset as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
