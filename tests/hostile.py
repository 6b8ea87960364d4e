"""Landing folders of random synthetic data for fuzz tests, with frequent edge cases and invalid values.

Ids have low cardinality so that keys collide, any value may be null, numbers include boundary values,
and dates and JSON strings are deliberately corrupted.
"""

import datetime as dt
import json
import math
from pathlib import Path
from random import Random

from pyspark.sql.types import DataType

from starmart.schema import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, get_field_types
from starmart.sources.feeds import FEEDS
from starmart.sources.nested import LEADER_LIST, PLAYER_LIST, PLAYER_STATISTICS
from tests.feeds import make_feed_table, write_table

GAME_IDS = ["001", "01", "1", "002", "003", "004", "005", "006", "007", "008", "", "é"]
TEAM_IDS = [7_100_000_001, 7_100_000_002] * 4 + [7_100_000_003, 7_100_000_004, 0]
PLAYER_IDS = [5_000_000_000 + number for number in range(14)] + [7, 0]
TIMES = [
    *["2024-03-10T02:30:00Z", "2024-12-30T22:30:00-04:00", "2025-01-05T00:14:59.9Z"]
    * 4,
    *["2024-06-30T23:59:59.25", "2024-07-01T00:15:00+02:00", "2025-01-01T00:00:00Z"]
    * 4,
    *[
        "1999-12-31T23:59:59Z",
        "2000-01-01T00:00:00Z",
        "2026-01-01T00:00:00Z",
        "2026-01-01T00:00:01Z",
    ],
    *["2023-02-29T10:00:00Z", "2024-11-05", "TBD", ""],
]
VALUES_BY_TYPE = {
    INT: [*range(12)] * 6 + [-1, 40, 2**31 - 1, -(2**31)],
    DOUBLE: [
        0.0,
        0.333,
        0.5,
        1.0,
        2.0,
        9.99,
        10.0,
        55.5,
        100.0,
        100.5,
        -0.5,
        math.nan,
        math.inf,
    ],
    STRING: ["a", "A", "Two  Words", " ", "", "ÉCOLE"],
    BOOLEAN: [True, False],
}
VALUES_BY_COLUMN = {
    "gameId": GAME_IDS,
    "possession": TEAM_IDS,
    "season": ["2021", "2022", "2023", "2024", "2024", "2023-24", ""],
    "seasonType": ["Regular Season"] * 4 + ["Cup"],
    "gameStatus": [3, 3, 3, 3, 2, 1, 9],
    "arenaName": ["Old Granary Hall", "Old Granary Hall", "old granary hall", ""],
    "teamIsDefunct": [0, 0, 0, 1, 2],
    "period": [1, 1, 2, 4, 5, 0],
    "clock": ["11:59", "00:00", "05:30", "--:--"],
    "actionNumber": range(120),
    "orderNumber": range(-5, 100),
    "actionType": ["2pt", "3pt", "freethrow", "substitution"] * 2
    + ["rebound", "turnover", "foul", "game"],
    "subType": ["in", "out"] * 3 + ["end", "offensive"],
    "shotResult": ["Made", "Made", "Missed", "made"],
    "starter": ["1"] * 7 + ["0", "true"],
    "minutes": [0, 10, 25, 48, 48],
    **dict.fromkeys(
        [
            "birthdate",
            "gameDateEst",
            "gameDateTimeEst",
            "gameDateTimeUTC",
            "timeActual",
        ],
        TIMES,
    ),
}
ROW_COUNTS = {"players": 60, "schedule": 40, "boxscore": 24, "pbp": 1200}
NULL_FRACTION = 0.03


def write_landing_folder(folder: Path, seed: int, size: float = 1.0) -> str:
    """Write both deliveries and the legacy export into `folder`."""
    rng = Random(seed)
    for feed, count in ROW_COUNTS.items():
        for delivery, fraction in [("feed", 1.0), ("update", 0.25)]:
            rows = _rows(rng, feed, int(count * fraction * size))
            write_table(
                folder / f"{feed}_{delivery}.parquet", make_feed_table(feed, rows)
            )
    _write_json_export(rng, folder, int(20 * size))
    return str(folder)


def _rows(rng: Random, feed: str, count: int) -> list[dict]:
    types = get_field_types(FEEDS[feed].file_schema)
    positions = rng.sample(range(-count, 5 * count), count)
    rows = [
        {name: _random_value(rng, name, types[name]) for name in types} | {"feedRow": n}
        for n in positions
    ]
    return rows + rng.choices(rows, k=count // 10) if feed == "pbp" else rows


def _random_value(rng: Random, name: str, data_type: DataType):
    def random_struct(**types: DataType) -> dict | None:
        values = {field: _random_value(rng, field, types[field]) for field in types}
        return None if rng.random() < NULL_FRACTION else values

    if rng.random() < NULL_FRACTION:
        return None
    if data_type == LEADER_LIST:
        return [
            random_struct(personId=INT, teamId=INT, points=DOUBLE)
            for _ in range(rng.randrange(4))
        ]
    if data_type == PLAYER_LIST:
        size = rng.choice([0, 1, 8, 8, 8, 9])
        field_types = dict(
            personId=INT, jerseyNum=STRING, position=STRING, starter=STRING
        )
        players = [random_struct(**field_types) for _ in range(size)]
        return [
            entry
            and entry
            | {"statistics": random_struct(**get_field_types(PLAYER_STATISTICS))}
            for entry in players
        ]
    if name.endswith("teamId"):
        return rng.choice(TEAM_IDS)
    if name.lower().endswith(("personid", "playerid")):
        return rng.choice(PLAYER_IDS)
    return rng.choice(
        VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE.get(data_type, [None])
    )


def _write_json_export(rng: Random, folder: Path, count: int) -> None:
    def fuzz_value(value):
        if isinstance(value, dict):
            return {
                name: fuzz_value(member)
                for name, member in value.items()
                if rng.random() > 0.05
            }
        if isinstance(value, list):
            return [*map(fuzz_value, value), *rng.sample([7, "x", [], None], 1)]
        if isinstance(value, int):
            return rng.choice(
                [value] * 6 + [float(value), str(value), value + 0.5, "DNP", True]
            )
        return 1 if value == "1" and rng.random() < 0.2 else value

    def to_fuzzed_json(value) -> str | None:
        text = json.dumps(fuzz_value(value))
        return rng.choice(
            [text] * 14 + [text[:-1], text + " x", f"[{text}]", "", "null", "{}", None]
        )

    def random_leader() -> dict | int | None:
        entry = {
            "personId": rng.choice(PLAYER_IDS),
            "value": _random_value(rng, "value", INT),
        }
        return rng.choice([entry] * 6 + [3, None])

    type_overrides = dict.fromkeys(
        ["gameDateEst", "gameDateTimeEst", "gameDateTimeUTC"], TIMESTAMP
    )
    for side in ("homeTeam", "awayTeam"):
        type_overrides |= {f"{side}_score": STRING} | {
            f"{side}_{n}": DOUBLE for n in ("wins", "losses", "seed")
        }
    choices = {
        TIMESTAMP: [
            dt.datetime(2022, 3, 13, 2, 30),
            dt.datetime(2021, 12, 31, 23, 59, 59),
        ]
        * 9
        + [None],
        STRING: ["102", "102.0", " 99 ", "-3", "99.5", "", "n/a", "2147483648", None],
        DOUBLE: [0.0, 12.0, -1.0] * 9 + [0.5, 3e9, math.nan, None],
    }
    schedule = _rows(rng, "schedule", count)
    for row in schedule:
        leaders = {
            name: {"points": random_leader(), "blocks": random_leader()}
            for name in ("homeLeaders", "awayLeaders")
        }
        row |= {
            name: rng.choice(choices[data_type])
            for name, data_type in type_overrides.items()
        }
        row["pointsLeaders"] = to_fuzzed_json(leaders)
    table = make_feed_table(
        "schedule", schedule, pointsLeaders=STRING, **type_overrides
    )
    write_table(folder / "schedule_json.parquet", table)

    player_list_types = dict.fromkeys(["homeTeam_players", "awayTeam_players"], STRING)
    boxscores = _rows(rng, "boxscore", count)
    for row in boxscores:
        row |= {name: to_fuzzed_json(row[name]) for name in player_list_types}
    write_table(
        folder / "boxscore_json.parquet",
        make_feed_table("boxscore", boxscores, **player_list_types),
    )
