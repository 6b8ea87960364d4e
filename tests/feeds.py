"""Builders for small test feeds. Rows are valid unless a test overrides a field; all names are fictional."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from starmart.schema import BIGINT, DOUBLE, record, get_field_types
from starmart.sources.delivery import Delivery
from starmart.sources.feeds import FEEDS, TEAM_STATISTICS

HOME, AWAY = 10, 20

_NATIVE_LEADERS = ArrayType(record(personId=BIGINT, teamId=BIGINT, points=DOUBLE))


def player(player_id, **overrides) -> dict:
    return {
        "playerId": player_id,
        "firstName": "Ada",
        "lastName": f"Number{player_id}",
        "playerSlug": f"ada-{player_id}",
        "teamId": HOME,
        "teamName": "River Otters",
        "teamCity": "Millbrook",
        "teamAbbreviation": "OTT",
        "teamIsDefunct": 0,
        "season": "2024",
        "rosterStatus": 1,
        "fromYear": 2020,
        "toYear": 2024,
    } | overrides


def game(game_id, day="2024-11-05", **overrides) -> dict:
    row = {
        "gameId": game_id,
        "gameCode": f"code-{game_id}",
        "gameDateEst": f"{day}T00:00:00Z",
        "gameDateTimeEst": f"{day}T19:00:00Z",
        "gameDateTimeUTC": f"{day}T23:00:00Z",
        "seasonType": "Regular Season",
        "gameStatus": 3,
        "gameStatusText": "Final",
        "gameSequence": 1,
        "arenaName": "Mill Hall",
        "arenaCity": "Millbrook",
        "isNeutral": False,
    }
    for side, team_id, score in [("home", HOME, 101), ("away", AWAY, 99)]:
        name_fields = {
            "teamName": f"Team {team_id}",
            "teamCity": "Town",
            "teamTricode": "TWN",
            "teamSlug": "town",
        }
        team_fields = {
            "teamId": team_id,
            "score": score,
            "wins": 1,
            "losses": 0,
        } | name_fields
        row |= {f"{side}Team_{name}": value for name, value in team_fields.items()}
    return row | overrides


def line(person_id, starter="0", **statistics) -> dict:
    return {"personId": person_id, "starter": starter, "statistics": statistics or None}


def boxscore(game_id, home=(), away=(), **overrides) -> dict:
    row = {"gameId": game_id}
    for side, team_id, points, player_lines in [
        ("home", HOME, 101, home),
        ("away", AWAY, 99, away),
    ]:
        totals = dict.fromkeys(TEAM_STATISTICS.names, 0) | {"points": points}
        row |= {
            f"{side}Team_statistics_{name}": value for name, value in totals.items()
        }
        row |= {f"{side}Team_teamId": team_id, f"{side}Team_players": player_lines}
    return row | overrides


def make_action(game_id, number, action_type="2pt", **overrides) -> dict:
    return {
        "gameId": game_id,
        "actionNumber": number,
        "orderNumber": number,
        "period": 1,
        "clock": "10:00",
        "timeActual": "2024-11-05T23:10:00.5Z",
        "teamId": HOME,
        "actionType": action_type,
        "isFieldGoal": 0,
        "scoreHome": 101,
        "scoreAway": 99,
        "possession": HOME,
    } | overrides


def make_feed_table(
    feed: str, rows: list[dict], **type_overrides: DataType
) -> pa.Table:
    """Build an Arrow table with the feed's file schema. `feedRow` defaults to each row's 1-based position."""
    types = get_field_types(FEEDS[feed].file_schema)
    if feed == "schedule":
        types["pointsLeaders"] = _NATIVE_LEADERS
    numbered_rows = [{"feedRow": number} | row for number, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(record(**types | type_overrides))
    )


def make_feed_df(
    spark: SparkSession, feed: str, *rows: dict, **type_overrides: DataType
) -> DataFrame:
    """Build a DataFrame from `rows` that matches the feed reader's output."""
    return FEEDS[feed].conform(
        spark.createDataFrame(make_feed_table(feed, list(rows), **type_overrides))
    )


def write_table(path: Path, table: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def write_delivery(spark: SparkSession, folder: Path, **feeds: list[dict]) -> Delivery:
    """Write one Parquet file per feed and return them as a `Delivery`."""
    paths = {
        name: write_table(
            folder / f"{name}.parquet", make_feed_table(name, feeds[name])
        )
        for name in feeds
    }
    return Delivery(spark, paths)
