"""Schemas for the four raw feeds: their required columns and target types."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmart.functions.loose_json import allow_duplicate_keys
from starmart.operators.conform import conform
from starmart.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    record,
    get_field_types,
)
from starmart.sources.nested import (
    LEADER_LIST,
    PLAYER_LIST,
    decode_leaders,
    decode_players,
)
from starmart.sources.parquet import ParquetSource

# A row's position in its feed. All keep-first deduplication uses it, as Spark does not preserve row order.
FEED_ROW = "feedRow"

_DECODERS = {PLAYER_LIST: decode_players, LEADER_LIST: decode_leaders}
_DOTTED_SIDE = re.compile(r"(home|away)Team\.")


class MissingColumnsError(ValueError):
    """Raised when a feed is missing columns required by the model."""

    def __init__(self, feed: str, columns: list[str]):
        super().__init__(f"The {feed} feed lacks these columns: {', '.join(columns)}")
        self.feed = feed
        self.columns = columns


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's name, entity ID column and target schema."""

    name: str
    id_column: str
    schema: StructType

    @property
    def file_schema(self) -> StructType:
        """The on-disk schema of a live feed: `feedRow` first, with dates and timestamps as strings."""
        types = get_field_types(self.schema)
        overrides = {
            name: STRING
            for name, data_type in types.items()
            if data_type in (DATE, TIMESTAMP)
        }
        return record(**{FEED_ROW: BIGINT} | types | overrides)

    def read(
        self, spark: SparkSession, path: str, *, strict_types: bool = False
    ) -> DataFrame:
        """Read the feed from a file or folder, conformed to its schema plus `feedRow`.

        If the files have no `feedRow`, it is derived from the file name and row index. Extra columns are
        ignored. Each required column must be present in at least one file.

        Args:
            strict_types: Fail on a value that cannot be cast, instead of reading it as null.
        """
        source = ParquetSource(spark, path)
        seen_columns: set[str] = set()

        def prepare_scan(scan: DataFrame) -> DataFrame:
            seen_columns.update(map(_normalize_column_name, scan.columns))
            indexed_df = (
                scan
                if FEED_ROW in scan.columns
                else source.with_position(scan, FEED_ROW)
            )
            return self.conform(indexed_df, strict_types=strict_types)

        df = source.read(prepare_scan)
        if missing_columns := [
            name for name in self.schema.names if name not in seen_columns
        ]:
            raise MissingColumnsError(self.name, missing_columns)
        return df

    def conform(self, df: DataFrame, *, strict_types: bool = False) -> DataFrame:
        """Conform a raw batch or streaming DataFrame to the feed schema. It must already have `feedRow`."""
        if renames := {
            name: _normalize_column_name(name)
            for name in df.columns
            if _DOTTED_SIDE.match(name)
        }:
            df = _coalesce_column_variants(df, renames)
        source_types = get_field_types(df.schema)
        decoded_columns = {
            name: F.expr(_DECODERS[target_type](name, df.schema))
            for name, target_type in get_field_types(self.schema).items()
            if target_type in _DECODERS
            and source_types.get(name, target_type) != target_type
        }
        if any(source_types[name] == STRING for name in decoded_columns):
            allow_duplicate_keys(df.sparkSession)
        if decoded_columns:
            df = df.withColumns(decoded_columns)
        return conform(
            df,
            record(**{FEED_ROW: BIGINT} | get_field_types(self.schema)),
            strict=strict_types,
        )


def _normalize_column_name(name: str) -> str:
    return _DOTTED_SIDE.sub(r"\1Team_", name)


def _coalesce_column_variants(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename columns like `homeTeam.score` to `homeTeam_score`, coalescing them if both exist.

    When a folder mixes both naming styles, each row populates only one of the two columns.
    """
    merged_columns = {
        new_name: (
            F.coalesce(new_name, f"`{old_name}`")
            if new_name in df.columns
            else F.col(f"`{old_name}`")
        )
        for old_name, new_name in renames.items()
    }
    return df.withColumns(merged_columns).drop(*renames)


def _prefix_home_and_away(**columns: DataType) -> dict[str, DataType]:
    return {
        f"{side}Team_{name}": columns[name]
        for side in ("home", "away")
        for name in columns
    }


TEAM_STATISTICS = record(
    points=INT,
    fieldGoalsMade=INT,
    fieldGoalsAttempted=INT,
    fieldGoalsPercentage=DOUBLE,
    threePointersMade=INT,
    threePointersAttempted=INT,
    threePointersPercentage=DOUBLE,
    freeThrowsMade=INT,
    freeThrowsAttempted=INT,
    freeThrowsPercentage=DOUBLE,
    reboundsOffensive=INT,
    reboundsDefensive=INT,
    reboundsTeam=INT,
    reboundsTotal=INT,
    assists=INT,
    turnovers=INT,
    steals=INT,
    blocks=INT,
    foulsPersonal=INT,
    pointsInThePaint=INT,
    pointsSecondChance=INT,
    pointsFastBreak=INT,
    pointsFromTurnovers=INT,
    foulsDrawn=INT,
)

PLAYERS = Feed(
    "players",
    "playerId",
    record(
        playerId=BIGINT,
        firstName=STRING,
        lastName=STRING,
        playerSlug=STRING,
        position=STRING,
        height=STRING,
        weight=STRING,
        birthdate=DATE,
        country=STRING,
        draftYear=INT,
        draftRound=INT,
        draftNumber=INT,
        lastAffiliation=STRING,
        lastAffiliationType=STRING,
        teamId=BIGINT,
        teamName=STRING,
        teamCity=STRING,
        teamAbbreviation=STRING,
        teamIsDefunct=INT,
        season=STRING,
        rosterStatus=INT,
        fromYear=INT,
        toYear=INT,
        isTwoWay=BOOLEAN,
        isTenDay=BOOLEAN,
        jerseyNum=STRING,
        seasonExperience=INT,
    ),
)

SCHEDULE = Feed(
    "schedule",
    "gameId",
    record(
        gameId=STRING,
        gameCode=STRING,
        gameDateEst=DATE,
        gameDateTimeEst=TIMESTAMP,
        gameDateTimeUTC=TIMESTAMP,
        seasonType=STRING,
        gameStatus=INT,
        gameStatusText=STRING,
        gameSequence=INT,
        arenaName=STRING,
        arenaCity=STRING,
        arenaState=STRING,
        isNeutral=BOOLEAN,
        seriesGameNumber=STRING,
        seriesText=STRING,
        seriesConference=STRING,
        gameLabel=STRING,
        gameSubtype=STRING,
        **_prefix_home_and_away(
            teamId=BIGINT,
            teamName=STRING,
            teamCity=STRING,
            teamTricode=STRING,
            teamSlug=STRING,
            score=INT,
            wins=INT,
            losses=INT,
            seed=INT,
        ),
        pointsLeaders=LEADER_LIST,
    ),
)

BOXSCORE = Feed(
    "boxscore",
    "gameId",
    record(
        gameId=STRING,
        **_prefix_home_and_away(
            teamId=BIGINT,
            **{
                f"statistics_{name}": data_type
                for name, data_type in get_field_types(TEAM_STATISTICS).items()
            },
            players=PLAYER_LIST,
        ),
    ),
)

PBP = Feed(
    "pbp",
    "gameId",
    record(
        gameId=STRING,
        actionNumber=INT,
        orderNumber=INT,
        period=INT,
        clock=STRING,
        timeActual=TIMESTAMP,
        teamId=BIGINT,
        personId=BIGINT,
        actionType=STRING,
        subType=STRING,
        descriptor=STRING,
        qualifiers=STRING,
        x=DOUBLE,
        y=DOUBLE,
        side=STRING,
        shotDistance=DOUBLE,
        shotResult=STRING,
        isFieldGoal=INT,
        scoreHome=INT,
        scoreAway=INT,
        possession=BIGINT,
        location=STRING,
        description=STRING,
        assistPersonId=BIGINT,
        assistTotal=DOUBLE,
        stealPersonId=BIGINT,
        turnoverTotal=DOUBLE,
        reboundTotal=DOUBLE,
        foulPersonalTotal=DOUBLE,
        foulDrawnPersonId=BIGINT,
    ),
)

FEEDS = {feed.name: feed for feed in (PLAYERS, SCHEDULE, BOXSCORE, PBP)}
