"""Decoders for the nested player list and game leader columns, stored as native arrays or JSON strings.

Each decoder inspects the column's source type and returns a SQL expression that converts it to a common
schema, so downstream code does not depend on which format a file used.
"""

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from starmart.functions.convert import convert, typed_null
from starmart.functions.loose_json import (
    bind_variable,
    parse_as,
    variant_string_or_null,
)
from starmart.schema import BIGINT, DOUBLE, INT, STRING, record, get_field_types

PLAYER_STATISTICS = record(
    minutes=INT,
    points=INT,
    fieldGoalsMade=INT,
    fieldGoalsAttempted=INT,
    threePointersMade=INT,
    threePointersAttempted=INT,
    freeThrowsMade=INT,
    freeThrowsAttempted=INT,
    reboundsOffensive=INT,
    reboundsDefensive=INT,
    reboundsTotal=INT,
    assists=INT,
    turnovers=INT,
    steals=INT,
    blocks=INT,
    foulsPersonal=INT,
    plusMinusPoints=INT,
)
PLAYER_LIST = ArrayType(
    record(
        personId=BIGINT,
        jerseyNum=STRING,
        position=STRING,
        starter=STRING,
        statistics=PLAYER_STATISTICS,
    )
)
LEADER_LIST = ArrayType(
    record(personId=BIGINT, teamId=BIGINT, statType=STRING, value=DOUBLE)
)

# Parse JSON numbers as strings first, so that 4, 4.0 and "4" all go through the same conversion.
_JSON_STATISTICS = record(**dict.fromkeys(PLAYER_STATISTICS.names, STRING))
_JSON_PLAYER = record(
    personId=STRING,
    jerseyNum=STRING,
    position=STRING,
    starter=VariantType(),
    statistics=_JSON_STATISTICS,
)
_JSON_SIDE_LEADERS = MapType(STRING, record(personId=STRING, value=VariantType()))
_JSON_LEADERS = record(homeLeaders=_JSON_SIDE_LEADERS, awayLeaders=_JSON_SIDE_LEADERS)


def decode_players(column: str, feed: StructType) -> str:
    """Return SQL that converts `column` to `PLAYER_LIST`. JSON that is not an array becomes null."""
    source_type = feed[column].dataType
    if source_type != STRING:
        return convert(column, source_type, PLAYER_LIST)
    return f"""transform({parse_as(column, ArrayType(_JSON_PLAYER))}, player -> struct(
        {convert("player.personId", STRING, BIGINT)} AS personId,
        player.jerseyNum AS jerseyNum,
        player.position AS position,
        {variant_string_or_null("player.starter")} AS starter,
        {convert("player.statistics", _JSON_STATISTICS, PLAYER_STATISTICS)} AS statistics))"""


def decode_leaders(column: str, feed: StructType) -> str:
    """Return SQL that converts `column` to `LEADER_LIST`.

    A missing leader value defaults to 0, but an explicit null is preserved.
    """
    source_type = feed[column].dataType
    if source_type == STRING:
        return _json_leaders_sql(column, feed)
    if isinstance(source_type, ArrayType) and isinstance(
        source_type.elementType, StructType
    ):
        return _native_leaders_sql(column, source_type.elementType)
    return typed_null(LEADER_LIST)


def _native_leaders_sql(column: str, element_type: StructType) -> str:
    """Return SQL to decode a native array, which contains only points leaders, each with a team ID."""
    field_types = get_field_types(element_type)

    def convert_field(name: str, target_type: DataType, default_sql: str) -> str:
        return (
            convert(f"leader.{name}", field_types[name], target_type)
            if name in field_types
            else default_sql
        )

    return f"""transform({column}, leader -> struct(
        {convert_field("personId", BIGINT, typed_null(BIGINT))} AS personId,
        {convert_field("teamId", BIGINT, typed_null(BIGINT))} AS teamId,
        'points' AS statType,
        {convert_field("points", DOUBLE, "0D")} AS value))"""


def _json_leaders_sql(column: str, feed: StructType) -> str:
    """Return SQL to decode JSON containing the home and away leaders for any number of statistics.

    Each leader's team ID comes from the row's home or away team column.
    """
    value_sql = convert("try_cast(entry.value.value AS STRING)", STRING, DOUBLE)

    def decode_side(side: str) -> str:
        team_id_column = f"{side}Team_teamId"
        return f"""coalesce(transform(map_entries(sides.{side}Leaders), entry -> struct(
            {convert("entry.value.personId", STRING, BIGINT)} AS personId,
            {convert(team_id_column, feed[team_id_column].dataType, BIGINT)} AS teamId,
            entry.key AS statType,
            IF(entry.value.value IS NULL, 0D, {value_sql}) AS value)), array())"""

    return bind_variable(
        "sides",
        parse_as(column, _JSON_LEADERS),
        f"{decode_side('home')} || {decode_side('away')}",
    )
