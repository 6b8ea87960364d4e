"""DuckDB SQL reference implementations of the load steps over the raw feeds, used by the tests."""

from starmart.model.sql import (
    TABLE_QUERIES,
    TABLE_QUERIES_FROM_UPDATE,
    first_per_key,
    parse_integer,
)
from starmart.model.tables import TABLES

_SCOPE = "SELECT gameId FROM schedule_update WHERE gameId IS NOT NULL"

_LOOSE_COLUMNS = {
    "home_score": "homeTeam_score",
    "away_score": "awayTeam_score",
    "home_wins": "homeTeam_wins",
    "away_wins": "awayTeam_wins",
    "home_seed": "homeTeam_seed",
}
_CONVERTED = ", ".join(
    f"{parse_integer(source)} AS {name}" for name, source in _LOOSE_COLUMNS.items()
)
_FAILURES = " + ".join(
    f"({name} IS NULL AND (typeof({source}) || {source} <> 'DOUBLEnan') IS TRUE)::INT"
    for name, source in _LOOSE_COLUMNS.items()
)

APPEND_LOOSE_RESULTS = f"""
SELECT feedRow AS feed_row, gameId AS game_id, gameDateTimeEst AS game_datetime_est, {_CONVERTED},
       NULL::VARCHAR AS game_label, {_FAILURES} AS failed_values
FROM schedule_json
"""


def _key_conflicts_sql(table: str, key_column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, game_id, {key_column}::BIGINT AS key_id, count(*) AS batch_rows,
           game_id NOT IN ({_SCOPE}) AND EXISTS (
               SELECT 1 FROM ({TABLE_QUERIES[table]}) old
               WHERE old.game_id = batch.game_id AND old.{key_column} = batch.{key_column}
           ) AS clashes_with_stored
    FROM ({TABLE_QUERIES_FROM_UPDATE[table]}) batch
    WHERE game_id IS NOT NULL AND {key_column} IS NOT NULL
    GROUP BY batch.game_id, batch.{key_column}
    """


PRIMARY_KEY_CLASHES = f"""
SELECT * FROM (
    {_key_conflicts_sql("fact_team_game_stats", "team_id")}
    UNION ALL {_key_conflicts_sql("fact_player_game_stats", "player_id")}
    UNION ALL {_key_conflicts_sql("fact_play_by_play", "action_number")}
)
WHERE batch_rows > 1 OR clashes_with_stored
"""

MISSING_REQUIRED_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, checked_rows, null_rows, null_rows = 0 AS passed
    FROM (
        SELECT count(*) AS checked_rows, unnest({spec.required}) AS column_name,
               unnest([{", ".join(f"count(*) - count({column})" for column in spec.required)}]) AS null_rows
        FROM ({TABLE_QUERIES[name]})
    )
    """ for name, spec in TABLES.items())


def _old_and_new_ctes(table: str) -> str:
    key = TABLES[table].key
    old_sql = first_per_key(TABLE_QUERIES[table], *key)
    new_sql = first_per_key(TABLE_QUERIES_FROM_UPDATE[table], *key)
    return f"WITH old AS ({old_sql}), new AS ({new_sql})"


def _upsert_sql(table: str) -> str:
    join_key = ", ".join(TABLES[table].key)
    return f"""
    {_old_and_new_ctes(table)}
    SELECT * EXCLUDE (place), 'kept' AS change FROM old ANTI JOIN new USING ({join_key})
    UNION ALL SELECT * EXCLUDE (place), 'updated' FROM new SEMI JOIN old USING ({join_key})
    UNION ALL SELECT * EXCLUDE (place), 'new' FROM new ANTI JOIN old USING ({join_key})
    """


def _replace_games_ctes(table: str) -> str:
    """Build CTEs for the table before (`old`) and after (`replaced`) the second delivery replaces its games."""
    return f"""
    {_old_and_new_ctes(table)},
    incoming AS (SELECT * FROM new WHERE EXISTS ({_SCOPE})),
    replaced AS (
        SELECT *, 1 AS load_no FROM old ANTI JOIN incoming USING ({", ".join(TABLES[table].key)})
        WHERE game_id NOT IN ({_SCOPE})
        UNION ALL SELECT *, 2 FROM incoming
    )
    """


UPSERT_PLAYERS = _upsert_sql("dim_players")
UPSERT_ROSTER = _upsert_sql("fact_player_roster")

UPSERT_ARENAS = """
SELECT row_number() OVER (ORDER BY min([load_no, feedRow])) - 1 AS arena_id,
       arenaName AS arena_name, arenaCity AS arena_city, arenaState AS arena_state,
       CASE WHEN min(load_no) = 2 THEN 'new' WHEN max(load_no) = 2 THEN 'updated' ELSE 'kept' END AS change,
       count(*) FILTER (load_no = 2) AS incoming_games
FROM (SELECT 1 AS load_no, * FROM schedule_feed UNION ALL SELECT 2, * FROM schedule_update)
GROUP BY arenaName, arenaCity, arenaState
"""

REPLACE_GAME_ACTIONS = f"""
{_replace_games_ctes("fact_play_by_play")}
SELECT game_id, action_number, order_number, action_type, score_home, score_away, description, load_no
FROM replaced
"""

PLAYER_STAT_CHANGES = f"""
{_replace_games_ctes("fact_player_game_stats")}
SELECT game_id, player_id,
       CASE WHEN a.place IS NULL THEN 'added' WHEN b.place IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN a.assists IS DISTINCT FROM b.assists THEN 'assists' END,
           CASE WHEN a.minutes IS DISTINCT FROM b.minutes THEN 'minutes' END,
           CASE WHEN a.points IS DISTINCT FROM b.points THEN 'points' END,
           CASE WHEN a.rebounds_total IS DISTINCT FROM b.rebounds_total THEN 'rebounds_total' END,
           CASE WHEN a.team_id IS DISTINCT FROM b.team_id THEN 'team_id' END
       ) END AS changed_columns,
       a.points AS points_before, b.points AS points_after
FROM old a FULL JOIN replaced b USING (game_id, player_id)
WHERE changed_columns IS DISTINCT FROM ''
"""
