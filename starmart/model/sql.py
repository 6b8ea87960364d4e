"""Reference implementations of the table builders in DuckDB SQL over the raw feeds, used by the tests.

The other packages' SQL builds on the CTEs defined here, in which the `place` column gives the source order.
"""

import re
from collections.abc import Mapping


def with_ctes(ctes: Mapping[str, str], query: str) -> str:
    """Prepend the CTEs that `query` depends on. Each CTE may reference those defined before it."""
    required_ctes: list[str] = []
    for name in reversed(list(ctes)):
        if any(re.search(rf"\b{name}\b", sql) for sql in [query, *required_ctes]):
            required_ctes.insert(0, f"{name} AS ({ctes[name]})")
    return f"WITH {', '.join(required_ctes)} SELECT * FROM ({query})"


def parse_date_prefix(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^\d\d\d\d-\d\d-\d\d') AS DATE)"


def parse_iso_timestamp(expr: str) -> str:
    pattern = (
        r"^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$"
    )
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP)"


def parse_integer(expr: str, type_name: str = "INT") -> str:
    return rf"try_cast(regexp_extract(({expr})::VARCHAR, '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS {type_name})"


def _nan_to_null(expr: str) -> str:
    """Replace NaN with null. Compares as text, since DuckDB may evaluate `isnan` from file statistics that omit NaN."""
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def _union_home_and_away(home_query: str) -> str:
    """Union a query over the `homeTeam_` columns with its away equivalent. `@side` is 0 for home, 1 for away."""
    away_query = home_query.replace("homeTeam_", "awayTeam_").replace(
        "homeLeaders", "awayLeaders"
    )
    return f"{home_query.replace('@side', '0')} UNION ALL {away_query.replace('@side', '1')}"


def _drop_order_column(query: str) -> str:
    return f"SELECT * EXCLUDE (place) FROM ({query})"


_SCHEDULED_TEAMS = _union_home_and_away("""
    SELECT homeTeam_teamId, homeTeam_teamName, homeTeam_teamCity, homeTeam_teamTricode, homeTeam_teamSlug,
           false, [@side, feedRow]
    FROM schedule_feed
""")

_TEAMS = f"""
SELECT * FROM (
    SELECT teamId AS team_id, teamName AS team_name, teamCity AS team_city, teamAbbreviation AS team_tricode,
           replace(lower(teamName), ' ', '-') AS team_slug, coalesce(teamIsDefunct, 0) <> 0 AS is_defunct,
           [-1, feedRow] AS place
    FROM players_feed
    UNION ALL {_SCHEDULED_TEAMS}
)
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY place) = 1
"""

_PLAYERS = f"""
SELECT playerId AS player_id, firstName AS first_name, lastName AS last_name, playerSlug AS player_slug,
       position, height, weight, {parse_date_prefix("birthdate")} AS birthdate, country,
       draftYear AS draft_year, draftRound AS draft_round, draftNumber AS draft_number,
       lastAffiliation AS last_affiliation, lastAffiliationType AS last_affiliation_type, [feedRow] AS place
FROM players_feed
WHERE feedRow IN (SELECT min(feedRow) FROM players_feed WHERE playerId IS NOT NULL GROUP BY playerId)
"""

_ARENAS = """
SELECT row_number() OVER (ORDER BY min(feedRow)) - 1 AS arena_id,
       arenaName AS arena_name, arenaCity AS arena_city, arenaState AS arena_state, [min(feedRow)] AS place
FROM schedule_feed
GROUP BY arenaName, arenaCity, arenaState
"""

_DATES = f"""
SELECT strftime(day, '%Y%m%d')::INT AS date_id, day AS full_date, year(day)::INT AS year,
       month(day)::INT AS month, isodow(day)::INT AS day_of_week, week(day)::INT AS week_number,
       NULL::VARCHAR AS season_type, [0] AS place
FROM (SELECT DISTINCT {parse_date_prefix("gameDateEst")} AS day FROM schedule_feed)
WHERE day IS NOT NULL
"""

_ROSTER = """
SELECT playerId AS player_id, teamId AS team_id, season, rosterStatus AS roster_status, fromYear AS from_year,
       toYear AS to_year, isTwoWay AS is_two_way, isTenDay AS is_ten_day, jerseyNum AS jersey_num,
       seasonExperience AS season_experience, [feedRow] AS place
FROM players_feed
WHERE season IS NOT NULL
"""

_GAMES = f"""
SELECT gameId AS game_id, gameCode AS game_code,
       strftime({parse_date_prefix("gameDateEst")}, '%Y%m%d')::INT AS game_date_id,
       {parse_iso_timestamp("gameDateTimeEst")} AS game_datetime_est, {parse_iso_timestamp("gameDateTimeUTC")} AS game_datetime_utc,
       seasonType AS season_type, gameStatus AS game_status, gameStatusText AS game_status_text,
       gameSequence AS game_sequence, dense_rank() OVER (ORDER BY arena_first_seen) - 1 AS arena_id,
       homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id,
       homeTeam_score AS home_score, awayTeam_score AS away_score,
       homeTeam_wins AS home_wins, homeTeam_losses AS home_losses, homeTeam_seed AS home_seed,
       awayTeam_wins AS away_wins, awayTeam_losses AS away_losses, awayTeam_seed AS away_seed,
       isNeutral AS is_neutral, seriesGameNumber AS series_game_number, seriesText AS series_text,
       seriesConference AS series_conference, gameLabel AS game_label, gameSubtype AS game_subtype,
       [feedRow] AS place
FROM (
    SELECT *, min(feedRow) OVER (PARTITION BY arenaName, arenaCity, arenaState) AS arena_first_seen
    FROM schedule_feed
)
"""

_TEAM_STATS = _union_home_and_away(rf"""
SELECT gameId AS game_id, team_id, @side = 0 AS is_home_team, points,
       fieldGoalsMade AS field_goals_made, fieldGoalsAttempted AS field_goals_attempted,
       {_nan_to_null("fieldGoalsPercentage")} AS field_goal_pct,
       threePointersMade AS three_pointers_made, threePointersAttempted AS three_pointers_attempted,
       {_nan_to_null("threePointersPercentage")} AS three_pointer_pct,
       freeThrowsMade AS free_throws_made, freeThrowsAttempted AS free_throws_attempted,
       {_nan_to_null("freeThrowsPercentage")} AS free_throw_pct,
       reboundsOffensive AS rebounds_offensive, reboundsDefensive AS rebounds_defensive,
       reboundsTeam AS rebounds_team, reboundsTotal AS rebounds_total, assists, turnovers, steals, blocks,
       foulsPersonal AS fouls_personal, pointsInThePaint AS points_in_paint,
       pointsSecondChance AS points_second_chance, pointsFastBreak AS points_fast_break,
       pointsFromTurnovers AS points_from_turnovers, foulsDrawn AS fouls_drawn, [feedRow, @side] AS place
FROM (
    SELECT gameId, feedRow, homeTeam_teamId AS team_id, COLUMNS('homeTeam_statistics_(.*)') AS '\1'
    FROM boxscore_feed
)
""")

_PLAYER_MEASURES = {
    "minutes": "minutes",
    "points": "points",
    "field_goals_made": "fieldGoalsMade",
    "field_goals_attempted": "fieldGoalsAttempted",
    "three_pointers_made": "threePointersMade",
    "three_pointers_attempted": "threePointersAttempted",
    "free_throws_made": "freeThrowsMade",
    "free_throws_attempted": "freeThrowsAttempted",
    "rebounds_offensive": "reboundsOffensive",
    "rebounds_defensive": "reboundsDefensive",
    "rebounds_total": "reboundsTotal",
    "assists": "assists",
    "turnovers": "turnovers",
    "steals": "steals",
    "blocks": "blocks",
    "fouls_personal": "foulsPersonal",
    "plus_minus": "plusMinusPoints",
}
_NATIVE_MEASURES = ", ".join(
    f"player.statistics.{field} AS {alias}" for alias, field in _PLAYER_MEASURES.items()
)
_JSON_MEASURES = ", ".join(
    parse_integer(f"player->>'$.statistics.{field}'") + f" AS {alias}"
    for alias, field in _PLAYER_MEASURES.items()
)

_PLAYER_STATS = _union_home_and_away(f"""
SELECT gameId AS game_id, player.personId AS player_id, team_id, player.jerseyNum AS jersey_num,
       player.position AS position, coalesce(player.starter = '1', false) AS starter, {_NATIVE_MEASURES},
       [feedRow, @side, slot] AS place
FROM (
    SELECT gameId, feedRow, homeTeam_teamId AS team_id, unnest(homeTeam_players) AS player,
           generate_subscripts(homeTeam_players, 1) AS slot
    FROM boxscore_feed
)
WHERE player.personId <> 0
""")

_PLAYER_STATS_FROM_JSON = _union_home_and_away(f"""
SELECT gameId AS game_id, {parse_integer("player->>'personId'", "BIGINT")} AS player_id, team_id,
       player->>'jerseyNum' AS jersey_num, player->>'position' AS position,
       coalesce((player->'starter')::VARCHAR = '"1"', false) AS starter, {_JSON_MEASURES},
       [feedRow, @side, slot] AS place
FROM (
    SELECT gameId, feedRow, team_id, unnest(list) AS player, generate_subscripts(list, 1) AS slot
    FROM (
        SELECT gameId, feedRow, homeTeam_teamId AS team_id,
               json_extract(CASE WHEN json_valid(homeTeam_players) THEN homeTeam_players END, '$[*]') AS list
        FROM boxscore_json
    )
)
WHERE player_id <> 0
""")

_ACTIONS = f"""
SELECT gameId AS game_id, actionNumber AS action_number, orderNumber AS order_number, period, clock,
       {parse_iso_timestamp("timeActual")} AS time_actual, teamId AS team_id, personId AS player_id,
       actionType AS action_type, subType AS sub_type, descriptor, qualifiers,
       {_nan_to_null("x")} AS x_coord, {_nan_to_null("y")} AS y_coord, side, {_nan_to_null("shotDistance")} AS shot_distance,
       shotResult AS shot_result, isFieldGoal <> 0 AS is_field_goal,
       scoreHome AS score_home, scoreAway AS score_away, possession,
       coalesce(location, '') AS location, coalesce(description, '') AS description,
       assistPersonId AS assist_person_id, {_nan_to_null("assistTotal")} AS assist_total,
       stealPersonId AS steal_person_id, {_nan_to_null("turnoverTotal")} AS turnover_total,
       {_nan_to_null("reboundTotal")} AS rebound_total, {_nan_to_null("foulPersonalTotal")} AS foul_personal_total,
       foulDrawnPersonId AS foul_drawn_person_id, [feedRow] AS place
FROM pbp_feed
"""

_LEADERS = f"""
SELECT gameId AS game_id, leader.teamId AS team_id, leader.personId AS player_id, 'points' AS stat_type,
       {_nan_to_null("leader.points")} AS value, [feedRow, slot] AS place
FROM (
    SELECT gameId, feedRow, unnest(pointsLeaders) AS leader, generate_subscripts(pointsLeaders, 1) AS slot
    FROM schedule_feed
)
WHERE leader.personId <> 0
"""

_LEADERS_FROM_JSON = _union_home_and_away(f"""
SELECT gameId AS game_id, team_id, {parse_integer("leaders->stat_type->>'personId'", "BIGINT")} AS player_id,
       stat_type,
       CASE WHEN list_contains(json_keys(leaders->stat_type), 'value')
            THEN try_cast(leaders->stat_type->>'value' AS DOUBLE) ELSE 0 END AS value,
       [feedRow, @side] AS place
FROM (
    SELECT *, unnest(json_keys(leaders)) AS stat_type
    FROM (
        SELECT gameId, feedRow, homeTeam_teamId AS team_id,
               (CASE WHEN json_valid(pointsLeaders) THEN pointsLeaders END)->'homeLeaders' AS leaders
        FROM schedule_json
    )
)
WHERE player_id <> 0
""")

TABLE_QUERIES = {
    "dim_teams": _TEAMS,
    "dim_players": _PLAYERS,
    "dim_arenas": _ARENAS,
    "dim_dates": _DATES,
    "fact_player_roster": _ROSTER,
    "fact_games": _GAMES,
    "fact_team_game_stats": _TEAM_STATS,
    "fact_player_game_stats": _PLAYER_STATS,
    "fact_play_by_play": _ACTIONS,
    "fact_game_leaders": _LEADERS,
}
TABLE_QUERIES_FROM_UPDATE = {
    name: sql.replace("_feed", "_update") for name, sql in TABLE_QUERIES.items()
}
TABLE_QUERIES_FROM_JSON = {
    "fact_team_game_stats": _TEAM_STATS.replace("_feed", "_json"),
    "fact_player_game_stats": _PLAYER_STATS_FROM_JSON,
    "fact_game_leaders": _LEADERS_FROM_JSON,
}


def first_per_key(query: str, *key: str) -> str:
    """Return SQL that keeps the first row per key in source order, dropping rows with a null in the key."""
    return f"""
    SELECT * FROM ({query})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY place) = 1
    """


_UNIQUE_GAMES = f"""
SELECT *, strptime(game_date_id::VARCHAR, '%Y%m%d')::DATE AS full_date
FROM ({first_per_key(_GAMES, "game_id")})
"""
_FIRST_BOXSCORES = (
    "SELECT min(feedRow) FROM boxscore_feed WHERE gameId IS NOT NULL GROUP BY gameId"
)

# The built tables, plus deduplicated versions of the facts.
MODEL_CTES = TABLE_QUERIES | {
    "unique_games": _UNIQUE_GAMES,
    "unique_actions": first_per_key(_ACTIONS, "game_id", "action_number"),
    "player_lines": first_per_key(_PLAYER_STATS, "game_id", "player_id"),
    "team_lines": f"SELECT * FROM ({_TEAM_STATS}) WHERE place[1] IN ({_FIRST_BOXSCORES})",
    "first_player_lists": f"SELECT * FROM ({_PLAYER_STATS}) WHERE place[1] IN ({_FIRST_BOXSCORES})",
}


def with_model_ctes(query: str) -> str:
    """Prepend the `MODEL_CTES` that `query` depends on, so that it runs against the raw feeds."""
    return with_ctes(MODEL_CTES, query)


TEAMS = _drop_order_column(_TEAMS)
PLAYERS = _drop_order_column(_PLAYERS)
ARENAS = _drop_order_column(_ARENAS)
DATES = _drop_order_column(_DATES)
ROSTER = _drop_order_column(_ROSTER)
GAMES = _drop_order_column(_GAMES)
TEAM_STATS = _drop_order_column(_TEAM_STATS)
PLAYER_STATS = _drop_order_column(_PLAYER_STATS)
PLAYER_STATS_FROM_JSON = _drop_order_column(_PLAYER_STATS_FROM_JSON)
ACTIONS = _drop_order_column(_ACTIONS)
LEADERS = _drop_order_column(_LEADERS)
LEADERS_FROM_JSON = _drop_order_column(_LEADERS_FROM_JSON)

BUILT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS built_rows FROM ({sql})"
    for name, sql in TABLE_QUERIES.items()
)

AUDIT = with_model_ctes("""
SELECT 'players_without_season' AS metric, count(*) AS n FROM players_feed WHERE season IS NULL
UNION ALL SELECT 'players_without_id', count(*) FROM players_feed WHERE playerId IS NULL
UNION ALL SELECT 'games_without_arena', count(*) FROM schedule_feed
          WHERE arenaName IS NULL OR arenaCity IS NULL
UNION ALL SELECT 'games_without_players', count(*) FROM boxscore_feed
          WHERE feedRow NOT IN (SELECT place[1] FROM fact_player_game_stats)
UNION ALL SELECT 'skipped_player_entries', count(*) - (SELECT count(*) FROM fact_player_game_stats)
          FROM (SELECT unnest(list_concat(homeTeam_players, awayTeam_players)) FROM boxscore_feed)
UNION ALL SELECT 'player_stats_empty', (count(*) = 0)::BIGINT FROM fact_player_game_stats
""")
