"""DuckDB reference queries for the quality checks, run on the raw feeds to get expected test results."""

from starmart.model.sql import with_model_ctes


def _duplicate_keys_sql(table: str, key: str) -> str:
    return (
        f"SELECT {key}, count(*) AS cnt FROM {table} GROUP BY ALL HAVING count(*) > 1"
    )


# Standard checks, keyed by check number. The queries use the warehouse table names.
CHECKS = {
    1: _duplicate_keys_sql("fact_play_by_play", "game_id, action_number"),
    2: _duplicate_keys_sql("fact_player_game_stats", "game_id, player_id"),
    3: _duplicate_keys_sql("fact_team_game_stats", "game_id, team_id"),
    4: "SELECT player_id FROM fact_player_game_stats EXCEPT SELECT player_id FROM dim_players",
    5: """
        SELECT game_id, home_team_id, away_team_id
        FROM fact_games
        LEFT JOIN dim_teams home ON home.team_id = home_team_id
        LEFT JOIN dim_teams away ON away.team_id = away_team_id
        WHERE home.team_id IS NULL OR away.team_id IS NULL
    """,
    6: "SELECT DISTINCT game_id FROM fact_team_game_stats ANTI JOIN fact_games USING (game_id)",
    7: "SELECT game_id, arena_id FROM fact_games ANTI JOIN dim_arenas USING (arena_id)",
    8: """
        SELECT game_id, home_score, away_score FROM fact_games
        WHERE home_score IS NULL OR away_score IS NULL
    """,
    9: """
        SELECT game_id, player_id, points, rebounds_total, assists FROM fact_player_game_stats
        WHERE least(points, rebounds_total, assists) < 0
    """,
    10: """
        SELECT player_id, first_name, last_name FROM dim_players
        WHERE coalesce(first_name, '') = '' OR coalesce(last_name, '') = ''
    """,
    11: """
        SELECT game_id, game_datetime_est FROM fact_games
        WHERE game_datetime_est IS NULL
           OR game_datetime_est NOT BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2026-01-01'
    """,
    12: "SELECT game_id, count(*) AS team_count FROM fact_team_game_stats GROUP BY ALL HAVING count(*) <> 2",
    13: """
        SELECT DISTINCT game_id, home_score, away_score, home_team_points, away_team_points
        FROM fact_games
        JOIN (SELECT game_id, points AS home_team_points FROM fact_team_game_stats WHERE is_home_team)
            USING (game_id)
        JOIN (SELECT game_id, points AS away_team_points FROM fact_team_game_stats WHERE NOT is_home_team)
            USING (game_id)
        WHERE home_score <> home_team_points OR away_score <> away_team_points
    """,
    14: """
        SELECT DISTINCT game_id, pbp_home, pbp_away, home_score, away_score
        FROM fact_games NATURAL JOIN (
            SELECT game_id, max(score_home) AS pbp_home, max(score_away) AS pbp_away
            FROM fact_play_by_play GROUP BY ALL
        )
        WHERE pbp_home <> home_score OR pbp_away <> away_score
    """,
    15: """
        SELECT DISTINCT game_id, player_id, team_id
        FROM fact_player_game_stats ANTI JOIN fact_player_roster USING (player_id, team_id)
    """,
}

CHECK_RESULTS = " UNION ALL ".join(f"""
    SELECT {check_no} AS check_no, count(*) AS violation_count,
           CASE WHEN count(*) = 0 THEN 'INFO' WHEN {check_no} IN (8, 14, 15) THEN 'WARNING' ELSE 'ERROR' END
           AS severity
    FROM ({query})
    """ for check_no, query in CHECKS.items())

UNSCREENED_CHECK_RESULTS = with_model_ctes(CHECK_RESULTS)
DUPLICATE_ACTIONS = with_model_ctes(CHECKS[1])
DUPLICATE_PLAYER_STATS = with_model_ctes(CHECKS[2])
DUPLICATE_TEAM_STATS = with_model_ctes(CHECKS[3])
ORPHAN_PLAYERS = with_model_ctes(CHECKS[4])
ORPHAN_TEAM_STATS = with_model_ctes(CHECKS[6])
MISSING_SCORES = with_model_ctes(CHECKS[8])
NEGATIVE_STATS = with_model_ctes(CHECKS[9])
MISSING_NAMES = with_model_ctes(CHECKS[10])
INVALID_DATES = with_model_ctes(CHECKS[11])
WRONG_TEAM_COUNT = with_model_ctes(CHECKS[12])
SCORE_DIFFERS_FROM_TEAM_STATS = with_model_ctes(CHECKS[13])
SCORE_DIFFERS_FROM_ACTIONS = with_model_ctes(CHECKS[14])
OFF_ROSTER = with_model_ctes(CHECKS[15])

ORPHAN_GAME_TEAMS = with_model_ctes("""
SELECT gameId AS game_id, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id
FROM schedule_update
WHERE (homeTeam_teamId IN (SELECT team_id FROM dim_teams)
   AND awayTeam_teamId IN (SELECT team_id FROM dim_teams)) IS NOT TRUE
""")

ORPHAN_ARENAS = with_model_ctes("""
SELECT gameId AS game_id,
       (SELECT count(*) FROM dim_arenas) + dense_rank() OVER (ORDER BY first_seen) - 1 AS arena_id
FROM (
    SELECT gameId, min(feedRow) OVER (PARTITION BY arenaName, arenaCity, arenaState) AS first_seen
    FROM schedule_update ANTI JOIN dim_arenas
    ON [arenaName, arenaCity, arenaState] IS NOT DISTINCT FROM [arena_name, arena_city, arena_state]
)
""")

_PARENTS = {
    "team_id": ("dim_teams", "team_id"),
    "home_team_id": ("dim_teams", "team_id"),
    "away_team_id": ("dim_teams", "team_id"),
    "player_id": ("dim_players", "player_id"),
    "arena_id": ("dim_arenas", "arena_id"),
    "game_date_id": ("dim_dates", "date_id"),
    "game_id": ("fact_games", "game_id"),
}
_CHILDREN = {
    "fact_player_roster": ["player_id", "team_id"],
    "fact_games": ["game_date_id", "arena_id", "home_team_id", "away_team_id"],
    "fact_team_game_stats": ["game_id", "team_id"],
    "fact_player_game_stats": ["game_id", "team_id", "player_id"],
    "fact_play_by_play": ["game_id", "team_id", "player_id"],
    "fact_game_leaders": ["game_id", "team_id", "player_id"],
}


def _foreign_key_check_sql(child_table: str, column: str) -> str:
    parent_table, key = _PARENTS[column]
    return f"""
    SELECT '{child_table}' AS child_table, '{column}' AS child_column, '{parent_table}' AS parent_table,
           count(value) AS checked_rows, count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values
    FROM (
        SELECT {column} AS value, IF({column} IN (SELECT p.{key} FROM {parent_table} p), NULL, {column}) AS orphan
        FROM {child_table}
    )
    """


FOREIGN_KEYS = with_model_ctes(
    " UNION ALL ".join(
        _foreign_key_check_sql(child, column)
        for child in _CHILDREN
        for column in _CHILDREN[child]
    )
)

SHARED_TRICODES = with_model_ctes("""
SELECT team_id, team_tricode, count(*) OVER (PARTITION BY team_tricode) AS teams_sharing
FROM dim_teams
WHERE NOT is_defunct AND team_id <> 0 AND team_tricode <> ''
QUALIFY teams_sharing > 1
""")

FEED_COVERAGE = with_model_ctes("""
SELECT CASE WHEN game_id IS NULL THEN 'unlisted' WHEN game_status = 1 THEN 'scheduled'
            WHEN game_status = 2 THEN 'live' WHEN game_status = 3 THEN 'final' ELSE 'unknown' END AS status,
       home_score IS NOT NULL AND away_score IS NOT NULL AS has_score,
       (id IN (SELECT gameId FROM boxscore_feed)) IS TRUE AS has_boxscore,
       (id IN (SELECT gameId FROM pbp_feed)) IS TRUE AS has_actions,
       count(*) AS games
FROM (
    SELECT gameId AS id FROM schedule_feed
    UNION SELECT gameId FROM boxscore_feed
    UNION SELECT gameId FROM pbp_feed
)
LEFT JOIN unique_games ON game_id = id
WHERE id IS NOT NULL
GROUP BY 1, 2, 3, 4
""")

_FIRST_BOXSCORES = """
SELECT * FROM boxscore_feed WHERE gameId IS NOT NULL QUALIFY feedRow = min(feedRow) OVER (PARTITION BY gameId)
"""

# Unpivot the deduplicated box scores to one row per game, side (home/away) and non-null measure.
_TEAM_VALUES = f"""
SELECT gameId AS game_id, name LIKE 'home%' AS is_home_team, split_part(name, '_', 3) AS measure, value
FROM (
    UNPIVOT (SELECT gameId, COLUMNS('_statistics_')::DOUBLE FROM ({_FIRST_BOXSCORES}))
    ON COLUMNS('_statistics_') INTO NAME name VALUE value
)
"""

TEAM_TOTALS_VS_PLAYERS = f"""
WITH listed AS (
    SELECT gameId AS game_id, is_home_team, unnest(list) AS player, generate_subscripts(list, 1) AS slot
    FROM (
        SELECT gameId, unnest([true, false]) AS is_home_team,
               unnest([homeTeam_players, awayTeam_players]) AS list
        FROM ({_FIRST_BOXSCORES})
    )
),
counted AS (
    SELECT game_id, is_home_team, player.statistics AS statistics FROM listed WHERE player.personId <> 0
    QUALIFY slot = min(slot) OVER (PARTITION BY game_id, is_home_team, player.personId)
),
sums AS (
    SELECT game_id, is_home_team, measure, sum(value)::BIGINT AS player_sum
    FROM (
        UNPIVOT (SELECT game_id, is_home_team, statistics.* FROM counted)
        ON COLUMNS(* EXCLUDE (game_id, is_home_team)) INTO NAME measure VALUE value
    )
    GROUP BY ALL
)
SELECT game_id, is_home_team, measure, value::INT AS team_value, player_sum,
       team_value - player_sum AS difference
FROM ({_TEAM_VALUES}) JOIN sums USING (game_id, is_home_team, measure)
WHERE measure <> 'reboundsTotal' AND difference <> 0
"""

DERIVED_TEAM_STATS = with_model_ctes("""
SELECT * FROM (
    SELECT game_id, is_home_team,
           unnest(['fieldGoals', 'threePointers', 'freeThrows', 'rebounds']) AS rule,
           unnest([field_goal_pct, three_pointer_pct, free_throw_pct, rebounds_total]) AS reported,
           unnest([
               CASE WHEN field_goals_attempted > 0 THEN field_goals_made / field_goals_attempted END,
               CASE WHEN three_pointers_attempted > 0 THEN three_pointers_made / three_pointers_attempted END,
               CASE WHEN free_throws_attempted > 0 THEN free_throws_made / free_throws_attempted END,
               rebounds_offensive::DOUBLE + rebounds_defensive + rebounds_team
           ]) AS expected
    FROM team_lines
)
WHERE abs(reported - expected) > 0.00051
""")

ACTIONS_VS_PLAYER_STATS = with_model_ctes("""
WITH recounted AS (
    SELECT game_id, player_id, measure, sum(amount)::BIGINT AS total
    FROM (
        SELECT game_id, player_id, 'points' AS measure,
               CASE action_type WHEN '2pt' THEN 2 WHEN '3pt' THEN 3 WHEN 'freethrow' THEN 1 END AS amount
        FROM unique_actions WHERE shot_result = 'Made'
        UNION ALL SELECT game_id, player_id, 'rebounds', 1 FROM unique_actions WHERE action_type = 'rebound'
        UNION ALL SELECT game_id, assist_person_id, 'assists', 1 FROM unique_actions
    )
    WHERE player_id <> 0
    GROUP BY ALL
),
listed AS (
    SELECT game_id, player_id, unnest(['points', 'rebounds', 'assists']) AS measure,
           unnest([points, rebounds_total, assists])::BIGINT AS total
    FROM player_lines
)
SELECT game_id, player_id, measure,
       coalesce(recounted.total, 0) AS from_actions, coalesce(listed.total, 0) AS from_boxscore
FROM recounted FULL JOIN listed USING (game_id, player_id, measure)
WHERE from_actions <> from_boxscore
  AND game_id IN (SELECT game_id FROM unique_actions INTERSECT SELECT game_id FROM player_lines)
""")

LEADERS_VS_PLAYER_STATS = with_model_ctes("""
SELECT game_id, player_id,
       CASE WHEN NOT listed THEN 'not_listed' WHEN reported IS DISTINCT FROM points THEN 'other_points'
            WHEN points < team_best THEN 'outscored' END AS problem,
       reported, points, team_best
FROM (
    SELECT game_id, player_id, value AS reported, points, line.place IS NOT NULL AS listed,
           (SELECT max(points) FROM player_lines WHERE game_id = line.game_id AND team_id = line.team_id)
           AS team_best
    FROM fact_game_leaders leader LEFT JOIN player_lines line USING (game_id, player_id)
    WHERE leader.team_id IS NOT NULL AND game_id IN (SELECT game_id FROM player_lines)
    QUALIFY row_number() OVER (PARTITION BY game_id, leader.team_id, player_id ORDER BY leader.place) = 1
)
WHERE problem IS NOT NULL
""")


def _rule_counts_sql(table: str, rule_exprs: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, rule, counts[1] AS checked_rows, counts[2] AS broken_rows
    FROM (
        UNPIVOT (
            SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM (SELECT {rule_exprs} FROM {table})
        )
        ON COLUMNS(*) INTO NAME rule VALUE counts
    )
    """


_ROW_RULES = {
    "fact_player_roster": """
        roster_status BETWEEN 0 AND 1 AS known_roster_status,
        to_year >= from_year AS years_of_service_in_order,
        season_experience > -2 AS possible_experience
    """,
    "fact_games": """
        game_status BETWEEN 1 AND 3 AS known_game_status,
        CASE WHEN home_team_id <> 0 THEN home_team_id <> away_team_id END AS two_different_teams,
        CASE WHEN game_status = 3 THEN (home_score <> away_score) IS TRUE END AS final_game_has_winner,
        CASE WHEN length(series_text) > 0 THEN season_type = 'Playoffs' END AS series_only_in_playoffs,
        strftime(game_datetime_est, '%Y%m%d')::INT = game_date_id AS starts_on_its_date,
        game_datetime_utc AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' = game_datetime_est
            AS eastern_time_matches_utc
    """,
    "fact_player_game_stats": """
        NOT (field_goals_made > field_goals_attempted OR three_pointers_made > three_pointers_attempted
             OR free_throws_made > free_throws_attempted) AS makes_within_attempts,
        points::BIGINT - free_throws_made - three_pointers_made = 2::BIGINT * field_goals_made
            AS points_add_up,
        rebounds_total::BIGINT - rebounds_offensive = rebounds_defensive AS rebounds_add_up
    """,
    "fact_play_by_play": """
        period >= 1 AS positive_period,
        abs(x_coord - 50) <= 50 AND abs(y_coord - 50) <= 50 AS place_on_court,
        (action_type SIMILAR TO '[23]pt') = is_field_goal AS field_goal_flag_matches_type,
        CASE WHEN assist_person_id <> 0 THEN shot_result = 'Made' END AS assist_only_on_made_shot
    """,
}
ROW_RULES = with_model_ctes(
    " UNION ALL ".join(_rule_counts_sql(*item) for item in _ROW_RULES.items())
)

ACTION_SEQUENCE_FAULTS = with_model_ctes("""
SELECT game_id, count(*) AS actions, count(*) FILTER (repeated) AS repeated_orders,
       count(*) FILTER (score_fell) AS score_drops, count(*) FILTER (period_fell) AS period_drops
FROM (
    SELECT game_id, order_number = lag(order_number) OVER play AS repeated,
           score_home < lag(score_home) OVER play OR score_away < lag(score_away) OVER play AS score_fell,
           period < lag(period) OVER play AS period_fell
    FROM unique_actions
    WHERE order_number IS NOT NULL
    WINDOW play AS (PARTITION BY game_id ORDER BY order_number, action_number)
)
GROUP BY game_id
HAVING bool_or(repeated OR score_fell OR period_fell)
""")

STAT_OUTLIERS = with_model_ctes("""
WITH observed AS (
    SELECT game_id, player_id, unnest(['points', 'reboundsTotal', 'assists']) AS measure,
           unnest([points, rebounds_total, assists]) AS value
    FROM player_lines
),
quartiles AS (
    SELECT measure, list(value::BIGINT ORDER BY value) FILTER (value IS NOT NULL) AS sorted,
           sorted[ceil(len(sorted) / 4)::BIGINT] AS q1, sorted[ceil(3 * len(sorted) / 4)::BIGINT] AS q3
    FROM observed GROUP BY measure
)
SELECT observed.*, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM observed JOIN (SELECT measure, q1, q3 FROM quartiles) USING (measure)
WHERE value < low_fence OR value > high_fence
""")

TEAM_STAT_DRIFT = f"""
WITH measures AS (
    SELECT split_part(column_name, '_', 3) AS measure
    FROM (DESCRIBE boxscore_feed) WHERE column_name LIKE 'homeTeam_statistics_%'
),
history AS (
    SELECT measure, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS spread,
           count(DISTINCT value) > 1 AS varies
    FROM ({_TEAM_VALUES}) WHERE isfinite(value) GROUP BY measure
),
latest AS (
    SELECT measure, count(*) AS n, avg(value) AS mean
    FROM ({_TEAM_VALUES.replace("_feed", "_update")}) WHERE isfinite(value) GROUP BY measure
)
SELECT measure, coalesce(history.n, 0) AS history_n, coalesce(latest.n, 0) AS current_n,
       history.mean AS history_mean, latest.mean AS current_mean, spread AS history_stddev,
       CASE WHEN varies THEN (latest.mean - history.mean) / spread END AS shift
FROM measures LEFT JOIN history USING (measure) LEFT JOIN latest USING (measure)
"""
