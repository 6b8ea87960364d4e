"""DuckDB reference queries for the end-to-end pipeline's warehouse output, used as expected results in tests.

Each table passes through stages defined as CTEs named `<stage>_<table>`. `built` and `first` hold the first
delivery's rows before and after validation; `offered` and `second` hold the next delivery's. The upsert
result, `merged`, is the union of the `inserted` rows from `second` and the `kept` rows from `first`.
"""

from collections.abc import Iterable, Mapping

from starmart.model.sql import (
    TABLE_QUERIES,
    TABLE_QUERIES_FROM_JSON,
    TABLE_QUERIES_FROM_UPDATE,
    first_per_key,
    with_ctes,
    parse_integer,
)
from starmart.model.tables import GAME_TABLES, TABLES
from starmart.quality.sql import CHECK_RESULTS


def _render_template(template: str, table: str) -> str:
    """Replace `@table`, `@key` and `@complete` with the table's name, key and required-column NOT NULL check."""
    spec = TABLES[table]
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in spec.required)
    key_sql = ", ".join(spec.key)
    return (
        template.replace("@table", table)
        .replace("@key", key_sql)
        .replace("@complete", not_null_sql)
    )


def _union_per_table(template: str) -> str:
    return " UNION ALL ".join(
        _render_template(f"SELECT '@table' AS table_name, {template}", name)
        for name in TABLES
    )


def _build_stage_ctes(
    stage: str, template: str, tables: Iterable[str] = TABLES
) -> dict[str, str]:
    return {f"{stage}_{name}": _render_template(template, name) for name in tables}


def _build_validation_ctes(
    table_queries: Mapping[str, str], input_stage: str, output_stage: str
) -> dict[str, str]:
    """Build the CTEs that drop incomplete rows and deduplicate each table by key.

    The intermediate `<input_stage>_screened` stage sets a game's `arena_id` to null if its arena is incomplete.
    """
    valid_arenas_sql = _render_template(
        f"SELECT arena_id FROM {input_stage}_@table WHERE @complete", "dim_arenas"
    )
    arena_id_sql = f"IF(arena_id IN ({valid_arenas_sql}), arena_id, NULL) AS arena_id"
    games_template = f"SELECT * REPLACE ({arena_id_sql}) FROM {input_stage}_@table"
    complete_rows_template = (
        f"SELECT * FROM {input_stage}_screened_@table WHERE @complete"
    )
    return (
        {f"{input_stage}_{name}": sql for name, sql in table_queries.items()}
        | _build_stage_ctes(
            f"{input_stage}_screened",
            f"SELECT * FROM {input_stage}_@table",
            table_queries,
        )
        | _build_stage_ctes(f"{input_stage}_screened", games_template, ["fact_games"])
        | {
            f"{output_stage}_{name}": first_per_key(
                _render_template(complete_rows_template, name), *TABLES[name].key
            )
            for name in table_queries
        }
    )


def _query_on_stage(stage: str, query: str) -> str:
    """Wrap `query` in CTEs that resolve the warehouse table names to the given stage."""
    return with_ctes({name: f"SELECT * FROM {stage}_{name}" for name in TABLES}, query)


# Remap the next delivery's arena surrogate keys to the stored ones. A new arena can take any unused ID.
_STORED_ARENA_IDS = """
SELECT b.arena_id, coalesce(a.arena_id, -1 - b.arena_id) AS stored_id
FROM offered_dim_arenas b LEFT JOIN first_dim_arenas a
  ON a.arena_name = b.arena_name AND a.arena_city = b.arena_city
 AND a.arena_state IS NOT DISTINCT FROM b.arena_state
"""
_REMAPPED_ARENA_IDS = """
SELECT own.* REPLACE (stored_id AS arena_id) FROM second_@table own JOIN stored_arena_ids USING (arena_id)
"""
_RETAINED_ROWS = "SELECT * FROM first_@table ANTI JOIN inserted_@table USING (@key)"
_SCOPE = "SELECT game_id FROM second_fact_games"
_RECENT_SCOPE = f"{_SCOPE} WHERE game_date_id >= 20250101"
_RECENT = f"""
SELECT * FROM first_@table WHERE game_id NOT IN ({_RECENT_SCOPE})
UNION ALL SELECT * FROM second_@table WHERE game_id IN ({_RECENT_SCOPE})
"""

_STAGES = (
    _build_validation_ctes(TABLE_QUERIES, "built", "first")
    | _build_validation_ctes(TABLE_QUERIES_FROM_UPDATE, "offered", "second")
    | {"stored_arena_ids": _STORED_ARENA_IDS}
    | _build_stage_ctes("inserted", "SELECT * FROM second_@table")
    | _build_stage_ctes(
        "inserted", f"SELECT * FROM second_@table WHERE EXISTS ({_SCOPE})", GAME_TABLES
    )
    | _build_stage_ctes("inserted", _REMAPPED_ARENA_IDS, ["dim_arenas", "fact_games"])
    | _build_stage_ctes("kept", _RETAINED_ROWS)
    | _build_stage_ctes(
        "kept", f"{_RETAINED_ROWS} WHERE game_id NOT IN ({_SCOPE})", GAME_TABLES
    )
    | _build_stage_ctes(
        "merged", "SELECT * FROM kept_@table UNION ALL SELECT * FROM inserted_@table"
    )
    | _build_stage_ctes("recent", _RECENT, GAME_TABLES)
)

_INVENTORY = """
SELECT id AS game_id,
       (SELECT count(*) FROM fact_games WHERE game_id = id) AS game_rows,
       (SELECT count(*) FROM fact_team_game_stats WHERE game_id = id) AS team_rows,
       (SELECT count(*) FROM fact_player_game_stats WHERE game_id = id) AS player_rows,
       (SELECT count(*) FROM fact_play_by_play WHERE game_id = id) AS action_rows,
       (SELECT count(*) FROM fact_game_leaders WHERE game_id = id) AS leader_rows,
       (SELECT sum(assists)::BIGINT FROM fact_player_game_stats WHERE game_id = id) AS assists,
       (SELECT sum(points)::BIGINT FROM fact_player_game_stats WHERE game_id = id) AS player_points
FROM (
    SELECT game_id AS id FROM fact_games
    UNION SELECT game_id FROM fact_team_game_stats
    UNION SELECT game_id FROM fact_player_game_stats
    UNION SELECT game_id FROM fact_play_by_play
    UNION SELECT game_id FROM fact_game_leaders
)
"""

_REFRESH_COUNTS = """
count(*) AS built_rows, count(*) FILTER (NOT (@complete)) AS missing_value_rows,
count(*) FILTER (@complete) - (SELECT count(*) FROM first_@table) AS repeated_key_rows,
(SELECT count(*) FROM first_@table) AS stored_rows
FROM built_screened_@table
"""
FULL_REFRESH = with_ctes(_STAGES, _union_per_table(_REFRESH_COUNTS))

STORED_ROW_COUNTS = with_ctes(
    _STAGES, _union_per_table("count(*) AS row_count FROM first_@table")
)

_REMOVED_AND_INSERTED = """
(SELECT count(*) FROM first_@table) - (SELECT count(*) FROM kept_@table) AS removed_rows,
(SELECT count(*) FROM inserted_@table) AS inserted_rows
"""
_UPSERT_COUNTS = f"""
(SELECT count(*) FROM first_@table) AS rows_before, {_REMOVED_AND_INSERTED},
(SELECT count(*) FROM offered_@table) - (SELECT count(*) FROM second_@table) AS quarantined_rows,
count(*) AS rows_after
FROM merged_@table
"""
UPSERT = with_ctes(_STAGES, _union_per_table(_UPSERT_COUNTS))

_PUBLISHED_COUNTS = f"""
{_REMOVED_AND_INSERTED}, count(*) AS database_rows, count(*) AS warehouse_rows FROM merged_@table
"""
PUBLISH_TO_DATABASE = with_ctes(_STAGES, _union_per_table(_PUBLISHED_COUNTS))

_RERUN_COUNTS = """
count(*) AS rows_first_run, count(*) AS rows_second_run,
0::BIGINT AS only_in_first, 0::BIGINT AS only_in_second, true AS identical
FROM first_@table
"""
RERUN = with_ctes(_STAGES, _union_per_table(_RERUN_COUNTS))

RESTART_AFTER_STOP = with_ctes(
    _STAGES,
    f"SELECT * EXCLUDE (player_points) FROM ({_query_on_stage('merged', _INVENTORY)})",
)

_VIOLATION_COUNTS = """
count(*) AS offered_rows, count(*) FILTER (NOT (@complete)) AS missing_value_rows,
(
    SELECT count(*) FROM (SELECT @key FROM offered_@table GROUP BY ALL HAVING count(*) > 1)
    WHERE COLUMNS(*) IS NOT NULL
) AS repeated_keys,
(SELECT count(*) FROM first_@table) AS rows_before, (SELECT count(*) FROM merged_@table) AS rows_if_merged
FROM offered_@table
"""
STRICT_LOAD = with_ctes(
    _STAGES,
    f"""
    SELECT * EXCLUDE (rows_if_merged, accepted),
           IF(accepted, rows_if_merged, rows_before) AS rows_after, accepted
    FROM (
        SELECT *, sum(missing_value_rows + repeated_keys) OVER () = 0 AS accepted
        FROM ({_union_per_table(_VIOLATION_COUNTS)})
    )
    """,
)

INCREMENTAL_BY_DATE = with_ctes(
    _STAGES,
    f"""
    SELECT game_date_id, count(*) AS games, count(*) FILTER (game_id IN ({_RECENT_SCOPE})) AS reloaded_games,
           sum(team_rows)::BIGINT AS team_rows, sum(player_rows)::BIGINT AS player_rows,
           sum(action_rows)::BIGINT AS action_rows, sum(leader_rows)::BIGINT AS leader_rows
    FROM recent_fact_games JOIN ({_query_on_stage("recent", _INVENTORY)}) USING (game_id)
    GROUP BY game_date_id
    """,
)

RELEASE_GATE = with_ctes(
    _STAGES,
    f"""
    SELECT 15 AS total_checks, 15 - errors AS passed_checks, errors AS failed_checks, *,
           CASE WHEN errors > 0 THEN 'critical' WHEN warnings > 0 THEN 'acceptable' ELSE 'clean' END verdict,
           (errors > 0)::INT AS exit_code
    FROM (
        SELECT (count(*) FILTER (severity = 'WARNING'))::INT AS warnings,
               (count(*) FILTER (severity = 'ERROR'))::INT AS errors,
               sum(violation_count)::BIGINT AS violations
        FROM ({_query_on_stage("first", CHECK_RESULTS)})
    )
    """,
)

QUALITY_HISTORY = with_ctes(
    _STAGES,
    f"""
    SELECT load_no, check_no, violation_count,
           violation_count - lag(violation_count) OVER (PARTITION BY check_no ORDER BY load_no) AS change,
           severity, severity = 'ERROR' AS alert
    FROM (
        SELECT 1 AS load_no, * FROM ({_query_on_stage("first", CHECK_RESULTS)})
        UNION ALL SELECT 2, * FROM ({_query_on_stage("merged", CHECK_RESULTS)})
    )
    """,
)

_DUPLICATE_ROWS = """
'repeated_key' AS reason, NULL::VARCHAR AS column_name,
count(*) - (SELECT count(*) FROM first_@table) AS quarantined_rows
FROM built_screened_@table WHERE @complete
"""
_INCOMPLETE_ROWS = " UNION ALL ".join(
    f"SELECT '{name}', 'missing_value', '{column}', count(*) - count({column}) FROM built_screened_{name}"
    for name, spec in TABLES.items()
    for column in spec.required
)
QUARANTINE_REASONS = with_ctes(
    _STAGES,
    f"SELECT * FROM ({_union_per_table(_DUPLICATE_ROWS)} UNION ALL {_INCOMPLETE_ROWS}) WHERE quarantined_rows > 0",
)

# Cast the legacy schedule to the first delivery's column types so that the same table queries apply.
_CAST_COLUMNS = [
    *(
        f"strftime({name}, '%Y-%m-%dT%H:%M:%S.%f') AS {name}"
        for name in ("gameDateEst", "gameDateTimeEst", "gameDateTimeUTC")
    ),
    *(
        f"{parse_integer(f'{side}Team_{name}')} AS {side}Team_{name}"
        for side in ("home", "away")
        for name in ("score", "wins", "losses", "seed")
    ),
]
_EXPORTED_SCHEDULE = (
    f"(SELECT * REPLACE ({', '.join(_CAST_COLUMNS)}) FROM schedule_json)"
)
_EXPORTED = (
    {
        name: TABLE_QUERIES[name].replace("schedule_feed", _EXPORTED_SCHEDULE)
        for name in ("dim_arenas", "fact_games")
    }
    | TABLE_QUERIES_FROM_JSON
    | {
        "fact_play_by_play": f"SELECT * FROM ({TABLE_QUERIES['fact_play_by_play']}) WHERE false"
    }
)
JSON_BACKFILL = with_ctes(
    _build_validation_ctes(_EXPORTED, "exported", "backfilled"),
    f"""
    SELECT game_id, game_date_id, home_score, away_score, team_rows, player_rows, leader_rows, player_points
    FROM backfilled_fact_games JOIN ({_query_on_stage("backfilled", _INVENTORY)}) USING (game_id)
    """,
)

_PLAYER_GAMES = f"""
SELECT {", ".join(f"line.{name}" for name in TABLES["fact_player_game_stats"].columns)},
       first_name || ' ' || last_name AS player, own.team_name, full_date, game.season_type, game_status,
       arena_name, side.at_home AS is_home_team, side.score AS team_score, side.rival AS opponent_team_id,
       opponent.team_name AS opponent_name, side.rival_score AS opponent_score
FROM fact_player_game_stats line
LEFT JOIN dim_players USING (player_id)
LEFT JOIN dim_teams own ON own.team_id = line.team_id
LEFT JOIN fact_games game ON game.game_id = line.game_id
LEFT JOIN dim_dates ON date_id = game_date_id
LEFT JOIN dim_arenas USING (arena_id)
LEFT JOIN (
    SELECT game_id, true, home_team_id, home_score, away_team_id, away_score FROM fact_games
    UNION ALL SELECT game_id, false, away_team_id, away_score, home_team_id, home_score FROM fact_games
) side (id, at_home, team, score, rival, rival_score)
  ON side.id = line.game_id AND side.team = line.team_id AND side.team <> side.rival
LEFT JOIN dim_teams opponent ON opponent.team_id = side.rival
"""
EXPORTED_PLAYER_GAMES = with_ctes(_STAGES, _query_on_stage("merged", _PLAYER_GAMES))


def _load_audit_sql(
    load_no: int,
    feeds: Mapping[str, str],
    target_stage: str | None,
    validated_stage: str,
) -> str:
    """Build the audit query for loading `feeds` into `target_stage`. `validated_stage` holds their valid rows."""
    input_stage = {"first": "built", "second": "offered", "backfilled": "exported"}[
        validated_stage
    ]
    rows_with_players_sql = f"SELECT place[1] FROM {input_stage}_fact_player_game_stats"
    info_metrics = {
        f"{feed}_rows": f"SELECT count(*) FROM {table}" for feed, table in feeds.items()
    }
    info_metrics = {"pbp_rows": "0"} | info_metrics
    info_metrics["players_without_season"] = (
        f"{info_metrics['players_rows']} WHERE season IS NULL"
    )
    warning_metrics = {
        "games_without_arena": f"{info_metrics['schedule_rows']} WHERE arenaName IS NULL OR arenaCity IS NULL",
        "games_without_players": f"{info_metrics['boxscore_rows']} WHERE feedRow NOT IN ({rows_with_players_sql})",
        "player_stats_empty": f"NOT EXISTS ({rows_with_players_sql})",
    }
    for metric, table, feed in (
        ("games_losing_team_stats", "fact_team_game_stats", "boxscore"),
        ("games_losing_player_stats", "fact_player_game_stats", "boxscore"),
        ("games_losing_actions", "fact_play_by_play", "pbp"),
    ):
        data_loss_sql = f"""
            SELECT count(DISTINCT game_id) FROM {target_stage}_{table}
            SEMI JOIN {validated_stage}_fact_games USING (game_id) ANTI JOIN {validated_stage}_{table} USING (game_id)
        """
        warning_metrics[metric] = (
            data_loss_sql if target_stage and feed in feeds else "0"
        )
    return " UNION ALL ".join(
        f"SELECT {load_no} AS load_no, '{metric}' AS metric, n, n > 0 AND {metric in warning_metrics} AS warning"
        f" FROM (SELECT ({count_sql})::BIGINT AS n)"
        for metric, count_sql in (info_metrics | warning_metrics).items()
    )


_FEEDS = ("players", "schedule", "boxscore", "pbp")
_OLDER_FEEDS = {
    "players": "players_feed",
    "schedule": "schedule_json",
    "boxscore": "boxscore_json",
}
_AUDITS = (
    _load_audit_sql(1, {feed: f"{feed}_feed" for feed in _FEEDS}, None, "first"),
    _load_audit_sql(2, {feed: f"{feed}_update" for feed in _FEEDS}, "first", "second"),
    _load_audit_sql(3, _OLDER_FEEDS, "merged", "backfilled"),
)
LOAD_AUDITS = with_ctes(
    _STAGES | _build_validation_ctes(_EXPORTED, "exported", "backfilled"),
    " UNION ALL ".join(_AUDITS),
)
