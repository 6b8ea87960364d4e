"""Row-level validation rules, evaluated in a single pass over each table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.operators.reshape import union_by_name
from starmart.quality.checks import Tables

# Conditions that a valid row must satisfy, by table. A rule does not apply to rows where it evaluates to null.
ROW_RULES = {
    "fact_player_roster": {
        "known_roster_status": "roster_status IN (0, 1)",
        "years_of_service_in_order": "from_year <= to_year",
        "possible_experience": "season_experience >= -1",
    },
    "fact_games": {
        "known_game_status": "game_status IN (1, 2, 3)",
        "two_different_teams": "nullif(home_team_id, 0) != away_team_id",
        "final_game_has_winner": "IF(game_status = 3, coalesce(home_score != away_score, false), NULL)",
        "series_only_in_playoffs": "IF(series_text != '', season_type = 'Playoffs', NULL)",
        "starts_on_its_date": (
            "game_date_id"
            " = 10000 * year(game_datetime_est) + 100 * month(game_datetime_est) + day(game_datetime_est)"
        ),
        "eastern_time_matches_utc": (
            "game_datetime_est = convert_timezone('UTC', 'America/New_York', game_datetime_utc)"
        ),
    },
    "fact_player_game_stats": {
        "makes_within_attempts": (
            "field_goals_made <= field_goals_attempted AND three_pointers_made <= three_pointers_attempted"
            " AND free_throws_made <= free_throws_attempted"
        ),
        "points_add_up": "points = 2L * field_goals_made + three_pointers_made + free_throws_made",
        "rebounds_add_up": "rebounds_total = bigint(rebounds_offensive) + rebounds_defensive",
    },
    "fact_play_by_play": {
        "positive_period": "period > 0",
        "place_on_court": "x_coord BETWEEN 0 AND 100 AND y_coord BETWEEN 0 AND 100",
        "field_goal_flag_matches_type": "is_field_goal = (action_type IN ('2pt', '3pt'))",
        "assist_only_on_made_shot": "IF(assist_person_id != 0, shot_result = 'Made', NULL)",
    },
}


def row_rule_report(
    tables: Tables, rules: Mapping[str, Mapping[str, str]] = ROW_RULES
) -> DataFrame:
    """Count the applicable rows and the violating rows for each table and rule."""

    def evaluate_rules(table_name: str) -> DataFrame:
        result_structs = ", ".join(
            f"struct('{rule}' AS rule, count({condition}) AS checked_rows, count_if(NOT ({condition})) AS broken_rows)"
            for rule, condition in rules[table_name].items()
        )
        totals = tables[table_name].selectExpr(f"array({result_structs}) AS outcomes")
        return totals.selectExpr(f"'{table_name}' AS table_name", "inline(outcomes)")

    return union_by_name(map(evaluate_rules, rules))
