import datetime as dt

import pytest
from pyspark.sql.types import ArrayType

from starmart.functions.loose_json import DUPLICATE_KEYS_CONF
from starmart.model import dimensions, facts
from starmart.model.star import StarModel
from starmart.model.tables import TABLES
from starmart.schema import BIGINT, STRING, record
from tests.feeds import (
    AWAY,
    HOME,
    make_action,
    boxscore,
    game,
    line,
    player,
    make_feed_df,
)
from tests.support import make_df, collect_sorted

ARENA_COLUMNS = (
    "arena_id bigint, arena_name string, arena_city string, arena_state string"
)


def test_empty_tables_match_declared_schemas(spark, empty_folder):
    model = StarModel.landed(spark, empty_folder)
    for name, spec in TABLES.items():
        assert model.table(name).schema.simpleString() == spec.schema.simpleString()
        assert model.table(name).isEmpty()


def test_required_columns():
    required_columns = {name: " ".join(spec.required) for name, spec in TABLES.items()}
    assert len(required_columns.pop("fact_team_game_stats").split()) == 24
    assert required_columns == {
        "dim_teams": "team_id team_name team_city team_tricode team_slug is_defunct",
        "dim_players": "player_id first_name last_name player_slug",
        "dim_arenas": "arena_id arena_name arena_city",
        "dim_dates": "date_id full_date year month day_of_week week_number",
        "fact_player_roster": "player_id team_id season roster_status from_year to_year",
        "fact_games": "game_id game_code game_date_id game_datetime_est game_datetime_utc season_type "
        "game_status game_status_text game_sequence arena_id home_team_id away_team_id "
        "home_wins home_losses away_wins away_losses is_neutral",
        "fact_player_game_stats": "game_id player_id team_id starter",
        "fact_play_by_play": "game_id action_number order_number period clock time_actual action_type "
        "is_field_goal score_home score_away possession location description",
        "fact_game_leaders": "game_id team_id player_id stat_type value",
    }


def test_model_exposes_only_tables_with_available_feeds(spark):
    model = StarModel({"players": make_feed_df(spark, "players", player(1))})
    assert list(model) == ["dim_players", "fact_player_roster"]


def test_build_teams_prefers_players_feed_then_home_team_records(spark):
    players_df = make_feed_df(
        spark,
        "players",
        player(1, teamName="ÉLAN  Otters", teamCity=None, teamIsDefunct=2),
    )
    schedule_df = make_feed_df(
        spark,
        "schedule",
        game("1", awayTeam_teamName="First, but away"),
        game(
            "2",
            homeTeam_teamId=AWAY,
            homeTeam_teamName="Later, but home",
            awayTeam_teamId=None,
        ),
    )
    assert collect_sorted(dimensions.build_teams(players_df, schedule_df)) == [
        (HOME, "ÉLAN  Otters", None, "OTT", "élan--otters", True),
        (AWAY, "Later, but home", "Town", "TWN", "town", False),
    ]


def test_duplicate_players_do_not_fill_nulls_and_roster_drops_null_seasons(spark):
    players_df = make_feed_df(
        spark, "players", player(1, season=None), player(1, country="FR", season="")
    )
    assert collect_sorted(
        dimensions.build_players(players_df), "player_id", "country"
    ) == [(1, None)]
    assert collect_sorted(facts.build_roster(players_df), "player_id", "season") == [
        (1, "")
    ]


def test_arena_ids_follow_first_appearance_with_null_safe_matching(spark):
    schedule_df = make_feed_df(
        spark,
        "schedule",
        game("1", arenaName="Z"),
        game("2", arenaName="A", arenaState="CA"),
        game("3", arenaName="Z"),
    )
    arenas_df = dimensions.build_arenas(schedule_df)
    assert collect_sorted(arenas_df, "arena_id", "arena_name") == [(0, "Z"), (1, "A")]
    games_df = facts.build_games(schedule_df, arenas_df)
    assert collect_sorted(games_df, "game_id", "arena_id") == [
        ("1", 0),
        ("2", 1),
        ("3", 0),
    ]


def test_existing_arenas_keep_their_surrogate_keys(spark):
    existing_df = make_df(
        spark,
        ARENA_COLUMNS,
        (3, "B", "Millbrook", None),
        (7, "Unvisited", "Millbrook", None),
    )
    schedule_df = make_feed_df(
        spark, "schedule", *(game(name, arenaName=name) for name in "CBA")
    )
    arenas_df = dimensions.build_arenas(schedule_df, existing_df)
    assert collect_sorted(arenas_df, "arena_id", "arena_name") == [
        (3, "B"),
        (8, "C"),
        (9, "A"),
    ]


def test_games_with_unmatched_arena_are_dropped_and_counted(spark):
    arenas_df = make_df(spark, ARENA_COLUMNS, (4, "Mill Hall", "Millbrook", None))
    schedule_df = make_feed_df(
        spark, "schedule", game("1"), game("2", arenaName="mill hall")
    )
    assert collect_sorted(
        facts.build_games(schedule_df, arenas_df), "game_id", "arena_id"
    ) == [("1", 4)]
    assert facts.count_games_without_arena(schedule_df, arenas_df) == 1


def test_dates_use_iso_weeks_and_ignore_time_of_day(spark):
    late_game = game("3", gameDateEst="2025-01-05T23:30:00-05:00")
    schedule_df = make_feed_df(
        spark, "schedule", game("1", "2024-12-30"), game("2", "2025-01-05"), late_game
    )
    assert collect_sorted(dimensions.build_dates(schedule_df)) == [
        (20241230, dt.date(2024, 12, 30), 2024, 12, 1, 1, None),
        (20250105, dt.date(2025, 1, 5), 2025, 1, 7, 1, None),
    ]


def test_boxscore_yields_two_team_rows_and_one_row_per_valid_player(spark):
    home_players = [
        line(5, "1", points=12, plusMinusPoints=-3),
        line(0),
        line(None),
        None,
        line(6, "true"),
    ]
    boxscores_df = make_feed_df(
        spark, "boxscore", boxscore("1", home_players, [line(5, None)])
    )
    assert collect_sorted(
        facts.build_team_stats(boxscores_df), "team_id", "is_home_team", "points"
    ) == [
        (HOME, True, 101),
        (AWAY, False, 99),
    ]
    columns = ["player_id", "team_id", "starter", "points", "plus_minus"]
    assert collect_sorted(facts.build_player_stats(boxscores_df), *columns) == [
        (5, HOME, True, 12, -3),
        (5, AWAY, False, None, None),
        (6, HOME, False, None, None),
    ]


# The JSON strings below are synthetic, and many are deliberately malformed.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            '[{"personId": 1, "starter": "1"}, {"personId": "2", "starter": 1}]',
            [(1, True), (2, False)],
        ),
        ('[7, null, {"personId": 1}, [], "x"]', [(1, False)]),
        (
            '[{"personId": 3.0}, {"personId": "0"}, {"personId": 3.5}, {"PersonId": 4}]',
            [(3, False)],
        ),
        ('{"personId": 1}', []),
        ('[{"personId": 1}', []),
        ('[{"personId": 1}] and more', []),
        ('[{"personId":1}],5]', []),
        ('[{"personId":1,"x":1,"x":2},{"personId":2}]', [(1, False), (2, False)]),
        ("null", []),
        ("", []),
    ],
)
def test_parses_players_from_json_string(spark, text, expected):
    spark.conf.unset(DUPLICATE_KEYS_CONF)
    boxscores_df = make_feed_df(
        spark, "boxscore", boxscore("1", text), homeTeam_players=STRING
    )
    assert (
        collect_sorted(facts.build_player_stats(boxscores_df), "player_id", "starter")
        == expected
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"homeLeaders":{"points":{"personId":1}}},5]', []),
        (
            '{"homeLeaders":{"points":{"personId":1,"x":1,"x":2},"assists":{"personId":2}}}',
            [(1,), (2,)],
        ),
    ],
)
def test_parses_leaders_from_json_string(spark, text, expected):
    spark.conf.unset(DUPLICATE_KEYS_CONF)
    schedule_df = make_feed_df(
        spark, "schedule", game("1", pointsLeaders=text), pointsLeaders=STRING
    )
    assert collect_sorted(facts.build_leaders(schedule_df), "player_id") == expected


def test_non_integer_json_statistics_become_null(spark):
    stats_json = '{"points": "12", "plusMinusPoints": -4.0, "minutes": "DNP", "assists": 1.5, "steals": true}'
    players_json = f'[{{"personId": 1, "statistics": {stats_json}}}, {{"personId": 2, "statistics": 7}}]'
    boxscores_df = make_feed_df(
        spark, "boxscore", boxscore("1", players_json), homeTeam_players=STRING
    )
    columns = ["player_id", "points", "plus_minus", "minutes", "assists", "steals"]
    assert collect_sorted(facts.build_player_stats(boxscores_df), *columns) == [
        (1, 12, -4, None, None, None),
        (2, None, None, None, None, None),
    ]


def test_json_leaders_derive_team_from_side_and_default_only_absent_values_to_zero(
    spark,
):
    leaders_json = """{
        "homeLeaders": {"assists": {"personId": 2}, "note": "x", "points": {"personId": 0, "value": 9}},
        "awayLeaders": {"Points": {"personId": "3", "value": null}, "a.b": {"personId": 4, "value": "7.5"}}
    }"""
    games = [
        game("1", pointsLeaders=leaders_json),
        game("2", pointsLeaders='[{"personId": 1, "points": 30}]'),
    ]
    leaders_df = facts.build_leaders(
        make_feed_df(spark, "schedule", *games, pointsLeaders=STRING)
    )
    assert collect_sorted(leaders_df, "player_id", "team_id", "stat_type", "value") == [
        (2, HOME, "assists", 0.0),
        (3, AWAY, "Points", None),
        (4, AWAY, "a.b", 7.5),
    ]


def test_struct_leaders_keep_team_id_and_default_to_zero_only_without_points_field(
    spark,
):
    row = game(
        "1", pointsLeaders=[{"personId": 1, "teamId": 99}, None, {"personId": 0}]
    )
    schedule_df = make_feed_df(spark, "schedule", row)
    assert collect_sorted(facts.build_leaders(schedule_df), "team_id", "value") == [
        (99, None)
    ]
    type_without_points = ArrayType(record(personId=BIGINT, teamId=BIGINT))
    schedule_df = make_feed_df(
        spark, "schedule", row, pointsLeaders=type_without_points
    )
    assert collect_sorted(facts.build_leaders(schedule_df), "stat_type", "value") == [
        ("points", 0.0)
    ]


def test_build_actions_fills_nulls_only_in_location_and_description(spark):
    pbp_df = make_feed_df(
        spark, "pbp", make_action("1", 1, teamId=None, isFieldGoal=2, x=float("nan"))
    )
    columns = ["location", "description", "team_id", "is_field_goal", "x_coord"]
    assert collect_sorted(facts.build_actions(pbp_df), *columns) == [
        ("", "", None, True, None)
    ]
