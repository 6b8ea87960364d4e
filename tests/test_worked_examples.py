"""Test analytics and data quality queries against hand-computed results covering ties, nulls and boundary values."""

import datetime as dt

import pytest

from starmart.analytics import queries as analytics
from starmart.quality import queries as quality
from starmart.sources.feeds import FEEDS
from tests.feeds import (
    AWAY,
    HOME,
    make_action,
    boxscore,
    make_feed_table,
    game,
    line,
    player,
    write_table,
)
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on a landing directory containing the given rows; all other feeds are empty."""

    def run_query(query, players_update=(), **rows_by_feed):
        write_table(
            tmp_path / "players_update.parquet",
            make_feed_table("players", players_update),
        )
        for feed in FEEDS:
            write_table(
                tmp_path / f"{feed}_feed.parquet",
                make_feed_table(feed, rows_by_feed.get(feed, [])),
            )
        return query(spark, str(tmp_path))

    return run_query


def result(game_id, day, home, away, **overrides):
    return game(game_id, day, homeTeam_score=home, awayTeam_score=away, **overrides)


def scored(action_number, period, home, away, **overrides):
    return make_action(
        "g", action_number, period=period, scoreHome=home, scoreAway=away, **overrides
    )


def november_date(day):
    return dt.date(2024, 11, day)


def test_top_scorers(run):
    players = [player(1), player(1, firstName="Later"), player(2, lastName=None)]
    boxscores = [
        boxscore("b", [line(1, points=30), line(2)], [line(1, points=99)]),
        boxscore("a", [line(2, points=30), line(1, points=30), line(7, points=50)]),
    ]
    actual_df = run(analytics.top_scorers, players=players, boxscore=boxscores)
    assert collect_sorted(actual_df, "place", "game_id", "player", "points") == [
        (1, "a", "Ada Number1", 30),
        (2, "a", None, 30),
        (3, "b", "Ada Number1", 30),
        (4, "b", None, None),
    ]


def test_games_at_arena(run):
    arena_fields = {"arenaName": "Old Granary Hall"}
    schedule = [
        result(
            "stayed", "2024-11-05", None, None, arenaCity="Elsewhere", **arena_fields
        ),
        game("stayed"),
        game("moved in later"),
        game("moved in later", **arena_fields),
        game("other case", arenaName="old granary hall"),
        game("no visitor", awayTeam_teamId=None, **arena_fields),
    ]
    actual_df = run(analytics.games_at_arena, players=[player(1)], schedule=schedule)
    assert collect_sorted(actual_df) == [
        ("stayed", "River Otters", "Team 20", None, None)
    ]


def test_player_game_log(run):
    schedule = [
        game("c", "2024-11-01"),
        game("b", "2024-11-02"),
        game("a", "2024-11-02"),
        game("d", "TBD"),
    ]
    boxscores = [
        boxscore(gid, [line(2, points=1), line(1, points=pts)])
        for gid, pts in zip("abcd", [5, None, 7, 9])
    ]
    actual_df = run(analytics.player_game_log, schedule=schedule, boxscore=boxscores)
    assert collect_sorted(
        actual_df, "recency", "player_id", "game_id", "full_date", "points"
    ) == [
        (1, 1, "a", november_date(2), 5),
        (2, 1, "b", november_date(2), None),
        (3, 1, "c", november_date(1), 7),
    ]


def test_rolling_form(run):
    days = [1, 1, 2, 4, 5, 6, 9]
    points = [10, 20, None, 30, 40, 50, 60]
    schedule = [game(f"g{i}", f"2024-11-0{day}") for i, day in enumerate(days)]
    boxscores = [
        boxscore(f"g{i}", [line(1, points=pts, assists=None if i else 4)])
        for i, pts in enumerate(points)
    ]
    actual_df = run(analytics.rolling_form, schedule=schedule, boxscore=boxscores)
    assert collect_sorted(
        actual_df, "game_no", "avg_points", "avg_assists", "days_since_last"
    ) == [
        (1, 10, 4, None),
        (2, 15, 4, 0),
        (3, 20, 4, 3),
        (4, 25, 4, 1),
        (5, 30, 4, 1),
        (6, 40, None, 3),
    ]


def test_season_totals(run):
    schedule = [
        game("a", "2024-06-30"),
        game("b", "2024-07-01"),
        game("c", "2025-06-30"),
        game("d"),
    ]
    boxscores = [
        boxscore("a", [line(1, points=3, fieldGoalsMade=0, fieldGoalsAttempted=0)]),
        boxscore(
            "b",
            [
                line(
                    1,
                    "1",
                    points=10,
                    minutes=20,
                    fieldGoalsMade=1,
                    fieldGoalsAttempted=4,
                )
            ],
        ),
        boxscore("c", [line(1, points=5, fieldGoalsMade=9)]),
        boxscore("d", [line(1, "1", minutes=48)]),
    ]
    actual_df = run(analytics.season_totals, schedule=schedule, boxscore=boxscores)
    assert collect_sorted(
        actual_df,
        "season",
        "games",
        "starts",
        "minutes",
        "points_per_game",
        "field_goal_pct",
    ) == [
        (2023, 1, 0, None, 3.0, None),
        (2024, 2, 1, 20, 7.5, 0.25),
    ]


def test_roster_spells(run):
    players = [
        player(1, season=season)
        for season in ("2020", "2021", "2021", "2023", "2023-24", None)
    ]
    updates = [
        player(1, season="2024"),
        player(1, season="2023", teamId=5),
        player(1, season="2025", teamId=0),
    ]
    assert collect_sorted(
        run(analytics.roster_spells, players=players, players_update=updates)
    ) == [
        (1, 5, 2023, 2023, 2, False),
        (1, HOME, 2020, 2021, 1, False),
        (1, HOME, 2023, 2024, 3, True),
    ]


def test_standings_by_date(run):
    schedule = [
        result("last season", "2024-04-01", 90, 100),
        result("noon", "2024-11-01", 100, 90),
        result("night", "2024-11-01", 97, 100),
        result("tied", "2024-11-02", 100, 100),
        result("cup", "2024-11-02", 100, 50, seasonType="Cup"),
        result("live", "2024-11-02", 10, 5, gameStatus=2),
        result("won", "2024-11-03", 101, 100),
    ]
    assert collect_sorted(
        run(analytics.standings_by_date, schedule=schedule).filter(f"team_id = {HOME}")
    ) == [
        (HOME, dt.date(2024, 4, 1), 2023, 1, 0, 1, -10, 0.0),
        (HOME, november_date(1), 2024, 2, 1, 1, 7, 0.5),
        (HOME, november_date(3), 2024, 1, 2, 1, 8, 2 / 3),
    ]


def test_strength_ratings(run):
    schedule = [
        result("a", "TBD", 106, 100),
        game("self", awayTeam_teamId=HOME),
        game("open", awayTeam_teamId=0),
    ]
    # Each iteration updates the rating r to (6 - r) / 2, halving its distance from the fixed point 2.
    rating = 2 - 2 / 2**20
    assert collect_sorted(run(analytics.strength_ratings, schedule=schedule)) == [
        (HOME, 1, 6, rating),
        (AWAY, 1, -6, -rating),
    ]


def test_scoring_rollup(run):
    schedule = [
        result("a", "2024-11-01", 100, 90, seasonType=None),
        result("b", "2024-12-01", 80, 80, seasonType=None),
        result("unscored", "2024-12-02", 80, None),
    ]
    assert collect_sorted(run(analytics.scoring_rollup, schedule=schedule)) == [
        ("all", None, None, None, 2, 1, 175, 5),
        ("month", None, 2024, 11, 1, 1, 190, 10),
        ("month", None, 2024, 12, 1, 0, 160, 0),
        ("type", None, None, None, 2, 1, 175, 5),
        ("year", None, 2024, None, 2, 1, 175, 5),
    ]


def test_shot_chart(run):
    shots = [
        (HOME, 100.0, "Made"),
        (HOME, 90.0, "Missed"),
        (AWAY, 95.0, "Made"),
        (AWAY, 9.99, "Missed"),
    ]
    shots += [
        (HOME, 100.5, "Made"),
        (HOME, float("nan"), "Made"),
        (None, 95.0, "Made"),
        (HOME, 95.0, "made"),
    ]
    pbp = [
        make_action(
            "g", i, teamId=team_id, x=x, y=0.0, shotResult=shot_result, isFieldGoal=1
        )
        for i, (team_id, x, shot_result) in enumerate(shots)
    ]
    assert collect_sorted(run(analytics.shot_chart, pbp=pbp)) == [
        (HOME, 9, 0, 2, 1, 0.5, 2 / 3),
        (AWAY, 0, 0, 1, 0, 0.0, 0.0),
        (AWAY, 9, 0, 1, 1, 1.0, 2 / 3),
    ]


def test_game_flow(run):
    states = [
        (1, 2, 0),
        (1, 2, 2),
        (1, 5, 2),
        (2, None, 9),
        (3, 5, 5),
        (3, 5, 9),
        (3, 10, 9),
    ]
    assert collect_sorted(
        run(
            analytics.game_flow,
            pbp=[scored(i, *state) for i, state in enumerate(states)],
        )
    ) == [
        ("g", 1, 5, 2, 5, 2, 0, 3, 0),
        ("g", 3, 10, 9, 5, 7, 2, 1, 4),
    ]


def test_possession_efficiency(run):
    made_shot = {"shotResult": "Made"}
    pbp = [
        make_action("g", 1, "2pt", **made_shot),
        make_action("g", 2, "timeout", possession=0),
        make_action("g", 3, "freethrow", **made_shot),
        make_action("g", 4, "3pt", period=2, shotResult="Missed"),
        make_action("g", 5, "freethrow", period=2, possession=AWAY, **made_shot),
    ]
    actual_df = run(analytics.possession_efficiency, pbp=pbp)
    assert collect_sorted(actual_df) == [
        ("g", HOME, 2, 1, 3, 150),
        ("g", AWAY, 1, 0, 0, 0),
    ]


def test_team_totals_vs_players(run):
    home = [
        line(1, points=60, steals=-1),
        line(1, points=9),
        line(2, points=41),
        line(0, points=9),
    ]
    boxscores = [
        boxscore(
            "g", home, [line(3, points=98, assists=4)], awayTeam_statistics_assists=None
        )
    ]
    assert collect_sorted(run(quality.team_totals_vs_players, boxscore=boxscores)) == [
        ("g", False, "points", 99, 98, 1),
        ("g", True, "steals", 0, -1, 1),
    ]


def test_derived_team_stats(run):
    totals = {
        "fieldGoalsMade": 1,
        "fieldGoalsAttempted": 16,
        "fieldGoalsPercentage": 0.063,
    }
    totals |= {
        "freeThrowsMade": 1,
        "freeThrowsAttempted": 2,
        "freeThrowsPercentage": 0.501,
    }
    totals |= {"threePointersPercentage": 0.9, "reboundsTeam": 2, "reboundsTotal": 3}
    boxscores = [
        boxscore(
            "g",
            **{f"homeTeam_statistics_{name}": value for name, value in totals.items()},
        )
    ]
    assert collect_sorted(run(quality.derived_team_stats, boxscore=boxscores)) == [
        ("g", True, "freeThrows", 0.501, 0.5),
        ("g", True, "rebounds", 3, 2),
    ]


def test_actions_vs_player_stats(run):
    shot = make_action("g", 1, "3pt", personId=1, shotResult="Made", assistPersonId=2)
    pbp = [
        shot,
        shot,
        make_action("g", 2, "rebound", personId=0),
        make_action("no lines", 1, "rebound", personId=1),
    ]
    boxscores = [
        boxscore("g", [line(1, points=3, reboundsTotal=1)]),
        boxscore("no actions", [line(1, points=9)]),
    ]
    assert collect_sorted(
        run(quality.actions_vs_player_stats, pbp=pbp, boxscore=boxscores)
    ) == [
        ("g", 1, "rebounds", 0, 1),
        ("g", 2, "assists", 1, 0),
    ]


def test_leaders_vs_player_stats(run):
    leader_points = {1: 30.0, 2: 30.0, 3: 12.0, 4: 8.0, 5: 40.0}
    leaders = [
        {"personId": player_id, "teamId": HOME, "points": points}
        for player_id, points in leader_points.items()
    ]
    schedule = [
        game("g", pointsLeaders=leaders),
        game("no lines", pointsLeaders=leaders),
    ]
    player_stats = [line(1, points=30), line(2, points=30), line(3, points=12), line(4)]
    actual_df = run(
        quality.leaders_vs_player_stats,
        schedule=schedule,
        boxscore=[boxscore("g", player_stats)],
    )
    assert collect_sorted(actual_df, "player_id", "problem") == [
        (3, "outscored"),
        (4, "other_points"),
        (5, "not_listed"),
    ]


def test_action_sequence_faults(run):
    pbp = [
        scored(1, 2, 9, 9),
        scored(2, 1, 5, 5),
        scored(3, None, None, 5, orderNumber=2),
        scored(4, 0, 1, 5),
    ]
    pbp += [scored(5, 0, 0, 0, orderNumber=None), make_action("sound", 1)]
    assert collect_sorted(run(quality.action_sequence_faults, pbp=pbp)) == [
        ("g", 4, 1, 1, 1)
    ]


def test_foreign_keys(run):
    pbp = [
        make_action("01", 1, personId=1),
        make_action("1", 2, personId=0),
        make_action("1", 2, personId=0),
        make_action(None, 3),
    ]
    actual_df = run(
        quality.foreign_keys, players=[player(1)], schedule=[game("01")] * 2, pbp=pbp
    )
    assert actual_df.count() == 17
    assert collect_sorted(actual_df.filter("orphan_rows > 0")) == [
        ("fact_play_by_play", "game_id", "fact_games", 3, 2, 1),
        ("fact_play_by_play", "player_id", "dim_players", 3, 2, 1),
    ]


def test_shared_tricodes(run):
    tricodes = {0: "OTT", 1: "OTT", 2: "OTT", 3: "ott", 4: "", 5: ""}
    players = [
        player(1, teamId=team_id, teamAbbreviation=tricode)
        for team_id, tricode in tricodes.items()
    ]
    actual_df = run(
        quality.shared_tricodes,
        players=[*players, player(1, teamId=6, teamIsDefunct=1)],
    )
    assert collect_sorted(actual_df) == [(1, "OTT", 2), (2, "OTT", 2)]


def test_feed_coverage(run):
    schedule = [
        game("a"),
        game("b"),
        game("c", gameStatus=9, awayTeam_score=None),
        game("c"),
    ]
    actual_df = run(
        quality.feed_coverage,
        schedule=schedule,
        boxscore=[boxscore("c")],
        pbp=[make_action("d", None)],
    )
    assert collect_sorted(actual_df) == [
        ("final", True, False, False, 2),
        ("unknown", False, True, False, 1),
        ("unlisted", False, False, True, 1),
    ]


def test_row_rules(run):
    pbp = [
        make_action("g", 1, x=100.0, y=0.0, isFieldGoal=1),
        make_action("g", 2, "foul", x=100.1, y=5.0, period=0),
    ]
    pbp += [make_action("g", 3, "foul", period=None)]
    schedule = [
        game("summer time", "2024-11-02"),
        result("winter time", "2024-11-03", 90, None),
    ]
    assert collect_sorted(
        run(quality.row_rules, schedule=schedule, pbp=pbp).filter("broken_rows > 0")
    ) == [
        ("fact_games", "eastern_time_matches_utc", 2, 1),
        ("fact_games", "final_game_has_winner", 2, 1),
        ("fact_play_by_play", "place_on_court", 2, 1),
        ("fact_play_by_play", "positive_period", 2, 1),
    ]
