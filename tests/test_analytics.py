from collections import defaultdict
from random import Random

from starmart.analytics import lineups, queries
from tests.support import connect, make_df, collect_sorted

TEAM_COLUMNS = "game_id string, team_id bigint, is_home_team boolean"
PLAYER_COLUMNS = "game_id string, team_id bigint, player_id bigint, starter boolean"
ACTION_COLUMNS = (
    "game_id string, order_number int, action_number int, team_id bigint, player_id bigint, "
    "action_type string, sub_type string, shot_result string"
)


def test_lineup_plus_minus_matches_simulated_games(spark, either_plan):
    rng = Random(3)
    teams, starters, actions = [], [], []
    expected = defaultdict(lambda: [set(), 0, 0])
    for game_id in "abc":
        on_court = {team_id: {10 * team_id + n for n in range(5)} for team_id in (1, 9)}
        teams += [(game_id, 1, game_id != "b"), (game_id, 9, game_id == "b")]
        starters += [
            (game_id, team_id, player_id, True)
            for team_id in on_court
            for player_id in on_court[team_id]
        ]
        for action_number in range(400):
            team_id = rng.choice([1, 9])
            player_id = 10 * team_id + rng.randrange(12)
            if rng.random() < 0.6:
                # Bias toward five players, but allow duplicate substitutions and over- or undersized lineups.
                is_sub_in = rng.random() < (0.9 if len(on_court[team_id]) < 5 else 0.2)
                (on_court[team_id].add if is_sub_in else on_court[team_id].discard)(
                    player_id
                )
                action_fields = ("substitution", "in" if is_sub_in else "out", None)
            else:
                action_fields = ("3pt", None, "Made")
                for lineup_team_id, players in on_court.items():
                    if len(players) == 5:
                        lineup_totals = expected[
                            lineup_team_id, ",".join(map(str, sorted(players)))
                        ]
                        lineup_totals[0].add(game_id)
                        lineup_totals[1 if lineup_team_id == team_id else 2] += 3
            actions.append(
                (
                    game_id,
                    action_number // 2,
                    action_number,
                    team_id,
                    player_id,
                    *action_fields,
                )
            )

    stints_df = lineups.stints(
        make_df(spark, TEAM_COLUMNS, *teams),
        make_df(spark, PLAYER_COLUMNS, *starters, *starters[:3]),
        make_df(spark, ACTION_COLUMNS, *rng.sample(actions, len(actions))),
    )
    assert len(expected) > 30
    assert collect_sorted(lineups.lineup_plus_minus(stints_df)) == sorted(
        (*key, len(game_ids), scored, conceded)
        for key, (game_ids, scored, conceded) in expected.items()
    )


def test_queries_filter_by_arena_and_player_arguments(spark, sample_folder):
    busiest_arena_sql = "SELECT mode(arenaName) FROM schedule_feed WHERE arenaName NOT IN ('Old Granary Hall', '')"
    player_id_sql = "SELECT max(homeTeam_players[1].personId) FROM boxscore_feed"
    [(arena, player_id)] = (
        connect(sample_folder)
        .execute(f"SELECT ({busiest_arena_sql}), ({player_id_sql})")
        .fetchall()
    )
    arena_games = collect_sorted(
        queries.games_at_arena(spark, sample_folder, arena), "game_id"
    )
    assert arena_games and set(arena_games).isdisjoint(
        collect_sorted(queries.games_at_arena(spark, sample_folder), "game_id")
    )
    game_log_df = queries.player_game_log(spark, sample_folder, player_id)
    assert set(collect_sorted(game_log_df, "player_id")) == {(player_id,)}
