"""Registry of named reports and additional data-quality checks to run on a stored warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.analytics import lineups, networks, players, plays, teams
from starmart.learning import plus_minus, styles
from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    DATES,
    GAMES,
    LEADERS,
    PLAYER_STATS,
    PLAYERS,
    ROSTER,
    TEAM_STATS,
    TEAMS,
)
from starmart.operators.counts import row_counts
from starmart.quality import integrity, profile, reconcile, rules, statistics
from starmart.quality.history import QualityHistory
from starmart.schema import TableSpec
from starmart.warehouse.inventory import game_inventory
from starmart.warehouse.screening import summarise_quarantine
from starmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class Report:
    """A report function, its input tables, and the name of its required user argument, if any.

    If `tables` is empty, the function receives the warehouse itself.
    """

    compute: Callable[..., DataFrame]
    tables: tuple[TableSpec, ...] = ()
    argument: str | None = None

    def run(self, warehouse: Warehouse, **arguments) -> DataFrame:
        inputs = [warehouse[spec.name] for spec in self.tables] or [warehouse]
        if self.argument:
            if arguments.get(self.argument) is None:
                raise ValueError(f"This report needs a value for {self.argument}")
            inputs.append(arguments[self.argument])
        return self.compute(*inputs)


def _compose(
    first: Callable[..., DataFrame], second: Callable[[DataFrame], DataFrame]
) -> Callable:
    return lambda *tables: second(first(*tables))


def _player_styles(warehouse: Warehouse) -> DataFrame:
    """Return each player's style, and overwrite the `style_summary` table with each style's size and mean rates."""
    assignments_df = styles.assign_styles(
        styles.build_per36_profiles(warehouse[PLAYER_STATS.name])
    )
    warehouse.table(styles.STYLE_SUMMARY).overwrite(
        styles.summarize_styles(assignments_df)
    )
    return assignments_df


_STINT_TABLES = (TEAM_STATS, PLAYER_STATS, ACTIONS)

REPORTS = {
    # Players.
    "top-scorers": Report(players.top_scorers, (PLAYER_STATS, PLAYERS)),
    "game-log": Report(players.game_log, (PLAYER_STATS, GAMES, DATES), "player_id"),
    "rolling-form": Report(players.rolling_form, (PLAYER_STATS, GAMES)),
    "season-totals": Report(players.season_totals, (PLAYER_STATS, GAMES)),
    "game-leaders": Report(players.game_leaders, (PLAYER_STATS,)),
    "roster-spells": Report(players.roster_spells, (ROSTER,)),
    "playmakers": Report(networks.rank_playmakers, (ACTIONS,)),
    "teammate-pools": Report(networks.teammate_pools, (PLAYER_STATS,)),
    "player-styles": Report(_player_styles),
    "adjusted-plus-minus": Report(
        _compose(lineups.stints, plus_minus.adjusted_plus_minus), _STINT_TABLES
    ),
    # Teams and games.
    "games-at-arena": Report(
        teams.games_at_arena, (GAMES, ARENAS, TEAMS), "arena_name"
    ),
    "standings": Report(teams.standings_by_date, (GAMES,)),
    "strength-ratings": Report(teams.strength_ratings, (GAMES,)),
    "scoring-rollup": Report(teams.scoring_rollup, (GAMES,)),
    "running-totals": Report(plays.running_totals, (ACTIONS,)),
    "shot-chart": Report(plays.shot_chart, (ACTIONS,)),
    "game-flow": Report(plays.game_flow, (ACTIONS,)),
    "possessions": Report(plays.possession_efficiency, (ACTIONS,)),
    "lineups": Report(
        _compose(lineups.stints, lineups.lineup_plus_minus), _STINT_TABLES
    ),
    # Data quality.
    "foreign-keys": Report(integrity.foreign_key_report),
    "shared-tricodes": Report(integrity.shared_tricodes, (TEAMS,)),
    "coverage": Report(integrity.feed_coverage, (GAMES, TEAM_STATS, ACTIONS)),
    "team-vs-players": Report(
        reconcile.team_totals_vs_players, (TEAM_STATS, PLAYER_STATS)
    ),
    "derived-stats": Report(reconcile.derived_team_stats, (TEAM_STATS,)),
    "actions-vs-players": Report(
        reconcile.actions_vs_player_stats, (ACTIONS, PLAYER_STATS)
    ),
    "leaders-vs-players": Report(
        reconcile.leaders_vs_player_stats, (LEADERS, PLAYER_STATS)
    ),
    "row-rules": Report(rules.row_rule_report),
    "action-sequence": Report(reconcile.action_sequence_faults, (ACTIONS,)),
    "outliers": Report(statistics.stat_outliers, (PLAYER_STATS,)),
    "percentiles": Report(statistics.stat_percentiles, (PLAYER_STATS,)),
    "action-profile": Report(profile.profile_columns, (ACTIONS,)),
    # Warehouse status.
    "row-counts": Report(lambda warehouse: row_counts(row_count=warehouse)),
    "game-inventory": Report(game_inventory),
    "quarantine": Report(
        lambda warehouse: summarise_quarantine(warehouse.quarantine.read())
    ),
    "quality-history": Report(lambda warehouse: QualityHistory(warehouse).trend()),
}
