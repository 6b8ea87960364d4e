"""The star schema for one delivery, with each table built lazily."""

from collections.abc import Iterator, Mapping
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import dimensions, facts
from starmart.model.lineage import deduplicate_by_source_order
from starmart.model.tables import (
    ACTIONS,
    ARENAS,
    DATES,
    GAMES,
    LEADERS,
    PLAYER_STATS,
    PLAYERS,
    ROSTER,
    TABLES,
    TEAM_STATS,
    TEAMS,
)
from starmart.operators.keys import join_lookup
from starmart.sources.delivery import FIRST_DELIVERY, Delivery
from starmart.sources.feeds import FEEDS

# Maps each table to its builder and input feeds.
_TABLE_BUILDERS = {
    TEAMS.name: (dimensions.build_teams, ["players", "schedule"]),
    PLAYERS.name: (dimensions.build_players, ["players"]),
    ARENAS.name: (dimensions.build_arenas, ["schedule"]),
    DATES.name: (dimensions.build_dates, ["schedule"]),
    ROSTER.name: (facts.build_roster, ["players"]),
    GAMES.name: (facts.build_games, ["schedule"]),
    TEAM_STATS.name: (facts.build_team_stats, ["boxscore"]),
    PLAYER_STATS.name: (facts.build_player_stats, ["boxscore"]),
    ACTIONS.name: (facts.build_actions, ["pbp"]),
    LEADERS.name: (facts.build_leaders, ["schedule"]),
}


class StarModel(Mapping[str, DataFrame]):
    """The unvalidated warehouse tables by name. A table is absent if any of its input feeds is missing.

    Args:
        feeds: Typed feeds by name, such as a `Delivery`.
        known_arenas: The existing arena dimension, whose surrogate keys must be preserved.
        for_quarantine: Set `arena_id` to null for games whose arena is missing a required value.
            Validation then quarantines them along with the arena, instead of loading orphaned games.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        known_arenas: DataFrame | None = None,
        *,
        for_quarantine: bool = False,
    ):
        self.feeds = feeds
        self.known_arenas = known_arenas
        self.for_quarantine = for_quarantine
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in TABLES}

    @classmethod
    def landed(
        cls, spark: SparkSession, folder: str, delivery: str = FIRST_DELIVERY
    ) -> "StarModel":
        """Create the model for one delivery in a landing folder."""
        return cls(Delivery.landed(spark, folder, delivery))

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        builder, feed_names = _TABLE_BUILDERS[name]
        feeds = [self.feeds[feed] for feed in feed_names]
        if name == ARENAS.name:
            return builder(*feeds, self.known_arenas)
        if name == GAMES.name and self.for_quarantine:
            return facts.look_up_arenas(
                *feeds, self[ARENAS.name].dropna(subset=ARENAS.required)
            )
        if name == GAMES.name:
            return builder(*feeds, self[ARENAS.name])
        return builder(*feeds)

    def __contains__(self, name: object) -> bool:
        return name in _TABLE_BUILDERS and all(
            feed in self.feeds for feed in _TABLE_BUILDERS[name][1]
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def table(self, name: str) -> DataFrame:
        """Return a built table with only its declared columns, dropping the source order columns."""
        return self[name].select(*TABLES[name].columns)

    def feed_ids(self, name: str) -> DataFrame:
        """Return the id column of a table's first feed. Facts are clustered by it, and reading it needs no parsing."""
        feed = _TABLE_BUILDERS[name][1][0]
        return self.feeds[feed].select(FEEDS[feed].id_column)

    @cached_property
    def games(self) -> DataFrame:
        """Games deduplicated in source order. Uses the arena natural key to avoid assigning surrogate keys."""
        return deduplicate_by_source_order(
            facts.build_games_with_arena_natural_key(self.feeds["schedule"]), GAMES.key
        )

    def games_at(self, arena_name: str) -> DataFrame:
        """Return `games` filtered by arena name, deduplicating only the games ever scheduled at that arena."""
        scheduled = facts.build_games_with_arena_natural_key(self.feeds["schedule"])
        is_at_arena = F.col("arena_name") == arena_name
        candidates = join_lookup(
            scheduled,
            scheduled.filter(is_at_arena).select(*GAMES.key),
            GAMES.key,
            "left_semi",
        )
        return deduplicate_by_source_order(candidates, GAMES.key).filter(is_at_arena)

    @cached_property
    def team_lines(self) -> DataFrame:
        """The home and away team rows from each game's first box score."""
        return deduplicate_by_source_order(
            self[TEAM_STATS.name], ["game_id", "is_home_team"]
        )

    @cached_property
    def actions(self) -> DataFrame:
        """Play-by-play actions deduplicated in source order."""
        return deduplicate_by_source_order(self[ACTIONS.name], ACTIONS.key)

    def player_rows(self, *columns: str) -> DataFrame:
        """Return the ids and `columns` of every listed player, reading only those fields of the player arrays."""
        return facts.build_player_stats(self.feeds["boxscore"], columns)

    def player_lines(self, *columns: str) -> DataFrame:
        """Return `player_rows` deduplicated to the first row per game and player."""
        return deduplicate_by_source_order(self.player_rows(*columns), PLAYER_STATS.key)

    def first_player_lists(self, *columns: str) -> DataFrame:
        """Return the `player_rows` from each game's first box score, including duplicate players."""
        by_game = self.feeds["boxscore"].filter("gameId IS NOT NULL").groupBy("gameId")
        first_rows = by_game.agg(F.expr("min(feedRow) AS feed_row"))
        return self.player_rows(*columns).join(first_rows, "feed_row", "left_semi")
