"""Run reports directly on the feeds in a landing folder, keeping the first row delivered for each key."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import lineups, networks, players, plays, teams
from starmart.model.star import StarModel
from starmart.model.tables import DATES, HEADLINE_STATS, PLAYERS, ROSTER, TEAMS
from starmart.operators.reshape import union_by_name
from starmart.sources.delivery import FIRST_DELIVERY, NEXT_DELIVERY


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten single-game stat lines by points, with player names."""
    model = StarModel.landed(spark, folder)
    return players.top_scorers(model.player_lines(*HEADLINE_STATS), model[PLAYERS.name])


def games_at_arena(
    spark: SparkSession, folder: str, arena_name: str = "Old Granary Hall"
) -> DataFrame:
    """Return the games at any arena named `arena_name`."""
    model = StarModel.landed(spark, folder)
    return teams.get_results_with_team_names(
        model.games_at(arena_name), model[TEAMS.name]
    )


def player_game_log(
    spark: SparkSession, folder: str, player_id: int | None = None
) -> DataFrame:
    """Return a player's games ranked by recency. Defaults to the player with the most stat lines."""
    model = StarModel.landed(spark, folder)
    if player_id is None:
        player_id = players.find_most_frequent_player(model.player_lines())
    return players.game_log(
        model.player_lines(*HEADLINE_STATS), model.games, model[DATES.name], player_id
    )


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's five-game rolling averages after each game."""
    model = StarModel.landed(spark, folder)
    return players.rolling_form(model.player_lines(*HEADLINE_STATS), model.games)


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's totals by season and team."""
    model = StarModel.landed(spark, folder)
    stat_cols = [
        "starter",
        "minutes",
        "field_goals_made",
        "field_goals_attempted",
        *HEADLINE_STATS,
    ]
    return players.season_totals(model.player_lines(*stat_cols), model.games)


def game_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top three players in points, rebounds and assists per game."""
    return players.game_leaders(
        StarModel.landed(spark, folder).player_lines(*HEADLINE_STATS)
    )


def roster_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's ranges of consecutive seasons with a team, using both deliveries' rosters."""
    models = (
        StarModel.landed(spark, folder, delivery)
        for delivery in (FIRST_DELIVERY, NEXT_DELIVERY)
    )
    return players.roster_spells(union_by_name(model[ROSTER.name] for model in models))


def standings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative regular-season record as of each date it played."""
    return teams.standings_by_date(StarModel.landed(spark, folder).games)


def strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate teams by point margin, adjusted for opponent strength."""
    return teams.strength_ratings(StarModel.landed(spark, folder).games)


def scoring_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up scoring and home advantage by season type, year and month."""
    return teams.scoring_rollup(StarModel.landed(spark, folder).games)


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's running stat counts per game, alongside the totals reported by the feed."""
    return plays.running_totals(StarModel.landed(spark, folder).actions)


def shot_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's attempts and field goal percentage on a 10x10 court grid."""
    return plays.shot_chart(StarModel.landed(spark, folder).actions)


def game_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return scoring and lead statistics by game and period."""
    return plays.game_flow(StarModel.landed(spark, folder).actions)


def possession_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return points per 100 possessions by game and team."""
    return plays.possession_efficiency(StarModel.landed(spark, folder).actions)


def stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stint, an interval of a game in which neither lineup changes."""
    model = StarModel.landed(spark, folder)
    return lineups.stints(
        model.team_lines, model.first_player_lists("starter"), model.actions
    )


def lineup_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points for and against each five-player lineup."""
    return lineups.lineup_plus_minus(stints(spark, folder))


def playmaker_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's PageRank score in the assist graph."""
    return networks.rank_playmakers(StarModel.landed(spark, folder).actions)


def teammate_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of teammates from all delivered player lists, regardless of game or team id."""
    player_rows = StarModel.landed(spark, folder).player_rows()
    return networks.teammate_pools(player_rows, squad=["feed_row", "side_no"])
