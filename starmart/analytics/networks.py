"""Graph analytics on the assist and teammate networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, page_rank
from starmart.operators.keys import count_by_key, join_lookup


def rank_playmakers(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on scorer-to-passer edges, so assists to other playmakers carry the most weight."""
    assists = actions.filter(
        "player_id != 0 AND assist_person_id != 0 AND player_id != assist_person_id"
    )
    edges = assists.selectExpr("player_id AS source", "assist_person_id AS target")
    return page_rank(
        count_by_key(edges, edges.columns, "weight"), iterations
    ).selectExpr(
        "node AS player_id",
        "weight_in AS assists_given",
        "weight_out AS assisted_baskets",
        "score",
    )


def teammate_pools(
    player_stats: DataFrame, squad: Sequence[str] = ("game_id", "team_id")
) -> DataFrame:
    """Find the connected components of the teammate graph, each labelled by its lowest player id.

    Linking each player to the lowest id in their squad yields the same components as linking all pairs.

    Args:
        squad: The key columns that identify a group of teammates.
    """
    min_player_ids = player_stats.groupBy(*squad).agg(F.min("player_id").alias("b"))
    edges = join_lookup(
        player_stats.selectExpr(*squad, "player_id AS a"), min_player_ids, squad
    )
    return connected_components(edges).toDF(
        "player_id", "component_id", "component_size"
    )
