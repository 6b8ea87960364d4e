import datetime as dt
import json

import pytest
from hypothesis import strategies as st

from starmart.model.star import StarModel
from starmart.model.tables import ACTIONS, GAMES, LEADERS, TEAMS
from starmart.plans import queries
from starmart.warehouse.screening import validate_rows, stage_rows
from tests.feeds import make_action, make_feed_df
from tests.support import collect_sorted, setting


def make_feeds(spark, **rows_by_feed):
    return {
        name: make_feed_df(spark, name, *rows_by_feed[name]) for name in rows_by_feed
    }


def get_table_versions(warehouse):
    return {name: table.version().number for name, table in warehouse.tables.items()}


def test_validation_accepts_only_first_complete_row_per_key(spark, either_plan):
    duplicate_row = make_action("g", 1, feedRow=5)
    rows = [
        make_action("g", 1, clock=None),
        duplicate_row,
        duplicate_row,
        make_action("g", 1, feedRow=9),
        make_action(None, 1, feedRow=7),
    ]
    actions_df = StarModel(make_feeds(spark, pbp=rows))[ACTIONS.name]
    assert collect_sorted(
        validate_rows(actions_df, ACTIONS), "feed_row", "verdict"
    ) == [
        (1, "missing_value"),
        (5, "accepted"),
        (5, "repeated_key"),
        (7, "missing_value"),
        (9, "repeated_key"),
    ]


def test_staged_files_are_sorted_and_clustered_by_game(spark, warehouse, sample_folder):
    table = warehouse.tables[ACTIONS.name]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        files = stage_rows(
            StarModel.landed(spark, sample_folder)[ACTIONS.name], table
        ).accepted.files
    rows_by_file = [
        table.scan([file]).select(*ACTIONS.sort_by).collect() for file in files
    ]
    assert len(files) > 1 and all(rows == sorted(rows) for rows in rows_by_file)
    game_ids = [
        game_id for rows in rows_by_file for game_id in {row.game_id for row in rows}
    ]
    assert len(game_ids) == len(set(game_ids))


game_ids = st.sampled_from("abc")
leader_rows = st.tuples(game_ids, st.integers(1, 2), st.sampled_from([1.0, 2.0, None]))
deliveries = st.tuples(st.sets(game_ids), st.lists(leader_rows, min_size=2, max_size=6))
