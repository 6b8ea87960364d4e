"""End-to-end pipeline runs that each load a landing folder's deliveries into a temporary warehouse.

These dry runs preview a load without modifying a real warehouse. Every result is read back from storage.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model.tables import TABLES, TEAM_STATS
from starmart.operators.reshape import union_by_name
from starmart.quality.history import QualityHistory
from starmart.quality.queries import AS_OF
from starmart.schema import BIGINT, STRING, create_local_df, record
from starmart.sources.delivery import (
    FIRST_DELIVERY,
    JSON_EXPORT,
    NEXT_DELIVERY,
    Delivery,
    landing_path,
)
from starmart.storage.scratch import new_scratch_path
from starmart.warehouse.export import export_player_games
from starmart.warehouse.gates import DeliveryRejected
from starmart.warehouse.inventory import daily_inventory, game_inventory
from starmart.warehouse.screening import summarise_quarantine
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.starmart.databaseUrl"


def _open_json_export(spark: SparkSession, landing_dir: str) -> Delivery:
    delivery_by_feed = {
        "players": FIRST_DELIVERY,
        "schedule": JSON_EXPORT,
        "boxscore": JSON_EXPORT,
    }
    return Delivery(
        spark,
        {
            feed: landing_path(landing_dir, feed, name)
            for feed, name in delivery_by_feed.items()
        },
    )
