"""DuckDB reference queries for the feeds, used to get expected test results."""

RAW_PLAYERS = "SELECT * FROM players_feed"

FEED_ROW_COUNTS = """
SELECT 'players' AS feed, count(*) AS row_count, count(*) - count(playerId) AS rows_without_id
FROM players_feed
UNION ALL SELECT 'schedule', count(*), count(*) - count(gameId) FROM schedule_feed
UNION ALL SELECT 'boxscore', count(*), count(*) - count(gameId) FROM boxscore_feed
UNION ALL SELECT 'pbp', count(*), count(*) - count(gameId) FROM pbp_feed
"""
