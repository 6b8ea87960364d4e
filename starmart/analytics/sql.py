"""DuckDB SQL reference implementations of the reports over the raw feeds, used for comparison in tests."""

from starmart.model.sql import with_model_ctes

_POINTS = """CASE WHEN shot_result = 'Made'
    THEN CASE action_type WHEN '2pt' THEN 2 WHEN '3pt' THEN 3 WHEN 'freethrow' THEN 1 END END"""
_SEASON = "year(full_date - INTERVAL 6 MONTH)::INT"

_RESULTS = """
SELECT *, unnest([home_team_id, away_team_id]) AS team_id,
       unnest([away_team_id, home_team_id]) AS opponent_id,
       unnest([1, -1]) * (home_score::BIGINT - away_score) AS margin
FROM unique_games
WHERE game_status = 3 AND home_score IS NOT NULL AND away_score IS NOT NULL
  AND home_team_id <> away_team_id AND 0 NOT IN (home_team_id, away_team_id)
"""

TOP_SCORERS = with_model_ctes("""
SELECT (row_number() OVER (ORDER BY points DESC NULLS LAST, game_id, player_id))::INT AS place,
       game_id, player_id, first_name || ' ' || last_name AS player, points, rebounds_total, assists
FROM player_lines JOIN dim_players USING (player_id)
ORDER BY 1 LIMIT 10
""")

GAMES_AT_ARENA = with_model_ctes("""
SELECT game_id,
       (SELECT team_name FROM dim_teams WHERE team_id = home_team_id) AS home_team,
       (SELECT team_name FROM dim_teams WHERE team_id = away_team_id) AS away_team,
       home_score, away_score
FROM unique_games
WHERE arena_id IN (SELECT arena_id FROM dim_arenas WHERE arena_name = 'Old Granary Hall')
  AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
""")

PLAYER_GAME_LOG = with_model_ctes("""
SELECT player_id, game_id, (row_number() OVER (ORDER BY full_date DESC, game_id))::INT AS recency,
       full_date, points, rebounds_total, assists
FROM player_lines JOIN unique_games USING (game_id)
WHERE full_date IS NOT NULL
  AND player_id = (SELECT player_id FROM player_lines GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
""")

ROLLING_FORM = with_model_ctes("""
SELECT player_id, game_id, full_date, (row_number() OVER form)::INT AS game_no, points,
       avg(points) OVER form AS avg_points, avg(rebounds_total) OVER form AS avg_rebounds,
       avg(assists) OVER form AS avg_assists, (full_date - lag(full_date) OVER form)::INT AS days_since_last
FROM player_lines JOIN unique_games USING (game_id)
WHERE full_date IS NOT NULL AND points IS NOT NULL
WINDOW form AS (PARTITION BY player_id ORDER BY full_date, game_id ROWS 4 PRECEDING)
""")

SEASON_TOTALS = with_model_ctes(f"""
SELECT * EXCLUDE (made, attempted), points / games AS points_per_game,
       CASE WHEN attempted > 0 THEN made / attempted END AS field_goal_pct
FROM (
    SELECT player_id, {_SEASON} AS season, team_id, count(*) AS games, count(*) FILTER (starter) AS starts,
           sum(minutes)::BIGINT AS minutes, sum(points)::BIGINT AS points,
           sum(rebounds_total)::BIGINT AS rebounds_total, sum(assists)::BIGINT AS assists,
           sum(field_goals_made) FILTER (field_goals_attempted IS NOT NULL) AS made,
           sum(field_goals_attempted) FILTER (field_goals_made IS NOT NULL) AS attempted
    FROM player_lines JOIN unique_games USING (game_id)
    WHERE full_date IS NOT NULL AND player_lines.points IS NOT NULL
    GROUP BY 1, 2, 3
)
""")

GAME_LEADERS = with_model_ctes("""
SELECT *, (rank() OVER (PARTITION BY game_id, team_id, stat_type ORDER BY value DESC))::INT AS place
FROM (
    SELECT game_id, team_id, unnest(['points', 'rebounds', 'assists']) AS stat_type, player_id,
           unnest([points, rebounds_total, assists]) AS value
    FROM player_lines
)
WHERE team_id IS NOT NULL AND value > 0
QUALIFY place <= 3
""")

ROSTER_SPELLS = """
WITH seasons AS (
    SELECT DISTINCT playerId AS player_id, teamId AS team_id, try_cast(season AS INT) AS season
    FROM (SELECT * FROM players_feed UNION ALL SELECT * FROM players_update)
    WHERE playerId IS NOT NULL AND teamId <> 0 AND regexp_full_match(season, '[0-9]{4}')
),
marked AS (
    SELECT *, lag(season) OVER run IS DISTINCT FROM season - 1 AS opens,
           lead(season) OVER run IS DISTINCT FROM season + 1 AS closes
    FROM seasons
    WINDOW run AS (PARTITION BY player_id, team_id ORDER BY season)
)
SELECT player_id, team_id, a.season AS from_season, min(b.season) AS to_season,
       (row_number() OVER (PARTITION BY player_id ORDER BY a.season, team_id))::INT AS spell_no,
       min(b.season) = (SELECT max(season) FROM seasons) AS is_current
FROM marked a JOIN marked b USING (player_id, team_id)
WHERE a.opens AND b.closes AND b.season >= a.season
GROUP BY player_id, team_id, a.season
"""

STANDINGS_BY_DATE = with_model_ctes(f"""
SELECT DISTINCT team_id, full_date, season, count(*) OVER (PARTITION BY team_id, full_date) AS games_that_day,
       count(*) FILTER (margin > 0) OVER so_far AS wins, count(*) FILTER (margin < 0) OVER so_far AS losses,
       (sum(margin) OVER so_far)::BIGINT AS point_margin, wins / (wins + losses) AS win_pct
FROM (SELECT *, {_SEASON} AS season FROM ({_RESULTS}))
WHERE season_type = 'Regular Season' AND margin <> 0 AND full_date IS NOT NULL
WINDOW so_far AS (PARTITION BY team_id, season ORDER BY full_date)
""")

STRENGTH_RATINGS = with_model_ctes(f"""
WITH RECURSIVE results AS MATERIALIZED ({_RESULTS}),
ratings(step, team_id, games, avg_margin, rating) AS (
    SELECT DISTINCT 0, team_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM results
    UNION ALL
    SELECT step + 1, results.team_id, count(*), avg(margin), sum(margin + rating) / (count(*) + 1)
    FROM results JOIN ratings ON ratings.team_id = opponent_id
    WHERE step < 20
    GROUP BY 1, 2
)
SELECT * EXCLUDE (step) FROM ratings WHERE step = 20
""")

SCORING_ROLLUP = with_model_ctes("""
SELECT CASE grouping(season_type, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'type' ELSE 'all' END AS level,
       season_type, year, month, count(*) AS games, count(*) FILTER (home_score > away_score) AS home_wins,
       avg(home_score::BIGINT + away_score) AS avg_points,
       avg(home_score::BIGINT - away_score) AS avg_home_margin
FROM (SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month FROM unique_games)
WHERE game_status = 3 AND home_score IS NOT NULL AND away_score IS NOT NULL AND full_date IS NOT NULL
GROUP BY ROLLUP (season_type, year, month)
HAVING count(*) > 0
""")

RUNNING_TOTALS = with_model_ctes("""
SELECT game_id, action_number, stat, credited AS player_id,
       (row_number() OVER (PARTITION BY game_id, credited, stat ORDER BY order_number, action_number))::INT
           AS running_total,
       reported_total, running_total = reported_total AS agrees
FROM (
    SELECT *, unnest(['rebound', 'turnover', 'foul', 'assist']) AS stat,
           unnest([player_id, player_id, player_id, assist_person_id]) AS credited,
           unnest([rebound_total, turnover_total, foul_personal_total, assist_total]) AS reported_total
    FROM unique_actions
)
WHERE order_number IS NOT NULL AND credited <> 0 AND stat IN (action_type, 'assist')
""")

SHOT_CHART = with_model_ctes("""
SELECT *, made / attempts AS field_goal_pct, sum(made) OVER cell / sum(attempts) OVER cell AS overall_pct
FROM (
    SELECT team_id, least(floor(x_coord / 10), 9)::INT AS cell_x,
           least(floor(y_coord / 10), 9)::INT AS cell_y,
           count(*) AS attempts, count(*) FILTER (shot_result = 'Made') AS made
    FROM unique_actions
    WHERE is_field_goal AND team_id IS NOT NULL AND shot_result IN ('Made', 'Missed')
      AND x_coord BETWEEN 0 AND 100 AND y_coord BETWEEN 0 AND 100
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY cell_x, cell_y)
""")

GAME_FLOW = with_model_ctes("""
WITH steps AS (
    SELECT *, score_home::BIGINT - score_away AS margin,
           last_value(nullif(margin, 0) IGNORE NULLS) OVER (
               PARTITION BY game_id ORDER BY period, order_number, action_number
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_margin
    FROM unique_actions
    WHERE order_number IS NOT NULL AND period IS NOT NULL AND margin IS NOT NULL
),
periods AS (
    SELECT game_id, period,
           last(score_home ORDER BY order_number, action_number) AS score_home,
           last(score_away ORDER BY order_number, action_number) AS score_away,
           count(*) FILTER (margin <> 0 AND (margin > 0) <> (earlier_margin > 0)) AS lead_changes,
           max(greatest(margin, 0)) AS biggest_home_lead, max(greatest(-margin, 0)) AS biggest_away_lead
    FROM steps GROUP BY game_id, period
)
SELECT game_id, period, score_home, score_away,
       score_home::BIGINT - lag(score_home, 1, 0) OVER game AS home_points,
       score_away::BIGINT - lag(score_away, 1, 0) OVER game AS away_points,
       lead_changes, biggest_home_lead, biggest_away_lead
FROM periods
WINDOW game AS (PARTITION BY game_id ORDER BY period)
""")

POSSESSION_EFFICIENCY = with_model_ctes(f"""
SELECT game_id, possession AS team_id, count(*) AS possessions, count(scored) AS scoring_possessions,
       coalesce(sum(scored), 0)::BIGINT AS points, 100 * points / possessions AS points_per_100
FROM (
    SELECT game_id, possession, sum({_POINTS}) FILTER (team_id = possession) AS scored
    FROM (
        SELECT *, row_number() OVER game - row_number() OVER with_ball AS run
        FROM unique_actions
        WHERE order_number IS NOT NULL AND period IS NOT NULL AND possession <> 0
        WINDOW game AS (PARTITION BY game_id ORDER BY order_number, action_number),
               with_ball AS (PARTITION BY game_id, period, possession ORDER BY order_number, action_number)
    )
    GROUP BY game_id, period, possession, run
)
GROUP BY game_id, possession
""")

# For each made shot and side, a player is on court if their latest prior lineup event was an entry.
LINEUP_PLUS_MINUS = with_model_ctes(f"""
WITH sides AS (
    SELECT game_id, team_id FROM team_lines QUALIFY count(DISTINCT team_id) OVER (PARTITION BY game_id) = 2
),
plays AS (
    SELECT *, [1, order_number, action_number] AS moment, {_POINTS} AS worth
    FROM unique_actions SEMI JOIN sides USING (game_id, team_id)
    WHERE order_number IS NOT NULL
),
moves AS (
    SELECT game_id, team_id, player_id, [0] AS moment, true AS comes_on FROM first_player_lists WHERE starter
    UNION ALL
    SELECT game_id, team_id, player_id, moment, sub_type = 'in' FROM plays
    WHERE action_type = 'substitution' AND sub_type IN ('in', 'out') AND player_id <> 0
),
on_court AS (
    SELECT game_id, action_number, moves.team_id, moves.team_id = plays.team_id AS own, worth, moves.player_id
    FROM plays JOIN moves USING (game_id)
    WHERE worth > 0 AND moves.moment < plays.moment
    GROUP BY ALL
    HAVING last(comes_on ORDER BY moves.moment)
),
credits AS (
    SELECT game_id, team_id, own, worth, string_agg(player_id, ',' ORDER BY player_id) AS lineup
    FROM on_court
    GROUP BY game_id, action_number, team_id, own, worth
    HAVING count(*) = 5
)
SELECT team_id, lineup, count(DISTINCT game_id) AS games,
       sum(IF(own, worth, 0))::BIGINT AS points_for, sum(IF(own, 0, worth))::BIGINT AS points_against
FROM credits GROUP BY team_id, lineup
""")

PLAYMAKER_RANKS = with_model_ctes("""
WITH RECURSIVE assists AS MATERIALIZED (
    SELECT player_id AS scorer, assist_person_id AS passer FROM unique_actions
    WHERE player_id <> assist_person_id AND 0 NOT IN (player_id, assist_person_id)
),
players AS MATERIALIZED (
    SELECT player_id, count(*) FILTER (player_id = passer) AS assists_given,
           count(*) FILTER (player_id = scorer) AS assisted_baskets, count(*) OVER () AS n
    FROM (SELECT *, unnest([scorer, passer]) AS player_id FROM assists)
    GROUP BY player_id
),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS score FROM players
    UNION ALL
    SELECT step + 1, player_id, assists_given, assisted_baskets, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(IF(assisted_baskets = 0, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT passer, sum(score / assisted_baskets) AS received
        FROM assists JOIN ranks ON scorer = player_id GROUP BY passer
    ) ON passer = player_id
    WHERE step < 20
)
SELECT player_id, assists_given, assisted_baskets, score FROM ranks WHERE step = 20
""")

# Min-label propagation, seeded from each player who has the lowest id among their direct teammates.
TEAMMATE_POOLS = with_model_ctes("""
WITH RECURSIVE teammates AS MATERIALIZED (
    SELECT DISTINCT a.player_id, b.player_id AS mate
    FROM fact_player_game_stats a JOIN fact_player_game_stats b ON a.place[:2] = b.place[:2]
),
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM teammates GROUP BY player_id HAVING min(mate) = player_id
    UNION
    SELECT mate, origin FROM reached JOIN teammates USING (player_id) WHERE mate > origin
)
SELECT player_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY player_id
""")
