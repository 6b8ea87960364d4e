"""The ten warehouse tables: columns, primary keys, not-null constraints, foreign keys and layout.

Primary keys and not-null constraints are enforced on load. Foreign keys are not: feeds arrive at
different times, so orphaned rows are loaded and then reported by the quality checks.
"""

from starmart.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    record,
)

TEAMS = TableSpec(
    "dim_teams",
    record(
        team_id=BIGINT,
        team_name=STRING,
        team_city=STRING,
        team_tricode=STRING,
        team_slug=STRING,
        is_defunct=BOOLEAN,
    ),
    key=("team_id",),
    indexes=(("team_tricode",),),
)

_PLAYER_BIO_FIELDS = dict(
    position=STRING,
    height=STRING,
    weight=STRING,
    birthdate=DATE,
    country=STRING,
    draft_year=INT,
    draft_round=INT,
    draft_number=INT,
    last_affiliation=STRING,
    last_affiliation_type=STRING,
)
PLAYERS = TableSpec(
    "dim_players",
    record(
        player_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        player_slug=STRING,
        **_PLAYER_BIO_FIELDS,
    ),
    key=("player_id",),
    optional=tuple(_PLAYER_BIO_FIELDS),
    indexes=(("last_name", "first_name"),),
)

ARENAS = TableSpec(
    "dim_arenas",
    record(arena_id=BIGINT, arena_name=STRING, arena_city=STRING, arena_state=STRING),
    key=("arena_id",),
    optional=("arena_state",),
)

DATES = TableSpec(
    "dim_dates",
    record(
        date_id=INT,
        full_date=DATE,
        year=INT,
        month=INT,
        day_of_week=INT,
        week_number=INT,
        season_type=STRING,
    ),
    key=("date_id",),
    optional=("season_type",),
)

ROSTER = TableSpec(
    "fact_player_roster",
    record(
        player_id=BIGINT,
        team_id=BIGINT,
        season=STRING,
        roster_status=INT,
        from_year=INT,
        to_year=INT,
        is_two_way=BOOLEAN,
        is_ten_day=BOOLEAN,
        jersey_num=STRING,
        season_experience=INT,
    ),
    key=("player_id", "team_id", "season"),
    optional=("is_two_way", "is_ten_day", "jersey_num", "season_experience"),
    parents={"player_id": PLAYERS.name, "team_id": TEAMS.name},
    indexes=(("team_id", "season"),),
)

_GAME_CONTEXT_FIELDS = dict(
    series_game_number=STRING,
    series_text=STRING,
    series_conference=STRING,
    game_label=STRING,
    game_subtype=STRING,
)
GAMES = TableSpec(
    "fact_games",
    record(
        game_id=STRING,
        game_code=STRING,
        game_date_id=INT,
        game_datetime_est=TIMESTAMP,
        game_datetime_utc=TIMESTAMP,
        season_type=STRING,
        game_status=INT,
        game_status_text=STRING,
        game_sequence=INT,
        arena_id=BIGINT,
        home_team_id=BIGINT,
        away_team_id=BIGINT,
        home_score=INT,
        away_score=INT,
        home_wins=INT,
        home_losses=INT,
        home_seed=INT,
        away_wins=INT,
        away_losses=INT,
        away_seed=INT,
        is_neutral=BOOLEAN,
        **_GAME_CONTEXT_FIELDS,
    ),
    key=("game_id",),
    # Scores are nullable so that games not yet played can be loaded.
    optional=(
        "home_score",
        "away_score",
        "home_seed",
        "away_seed",
        *_GAME_CONTEXT_FIELDS,
    ),
    parents={
        "game_date_id": DATES.name,
        "arena_id": ARENAS.name,
        "home_team_id": TEAMS.name,
        "away_team_id": TEAMS.name,
    },
    sort_by=("game_date_id", "game_id"),
    indexes=(
        ("game_date_id",),
        ("home_team_id", "game_date_id"),
        ("away_team_id", "game_date_id"),
    ),
)

TEAM_MEASURES = dict(
    points=INT,
    field_goals_made=INT,
    field_goals_attempted=INT,
    field_goal_pct=DOUBLE,
    three_pointers_made=INT,
    three_pointers_attempted=INT,
    three_pointer_pct=DOUBLE,
    free_throws_made=INT,
    free_throws_attempted=INT,
    free_throw_pct=DOUBLE,
    rebounds_offensive=INT,
    rebounds_defensive=INT,
    rebounds_team=INT,
    rebounds_total=INT,
    assists=INT,
    turnovers=INT,
    steals=INT,
    blocks=INT,
    fouls_personal=INT,
    points_in_paint=INT,
    points_second_chance=INT,
    points_fast_break=INT,
    points_from_turnovers=INT,
    fouls_drawn=INT,
)
TEAM_STATS = TableSpec(
    "fact_team_game_stats",
    record(game_id=STRING, team_id=BIGINT, is_home_team=BOOLEAN, **TEAM_MEASURES),
    key=("game_id", "team_id"),
    optional=("field_goal_pct", "three_pointer_pct", "free_throw_pct"),
    parents={"game_id": GAMES.name, "team_id": TEAMS.name},
)

PLAYER_MEASURES = dict(
    minutes=INT,
    points=INT,
    field_goals_made=INT,
    field_goals_attempted=INT,
    three_pointers_made=INT,
    three_pointers_attempted=INT,
    free_throws_made=INT,
    free_throws_attempted=INT,
    rebounds_offensive=INT,
    rebounds_defensive=INT,
    rebounds_total=INT,
    assists=INT,
    turnovers=INT,
    steals=INT,
    blocks=INT,
    fouls_personal=INT,
    plus_minus=INT,
)
HEADLINE_STATS = ("points", "rebounds_total", "assists")
PLAYER_STATS = TableSpec(
    "fact_player_game_stats",
    record(
        game_id=STRING,
        player_id=BIGINT,
        team_id=BIGINT,
        jersey_num=STRING,
        position=STRING,
        starter=BOOLEAN,
        **PLAYER_MEASURES,
    ),
    key=("game_id", "player_id"),
    # A player who was listed but did not play has no statistics.
    optional=("jersey_num", "position", *PLAYER_MEASURES),
    parents={"game_id": GAMES.name, "player_id": PLAYERS.name, "team_id": TEAMS.name},
    sort_by=("player_id", "game_id"),
    indexes=(("player_id",),),
)

_ACTION_DETAIL_FIELDS = dict(
    sub_type=STRING,
    descriptor=STRING,
    qualifiers=STRING,
    x_coord=DOUBLE,
    y_coord=DOUBLE,
    side=STRING,
    shot_distance=DOUBLE,
    shot_result=STRING,
)
_ACTION_ATTRIBUTION_FIELDS = dict(
    assist_person_id=BIGINT,
    assist_total=DOUBLE,
    steal_person_id=BIGINT,
    turnover_total=DOUBLE,
    rebound_total=DOUBLE,
    foul_personal_total=DOUBLE,
    foul_drawn_person_id=BIGINT,
)
ACTIONS = TableSpec(
    "fact_play_by_play",
    record(
        game_id=STRING,
        action_number=INT,
        order_number=INT,
        period=INT,
        clock=STRING,
        time_actual=TIMESTAMP,
        team_id=BIGINT,
        player_id=BIGINT,
        action_type=STRING,
        **_ACTION_DETAIL_FIELDS,
        is_field_goal=BOOLEAN,
        score_home=INT,
        score_away=INT,
        possession=BIGINT,
        location=STRING,
        description=STRING,
        **_ACTION_ATTRIBUTION_FIELDS,
    ),
    key=("game_id", "action_number"),
    optional=(
        "team_id",
        "player_id",
        *_ACTION_DETAIL_FIELDS,
        *_ACTION_ATTRIBUTION_FIELDS,
    ),
    parents={"game_id": GAMES.name, "team_id": TEAMS.name, "player_id": PLAYERS.name},
    sort_by=("game_id", "period", "order_number"),
    indexes=(("game_id", "period", "order_number"), ("player_id",)),
)

LEADERS = TableSpec(
    "fact_game_leaders",
    record(
        game_id=STRING, team_id=BIGINT, player_id=BIGINT, stat_type=STRING, value=DOUBLE
    ),
    key=("game_id", "team_id", "player_id", "stat_type"),
    parents={"game_id": GAMES.name, "team_id": TEAMS.name, "player_id": PLAYERS.name},
    sort_by=("player_id", "stat_type"),
    indexes=(("player_id", "stat_type"),),
)

# A delivery replaces these tables' rows by game; the other tables are upserted by primary key.
GAME_TABLES = (
    GAMES.name,
    TEAM_STATS.name,
    PLAYER_STATS.name,
    ACTIONS.name,
    LEADERS.name,
)

# The tables whose builders guarantee unique keys.
DIMENSIONS = (TEAMS.name, PLAYERS.name, ARENAS.name, DATES.name)

# In load order: every table comes after the tables it references.
TABLES = {
    spec.name: spec
    for spec in (
        TEAMS,
        PLAYERS,
        ARENAS,
        DATES,
        ROSTER,
        GAMES,
        TEAM_STATS,
        PLAYER_STATS,
        ACTIONS,
        LEADERS,
    )
}
