"""The command line. Run `python -m starmart --help` for the commands."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.shots import prediction_error, score_shots, train_shot_model
from starmart.learning.styles import STYLE_SUMMARY
from starmart.learning.win_probability import trace_win_probability, train_win_model
from starmart.model.audit import audit_feeds
from starmart.model.star import StarModel
from starmart.model.tables import ACTIONS, GAMES
from starmart.plans.etl import check_rerun, run_etl
from starmart.plans.reports import REPORTS
from starmart.plans.streams import LIVE_TABLES, STREAMS, build_stream_job
from starmart.quality.history import ALERTS, HISTORY, QualityHistory
from starmart.quality.report import run_checks, summarise
from starmart.schema import TableSpec
from starmart.session import build_session
from starmart.sources.delivery import Delivery, count_feed_rows
from starmart.sources.feeds import FEEDS
from starmart.storage.scratch import checkpoint
from starmart.warehouse.database import Database, publish_tables
from starmart.warehouse.export import export_player_games
from starmart.warehouse.gates import missing_value_counts
from starmart.warehouse.load import LoadMode
from starmart.warehouse.store import QUARANTINE, Warehouse

log = logging.getLogger(__name__)

# Exit codes: all is well; the data failed a check; the command or its input was refused.
OK, CHECK_FAILED, REFUSED = 0, 1, 2

MAX_DISPLAY_ROWS = 100

AUXILIARY_TABLES = (QUARANTINE, HISTORY, ALERTS, STYLE_SUMMARY, *LIVE_TABLES)

SCORERS = {"shots": score_shots, "wins": trace_win_probability}

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> int:
    """Build the star schema from a delivery, load it, and run the quality checks."""
    warehouse = Warehouse(spark, args.warehouse)
    result = run_etl(
        warehouse,
        _create_delivery(spark, args),
        mode=args.mode,
        since=args.since,
        strict=args.strict,
        validate=args.validate,
        as_of=args.as_of,
    )
    _show(result.load.report().orderBy("table_name"))
    _show(result.audit)
    if result.quality is not None:
        _finalize_validation(warehouse, result.quality, args.load_no)
    return OK


def validate(spark: SparkSession, args: Arguments) -> int:
    """Run the quality checks on a stored warehouse, and exit with 1 if any finds an error."""
    warehouse = _open_existing_warehouse(spark, args)
    return _finalize_validation(
        warehouse, run_checks(warehouse, args.as_of), args.load_no
    )


def rerun(spark: SparkSession, args: Arguments) -> int:
    """Upsert a delivery twice, and exit with 1 if the second run changed anything."""
    comparison = checkpoint(
        check_rerun(Warehouse(spark, args.warehouse), _create_delivery(spark, args))
    )
    _show(comparison)
    return OK if comparison.filter("NOT identical").isEmpty() else CHECK_FAILED


def inspect(spark: SparkSession, args: Arguments) -> int:
    """Show what a delivery holds and what a load would leave out, without loading it."""
    feeds = _create_delivery(spark, args)
    _show(count_feed_rows(feeds))
    _show(missing_value_counts(StarModel(feeds)).filter("NOT passed"))
    if all(name in feeds for name in ("players", "schedule", "boxscore")):
        _show(audit_feeds(feeds["players"], feeds["schedule"], feeds["boxscore"]))
    return OK


def report(spark: SparkSession, args: Arguments) -> int:
    """Run a named report on a stored warehouse."""
    warehouse = _open_existing_warehouse(spark, args)
    rows = REPORTS[args.name].run(
        warehouse, player_id=args.player_id, arena_name=args.arena_name
    )
    return _output_results(rows, args.output)


def sql(spark: SparkSession, args: Arguments) -> int:
    """Run a Spark SQL query on a stored warehouse, with its quarantine, history and live tables."""
    _open_existing_warehouse(spark, args, *AUXILIARY_TABLES).register_views(
        *AUXILIARY_TABLES
    )
    return _output_results(spark.sql(args.query), args.output)


def train(spark: SparkSession, args: Arguments) -> int:
    """Fit a model of shot success or of win probability on a stored warehouse, and store it."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.model == "shots":
        train_shot_model(warehouse[ACTIONS.name], args.model_path)
    else:
        train_win_model(warehouse[ACTIONS.name], warehouse[GAMES.name], args.model_path)
    return OK


def score(spark: SparkSession, args: Arguments) -> int:
    """Apply a stored model to a warehouse's actions. For shots, also show how far it is off."""
    actions = _open_existing_warehouse(spark, args)[ACTIONS.name]
    scored = SCORERS[args.model](actions, args.model_path)
    if args.model == "shots":
        scored = checkpoint(scored)
        print(
            "Scored {} shots with a mean squared error of {}".format(
                *prediction_error(scored)
            )
        )
    return _output_results(scored, args.output)


def export(spark: SparkSession, args: Arguments) -> int:
    """Write every player line with its player, teams, date, arena and score, and print the files' folder."""
    table = export_player_games(_open_existing_warehouse(spark, args), args.path)
    for folder in set(map(dirname, table.version().files)):
        print(f"{table.path}/{folder}")
    return OK


def stream(spark: SparkSession, args: Arguments) -> int:
    """Apply the feed files that have arrived since the job last ran to the tables that it maintains."""
    feeds = {
        name: path for name in ("schedule", "players") if (path := getattr(args, name))
    }
    job = build_stream_job(
        args.job,
        Warehouse(spark, args.warehouse),
        args.inbox,
        args.max_files_per_batch,
        **feeds,
    )
    progress = f"{args.warehouse}/stream_progress/{args.job}"
    if args.follow:
        job.start(progress).awaitTermination()
    else:
        job.catch_up(progress)
    return OK


def publish(spark: SparkSession, args: Arguments) -> int:
    """Copy a stored warehouse into a relational database, with keys and indexes."""
    database = Database(
        args.url, text_type=args.text_type, indexed_text_length=args.indexed_text_length
    )
    _show(
        publish_tables(
            spark, database, _open_existing_warehouse(spark, args), args.mode
        )
    )
    return OK


def compact(spark: SparkSession, args: Arguments) -> int:
    """Merge each table's small files, then list the files that the latest versions no longer use."""
    warehouse = _open_existing_warehouse(spark, args, *AUXILIARY_TABLES)
    for table in [*warehouse.tables.values(), *map(warehouse.table, AUXILIARY_TABLES)]:
        table.compact()
        for path in table.unused_files(args.keep_versions):
            print(path)
    return OK


def build_parser() -> argparse.ArgumentParser:
    stored, feeds, checks, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="where the tables are kept"
    )
    for name in FEEDS:
        feeds.add_argument(
            f"--{name}",
            metavar="PATH",
            help=f"Parquet file or folder of the {name} feed",
        )
    feeds.add_argument(
        "--strict-types", action="store_true", help="fail on a value of the wrong type"
    )
    checks.add_argument(
        "--as-of",
        type=dt.datetime.fromisoformat,
        help="test game dates as of this time",
    )
    checks.add_argument(
        "--load-no",
        type=int,
        help="keep the results in the quality history as this load",
    )
    output.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    modes = [mode.value for mode in LoadMode]

    parser = argparse.ArgumentParser(
        prog="starmart", description="A basketball warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], int], *parents
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    loading = command(load, stored, feeds, checks)
    loading.add_argument("--mode", choices=modes, default=LoadMode.UPSERT.value)
    loading.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        help="load only the games from this day on",
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="reject a delivery that has any faulty row",
    )
    loading.add_argument(
        "--no-validate", dest="validate", action="store_false", help="skip the checks"
    )

    command(validate, stored, checks)
    command(rerun, stored, feeds)
    command(inspect, feeds)

    reporting = command(report, stored, output)
    reporting.add_argument("name", choices=REPORTS)
    reporting.add_argument("--player-id", type=int, help="for game-log")
    reporting.add_argument("--arena-name", help="for games-at-arena")

    command(sql, stored, output).add_argument("query")

    for modelling in (command(train, stored), command(score, stored, output)):
        modelling.add_argument("model", choices=SCORERS)
        modelling.add_argument("--model-path", required=True, metavar="FOLDER")

    streaming = command(stream, stored)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--inbox", nargs="+", required=True, metavar="FOLDER", help="where files arrive"
    )
    for name in ("schedule", "players"):
        streaming.add_argument(
            f"--{name}",
            metavar="PATH",
            help=f"for alerts: the {name} feed to check against",
        )
    streaming.add_argument("--max-files-per-batch", type=int)
    streaming.add_argument(
        "--follow", action="store_true", help="keep running and wait for more files"
    )

    command(export, stored).add_argument(
        "path", help="where exports are kept; the latest replaces the others"
    )

    publishing = command(publish, stored)
    publishing.add_argument("--url", required=True, help="JDBC address of the database")
    publishing.add_argument(
        "--mode", choices=modes, default=LoadMode.FULL_REFRESH.value
    )
    publishing.add_argument(
        "--text-type", default="TEXT", help="the database's type for text of any length"
    )
    publishing.add_argument(
        "--indexed-text-length", type=int, default=Database.indexed_text_length
    )

    command(compact, stored).add_argument("--keep-versions", type=int, default=2)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as refusal:
        log.error("%s", refusal)
        return REFUSED


def _create_delivery(spark: SparkSession, args: Arguments) -> Delivery:
    paths = {name: path for name in FEEDS if (path := getattr(args, name))}
    if not paths:
        raise ValueError(
            f"Name at least one feed: {', '.join(f'--{name}' for name in FEEDS)}"
        )
    return Delivery(spark, paths, strict_types=args.strict_types)


def _open_existing_warehouse(
    spark: SparkSession, args: Arguments, *side_tables: TableSpec
) -> Warehouse:
    """A mistyped path must not pass for an empty, and therefore faultless, warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists(*side_tables):
        raise FileNotFoundError(f"There is no warehouse at {args.warehouse}")
    return warehouse


def _finalize_validation(
    warehouse: Warehouse, quality: DataFrame, load_no: int | None
) -> int:
    if load_no is not None:
        QualityHistory(warehouse).record(load_no, quality)
    for check in quality.collect():
        print(
            f"{check.severity:<8}{check.check_name}: {check.message}",
            *check.examples,
            sep="\n          ",
        )
    summary = summarise(quality)
    _show(summary)
    return summary.first().exit_code


def _output_results(rows: DataFrame, output: str | None) -> int:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)
    return OK


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
