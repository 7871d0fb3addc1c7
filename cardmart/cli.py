"""Clean a card issuer's transaction feed, load its warehouse and report on fraud."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.analytics.executive import REPORTS
from cardmart.errors import CardmartError, IntegrityError, MissingInputError
from cardmart.inputs import Inputs
from cardmart.models import fraud_score
from cardmart.operators.integrity import STORED_RULES, audit_warehouse
from cardmart.plans.build import build_warehouse
from cardmart.plans.catalogs import install_catalogs
from cardmart.plans.database import (
    append_to_database,
    enforce_keys,
    load_database,
    migrate_database,
)
from cardmart.plans.exports import export_feed
from cardmart.plans.loads import full_refresh, incremental_load
from cardmart.plans.maintenance import (
    TARGET_FILE_BYTES,
    compact_warehouse,
    withdraw_load,
)
from cardmart.plans.quarantine import (
    adopt_rejected_categories,
    replay_rejects,
    screen_csv_feed,
)
from cardmart.plans.registers import (
    update_monthly_summary,
    open_card_register,
    open_monthly_summary,
    prepare_card_update,
)
from cardmart.plans.reports import (
    read_feed_report_rows,
    read_warehouse_report_rows,
    write_executive_reports,
    write_kpi_tables,
)
from cardmart.plans.uploads import process_uploads
from cardmart.queries.index import all_queries
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import CARD_ATTRIBUTES, WAREHOUSE_TABLES
from cardmart.session import get_session
from cardmart.sources.catalogs import Catalogs, read_synonyms
from cardmart.sources.database import DEFAULT_CONNECTIONS, Database
from cardmart.sources.feed import CsvDelivery, read_feed
from cardmart.sources.parquet import write_table
from cardmart.sources.uploads import read_uploads
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming.deliveries import run_available_now, read_feed_stream
from cardmart.streaming.jobs import JOBS

log = logging.getLogger("cardmart")

PASSWORD_ENV_VAR = "CARDMART_JDBC_PASSWORD"

_PATH_ARG_HELP = {
    "feed": "the raw feed: a Parquet table, a header CSV file or a folder of them",
    "catalogs": "the folder with the seven dim_ catalogs and, optionally, sinonimos (Parquet or CSV)",
    "warehouse": "the warehouse's folder",
    "register": "the card register's folder",
    "summary": "the monthly fraud summary's folder",
    "output": "the folder to write results into",
    "model": "the fraud model's folder",
    "uploads": "the Parquet table of uploaded files, or a folder of CSV files",
    "deliveries": "the folder in which Parquet deliveries land",
    "data": "the folder with transacciones, archivos_csv, the catalogs and sinonimos",
}


def _catalogs(spark: SparkSession, args: Namespace) -> Catalogs:
    return Catalogs.from_folder(
        spark, args.catalogs, built_in_synonyms=args.built_in_synonyms
    )


def _read_inputs(
    spark: SparkSession, args: Namespace, catalogs: Catalogs, first_id: int = 1
) -> Inputs:
    delivery = CsvDelivery(first_id, args.delivered, keep_malformed=True)
    return Inputs(read_feed(spark, args.feed, delivery=delivery), catalogs, args.rules)


def _database(spark: SparkSession, args: Namespace) -> Database:
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    given = {name: value for name, value in login.items() if value is not None}
    return Database(spark, args.url, given, connections=args.connections)


def _read_report_rows(
    spark: SparkSession, args: Namespace, *, for_kpis: bool = False
) -> DataFrame:
    if args.warehouse:
        return read_warehouse_report_rows(
            Warehouse(spark, args.warehouse), args.rules, args.years
        )
    if args.years:
        raise MissingInputError("--years needs --warehouse.")
    return read_feed_report_rows(spark, args.feed, args.rules, for_kpis=for_kpis)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build everything in one run: tables, catalogs, exports, dimensions and fact."""
    modes = {
        name: getattr(args, name)
        for name in ("export_only", "reset", "built_in_synonyms", "delivered")
    }
    build_warehouse(
        args.feed,
        args.catalogs,
        Warehouse(spark, args.warehouse),
        args.output,
        args.rules,
        **modes,
    )


def _load_catalogs(spark: SparkSession, args: Namespace) -> None:
    """Load the catalogs and synonyms into the warehouse, or only create its tables."""
    modes = {
        name: getattr(args, name)
        for name in ("create_schema", "reset", "append", "built_in_synonyms")
    }
    install_catalogs(args.catalogs, Warehouse(spark, args.warehouse), **modes)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write dimensions, fact, rejects and quality counters as CSV, without loading anything."""
    export_feed(
        _read_inputs(spark, args, _catalogs(spark, args)),
        args.output,
        mask=not args.unmasked,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's dimensions and fact by those of the feed."""
    warehouse = Warehouse(spark, args.warehouse)
    full_refresh(_read_inputs(spark, args, warehouse.catalogs()), warehouse)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Add one delivery to the warehouse. Run it again after a failure; a finished load is skipped."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = _read_inputs(
        spark, args, warehouse.catalogs(), warehouse.progress().last_record + 1
    )
    incremental_load(inputs, warehouse, args.load_id)


def _upsert_cards(spark: SparkSession, args: Namespace) -> None:
    """Insert a delivery's new cards into a register and overwrite the known ones, listing what changes."""
    transactions = _read_inputs(
        spark, args, _catalogs(spark, args)
    ).staged_transactions(*CARD_ATTRIBUTES)
    update = prepare_card_update(
        open_card_register(spark, args.register), transactions, args.load_id
    )
    if update:
        # A published delivery is skipped when it is run again, so its changes are written first.
        log.info(
            "%d attributes change",
            write_table(update.changes(), args.output, "card_changes").count(),
        )
        update.publish()


def _restate_months(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery to a monthly fraud summary, restating the months of its late records."""
    transactions = _read_inputs(
        spark, args, _catalogs(spark, args)
    ).staged_transactions()
    update_monthly_summary(
        open_monthly_summary(spark, args.summary), transactions, args.load_id
    )


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Replace a relational database's catalogs, dimensions and fact, or add one delivery to it."""
    database = _database(spark, args)
    inputs = _read_inputs(spark, args, _catalogs(spark, args))
    if args.load_id:
        append_to_database(inputs, database, args.load_id, args.output)
    else:
        load_database(inputs, database, args.output)


def _constrain_database(spark: SparkSession, args: Namespace) -> None:
    """Put a loaded database's primary, unique and foreign keys in force, and name those that its rows break."""
    reports = enforce_keys(_database(spark, args))
    log.info(
        "%d of %d keys are in force",
        sum(report.enforced for report in reports),
        len(reports),
    )


def _migrate_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a relational warehouse into an empty Parquet one with all its ids, so that loads go on there."""
    synonyms = read_synonyms(spark, args.synonyms) if args.synonyms else None
    copied = migrate_database(
        _database(spark, args), Warehouse(spark, args.warehouse), synonyms
    )
    log.info("Rows copied: %s", {table.name: count for table, count in copied.items()})


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Sort a CSV feed into accepted, rejected and malformed records, without loading anything."""
    outcomes = screen_csv_feed(
        spark,
        args.feed,
        _catalogs(spark, args),
        args.output,
        args.rules,
        args.delivered,
    )
    log.info("Records: %s", dict(outcomes.groupBy("status").count().collect()))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail if a stored table breaks a key, a reference, a required value, a length or the fraud flag's range."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.require(*WAREHOUSE_TABLES)
    findings = [
        found
        for found in sorted(audit_warehouse(warehouse.snapshot()).collect())
        if found.rule in args.only
    ]
    if findings:
        breaches = (
            f"{table}.{column} {rule} ({count} rows)"
            for table, rule, column, count in findings
        )
        raise IntegrityError(
            f"The warehouse breaks these constraints: {'; '.join(breaches)}"
        )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take a load out of the warehouse, with the members that only it used. No id changes."""
    removed = withdraw_load(Warehouse(spark, args.warehouse), args.load_id)
    log.info(
        "Rows removed: %s", {table.name: count for table, count in removed.items()}
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that loads leave."""
    compact_warehouse(Warehouse(spark, args.warehouse), args.file_mb << 20)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the warehouse no longer uses. Delete them when no job is running."""
    for folder in Warehouse(spark, args.warehouse).store.unused():
        print(folder)


def _prepare_model_input(spark: SparkSession, args: Namespace) -> DataFrame:
    feed = read_feed(spark, args.feed, delivery=CsvDelivery(day=args.delivered))
    return scratch.materialize(
        Inputs(feed, _catalogs(spark, args), args.rules).transactions(
            *fraud_score.ATTRIBUTES
        )
    )


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Learn fraud from a feed's flagged transactions, and store the model in a new folder."""
    fraud_score.FraudModel.fit(_prepare_model_input(spark, args), args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a delivery's accepted transactions with a stored fraud model."""
    scored = fraud_score.FraudModel.load(spark, args.model).score(
        _prepare_model_input(spark, args)
    )
    scores = write_table(
        scored.select("id_registro", "es_fraude", "fraud_score"),
        args.output,
        "fraud_scores",
    )
    log.info(
        "Ranking quality: %s", fraud_score.compute_roc_auc(scores).first().asDict()
    )


def _replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Screen the quarantine again, and write the records that now pass as a delivery."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.adopt_categories:
        adopt_rejected_categories(warehouse, args.adopt_categories)
    outcomes = replay_rejects(warehouse, warehouse.catalogs(), args.output, args.rules)
    log.info("%d records recovered", outcomes.where("final_reason IS NULL").count())


def _uploads(spark: SparkSession, args: Namespace) -> None:
    """Validate, clean and quarantine uploaded CSV files, with an outcome for each."""
    catalogs = _catalogs(spark, args)
    process_uploads(
        read_uploads(spark, args.uploads), catalogs, args.output, args.rules
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the executive reports, from the raw feed or from the warehouse."""
    write_executive_reports(_read_report_rows(spark, args), args.output, args.only)


def _kpis(spark: SparkSession, args: Namespace) -> None:
    """Write the five fraud KPI tables, from the raw feed or from the warehouse."""
    headline = write_kpi_tables(
        _read_report_rows(spark, args, for_kpis=True), args.output
    )
    log.info("Headline figures: %s", headline.first().asDict())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. It resumes where it stopped."""
    feed = read_feed_stream(spark, args.deliveries, args.files_per_batch)
    writer = JOBS[args.job](
        Inputs(feed, _catalogs(spark, args), args.rules), args.output
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them, with its model or sketches."""
    query = all_queries()[args.name]
    keeps = args.output and "keep_in" in inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **({"keep_in": f"{args.output}/{args.name}_stored"} if keeps else {}),
    )
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show()


def _read_rules(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardmart", description=__doc__)
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def command(
        run: Callable, *paths: str, either: Sequence[str] = (), has_rules: bool = True
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        choice = sub.add_mutually_exclusive_group(required=True) if either else sub
        for path in either:
            choice.add_argument(f"--{path}", help=_PATH_ARG_HELP[path])
        if "feed" in (*paths, *either):
            sub.add_argument(
                "--delivered",
                type=date.fromisoformat,
                help="a CSV feed's delivery day; today by default",
            )
        if "catalogs" in paths or run is _load_catalogs:
            sub.add_argument(
                "--built-in-synonyms",
                action="store_true",
                help="add a starting set of synonyms",
            )
        if has_rules:
            sub.add_argument(
                "--rules",
                type=_read_rules,
                default=DEFAULT_RULES,
                help="a JSON file of rule overrides",
            )
        return sub

    build = command(_build, "feed", "catalogs", "warehouse", "output")
    build.add_argument(
        "--export-only",
        action="store_true",
        help="leave the stored dimensions and fact as they are",
    )
    catalogs = command(_load_catalogs, "warehouse", has_rules=False)
    source = catalogs.add_mutually_exclusive_group(required=True)
    source.add_argument("--catalogs", help=_PATH_ARG_HELP["catalogs"])
    source.add_argument(
        "--schema-only", action="store_true", help="only create the tables"
    )
    catalogs.add_argument(
        "--create-schema", action="store_true", help="create missing tables first"
    )
    catalogs.add_argument(
        "--append",
        action="store_true",
        help="add to the stored catalogs instead of replacing them",
    )
    for sub in (build, catalogs):
        sub.add_argument(
            "--reset", action="store_true", help="empty all existing tables first"
        )
    export = command(_export, "feed", "catalogs", "output")
    export.add_argument(
        "--unmasked",
        action="store_true",
        help="write the card dimension's numbers in full",
    )
    command(_refresh, "feed", "warehouse")
    for sub in (
        command(_load, "feed", "warehouse"),
        command(_upsert_cards, "feed", "catalogs", "register", "output"),
        command(_restate_months, "feed", "catalogs", "summary"),
    ):
        sub.add_argument("--load-id", required=True, help="the delivery's unique name")
    database = command(_load_database, "feed", "catalogs", "output")
    database.add_argument(
        "--load-id",
        help="add the feed as a delivery of this name instead of replacing the tables",
    )
    migrate = command(_migrate_database, "warehouse", has_rules=False)
    migrate.add_argument(
        "--synonyms", help="the folder with the sinonimos that later loads are to use"
    )
    for sub in (database, migrate, command(_constrain_database, has_rules=False)):
        sub.add_argument("--url", required=True, help="the JDBC address")
        sub.add_argument(
            "--user", help=f"the user, whose password is taken from {PASSWORD_ENV_VAR}"
        )
        sub.add_argument(
            "--connections",
            type=int,
            default=DEFAULT_CONNECTIONS,
            help="the most for one table",
        )
    command(_screen, "feed", "catalogs", "output")
    check = command(_check, "warehouse", has_rules=False)
    check.add_argument(
        "--only",
        nargs="+",
        choices=STORED_RULES,
        default=STORED_RULES,
        help="the rules that count",
    )
    command(_withdraw, "warehouse", has_rules=False).add_argument(
        "--load-id", required=True, help="the load's name"
    )
    compact = command(_compact, "warehouse", has_rules=False)
    compact.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the target size of a file",
    )
    command(_unused, "warehouse", has_rules=False)
    command(_fit, "feed", "catalogs", "model")
    command(_score, "feed", "catalogs", "model", "output")
    replay = command(_replay_rejects, "warehouse", "output")
    replay.add_argument(
        "--adopt-categories",
        type=int,
        metavar="N",
        help="first list categories that N rejects name",
    )
    command(_uploads, "uploads", "catalogs", "output")
    reports = command(_reports, "output", either=("feed", "warehouse"))
    reports.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        default=(),
        help="the reports to write; all by default",
    )
    for sub in (reports, command(_kpis, "output", either=("feed", "warehouse"))):
        sub.add_argument(
            "--years",
            nargs="+",
            type=int,
            default=(),
            help="only these years of the warehouse",
        )
    stream = command(_stream, "deliveries", "catalogs", "output")
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; by default stop when done",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    query = command(_query, "data", has_rules=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--output", help=_PATH_ARG_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 if it succeeded and 1 if it failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session()
    try:
        with scratch.scope(spark):
            args.run(spark, args)
    except CardmartError as refusal:
        log.error("%s", refusal)
        return 1
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
