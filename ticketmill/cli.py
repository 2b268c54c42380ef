"""Run the ticket jobs from the command line: `python -m ticketmill <command> --help`."""

import argparse
import json
import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.object_keys import RAW_PREFIX
from ticketmill.lake import Lake
from ticketmill.models.message_labels import IssueTypeModel, MessageSentimentModel
from ticketmill.models.outcomes import (
    BreachRiskModel,
    DetractorRiskModel,
    ResolutionHoursModel,
)
from ticketmill.operators.cleaning import standardize
from ticketmill.operators.transform import transform_tickets
from ticketmill.plans import (
    adhoc,
    compaction,
    erasure,
    etl,
    history,
    merge,
    publish,
    raw_zone,
    star,
    validation,
)
from ticketmill.registry import named_queries
from ticketmill.reports import (
    customers,
    dashboards,
    resolution,
    sampling,
    satisfaction,
    service_levels,
    volume,
)
from ticketmill.rules import AS_CODED, CORRECTED
from ticketmill.schema import (
    MESSAGE_SCHEMA,
    TICKET_SCHEMA,
    UPDATE_SCHEMA,
    UPLOAD_SCHEMA,
)
from ticketmill.session import build_session
from ticketmill.sources.catalog import DEFAULT_DATABASE
from ticketmill.sources.sinks import export_result
from ticketmill.streaming import ingest, notifications, tickets, triage

_PRESETS = {"as-coded": AS_CODED, "corrected": CORRECTED}

# Reports that depend only on the processed table.
_REPORTS = {
    "breaches_by_plan": service_levels.breaches_by_plan,
    "rolling_breaches": service_levels.rolling_breaches,
    "risky_patterns": service_levels.risky_patterns,
    "office_hours": service_levels.breaches_in_office_hours,
    "monthly_trend": volume.monthly_trend,
    "weekly_heatmap": volume.weekly_heatmap,
    "top_issues": volume.top_issues,
    "percentiles": resolution.exact_percentiles,
    "mean_sentiment": satisfaction.mean_sentiment,
    "buckets_by_speed": satisfaction.buckets_by_speed,
    "rating_correlations": satisfaction.rating_correlations,
    "response_weights": satisfaction.response_weights,
    "review_sample": sampling.sample_resolved,
    "repeat_contacts": customers.mark_repeat_contacts,
    "lasting_resolutions": customers.lasting_resolutions,
    "plan_moves": customers.plan_moves,
    "peak_open": customers.peak_open_tickets,
    "scorecard": customers.scorecard,
    "cohorts": customers.cohorts,
    "kpi_cube": dashboards.slicer_cube,
    "customer_sketches": dashboards.customer_sketches,
}

# Streaming jobs and the schemas of their input streams.
_STREAMS = {
    "hourly_kpis": (tickets.track_hourly_kpis, TICKET_SCHEMA),
    "customer_episodes": (tickets.track_episodes, TICKET_SCHEMA),
    "queue_counts": (tickets.track_queues, UPDATE_SCHEMA),
    "breach_alerts": (tickets.track_breach_alerts, UPDATE_SCHEMA),
    "load_requests": (notifications.track_load_requests, MESSAGE_SCHEMA),
    "upload_notifications": (
        notifications.track_missed_uploads,
        UPLOAD_SCHEMA,
        MESSAGE_SCHEMA,
    ),
}

_MODELS = {
    "breach_risk": BreachRiskModel,
    "resolution_hours": ResolutionHoursModel,
    "detractor_risk": DetractorRiskModel,
    "issue_type": IssueTypeModel,
    "message_sentiment": MessageSentimentModel,
}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON if possible and keeping it as a string otherwise."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.root, args.database, getattr(args, "keep_versions", None))


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform one export and overwrite an unpartitioned Parquet folder."""
    return etl.run_etl(
        spark,
        args.source,
        args.target,
        _PRESETS[args.rules],
        args.format,
        **dict(args.option),
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catalog one export, transform it, and publish it once the write completes."""
    transform = partial(transform_tickets, rules=_PRESETS[args.rules])
    return publish.run_gated_publish(
        _build_lake(spark, args),
        args.source,
        transform=transform,
        source_format=args.format,
        partition_by="region" if args.by_region else None,
        **dict(args.option),
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the valid rows of a Parquet export, and quarantine and show the invalid rows."""
    source_df = spark.read.parquet(args.source)
    return validation.validate_and_load(
        _build_lake(spark, args), source_df, rules=_PRESETS[args.rules]
    ).quarantined


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform all CSV files in the raw zone and replace the unpartitioned snapshot."""
    options = {
        "rules": _PRESETS[args.rules],
        "with_source": args.with_source,
        "extra_columns": args.extra_columns,
    }
    return raw_zone.load_raw_zone(
        _build_lake(spark, args), args.prefix, **options
    ).processed


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete the given customers' records from the raw files and the unpartitioned snapshot."""
    options = {"rules": _PRESETS[args.rules], "extra_columns": args.extra_columns}
    result = erasure.erase_customers(
        _build_lake(spark, args), args.customers, args.prefix, **options
    )
    for path in result.not_searched:
        print("not searched:", path)
    return result.files.where("records_removed > 0")


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer a common schema for the CSV files in the raw zone and register them as raw_uploads."""
    return raw_zone.catalog_raw_folder(_build_lake(spark, args), args.prefix)


def _notified(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Catalog and publish the files referenced by a Parquet table of notifications."""
    messages = spark.read.parquet(args.source)
    result = raw_zone.publish_notified(
        _build_lake(spark, args), messages, args.prefix, rules=_PRESETS[args.rules]
    )
    return result.processed if result else None


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files that have landed in the raw zone since the last run."""
    mode, name = ("append", "appended") if args.append else ("refresh", "tickets")
    return ingest.ingest_raw_zone(
        _build_lake(spark, args), mode, name, args.prefix, _PRESETS[args.rules]
    ).processed


def _store(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize the month-partitioned table from a Parquet export."""
    return merge.store_by_month(
        _build_lake(spark, args),
        spark.read.parquet(args.source),
        rules=_PRESETS[args.rules],
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a Parquet table of ticket versions into the month-partitioned table."""
    return merge.merge_updates(
        _build_lake(spark, args),
        spark.read.parquet(args.source),
        rules=_PRESETS[args.rules],
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet table of ticket versions into the SCD Type 2 history table."""
    return history.update_history(
        _build_lake(spark, args), spark.read.parquet(args.source)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a processed table into a few time-ordered files."""
    return compaction.compact(_build_lake(spark, args).table(args.table), args.order_by)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire a table's older versions and list the folders that are no longer referenced."""
    for folder in (
        _build_lake(spark, args).table(args.table).clean(args.keep_versions or 1)
    ):
        print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the lake's tables and save the result as CSV."""
    lake = _build_lake(spark, args)
    publish.register_all_tables(lake)
    return adhoc.run_sql(lake, args.text, dict(args.arg))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a report from the published tickets and publish it as a table with the same name."""
    lake = _build_lake(spark, args)
    return publish.publish(
        lake,
        args.report,
        _REPORTS[args.report](publish.register_processed_table(lake, "tickets")),
    )


def _star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the published tickets to the results zone as a star schema."""
    lake = _build_lake(spark, args)
    return star.export_star(
        publish.register_processed_table(lake, "tickets"), lake.path("results", "star")
    ).facts


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates its table from new Parquet files in the input folders."""
    job, *schemas = _STREAMS[args.job]
    if len(args.folders) != len(schemas):
        raise SystemExit(
            f"{args.job} reads {len(schemas)} folder(s), not {len(args.folders)}"
        )
    streams = (
        spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)
        for schema, folder in zip(schemas, args.folders)
    )
    return job(_build_lake(spark, args), *streams, every=args.every)


def _triage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the issue type and breach risk of incoming tickets that are not yet in a Parquet export."""
    updates = spark.readStream.schema(UPDATE_SCHEMA).parquet(
        args.updates, recursiveFileLookup=True
    )
    model_paths = args.issue_type_model, args.breach_risk_model
    return triage.track_triage(
        _build_lake(spark, args),
        updates,
        spark.read.parquet(args.source),
        *model_paths,
        every=args.every,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on a Parquet export, and save it in a new folder."""
    _MODELS[args.model].fit(standardize(spark.read.parquet(args.source))).save(
        args.model_folder
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the tickets in a Parquet export with a saved model."""
    scored = (
        _MODELS[args.model]
        .load(args.model_folder)
        .score(standardize(spark.read.parquet(args.source)))
    )
    return export_result(scored, args.save) if args.save else scored


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named report or job over a folder of input tables."""
    result = named_queries()[args.name](spark, args.data_dir)
    return export_result(result, args.save) if args.save else result


def _choice_kwargs(choices: Iterable[str], metavar: str) -> dict:
    return {
        "choices": sorted(choices),
        "metavar": metavar,
        "help": "one of: %(choices)s",
    }


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    arg_specs = {
        "root": {"help": "the storage root of the lake"},
        "source": {"help": "the input file or folder"},
        "target": {"help": "the output folder, which is replaced"},
        "table": {"help": "the name of a table in the processed zone"},
        "text": {"help": "the SQL statement"},
        "name": _choice_kwargs(named_queries(), "name"),
        "report": _choice_kwargs(_REPORTS, "report"),
        "job": _choice_kwargs(_STREAMS, "job"),
        "model": _choice_kwargs(_MODELS, "model"),
        "model_folder": {"help": "where the fitted model lies"},
        "folders": {
            "nargs": "+",
            "help": "the folder to watch; for upload_notifications, uploads and notifications",
        },
        "updates": {"help": "the folder in which ticket versions arrive"},
        "issue_type_model": {"help": "the folder of a trained issue_type model"},
        "breach_risk_model": {"help": "the folder of a trained breach_risk model"},
        "customers": {"nargs": "+", "help": "the ids of the customers to erase"},
        "data_dir": {"help": "the folder of input tables"},
        "--database": {
            "default": DEFAULT_DATABASE,
            "help": "the lake's catalog database",
        },
        "--rules": {"choices": _PRESETS, "default": "as-coded"},
        "--prefix": {
            "default": RAW_PREFIX,
            "help": "only keys that start with this are loaded",
        },
        "--format": {
            "default": "parquet",
            "help": "the format of the source, such as csv",
        },
        "--option": {**setting_kwargs, "help": "an option for the reader"},
        "--arg": {**setting_kwargs, "help": "the value of a :name marker"},
        "--by-region": {"action": "store_true", "help": "store one folder per region"},
        "--with-source": {
            "action": "store_true",
            "help": "keep each row's file key, and whether that is compressed",
        },
        "--extra-columns": {
            "action": "store_true",
            "help": "keep the columns beyond the declared schema, as text",
        },
        "--keep-versions": {
            "type": int,
            "metavar": "N",
            "help": "let all but the newest N versions expire",
        },
        "--append": {
            "action": "store_true",
            "help": "add the new files' rows instead of rebuilding the snapshot",
        },
        "--order-by": {
            "default": "created_at",
            "help": "the column that queries mostly filter on",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '30 seconds' or so",
        },
        "--save": {
            "metavar": "FOLDER",
            "help": "save the whole result as CSV below this folder",
        },
    }
    lake_args = ("root", "--database")
    model_args = ("issue_type_model", "breach_risk_model")
    commands = {
        "etl": (_etl, "source", "target", "--rules", "--format", "--option"),
        "publish": (
            _publish,
            *lake_args,
            "source",
            "--rules",
            "--format",
            "--option",
            "--by-region",
        ),
        "validate": (_validate, *lake_args, "source", "--rules"),
        "load": (
            _load,
            *lake_args,
            "--prefix",
            "--rules",
            "--with-source",
            "--extra-columns",
        ),
        "erase": (
            _erase,
            *lake_args,
            "customers",
            "--prefix",
            "--rules",
            "--extra-columns",
        ),
        "catalog": (_catalog, *lake_args, "--prefix"),
        "notified": (_notified, *lake_args, "source", "--prefix", "--rules"),
        "ingest": (_ingest, *lake_args, "--prefix", "--rules", "--append"),
        "store": (_store, *lake_args, "source", "--rules"),
        "merge": (_merge, *lake_args, "source", "--rules"),
        "history": (_history, *lake_args, "source"),
        "compact": (_compact, *lake_args, "table", "--order-by"),
        "clean": (_clean, *lake_args, "table", "--keep-versions"),
        "sql": (_sql, *lake_args, "text", "--arg"),
        "report": (_report, *lake_args, "report"),
        "star": (_star, *lake_args),
        "stream": (_stream, *lake_args, "job", "folders", "--every", "--keep-versions"),
        "triage": (
            _triage,
            *lake_args,
            "source",
            "updates",
            *model_args,
            "--every",
            "--keep-versions",
        ),
        "train": (_train, "model", "model_folder", "source"),
        "score": (_score, "model", "model_folder", "source", "--save"),
        "query": (_query, "name", "data_dir", "--save"),
    }
    parser = argparse.ArgumentParser(
        prog="ticketmill", description="Support-ticket data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
