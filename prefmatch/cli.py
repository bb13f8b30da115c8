"""The command line: ``python -m prefmatch --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from prefmatch.delivery.cycle import CycleFailed, run_cycle
from prefmatch.delivery.erasure import erase_removed_users
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.takeover import run_takeover
from prefmatch.delivery.upkeep import repair_stored_matches
from prefmatch.functions.times import in_utc
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns
from prefmatch.plans.index import PLANS
from prefmatch.plans.inputs import Inputs
from prefmatch.session import build_session
from prefmatch.sources import loaders, schemas
from prefmatch.sources.tables import Table
from prefmatch.streaming.incremental import IncrementalCycles
from prefmatch.streaming.job import StreamJob, read_file_stream
from prefmatch.streaming.matching import (
    CheckFunnelStream,
    CycleStream,
    LenientMatchStream,
    ProfileMatchStream,
)
from prefmatch.streaming.monitoring import (
    DailySendsStream,
    LastSentStream,
    UnloggedMatchStream,
)

LOADERS = {
    "users": loaders.load_user_export,
    "jobs": loaders.load_clean_jobs,
    "postings": loaders.load_raw_jobs_csv,
}

# Each streaming job, made from the data folder and the job's own folder.
STREAMS: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "cycles": lambda data, folder: CycleStream(
        data.users_raw, Stores.within(data), folder
    ),
    "lenient_matches": lambda data, folder: LenientMatchStream(
        data.users_raw, data.taxonomy(), folder
    ),
    "profile_matches": lambda data, folder: ProfileMatchStream(data.jobs_clean, folder),
    "check_funnel": lambda data, folder: CheckFunnelStream(
        data.users_raw, data.jobs_raw, data.taxonomy(), folder
    ),
    "last_sent": lambda data, folder: LastSentStream(data.spark, folder),
    "daily_sends": lambda data, folder: DailySendsStream(data.spark, folder),
    "unlogged_matches": lambda data, folder: UnloggedMatchStream(data.spark, folder),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except CycleFailed as failure:
        logging.exception("The run did not finish.")
        print(
            json.dumps(
                {"outcome": "failed", "run": failure.label, "step": failure.step}
            )
        )
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    """Run the matching cycle once, writing to the data folder's stores, and print its report."""
    data = _build_inputs(options)
    users = options.users or data.path("users_raw")
    jobs = options.jobs or data.path("jobs_clean")
    stores = Stores.within(data)
    if options.last_sent:
        stores = replace(
            stores, read_sends=LastSentStream(data.spark, options.last_sent).read_sends
        )
    report = run_cycle(
        data.spark,
        users,
        jobs,
        stores,
        options.now,
        _resolve_cooldowns(options),
        options.format,
    )
    print(json.dumps(report.first().asDict()))


def _advance(options: argparse.Namespace) -> None:
    """Run the cycle once on the profiles as changed so far, keeping them and the last sends for the next run."""
    data = _build_inputs(options)
    job = IncrementalCycles(
        data.users_raw, Stores.within(data), options.state, _resolve_cooldowns(options)
    )
    report = job.run(data.profile_changes, data.jobs_clean, options.now).report()
    print(json.dumps(report.first().asDict()))


def _takeover(options: argparse.Namespace) -> None:
    """Adopt the data folder's stores: merge the older log, redo lost writes, run the cycle and print its report."""
    data = _build_inputs(options)
    report = run_takeover(
        data, Stores.within(data), options.now, _resolve_cooldowns(options)
    )
    print(json.dumps(report.first().asDict()))


def _erase(options: argparse.Namespace) -> None:
    """Write the stored matches and both logs anew without the users whose account is gone, and give receipts."""
    _write_or_show(
        erase_removed_users(_build_inputs(options), options.target), options.output
    )


def _repair(options: argparse.Namespace) -> None:
    """Write the stored matches that the log has as sent but the store lacks."""
    data = _build_inputs(options)
    stores = Stores.within(data)
    label = f"repair-{options.now:%Y%m%dT%H%M%S}"
    repaired = repair_stored_matches(
        stores.matches, stores.history.read(), data.jobs_clean, options.now, label
    )
    print(json.dumps({"repaired": repaired.count()}))


def _snapshot(options: argparse.Namespace) -> None:
    """Rewrite each store as one snapshot, so that later runs need not open a folder for every earlier one."""
    stores = Stores.within(_build_inputs(options))
    stores.matches.compact()
    stores.history.compact()


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, plan in PLANS.items():
        print(f"{name:26}{inspect.getdoc(plan)}")


def _query(options: argparse.Namespace) -> None:
    """Run a query, and show its first rows or write them all. The data folder is not changed."""
    plan = PLANS[options.name]
    data = _build_inputs(options)
    times = {"run_time": options.now, "as_of": options.now.date()}
    wanted = {
        name: value
        for name, value in times.items()
        if name in inspect.signature(plan).parameters
    }
    _write_or_show(plan(data.spark, data.folder, **wanted), options.output)


def _load(options: argparse.Namespace) -> None:
    """Load exported JSON Lines or CSV files into Parquet, and set unusable records aside."""
    load = LOADERS[options.kind](
        build_session(options.master), options.source, options.target
    )
    print(
        json.dumps(
            {"accepted": load.accepted.count(), "quarantined": load.quarantined.count()}
        )
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder, or on the data folder's own stores."""
    data = _build_inputs(options)
    job = STREAMS[options.name](data, options.state)
    if options.inbox:
        inboxes = zip(options.inbox, job.reads, strict=True)
        streams = (
            read_file_stream(job.spark, inbox, schema, options.files_per_batch)
            for inbox, schema in inboxes
        )
        job.start(*streams, every=options.every).awaitTermination()
    elif options.every:
        job.follow(
            *_get_source_tables(job, data), every=options.every
        ).awaitTermination()
    else:
        job.catch_up(*_get_source_tables(job, data))
    _write_or_show(job.result(), options.output)


def _get_source_tables(job: StreamJob, data: Inputs) -> list[Table]:
    stores = Stores.within(data)
    by_schema = {
        schemas.MATCHED_JOBS.json(): stores.matches,
        schemas.MATCH_HISTORY.json(): stores.history,
    }
    if not all(schema.json() in by_schema for schema in job.reads):
        raise SystemExit(
            "This stream does not read the stores, so it needs an --inbox."
        )
    return [by_schema[schema.json()] for schema in job.reads]


def _build_inputs(options: argparse.Namespace) -> Inputs:
    return Inputs(build_session(options.master), options.data)


def _resolve_cooldowns(options: argparse.Namespace) -> Cooldowns:
    return {**COOLDOWNS, **dict(options.cooldown)}


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _time(text: str) -> datetime:
    return in_utc(datetime.fromisoformat(text))


def _cooldown(text: str) -> tuple[str, int]:
    status, _, days = text.partition("=")
    if status not in COOLDOWNS or not days.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected STATUS=DAYS with a status among {', '.join(COOLDOWNS)}"
        )
    return status, int(days)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prefmatch", description="Match people to job postings on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)
    shared = {
        "data": {"help": "the folder that holds the tables"},
        "--now": {
            "type": _time,
            "default": datetime.now(UTC),
            "help": "an ISO time to use instead of the clock",
        },
        "--output": {"help": "a new folder to write the result to, as Parquet"},
        "--cooldown": {
            "type": _cooldown,
            "action": "append",
            "default": [],
            "metavar": "STATUS=DAYS",
        },
        "--state": {
            "required": True,
            "help": "the shared folder for the job's checkpoint and tables",
        },
    }

    def command(
        action: Callable[[argparse.Namespace], None], *names: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        for name in names:
            subparser.add_argument(name, **shared[name])
        return subparser

    run = command(_run, "data", "--now", "--cooldown")
    run.add_argument(
        "--users", help="the user documents, if they are not in the data folder"
    )
    run.add_argument(
        "--jobs", help="the cleaned jobs, if they are not in the data folder"
    )
    run.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="the format of users and jobs",
    )
    run.add_argument(
        "--last-sent",
        metavar="STATE",
        help="read the last_sent stream's table instead of the whole log",
    )

    command(_advance, "data", "--state", "--now", "--cooldown")
    command(_takeover, "data", "--now", "--cooldown")
    command(_erase, "data", "--output").add_argument(
        "target", help="a new folder for the three tables"
    )
    command(_repair, "data", "--now")
    command(_snapshot, "data")
    command(_list)
    command(_query, "data", "--now", "--output").add_argument(
        "name", choices=PLANS, metavar="name"
    )

    load = command(_load)
    load.add_argument("kind", choices=LOADERS)
    load.add_argument("source", help="the exported files")
    load.add_argument(
        "target", help="a new folder for the accepted and the quarantined records"
    )

    stream = command(_stream, "data", "--state", "--output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        action="append",
        help="where files arrive, once per input; else the stores",
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute', instead of catching up once",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
