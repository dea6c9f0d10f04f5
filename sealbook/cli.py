"""Command-line interface. See ``python -m sealbook --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sealbook.catalog import STREAMING_JOBS, JOBS, Job, describe
from sealbook.ingest import load
from sealbook.ingest.lines import parse_feed_blocks
from sealbook.ingest.store import LedgerStore
from sealbook.model import FIRST_SLOT, PROGRAM_ID, SlotRange
from sealbook.plans.bundles import BUNDLES, run_bundle
from sealbook.session import build_session
from sealbook.sinks.text import format_text_table
from sealbook.sources.block_lines import stream_text
from sealbook.sources.blocks import BLOCK_SCHEMA
from sealbook.sources.cursors import PIPE_ID
from sealbook.sources.ledger import BYTES_PER_BATCH, open_ledger, register_views
from sealbook.streaming.blocks import follow_blocks, start_ingest
from sealbook.streaming.runs import with_retries

_BUNDLES = {bundle.name.removesuffix("_bundle"): bundle for bundle in BUNDLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    logging.getLogger("sealbook").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sealbook", description="Attestation ledger jobs."
    )
    parser.add_argument("--verbose", action="store_true", help="log progress")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., int | None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=JOBS, metavar="job")
    bundle = add_command("bundle", _run_bundles)
    follow = add_command("follow", _follow)
    follow.add_argument("job", choices=STREAMING_JOBS)
    sql = add_command("sql", _run_sql)
    for source_parser in (run, bundle, follow, sql):
        source_parser.add_argument(
            "source", help="a folder of Parquet tables, or a ledger store"
        )
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    bundle.add_argument("bundles", nargs="+", choices=_BUNDLES)
    bundle.add_argument("--output", help="a new folder for the reports' rows")
    follow.add_argument("output", help="the folder for the job's result and position")
    sql.add_argument("statement")
    for print_parser in (run, bundle, sql):
        print_parser.add_argument(
            "--rows", type=int, default=10, help="how many rows to print"
        )
    for save_parser in (run, sql):
        save_parser.add_argument(
            "--save", help="write all rows to this new folder instead of printing"
        )

    ingest = add_command("ingest", _ingest)
    resume = add_command("resume", _resume)
    backfill = add_command("backfill", _backfill)
    stream = add_command("stream", _stream)
    for load_parser in (ingest, resume, backfill, stream):
        load_parser.add_argument(
            "blocks", help="files of blocks, as Parquet unless --lines is given"
        )
        load_parser.add_argument(
            "store", help="the ledger store, which is created if absent"
        )
        load_parser.add_argument(
            "--lines", action="store_true", help="read the feed's JSON lines"
        )
        load_parser.add_argument("--program-id", default=PROGRAM_ID)
    for range_parser in (ingest, backfill, stream):
        range_parser.add_argument("--first-slot", type=int, default=FIRST_SLOT)
        range_parser.add_argument(
            "--last-slot", type=int, required=range_parser is backfill
        )
    for cursor_parser in (ingest, resume, stream):
        cursor_parser.add_argument(
            "--pipe-id", default=PIPE_ID, help="the name of the cursor"
        )
    consolidate = add_command("consolidate", _consolidate)
    consolidate.add_argument(
        "store", help="or, with --follower, that job's output folder"
    )
    consolidate.add_argument(
        "--follower", choices=STREAMING_JOBS, help="it must not be running"
    )
    register = add_command("register", _register)
    register.add_argument("store")
    register.add_argument(
        "namespace", help="in the session's catalog; it is created if absent"
    )
    for streaming_parser in (follow, stream):
        streaming_parser.add_argument(
            "--every", help="such as '30 seconds'; else stop when caught up"
        )
        streaming_parser.add_argument(
            "--bytes-per-batch", type=int, default=BYTES_PER_BATCH
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts."""
    width = max(map(len, JOBS))
    _print_lines(f"{name:{width}}  {describe(job)}" for name, job in JOBS.items())


def _run_job(options: argparse.Namespace) -> None:
    """Run one job or report by name."""
    job = JOBS[options.job]
    job_kwargs = dict(
        _parse_job_parameter(job, setting) for setting in options.settings
    )
    _save_or_print(job(_get_session(), options.source, **job_kwargs), options)


def _run_bundles(options: argparse.Namespace) -> int:
    """Run bundles of reports and print them. The exit status is 1 if a report failed."""
    spark, exit_status = _get_session(), 0
    ledger = open_ledger(spark, options.source)
    for name in options.bundles:
        output_dir = options.output and f"{options.output}/{name}"
        for result in run_bundle(spark, _BUNDLES[name], ledger, output_dir):
            print(result.display(options.rows), end="\n\n")
            exit_status = 1 if result.error else exit_status
    return exit_status


def _run_sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the ledger tables, and a store's summaries and quarantine."""
    if (store := LedgerStore(_get_session(), options.source)).exists():
        store.register_views()
    else:
        register_views(_get_session(), options.source)
    _save_or_print(_get_session().sql(options.statement), options)


def _follow(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its output as new ledger rows arrive."""
    job = STREAMING_JOBS[options.job](_get_session(), options.output)
    stream_args = (options.source, options.every, options.bytes_per_batch)
    with_retries(lambda: job.follow(*stream_args).awaitTermination())


def _ingest(options: argparse.Namespace) -> None:
    """Ingest the blocks that are not yet in the store."""
    store, blocks_df = _load_store_and_blocks(options)
    block_count = load.ingest(
        store, blocks_df, _slots(options), options.pipe_id, options.program_id
    )
    print(f"{block_count} new blocks")


def _resume(options: argparse.Namespace) -> None:
    """Drop a store's unacknowledged rows, then ingest the blocks after its cursor."""
    cursor = load.resume(
        *_load_store_and_blocks(options), options.pipe_id, options.program_id
    )
    print(f"resumed after slot {cursor}")


def _backfill(options: argparse.Namespace) -> None:
    """Overwrite a slot range in the store with the records decoded from its blocks."""
    load.backfill(*_load_store_and_blocks(options), _slots(options), options.program_id)


def _stream(options: argparse.Namespace) -> None:
    """Ingest block files as they land in a folder."""
    store = LedgerStore(_get_session(), options.store)
    stream_args = (
        store,
        options.every,
        _slots(options),
        options.pipe_id,
        options.program_id,
    )
    if options.lines:
        lines_df = stream_text(_get_session(), options.blocks, options.bytes_per_batch)
        start_query = partial(start_ingest, lines_df, *stream_args, as_text=True)
    else:
        start_query = partial(
            follow_blocks, options.blocks, *stream_args, options.bytes_per_batch
        )
    with_retries(lambda: start_query().awaitTermination())


def _consolidate(options: argparse.Namespace) -> None:
    """Compact the batches of a store, or of a streaming job's output, into a single batch."""
    if options.follower:
        STREAMING_JOBS[options.follower](_get_session(), options.store).consolidate()
    else:
        load.consolidate(LedgerStore(_get_session(), options.store))


def _register(options: argparse.Namespace) -> None:
    """Create persistent SQL catalog entries for a store's tables and summaries."""
    LedgerStore(_get_session(), options.store).register(options.namespace)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_store_and_blocks(
    options: argparse.Namespace,
) -> tuple[LedgerStore, DataFrame]:
    store = LedgerStore(_get_session(), options.store)
    if options.lines:
        return store, parse_feed_blocks(_get_session().read.text(options.blocks), store)
    return store, _get_session().read.schema(BLOCK_SCHEMA).parquet(options.blocks)


def _slots(options: argparse.Namespace) -> SlotRange:
    return SlotRange(options.first_slot, options.last_slot)


def _parse_job_parameter(job: Job, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` into a keyword argument, converted according to the job's type hints."""
    name, _, text = setting.partition("=")
    param_names = list(inspect.signature(job).parameters)[2:]
    if name not in param_names:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; it has {param_names}"
        )
    type_hint = typing.get_type_hints(job)[name]
    param_type = (typing.get_args(type_hint) or (type_hint,))[0]
    try:
        return name, {bool: _flag, datetime: _moment}.get(param_type, param_type)(text)
    except (KeyError, ValueError):
        raise SystemExit(
            f"{name} takes a value of type {param_type.__name__}, not {text!r}"
        ) from None


def _flag(text: str) -> bool:
    return {"true": True, "false": False}[text.lower()]


def _moment(text: str) -> datetime:
    return datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)


def _save_or_print(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _print_lines(format_text_table(df, options.rows))


def _print_lines(lines: Iterable[str]) -> None:
    for line in lines:
        print(line)
