"""Command-line interface for the scheduled jobs. Run with ``python -m firstdose JOB ...`` or spark-submit."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from firstdose.jobs.all_drugs import all_drugs_table, run_all_drugs
from firstdose.jobs.backfill import run_backfill
from firstdose.jobs.exchange import compare_with_stata, export_table
from firstdose.jobs.fixes import CorrectedExposures
from firstdose.jobs.history import run_history
from firstdose.jobs.intake import ingest_delivery
from firstdose.jobs.monthly import FILE_FORMATS, drug_table, run_monthly
from firstdose.jobs.qc import COMPARISON_KEY, run_quality_check
from firstdose.jobs.refresh import refresh_initiators
from firstdose.jobs.release import Release
from firstdose.jobs.restatements import run_restatements
from firstdose.jobs.snapshots import Cut, describe_snapshots, take_snapshots
from firstdose.layout import VISIT_KEY
from firstdose.plans.registries import REGISTRIES
from firstdose.protocol import FollowupWindow, Protocol
from firstdose.quality.records import validate_exposures
from firstdose.session import build_session
from firstdose.sources.stata import stata_files
from firstdose.sources.store import read_table_or_parquet
from firstdose.sources.tables import CURRENT_EDITION, Tables

_MAX_DISPLAY_ROWS = 200


def _cut_from_args(args: Namespace) -> Cut:
    registry = REGISTRIES[args.registry]
    return Cut(args.root, registry, args.cut_date or registry.cut_date(args.run_date))


def _protocol_from_args(args: Namespace) -> Protocol:
    options = {
        name: getattr(args, name) for name in ("cutoff_days", "categories", "windows")
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(REGISTRIES[args.registry].protocol, **overrides)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of the rows entered before the cut date."""
    take_snapshots(Tables(spark, args.source), [_cut_from_args(args)])
    describe_snapshots(spark, [_cut_from_args(args)]).show(truncate=False)


def monthly(spark: SparkSession, args: Namespace) -> None:
    """Build and store one drug's labelled initiator table from a cut's snapshot."""
    cut = _cut_from_args(args)
    run_monthly(
        spark,
        cut,
        args.drug,
        protocol=_protocol_from_args(args),
        lookups=args.lookups,
        check_keys=args.check_keys,
    )
    for file_format in FILE_FORMATS:
        print(*drug_table(spark, cut, args.drug, file_format).folders())


def all_drugs(spark: SparkSession, args: Namespace) -> None:
    """Build a cut's stacked initiator table for every drug, or rebuild only the listed drugs in it."""
    cut = _cut_from_args(args)
    tables = cut.tables(spark, args.lookups)
    source = cut.registry.checked(tables) if args.check_keys else tables
    run_all_drugs(
        spark, cut, args.drugs, protocol=_protocol_from_args(args), source=source
    )
    print(all_drugs_table(spark, cut).stored.path)


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish a delivery's all-drugs table if key validation passes; otherwise keep the last valid release and fail."""
    publisher = Release(spark, args.output, REGISTRIES[args.registry])
    delivery = Tables(spark, args.source, args.lookups)
    result_df = publisher.offer(
        delivery, protocol=_protocol_from_args(args), edition=CURRENT_EDITION
    )
    result_df.show(truncate=False, vertical=True)
    if result_df.first().violations:
        raise SystemExit("the delivery was refused")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export one drug's monthly table to labelled Stata files and verify the output."""
    df = drug_table(spark, _cut_from_args(args), args.drug).read()
    export_table(df, args.output, order=VISIT_KEY, single_file=args.single_file)
    print(*stata_files(spark, args.output), sep="\n")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge rows entered since a cut into its stacked table using the stored protocol, and log the changes."""
    cut = _cut_from_args(args)
    table = all_drugs_table(spark, cut)
    cohort = cut.registry.cohort(
        Tables(spark, args.source, args.lookups), protocol=table.protocol()
    )
    changes_df = refresh_initiators(
        table, cohort, args.since or cut.cut_date, f"{cut.folder}/changes"
    )
    changes_df.groupBy("change_kind").count().show()


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a cut's stacked table, or a given table, with production and save the report in its QC directory."""
    cut = _cut_from_args(args)
    new_path = args.new or all_drugs_table(spark, cut).stored.path
    is_stata = args.stata or args.production.endswith(".dta")
    compare_fn = (
        partial(compare_with_stata, code_page=args.code_page)
        if is_stata
        else run_quality_check
    )
    compare_fn(spark, cut, new_path, args.production, args.run_date, args.key).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the table for one, several or all drugs over a range of past cuts, skipping completed cuts."""
    live_tables = Tables(spark, args.source, args.lookups)
    registry = REGISTRIES[args.registry]
    drugs = args.drugs[0] if args.drugs and len(args.drugs) == 1 else args.drugs
    date_range = (args.first_cut, args.last_cut)
    summary_df = run_backfill(
        live_tables,
        args.root,
        registry,
        drugs,
        *date_range,
        protocol=_protocol_from_args(args),
        edition=CURRENT_EDITION,
    )
    summary_df.orderBy("cut_date").show(_MAX_DISPLAY_ROWS)


def history(spark: SparkSession, args: Namespace) -> None:
    """Store each initiator's point-in-time state for a range of cuts and write the revision history."""
    live_tables = Tables(spark, args.source, args.lookups)
    date_range = (args.first_cut, args.last_cut)
    versions_df = run_history(
        live_tables,
        args.root,
        REGISTRIES[args.registry],
        *date_range,
        protocol=_protocol_from_args(args),
    )
    versions_df.where("version_no > 1").groupBy("valid_from").count().orderBy(
        "valid_from"
    ).show(_MAX_DISPLAY_ROWS)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Use the stored history to find previously reported figures that have changed as of a cut."""
    restatements_df = run_restatements(
        read_table_or_parquet(spark, args.reports), _cut_from_args(args)
    )
    restatements_df.orderBy("cut_date", "druggrp").show(_MAX_DISPLAY_ROWS)


def intake(spark: SparkSession, args: Namespace) -> None:
    """Validate a visit delivery with typed dates, store the accepted rows and quarantine the rest."""
    ingest_delivery(spark.read.parquet(args.delivery), args.output).groupBy(
        "status"
    ).count().show()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Report the exposure records that the cohort rules would drop or misinterpret."""
    tables = Tables(spark, args.source, args.lookups)
    findings_df = validate_exposures(
        tables.read("exposures_a"), tables.value_labels(), args.output
    )
    findings_df.groupBy("rule_name").count().show()


def fixes(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of corrections into a stored copy of the exposures, creating the copy on the first run."""
    tables = Tables(spark, args.source)
    corrected = CorrectedExposures(spark, args.output)
    if not corrected.exposures.exists():
        corrected.start_from(tables.read("exposures_a"))
    corrected.merge(tables.read("exposure_fixes"))
    print(corrected.exposures.path)


def _window(text: str) -> FollowupWindow:
    return FollowupWindow(*map(int, text.split(":")))


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "root": {
        "required": True,
        "help": "folder that holds <registry>/<year>/<cut date>",
    },
    "registry": {"choices": list(REGISTRIES), "default": "A"},
    "cut-date": {
        **_DATE_ARG_KWARGS,
        "help": "default: the registry's cut in the month of the run date",
    },
    "run-date": {**_DATE_ARG_KWARGS, "default": date.today(), "help": "default: today"},
    "lookups": {
        "help": "folder with the drug classes and labels, if not the usual one"
    },
    "source": {"required": True, "help": "folder with the registry's live tables"},
    "output": {"required": True, "help": "folder for the job's tables"},
    "delivery": {"required": True, "help": "Parquet file or folder"},
    "reports": {
        "required": True,
        "help": "table with the cut_date and druggrp of each issued report",
    },
    "drug": {"required": True, "help": "the drug's name exactly as stored"},
    "drugs": {"nargs": "+", "help": "default: every drug"},
    "cutoff-days": {"type": int, "help": "how old a baseline visit may be"},
    "categories": {
        "type": int,
        "nargs": "+",
        "help": "classes that count as prior therapy or switch",
    },
    "windows": {
        "type": _window,
        "nargs": "+",
        "metavar": "LABEL:FIRST:LAST:TARGET",
        "help": "like 6:91:273:183",
    },
    "since": {
        **_DATE_ARG_KWARGS,
        "help": "first day of entry to merge; default: the cut date",
    },
    "new": {"help": "table to check; default: the cut's stacked table"},
    "production": {
        "required": True,
        "help": "stored table, Parquet folder or .dta file to compare with",
    },
    "stata": {
        "action": "store_true",
        "help": "production's table is a folder of Stata files",
    },
    "code-page": {
        "help": "encoding of the text in files of Stata 13 and earlier, like cp1252"
    },
    "single-file": {
        "action": "store_true",
        "help": "one file rather than one for each task",
    },
    "check-keys": {
        "action": "store_true",
        "help": "stop if a patient's row number or a listed drug name repeats",
    },
    "key": {"nargs": "+", "default": COMPARISON_KEY},
    "first-cut": {**_DATE_ARG_KWARGS, "required": True},
    "last-cut": {**_DATE_ARG_KWARGS, "required": True},
}
_CUT_OPTIONS = ("root", "registry", "cut-date", "run-date")
_PROTOCOL_OPTIONS = ("cutoff-days", "categories", "windows")
_JOBS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    snapshot: (*_CUT_OPTIONS, "source"),
    monthly: (*_CUT_OPTIONS, "lookups", "drug", *_PROTOCOL_OPTIONS, "check-keys"),
    all_drugs: (*_CUT_OPTIONS, "lookups", "drugs", *_PROTOCOL_OPTIONS, "check-keys"),
    release: ("registry", "source", "lookups", "output", *_PROTOCOL_OPTIONS),
    export: (*_CUT_OPTIONS, "drug", "output", "single-file"),
    refresh: (*_CUT_OPTIONS, "lookups", "source", "since"),
    compare: (*_CUT_OPTIONS, "new", "production", "stata", "code-page", "key"),
    backfill: (
        "root",
        "registry",
        "lookups",
        "source",
        "drugs",
        "first-cut",
        "last-cut",
        *_PROTOCOL_OPTIONS,
    ),
    history: (
        "root",
        "registry",
        "lookups",
        "source",
        "first-cut",
        "last-cut",
        *_PROTOCOL_OPTIONS,
    ),
    restate: (*_CUT_OPTIONS, "reports"),
    intake: ("delivery", "output"),
    validate: ("source", "lookups", "output"),
    fixes: ("source", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(
        prog="firstdose", description="Build and check treatment-initiation cohorts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(build_session(), args)
