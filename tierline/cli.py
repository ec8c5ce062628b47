"""Command-line interface with one subcommand per job, each operating on a data lake directory."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any

import pandas as pd

from tierline.errors import SettingsError, TierlineError
from tierline.models.catalogue import MODEL_NAMES, check_model_names
from tierline.models.store import Predictor, read_model_card
from tierline.operators.evaluation import BASELINE_NAME
from tierline.plans.ablation import run_ablation
from tierline.plans.approach import UNWEIGHTED, validate_approach
from tierline.plans.diagnosis import diagnose_load, diagnose_row_loss
from tierline.plans.exploration import explore
from tierline.plans.layers import measure_layers
from tierline.plans.refresh import STAGES, refresh_lake
from tierline.plans.reproducibility import check_reproducibility
from tierline.plans.scoring import score_batch
from tierline.plans.training import train_models
from tierline.plans.triage import triage_prices
from tierline.plans.tuning import search_boosting
from tierline.queries.catalogue import QUERIES
from tierline.session import get_spark_session
from tierline.settings import DEFAULTS, Settings
from tierline.sources.deliveries import delivered_files
from tierline.sources.lake import Lake
from tierline.sources.sample_data import generate_sample_listings, write_listings_csv
from tierline.sources.schemas import TABLE_SCHEMAS
from tierline.sources.storage import unique_name, write_table
from tierline.sources.tables import Source, scan, to_records
from tierline.streaming import jobs
from tierline.streaming.arrivals import read_parquet_stream
from tierline.streaming.outputs import StreamOutputs

_DISPLAY_METRICS = (
    "macro_f1",
    "accuracy",
    "quadratic_weighted_kappa",
    "adjacent_accuracy",
    "tier_mae",
)

# Input table for each streaming job.
_STREAM_INPUTS = {
    "ingest": "export_lines",
    "facts": "listings",
    "layers": "listings",
    "guarded-layers": "listings",
    "gate": "score_requests",
    "score": "score_requests",
}


def _print_table(records: Iterable[Mapping[str, Any]], *columns: str) -> None:
    table = pd.DataFrame(list(records), columns=columns or None)
    print(table.to_string(index=False, float_format="{:.4f}".format), end="\n\n")


def _resolve_source(lake: Lake, args: argparse.Namespace) -> Source | None:
    if args.csv:
        return delivered_files(lake.spark, args.csv)
    return (
        Source.of_table(lake.spark, args.lines, "export_lines") if args.lines else None
    )


def _run(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Rebuild stale layers and train a model, then publish the results atomically."""
    check_model_names(args.models)
    facts_df = scan(lake.spark, args.facts, "declared_facts") if args.facts else None
    source = (
        Source.of_table(lake.spark, args.listings, "listings")
        if args.listings
        else _resolve_source(lake, args)
    )
    train = partial(
        train_models,
        names=args.models,
        sample_rows=args.sample,
        with_cross_validation=args.cv,
    )
    result = refresh_lake(
        lake,
        source,
        settings,
        args.stages,
        train,
        args.force,
        facts_df,
        typed=bool(args.listings),
    )
    run = result.data
    if run.refusals:
        print(*run.refusals, sep="\n  ", file=sys.stderr)
    if run.actions:
        _print_table(
            {"layer": layer, "action": action} for layer, action in run.actions.items()
        )
        _print_table(
            run.lineage.records,
            "stage",
            "rows_in",
            "rows_out",
            "rows_dropped",
            "pct_dropped",
            "whitelisted",
        )
    if report := result.metrics:
        entries = [{**entry, **entry["ordinal"]} for entry in report["models"]]
        _print_table(
            [{**report["baseline"], "model": BASELINE_NAME}, *entries],
            "model",
            *_DISPLAY_METRICS,
        )
        print(f"saved {report['selection']['best_model']} in {lake.model_folder}")


def _generate_sample_data(
    lake: Lake, settings: Settings, args: argparse.Namespace
) -> None:
    """Generate synthetic CSV files for trying out the other commands."""
    output_dir = f"{lake.root}/sample_csv"
    write_listings_csv(
        generate_sample_listings(lake.spark, args.rows, settings.seed), output_dir
    )
    print(f"{args.rows} listings in {output_dir}")


def _show_status(lake: Lake, _: Settings, __: argparse.Namespace) -> None:
    """Show the layers' sizes, their superseded builds and the saved model."""
    _print_table(to_records(measure_layers(lake)))
    for build_dir in (
        build_dir for layer in lake.layers for build_dir in layer.superseded_builds()
    ):
        print(f"superseded: {build_dir}")
    model_card = read_model_card(lake)
    _print_table(
        [{**model_card, "n_features": len(model_card["feature_names"])}],
        "model",
        "n_features",
        "settings_fingerprint",
    )


def _explore(lake: Lake, settings: Settings, _: argparse.Namespace) -> None:
    """Describe the prices in bronze and silver."""
    _print_table(
        to_records(explore(lake, settings).orderBy("section", "item", "metric"))
    )


def _diagnose_load(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Diagnose data loss when parsing the source files."""
    diagnose_load(lake, _resolve_source(lake, args).read(), settings.quality).show(
        truncate=False
    )
    print(f"all findings: {lake.report_path('load_diagnosis')}")


def _diagnose_row_loss(lake: Lake, settings: Settings, _: argparse.Namespace) -> None:
    """Report how many bronze rows each filter would retain."""
    diagnose_row_loss(lake, lake.bronze.read(), settings.quality).show(vertical=True)


def _tune(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Tune boosting hyperparameters on the validation set."""
    report = search_boosting(lake, lake.gold.read(), settings, args.trials, args.sample)
    _print_table(
        report["trials"], "trial", "best_round", "val_macro_f1", "lift", "duration_s"
    )
    print(
        f"--set 'models.boosted_tuned={json.dumps(report['best_trial']['settings'])}'"
    )


def _ablate(lake: Lake, settings: Settings, _: argparse.Namespace) -> None:
    """Run an ablation study to measure the effect of each training technique."""
    steps = run_ablation(lake, lake.gold.read(), settings)["configurations"]
    _print_table(
        ({**step, **result} for step in steps for result in step["slots"].values()),
        "step",
        "change",
        "model",
        *_DISPLAY_METRICS,
    )


def _validate_approach(lake: Lake, settings: Settings, _: argparse.Namespace) -> None:
    """Compare classification with regression, and balanced with unweighted training."""
    report = validate_approach(lake, lake.gold.read(), lake.silver.read(), settings)
    results = {
        **report["framing"]["results"],
        UNWEIGHTED: report["class_weighting"]["unweighted"],
    }
    _print_table(
        ({**result, "variant": variant} for variant, result in results.items()),
        "variant",
        *_DISPLAY_METRICS,
    )
    _print_table(
        report["boundary_effect"],
        "band_pct",
        "error_rate_near",
        "error_rate_elsewhere",
        "share_of_errors_near",
    )


def _check_reproducibility(
    lake: Lake, settings: Settings, args: argparse.Namespace
) -> None:
    """Train twice and fail if any reported metric differs."""
    report = check_reproducibility(lake, settings, args.models, args.sample)
    _print_table([report["provenance"]], "config_hash", "data_hash", "seed")
    _print_table(report["models"], "model", "compared_fields", "differing_fields")


def _score(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Score a table of requests with the saved model."""
    predictions_df = score_batch(
        scan(lake.spark, args.requests, "score_requests"),
        Predictor.in_use(lake),
        args.output,
    )
    print(f"{predictions_df.count()} predictions in {args.output}")


def _triage(lake: Lake, _: Settings, __: argparse.Namespace) -> None:
    """Flag listings priced two or more tiers away from the saved model's prediction."""
    triage_prices(lake)
    report = lake.read_report("price_triage")
    _print_table([report["verdicts"]])
    print(f"all verdicts: {report['table']}")


def _run_stream(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files, resuming from the last checkpoint."""
    stream_df = read_parquet_stream(
        lake.spark, args.inbox, TABLE_SCHEMAS[_STREAM_INPUTS[args.job]]
    )
    outputs = StreamOutputs(lake.spark, f"{lake.root}/streams/{args.job}", args.every)
    jobs_by_name = {
        "ingest": partial(jobs.stage_lines, settings=settings),
        "facts": jobs.track_facts,
        "layers": partial(jobs.extend_layers, settings=settings),
        "guarded-layers": partial(
            jobs.guard_layers, settings=settings, strict=args.strict
        ),
        "gate": partial(jobs.gate_requests, settings=settings),
        "score": lambda *job_args: jobs.score_requests(
            *job_args, Predictor.in_use(lake)
        ),
    }
    jobs_by_name[args.job](stream_df, outputs)
    outputs.wait()


def _run_query(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables and write the result to the lake's reports directory."""
    query = QUERIES[args.name]
    query_kwargs = {"settings": settings} if args.config or args.set else {}
    if query_kwargs and "settings" not in inspect.signature(query).parameters:
        raise SettingsError(f"{args.name} takes no settings")
    path = f"{lake.root}/reports/{unique_name(args.name)}"
    write_table(query(lake.spark, args.tables, **query_kwargs), path).show()
    print(f"all rows: {path}")


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("lake", help="folder of the layers, reports and model")
        subparser.add_argument("--config", type=Path, help="TOML file of settings")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change one setting",
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    def add_source_options(
        subparser: argparse.ArgumentParser, text_only: bool = False
    ) -> None:
        group = subparser.add_mutually_exclusive_group(required=text_only)
        group.add_argument("--csv", help="delivered CSV file, or a folder of them")
        group.add_argument("--lines", help="Parquet table of delivered lines")
        if not text_only:
            group.add_argument(
                "--listings", help="Parquet table of listings that are already typed"
            )

    def add_sample_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--sample", type=int, metavar="ROWS", help="train on a stratified subsample"
        )

    def add_models_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--models",
            type=_parse_names,
            default=MODEL_NAMES,
            help=f"some of {', '.join(MODEL_NAMES)}",
        )

    run_parser = add_command(
        "run", _run, add_source_options, add_sample_option, add_models_option
    )
    run_parser.add_argument(
        "--stages",
        type=_parse_names,
        default=STAGES,
        help=f"some of {', '.join(STAGES)}",
    )
    run_parser.add_argument(
        "--force", action="store_true", help="rebuild layers even if they are current"
    )
    run_parser.add_argument(
        "--facts", help="Parquet table of declared facts that bronze must bear out"
    )
    run_parser.add_argument(
        "--cv",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="cross-validate each model",
    )
    add_command("sample-data", _generate_sample_data).add_argument(
        "--rows", type=int, default=5000, help="listings to make up"
    )
    add_command("status", _show_status)
    add_command("explore", _explore)
    add_command(
        "diagnose-load", _diagnose_load, partial(add_source_options, text_only=True)
    )
    add_command("diagnose-row-loss", _diagnose_row_loss)
    add_command("tune", _tune, add_sample_option).add_argument(
        "--trials", type=int, default=15, help="random settings to try"
    )
    add_command("ablate", _ablate)
    add_command("validate-approach", _validate_approach)
    add_command(
        "reproduce", _check_reproducibility, add_sample_option, add_models_option
    )
    add_command("triage", _triage)
    score_parser = add_command("score", _score)
    score_parser.add_argument(
        "--requests", required=True, help="Parquet table of requests"
    )
    score_parser.add_argument(
        "--output",
        required=True,
        help="new folder for predictions and rejected requests",
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("--job", required=True, choices=_STREAM_INPUTS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--strict",
        action="store_true",
        help="guarded-layers: stop before a batch that loses too much",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; otherwise end when done",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "--name",
        required=True,
        choices=QUERIES,
        metavar="NAME",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def read_settings(config_path: Path | None, overrides: Sequence[str]) -> Settings:
    """Return the defaults overridden by a TOML file, then by ``name=value`` pairs with JSON or plain-text values."""
    settings = (
        DEFAULTS.override(tomllib.loads(config_path.read_text()))
        if config_path
        else DEFAULTS
    )
    for override in overrides:
        name, separator, raw_value = override.partition("=")
        if not separator:
            raise SettingsError(f"--set takes NAME=VALUE, not {override!r}")
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        settings = settings.override({name: value})
    return settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it raises a ``TierlineError``."""
    args = _build_parser().parse_args(argv)
    try:
        settings = read_settings(args.config, args.set)
        args.run(Lake(get_spark_session(), args.lake), settings, args)
    except TierlineError as error:
        print(f"tierline: {error}", file=sys.stderr)
        return 1
    return 0
