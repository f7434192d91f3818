"""Command-line interface: ``python -m matchflow JOB --path ...``. Job paths are passed as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql.streaming import StreamingQuery

from matchflow.jobs import (
    all_stages,
    backtest,
    clean,
    collect,
    features,
    profile,
    retrain,
    score,
    train,
    updates,
)
from matchflow.session import create_session_builder
from matchflow.streaming import betting, form, ingest, scoring, standings
from matchflow.streaming.runner import MicroBatchConfig

JOBS = {
    "collect": collect.collect_matches,
    "merge-pages": collect.merge_pages,
    "page-standings": collect.pages_to_standings,
    "clean": clean.clean_matches,
    "features": features.build_prematch_features,
    "features-as-coded": features.build_as_coded_features,
    "merge-updates": updates.merge_result_updates,
    "refresh-features": updates.refresh_features,
    "catch-up-features": updates.catch_up_features,
    "profile": profile.profile_features,
    "train": train.train_outcome_model,
    "holdout-returns": train.bet_on_test_rows,
    "retrain": retrain.update_retrain_predict,
    "train-leagues": train.train_league_models,
    "walk-forward": backtest.walk_forward,
    "settle": backtest.write_ledger,
    "check-requests": score.check_requests,
    "score": score.score_request_log,
    "reply": score.reply_to_requests,
    "fixture-records": score.write_fixture_records,
    "score-fixtures": score.score_fixtures,
    "run-all": all_stages.run_all_stages,
    "stream-collect": ingest.collect_matches,
    "stream-clean": ingest.clean_matches,
    "stream-standings": standings.follow_results,
    "stream-form": form.follow_form,
    "stream-returns": betting.follow_picks,
    "stream-ledger": betting.follow_bets,
    "stream-score": scoring.score_arriving_requests,
}

_PREVIEW_ROWS = 10


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "matchflow"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a matchflow job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "'")
        command = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in inspect.signature(job).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is str:
                command.add_argument(option, required=True, metavar="PATH")
            elif parameter.annotation == str | None:
                command.add_argument(option)
            elif parameter.annotation in (int, float):
                arg_type = parameter.annotation
                default = parameter.default
                command.add_argument(
                    option, type=arg_type, default=default, help=f"default: {default}"
                )
            elif parameter.name == "line_per_row":
                help_text = "no CSV value holds a line break, so large files can be split among tasks"
                command.add_argument(option, action="store_true", help=help_text)
            elif parameter.annotation is MicroBatchConfig:
                command.add_argument(
                    "--files-per-batch",
                    type=int,
                    default=MicroBatchConfig.files_per_batch,
                )
                command.add_argument(
                    "--interval", help="keep running, at this pace: '1 minute'"
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "matchflow",
) -> None:
    """Run one job, then preview its result (batch) or await termination (streaming)."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    name = options.pop("job")
    if "interval" in options:
        options["pace"] = MicroBatchConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    result = jobs[name](
        create_session_builder(f"{program} {name}").getOrCreate(), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(_PREVIEW_ROWS)
