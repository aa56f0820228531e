"""Command-line interface for the jobs. Run ``python -m pedalcast --help`` to list the commands."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast import errors
from pedalcast.functions.tweedie import DEFAULT_POWER
from pedalcast.jobs import consolidate, evaluate, explore, forecast, intake, train
from pedalcast.jobs.workflow import STAGES, Workflow
from pedalcast.models.stored import SETTINGS_TYPES, load_models, read_settings
from pedalcast.plans import get_all_queries
from pedalcast.runtime import build_session
from pedalcast.schema import row_key_columns
from pedalcast.sources.deliveries import load_deliveries, read_uniform_csv
from pedalcast.sources.tables import load_processed, read_table, save_table
from pedalcast.streaming import inputs, jobs
from pedalcast.streaming.outputs import Destination

Arguments = argparse.Namespace

STREAMS = {
    "csv-intake": (jobs.csv_intake, inputs.DELIVERY_SCHEMA),
    "clean-feed": (jobs.clean_feed, inputs.FEED_SCHEMA),
    "latest-observations": (jobs.latest_observations, inputs.FEED_SCHEMA),
    "feed-quality": (jobs.feed_quality, inputs.FEED_SCHEMA),
    "hour-season-means": (jobs.hour_season_means, inputs.FEED_SCHEMA),
    "score-feed": (jobs.score_feed, inputs.FEED_SCHEMA),
    "daily-forecast-metrics": (jobs.daily_forecast_metrics, inputs.FORECAST_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its summary, if it has one."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        summary_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (errors.JobError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if summary_df is not None:
        summary_df.show(50, truncate=False)


def _clean_csv_files(spark: SparkSession, given: Arguments) -> None:
    """Validate and clean CSV deliveries, and write their exploration tables."""
    explore.explore_and_clean(
        load_deliveries(spark, given.source), given.output, given.report
    )


def _clean_feed(spark: SparkSession, given: Arguments) -> None:
    """Clean raw Parquet or CSV records; fail on invalid records unless a quarantine is set."""
    read_source = read_uniform_csv if given.source.endswith(".csv") else read_table
    intake.clean_feed(read_source(spark, given.source), given.output, given.quarantine)


def _merge(spark: SparkSession, given: Arguments) -> None:
    """Merge raw records into the table of current observations."""
    feed_df = read_table(spark, given.source)
    if given.create_from:
        intake.create_history_table(
            load_processed(spark, given.create_from), given.table
        )
    intake.merge_feed(feed_df, given.table)


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Write the current rows of a merged table as a new table without pending changes."""
    intake.compact_history(spark, given.table, given.output)


def _consolidate(spark: SparkSession, given: Arguments) -> None:
    """Union the archive and history tables; fail on invalid dates unless a quarantine is set."""
    source_paths = given.archive, given.history
    consolidate.consolidate_history(
        spark, *source_paths, given.output, given.quarantine
    )


def _explore(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write all exploration tables for a processed table."""
    return explore.write_exploration_report(
        load_processed(spark, given.source), given.report
    )


def _train(spark: SparkSession, given: Arguments) -> DataFrame:
    """Split a processed table, tune both models and save their best hyperparameters."""
    options = {"power": given.power, "seed": given.seed}
    if given.per is None:
        return train.train_and_tune(spark, given.source, given.results, **options)
    split_df = train.split_and_save(
        spark, given.source, f"{given.results}/{train.SPLIT_TABLE}"
    )
    return train.tune_per_group(
        split_df, given.per, f"{given.results}/best_params", **options
    )


def _evaluate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Refit both models with the saved hyperparameters, then evaluate and explain them."""
    options = {"source": given.source, "power": given.power, "seed": given.seed}
    return evaluate.evaluate_models(spark, given.results, **options)


def _fit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Fit both models with the tuned hyperparameters and save them."""
    settings = {
        model: read_settings(spark, given.results, model) for model in SETTINGS_TYPES
    }
    return forecast.fit_and_store(
        spark, given.source, settings, given.models, power=given.power
    )


def _predict(spark: SparkSession, given: Arguments) -> None:
    """Score CSV deliveries with saved models and list the rejected files."""
    forecast.predict_deliveries(
        spark, given.source, given.models, given.output, given.refused
    )


def _score(spark: SparkSession, given: Arguments) -> None:
    """Score a processed table with the models saved by the fit or evaluate command."""
    models = load_models(spark, given.results)
    df = load_processed(spark, given.source)
    save_table(
        evaluate.predict_with_each(models, df, row_key_columns(df)),
        given.output,
        "model",
    )


def _workflow(spark: SparkSession, given: Arguments) -> DataFrame:
    """Clean, train and evaluate in order, skipping completed stages."""
    return Workflow(spark, given.source, given.folder, given.power, given.seed).run(
        given.stage
    )


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Run or resume a streaming job on the Parquet files in a landing directory."""
    job, schema = STREAMS[given.job]
    options = {}
    if job is jobs.score_feed:
        if given.results is None:
            raise errors.SettingsError(
                "score-feed needs --results, the folder with the models"
            )
        options["models"] = load_models(spark, given.results)
    stream_df = inputs.read_parquet_stream(spark, given.landing, schema)
    job(stream_df, Destination(given.folder, given.interval), **options).finish()


def _query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result_df = get_all_queries()[given.name](spark, given.data_dir)
    return save_table(result_df, given.output) if given.output else result_df


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_model_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *path_args)
        subparser.add_argument(
            "--power", type=float, default=DEFAULT_POWER, help="the Tweedie power"
        )
        subparser.add_argument(
            "--seed", type=int, default=42, help="of folds, draws and shuffles"
        )
        return subparser

    add_command("clean-files", _clean_csv_files, "source", "output", "report")
    feed_parser = add_command("clean-feed", _clean_feed, "source", "output")
    feed_parser.add_argument("--quarantine", help="where refused records go")
    merge_parser = add_command("merge", _merge, "source", "table")
    merge_parser.add_argument(
        "--create-from", help="a processed history to start the table from"
    )
    add_command("compact", _compact, "table", "output")
    consolidate_parser = add_command(
        "consolidate", _consolidate, "archive", "history", "output"
    )
    consolidate_parser.add_argument(
        "--quarantine", help="where rows with unreadable dates go"
    )
    add_command("explore", _explore, "source", "report")
    train_parser = add_model_command("train", _train, "source", "results")
    train_parser.add_argument(
        "--per", help="tune separately for each value of this column"
    )
    evaluate_parser = add_model_command("evaluate", _evaluate, "results")
    evaluate_parser.add_argument(
        "--source", help="the processed table to split if no split is saved"
    )
    fit_parser = add_command("fit", _fit, "source", "results", "models")
    fit_parser.add_argument(
        "--power", type=float, default=DEFAULT_POWER, help="the Tweedie power"
    )
    add_command("predict", _predict, "source", "models", "output", "refused")
    add_command("score", _score, "source", "results", "output")
    workflow_parser = add_model_command("workflow", _workflow, "source", "folder")
    workflow_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, anew"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )
    stream_parser.add_argument(
        "--results", help="the folder with the models, for score-feed"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="where to save the whole result")
    return parser
