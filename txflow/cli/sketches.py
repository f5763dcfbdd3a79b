"""Subcommands that build and query frequency sketches."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from txflow.cli.commands import (
    DATE_RANGE_OPTIONS,
    INPUT_OPTION,
    OUTPUT_OPTION,
    ROWS_OPTION,
    CommandRegistry,
    max_error,
    option,
    show,
)
from txflow.plans.taxi.route_sketches import DEFAULT_ERROR, RouteSketches
from txflow.plans.taxi.store import read_trips
from txflow.plans.text.words import DEFAULT_SKETCH_ERROR, WordSketch

command = CommandRegistry()

SKETCH_FOLDER_OPTION = option(
    "--input", "the output folder of the job that built the sketch", required=True
)


@command(INPUT_OPTION, OUTPUT_OPTION, max_error(DEFAULT_SKETCH_ERROR))
def word_sketch(spark: SparkSession, args: Namespace) -> None:
    """Build a fixed-size word frequency sketch from text files."""
    WordSketch(spark, args.output).build(
        spark.read.text(args.input).toDF("text"), args.max_error
    )


@command(
    SKETCH_FOLDER_OPTION, option("words", "words to look up", nargs="+"), ROWS_OPTION
)
def word_lookup(spark: SparkSession, args: Namespace) -> None:
    """Estimate the frequencies of the given words from a word sketch."""
    words_df = spark.createDataFrame([(word,) for word in args.words], "text string")
    show(WordSketch(spark, args.input).look_up(words_df).orderBy("word"), args)


@command(INPUT_OPTION, OUTPUT_OPTION, *DATE_RANGE_OPTIONS, max_error(DEFAULT_ERROR))
def taxi_route_sketches(spark: SparkSession, args: Namespace) -> None:
    """Write a route frequency sketch for each pickup date in the stored trips."""
    sketches = RouteSketches(spark, args.output, args.max_error)
    sketches.write_days(read_trips(spark, args.input), args.first_date, args.last_date)


@command(
    SKETCH_FOLDER_OPTION,
    option(
        "--month",
        "any day of it, as yyyy-mm-dd",
        type=date.fromisoformat,
        required=True,
    ),
    option("--route", "two zones", type=int, nargs=2, action="append", required=True),
    max_error(DEFAULT_ERROR),
    ROWS_OPTION,
)
def taxi_route_lookup(spark: SparkSession, args: Namespace) -> None:
    """Estimate a month's trip counts for the given routes from the daily sketches."""
    routes_df = spark.createDataFrame(
        [(args.month.replace(day=1), *route) for route in args.route],
        "month_start date, pu_location_id int, do_location_id int",
    )
    show(
        RouteSketches(spark, args.input, args.max_error).estimate_months(routes_df),
        args,
    )
