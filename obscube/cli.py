"""Command-line interface: ``python -m obscube --config data.yaml --run-root runs/first``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from obscube.config import load_config
from obscube.plans.run_folder import RunFolder
from obscube.plans.stages import build_cubes, match_products, stage_products
from obscube.specs import TRANSFORMS, TargetTransform

# Stage names in execution order, mapped to their CLI aliases.
STAGES = {"staging": "download", "matching": "matchup", "cubes": "preprocess"}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="obscube", description="Build feature cubes around point observations."
    )
    add = parser.add_argument
    add(
        "--config",
        required=True,
        metavar="FILE",
        help="dataset settings as JSON or YAML",
    )
    add(
        "--run-root",
        required=True,
        metavar="FOLDER",
        help="where the stages keep their results",
    )
    add(
        "--stage",
        action="append",
        choices=[*STAGES, *STAGES.values()],
        help="a stage to run; without any, all run",
    )
    add(
        "--overwrite",
        action="store_true",
        help="replace staged products and windows that are finished",
    )
    add(
        "--incremental",
        action="store_true",
        help="partition the stores so that later merges are cheap",
    )
    add(
        "--fitted-on",
        metavar="FOLDER",
        help="a finished run whose window shapes, floors and means to reuse",
    )
    add(
        "--target-transform",
        choices=TRANSFORMS,
        default="none",
        help="function applied to every output",
    )
    add(
        "--target-offset",
        type=float,
        default=0.0,
        metavar="X",
        help="shift the outputs by this first",
    )
    add(
        "--target-floor-quantile",
        type=float,
        metavar="Q",
        help="floor each output at this quantile",
    )
    add(
        "--target-min-positive",
        type=float,
        default=0.0,
        metavar="X",
        help="lowest permitted floor",
    )
    add("--quiet", action="store_true", help="log no progress")
    return parser.parse_args(argv)


def run_pipeline_stages(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run the selected stages and return a JSON summary of the run root, stages and dataset paths."""
    transform = TargetTransform(
        args.target_transform,
        args.target_offset,
        args.target_floor_quantile,
        args.target_min_positive,
    )
    spec = replace(load_config(spark, args.config), transform=transform)
    run = RunFolder(spark, args.run_root, args.incremental)
    fitted_on = RunFolder(spark, args.fitted_on) if args.fitted_on else None
    jobs = {
        "staging": lambda: stage_products(run, spec.products, args.overwrite),
        "matching": lambda: match_products(run, spec, args.overwrite, fitted_on),
        "cubes": lambda: build_cubes(run, spec, fitted_on=fitted_on),
    }
    selected = args.stage or STAGES
    results = {
        stage: job()
        for stage, job in jobs.items()
        if stage in selected or STAGES[stage] in selected
    }
    dataset_paths = {
        name: table.folders()[0] for name, table in results.get("cubes", {}).items()
    }
    return json.dumps(
        {"run_root": run.root, "stages": list(results), "datasets": dataset_paths},
        indent=2,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline in the Spark session configured by ``spark-submit`` and print a summary."""
    args = parse_arguments(argv)
    logging.basicConfig()
    logging.getLogger("obscube").setLevel("WARNING" if args.quiet else "INFO")
    print(
        run_pipeline_stages(SparkSession.builder.appName("obscube").getOrCreate(), args)
    )
