"""Jobs that build the target and metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import checkpoint_dataframe
from obscube.operators import targets
from obscube.plans.run_folder import RunFolder
from obscube.plans.stages import target_tables, write_datasets
from obscube.queries.catalog import LOG_TARGET, SITE_METADATA, Catalog, create_run
from obscube.specs import TARGET, TARGET_FLOOR, TargetTransform

OUTPUTS = ["rel_abundance", "cell_count"]
PER_OUTPUT_LOG_TRANSFORM = TargetTransform(
    "log", floor_quantile=0.01, min_positive=0.001
)


def metadata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-observation metadata: location, seasonal features, and in situ temperature and salinity."""
    return targets.build_metadata(
        Catalog(spark, data_dir).observations(), SITE_METADATA
    )


def multi_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both outputs for samples where neither is null. The offset is ignored when no transform is applied."""
    observations = Catalog(spark, data_dir).observations(target=OUTPUTS)
    return targets.build_target(
        observations, OUTPUTS, TargetTransform("none", offset=5)
    ).values


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the cell count, applying a floor to handle zeros, and save the result with that floor."""
    target = targets.build_target(_counts(spark, data_dir), [TARGET], LOG_TARGET)
    return _save_target(spark, target).dataset(TARGET).read()


def log1p_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset the cell count by 100, floor it at its 5% quantile and apply ``log1p``."""
    transform = TargetTransform("log1p", offset=100, floor_quantile=0.05)
    return targets.build_target(_counts(spark, data_dir), [TARGET], transform).values


def floor_each_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform both outputs, fitting a separate floor for each."""
    return _build_multi_output_target(spark, data_dir).values


def target_floor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's floor parameters and clipped value count, as saved alongside the target."""
    return (
        _save_target(spark, _build_multi_output_target(spark, data_dir))
        .dataset(TARGET_FLOOR)
        .read()
    )


def target_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw output against the domains of ``log`` and ``log1p``, and count invalid values.

    Dataset builds run the same audit and fail with these counts before writing an invalid target.
    """
    return targets.audit_domain(
        Catalog(spark, data_dir).observations(target=OUTPUTS), OUTPUTS
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(
        Catalog(spark, data_dir).observations().select("id", TARGET)
    )


def _build_multi_output_target(spark: SparkSession, data_dir: str) -> targets.Target:
    observations = checkpoint_dataframe(
        Catalog(spark, data_dir).observations(target=OUTPUTS).select("id", *OUTPUTS)
    )
    return targets.build_target(observations, OUTPUTS, PER_OUTPUT_LOG_TRANSFORM)


def _save_target(spark: SparkSession, target: targets.Target) -> RunFolder:
    run = create_run(spark)
    write_datasets(run, target_tables(target))
    return run
