"""Resumable pipeline that runs the similarity, ALS and hybrid jobs in sequence."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting
from reelwise.plans.als_job import run_als_job
from reelwise.plans.hybrid_job import evaluate_blend
from reelwise.plans.similarity_job import run_similarity_job
from reelwise.plans.steps import read_split
from reelwise.sources.similarity_text import read_similarity_text
from reelwise.sources.storage import scratch_scope
from reelwise.sources.tables import Table

STAGES = ("similarity", "als", "hybrid")
STAGE_SCHEMA = "stage string, n_rows bigint, rmse double, mae double, output string"
ERROR_METRIC_COLUMNS = ("n_scored AS n_rows", "rmse", "mae")


def run_all_jobs(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    param_grid: Sequence[Setting] = (Setting(),),
    last_stage: str = STAGES[-1],
) -> DataFrame:
    """Run the pending stages through ``last_stage``, and return ``stage, n_rows, rmse, mae, output`` per completed stage.

    Each stage attempt writes to a unique directory, and the stage is complete only once that directory is committed to
    the ``stages`` table, so partial output is never read. Similarities are computed from all ratings, including held-out
    ones, so this leakage makes the blend's error metrics optimistic.
    """
    completed_stages = Table(spark, f"{output_path}/stages", STAGE_SCHEMA)

    def get_stage_output(stage: str) -> str:
        return completed_stages.written_by(stage).first().output

    def run_similarity_stage(stage_dir: str) -> DataFrame:
        run_similarity_job(spark, ratings_path, stage_dir)
        return spark.read.text(stage_dir).select(
            count("*").alias("n_rows"), lit(stage_dir).alias("output")
        )

    def run_als_stage(stage_dir: str) -> DataFrame:
        report = run_als_job(
            spark, ratings_path, param_grid, stage_dir, f"{output_path}/checkpoints"
        )
        return report.selectExpr(*ERROR_METRIC_COLUMNS).withColumn(
            "output", lit(stage_dir)
        )

    def run_hybrid_stage(_stage_dir: str) -> DataFrame:
        model = FactorModel.load(spark, get_stage_output("als"))
        similarities = read_similarity_text(spark, get_stage_output("similarity"))
        return evaluate_blend(
            *read_split(spark, ratings_path), model, similarities
        ).selectExpr(*ERROR_METRIC_COLUMNS)

    for stage, run_stage in zip(
        STAGES[: STAGES.index(last_stage) + 1],
        (run_similarity_stage, run_als_stage, run_hybrid_stage),
    ):
        if not completed_stages.has(stage):
            with scratch_scope(spark):
                result = run_stage(f"{output_path}/{stage}-{uuid.uuid4().hex}")
                completed_stages.append(result.withColumn("stage", lit(stage)), stage)
    return completed_stages.read()
