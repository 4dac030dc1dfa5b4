"""End-to-end refresh of the warehouse, restartable step by step.

Steps run in order; each publishes its tables with replace semantics, so
running a step twice leaves one copy. A ledger records the steps a refresh has
completed; a refresh restarted after a stop skips them and continues with the
first unfinished step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.plans import ingestion, modelling, views
from cyclelens.plans.context import Warehouse
from cyclelens.sources.warehouse import table_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("refresh_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished", T.BooleanType()),
    ]
)

STEPS: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("series_dimension", ingestion.ingest_indicator_catalog),
    ("observations", ingestion.ingest_observations),
    ("prices", ingestion.ingest_prices),
    ("ticker_dimension", ingestion.conform_ticker_dim),
    ("constraint_report", ingestion.check_constraints),
    ("views", views.publish_views),
    ("screening", modelling.screen_indicators),
    ("risk_model", modelling.fit_risk_model),
    ("risk_history", modelling.score_history),
]


def warehouse_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run every refresh step not yet finished by the current refresh; returns the ledger of that refresh."""
    wh = Warehouse(spark, landing_dir)
    ledger_path = wh.location("refresh_ledger")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if table_exists(spark, ledger_path) else None

    refresh_id = None
    done: set[str] = set()
    if ledger is not None:
        # Resume the newest refresh if it has not finished all steps.
        progress = ledger.groupBy("refresh_id").agg(F.count(F.lit(1)).alias("n"), F.max("rows").alias("_r"))
        unfinished = progress.where(F.col("n") < len(STEPS)).select("refresh_id").limit(1).collect()
        if unfinished:
            refresh_id = unfinished[0]["refresh_id"]
            done = {r["step"] for r in ledger.where(F.col("refresh_id") == refresh_id).select("step").collect()}
    if refresh_id is None:
        refresh_id = uuid.uuid4().hex

    for step, job in STEPS:
        if step in done:
            if job is views.publish_views:  # views last as long as a session: a resumed refresh needs them again
                views.register_views(spark, landing_dir)
            continue
        rows = job(spark, landing_dir).count()
        spark.createDataFrame([(refresh_id, step, int(rows), True)], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("refresh_id") == refresh_id)
