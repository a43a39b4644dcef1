"""The monitoring refresh: rebuild everything from the latest exports and publish.

clean -> feature build (with linkage and uid checks) -> train and save the
model -> score -> validate ranges -> publish the works table with read-back
verification -> headline figures served from the published table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklens.operators import rollups as R
from risklens.plans import cleaning, features, model, scoring
from risklens.plans.stages import DEFAULT_AS_OF, anomaly_run, scored_works
from risklens.session import shared_dir
from risklens.sources.exports import EXPORTS, read_table


def monitoring_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                       table: str = scoring.PUBLISHED_TABLE) -> DataFrame:
    """Run the whole refresh into ``out_dir`` (default: a new folder in the shared folder) and publish ``table``.

    Returns one row: the headline figures of the newly published table with the
    model version, the snapshot date and the name of the table.
    """
    out = out_dir or f"{shared_dir(spark).rstrip('/')}/risklens-refresh-{uuid.uuid4().hex[:10]}"
    clean_dir = f"{out}/clean"
    for name in EXPORTS:
        cleaning.clean_table(spark, data_dir, name, clean_dir)
    features.build_master_works(spark, data_dir, f"{out}/features", as_of)
    model.train_anomaly_model(spark, data_dir, f"{out}/models")
    scored = scored_works(spark, data_dir, as_of)
    scoring.publish_scored(spark, scored, table, f"{out}/published")
    published = read_table(spark, table)
    version = anomaly_run(spark, data_dir, as_of).package.version
    return R.summary(published).withColumns({
        "model_version": F.lit(version), "as_of": F.lit(as_of).cast("date"), "published_table": F.lit(table)})
