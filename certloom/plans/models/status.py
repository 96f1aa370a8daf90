"""Predict a status from a record's notes, for records whose stated status is missing or unreliable.

A naive Bayes model is trained on all but each inventory's latest snapshot. It needs only word counts,
so training takes a single pass regardless of archive size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, when

from certloom.functions.cells import has_status
from certloom.functions.text import string_array, extract_distinct_words
from certloom.model import NOT_COMPLIANT, STATUSES
from certloom.operators.snapshots import join_snapshots, snapshot_calendar
from certloom.plans.models.saved import save_model
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import materialize
from certloom.sources.tables import read_table


def missing_status_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model, and return a suggested status for each current record that has notes."""
    records = read_table(spark, data_dir, "inventory_records")
    with_notes = join_snapshots(
        records.filter(col("notes") != ""), snapshot_calendar(records, "age")
    )
    with_notes = with_notes.withColumn(
        "stated_status", when(has_status(*STATUSES), col("compliance_status"))
    )
    model = train_status_model(with_notes.filter(col("age") > 0))
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        save_model(model, load)
    suggestions = suggest_statuses(with_notes.filter(col("age") == 0), model)
    return suggestions.select(
        "inventory_id", "row_idx", "stated_status", "suggested_status", "confidence"
    )


def train_status_model(records: DataFrame) -> PipelineModel | None:
    """Train on records with one of the four valid statuses. Return None if there are no such records."""
    examples = (
        records.filter(has_status(*STATUSES))
        .groupBy("notes", col("compliance_status").alias("known_status"))
        .count()
        .select(extract_distinct_words("notes").alias("terms"), "known_status", "count")
    )
    examples = materialize(examples, "examples")
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="known_status", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14),
        NaiveBayes(weightCol="count", smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(examples)


def suggest_statuses(records: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `suggested_status` and its `confidence`, predicted from the notes only."""
    if model is None:
        return records.withColumns(
            {
                "suggested_status": lit(NOT_COMPLIANT),
                "confidence": lit(1 / len(STATUSES)),
            }
        )
    indexer, *scoring_stages = model.stages
    predictions = PipelineModel(scoring_stages).transform(
        records.withColumn("terms", extract_distinct_words("notes"))
    )
    return predictions.select(
        *records.columns,
        string_array(indexer.labels)[col("prediction").cast("int")].alias(
            "suggested_status"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
