"""Train a model to predict roadmap slippage and score open commitments.

The logistic regression uses a commitment's categorical fields and the tokens in its notes. Each
inventory's two latest snapshots are held out from training and scored. The older of the two has
known outcomes and is used for evaluation.

    model/     the fitted pipeline; absent if there was insufficient training data
    quality/   the training and holdout set sizes, and the area under the ROC curve
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lead,
    lit,
    when,
)

from certloom.functions.cells import has_status
from certloom.functions.text import null_to_empty, extract_distinct_words
from certloom.model import ITEM_KEYS, ON_ROADMAP, RECORD_KEYS
from certloom.operators.snapshots import item_states, snapshot_calendar
from certloom.plans.history.slippage import committed_quarter
from certloom.plans.models.saved import save_model
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import materialize
from certloom.sources.tables import read_table

HELD_OUT_SNAPSHOTS = 2
CATEGORICAL_FEATURES = ("certification", "infrastructure")
DEFAULT_SLIP_PROBABILITY = 0.5


def roadmap_slip_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model, and return the slip probability of each recent commitment."""
    commitments = materialize(
        label_commitments(read_table(spark, data_dir, "inventory_records")), "promises"
    )
    training = commitments.filter(
        (col("age") >= HELD_OUT_SNAPSHOTS) & col("slipped").isNotNull()
    )
    model = train_slip_model(training)
    scored = score_commitments(
        commitments.filter(col("age") < HELD_OUT_SNAPSHOTS), model
    )
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        save_model(model, load)
        load.write_json("quality", evaluate_model(training, scored))
    return scored.select(*RECORD_KEYS, "slipped", "slip_probability")


def label_commitments(records: DataFrame) -> DataFrame:
    """Label each commitment as `slipped` if the next snapshot commits to a later quarter.

    The label is null if there is no next snapshot or the item is missing from it.
    """
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy("snapshot_ts")
    in_next_snapshot = lead("snapshot_ts").over(item_window) == col("next_ts")
    is_postponed = coalesce(
        lead("quarter").over(item_window) > col("quarter"), lit(False)
    )
    state_columns = {
        "quarter": committed_quarter(),
        "notes": when(has_status(ON_ROADMAP), col("notes")),
    }
    return (
        item_states(
            records.withColumns(state_columns),
            list(state_columns),
            snapshot_calendar(records, "next_ts", "age"),
        )
        .withColumn("slipped", when(in_next_snapshot, is_postponed))
        .filter(col("quarter").isNotNull())
        .select(*RECORD_KEYS, "age", *CATEGORICAL_FEATURES, "notes", "slipped")
    )


def train_slip_model(commitments: DataFrame) -> PipelineModel | None:
    """Train on labelled commitments, collapsing duplicates into weighted examples.

    Return None unless both classes are present.
    """
    examples = commitments.groupBy(
        _feature_terms().alias("terms"), col("slipped").cast("double").alias("label")
    ).count()
    examples = materialize(examples, "examples")
    if examples.select("label").distinct().count() < 2:
        return None
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14)
    classifier = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def score_commitments(commitments: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `slip_probability` to any DataFrame with `certification`, `infrastructure` and `notes` columns."""
    if model is None:
        return commitments.withColumn("slip_probability", lit(DEFAULT_SLIP_PROBABILITY))
    predictions = model.transform(commitments.withColumn("terms", _feature_terms()))
    return predictions.select(
        *commitments.columns,
        vector_to_array("probability")[1].alias("slip_probability"),
    )


def evaluate_model(training: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row with the dataset sizes and holdout ROC AUC. AUC is null unless the holdout has both classes."""
    holdout = scored.select(
        col("slipped").cast("double").alias("label"), "slip_probability"
    ).dropna()
    holdout_count, slipped_count = holdout.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="slip_probability")
    auc = evaluator.evaluate(holdout) if 0 < slipped_count < holdout_count else None
    return training.agg(
        count("*").alias("training_promises"),
        lit(holdout_count).alias("held_out_promises"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def _feature_terms() -> Column:
    categorical_terms = array(
        *(concat(lit(f"{name}="), null_to_empty(name)) for name in CATEGORICAL_FEATURES)
    )
    return concat(categorical_terms, extract_distinct_words("notes"))
