"""Predict a report's transport category from its other fields."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal, map_lookup
from runsheet.functions.text import is_blank
from runsheet.mart.star import with_disposition

# Binary features. The transport disposition is excluded to avoid target leakage.
FEATURE_EXPRESSIONS = (
    "unit_arrival_time IS NULL",
    "unit_pt_contact_time IS NULL",
    "unit_left_scene_time IS NULL",
    "unit_arrive_dest_time IS NULL",
    "unit_toc_time IS NULL",
    "unit_cancel_time IS NULL",
    "dest_odometer_reading IS NULL",
    is_blank("destination_code"),
    is_blank("transport_mode_from_scene"),
    is_blank("level_of_care_provided"),
    is_blank("primary_impression_code"),
    "is_canceled IS TRUE",
    "is_patient_encounter IS TRUE",
)
TREE_DEPTH = 5
MIN_LEAF_WEIGHT_FRACTION = 0.002


def suggest_categories(
    reports: DataFrame, dispositions: DataFrame, cutoff: date
) -> DataFrame:
    """Train on curated reports dispatched before ``cutoff`` and classify all other reports.

    A decision tree is fitted to the distinct feature vectors, weighted by frequency. There are at
    most a few thousand vectors per category, regardless of the number of reports.
    """
    df = with_disposition(reports, dispositions, "transport", "category")
    df = with_disposition(
        df, dispositions, "unit", "is_canceled", "is_patient_encounter"
    )
    feature_cols = [f"sign{i}" for i in range(len(FEATURE_EXPRESSIONS))]
    examples = df.selectExpr(
        "pcr_number",
        "nullif(category, 'other') AS known_category",
        f"(category != 'other' AND unit_dispatch_time < {literal(cutoff)}) IS TRUE AS is_training",
        *(
            f"int({expr}) AS {name}"
            for expr, name in zip(FEATURE_EXPRESSIONS, feature_cols)
        ),
    )
    inference_df = examples.filter("NOT is_training")
    output_cols = ("pcr_number", "known_category")
    training_groups = examples.filter("is_training").groupBy(
        "known_category", *feature_cols
    )
    training_df = training_groups.agg(*exprs("count(*) AS weight")).persist()
    try:
        if training_df.isEmpty():
            return inference_df.selectExpr(
                *output_cols,
                "string(NULL) AS predicted_category",
                "double(NULL) AS confidence",
            )
        model = _build_classifier(feature_cols).fit(training_df)
    finally:
        training_df.unpersist()

    indexer, assembler, tree = model.stages
    predictions = tree.transform(assembler.transform(inference_df))
    return predictions.withColumn("shares", vector_to_array("probability")).selectExpr(
        *output_cols,
        f"{map_lookup('prediction', dict(enumerate(indexer.labels)))} AS predicted_category",
        "array_max(shares) AS confidence",
    )


def _build_classifier(feature_cols: list[str]) -> Pipeline:
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    tree = DecisionTreeClassifier(
        weightCol="weight",
        maxDepth=TREE_DEPTH,
        minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION,
        seed=0,
    )
    return Pipeline(stages=[indexer, assembler, tree])
