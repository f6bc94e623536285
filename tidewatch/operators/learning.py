"""Ship type prediction from motion and reporting behaviour (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship type texts that carry no usable label.
NO_LABEL = ("Undefined", "Other")
FEATURES = (
    "n_points", "mean_sog", "sd_sog", "p10_sog", "p50_sog", "p90_sog", "max_sog", "mean_step_km",
    "median_dt", "share_fast", "share_slow", "turn_rate", "active_hours", "class_b",
)


def vessel_features(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per vessel: speed distribution, step and reporting rhythm, turning, activity and transponder class.

    All features are aggregations over the vessel's cleaned points; names
    and ids are not used.
    """
    cog = F.radians("cog")
    agg = clean.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("sog").alias("mean_sog"), F.stddev_samp("sog").alias("sd_sog"),
        F.percentile_approx("sog", [0.1, 0.5, 0.9], 1000).alias("_q"),
        F.max("sog").alias("max_sog"),
        F.avg("step_km").alias("mean_step_km"),
        F.percentile_approx("dt_prev", 0.5, 1000).alias("median_dt"),
        F.avg((F.col("sog") > 15).cast("double")).alias("share_fast"),
        F.avg((F.col("sog") < 3).cast("double")).alias("share_slow"),
        (F.lit(1.0) - F.sqrt(F.pow(F.avg(F.cos(cog)), 2) + F.pow(F.avg(F.sin(cog)), 2))).alias("turn_rate"),
        F.count_distinct(F.floor(F.unix_seconds("timestamp") / 3600)).alias("active_hours"),
    )
    classes = profiles.select("mmsi", (F.col("mobile_type") == "Class B").cast("double").alias("class_b"))
    feats = agg.join(classes, "mmsi", "left").select(
        "mmsi", "n_points", "mean_sog", "sd_sog",
        F.col("_q")[0].alias("p10_sog"), F.col("_q")[1].alias("p50_sog"), F.col("_q")[2].alias("p90_sog"),
        "max_sog", "mean_step_km", F.col("median_dt").cast("double").alias("median_dt"),
        "share_fast", "share_slow", "turn_rate", F.col("active_hours").cast("double").alias("active_hours"),
        "class_b",
    )
    return feats.fillna(0.0, list(FEATURES))


def labelled_vessels(features: DataFrame, profiles: DataFrame, min_points: int = 10) -> tuple[DataFrame, DataFrame]:
    """(vessels with a usable ship type as ``label_text``, vessels without one), both with enough points."""
    types = profiles.select("mmsi", "ship_type")
    joined = features.where(F.col("n_points") >= min_points).join(types, "mmsi", "left")
    unusable = F.col("ship_type").isNull() | F.col("ship_type").isin(*NO_LABEL)
    return (
        joined.where(~unusable).withColumnRenamed("ship_type", "label_text"),
        joined.where(unusable).drop("ship_type"),
    )


def train_type_model(train: DataFrame, trees: int = 60, seed: int = 7):
    """A random forest from motion features to ship type text."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, labelCol="label", featuresCol="features")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    names = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=names)
    return model, to_text


def predict_types(model, to_text, vessels: DataFrame) -> DataFrame:
    scored = to_text.transform(model.transform(vessels))
    return scored.select(
        "mmsi", "predicted_type", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def ship_type_classifier(clean: DataFrame, profiles: DataFrame, min_points: int = 10) -> DataFrame:
    """Predicted ship type and confidence for every vessel without a usable type; NULL if no vessel has one to learn from."""
    feats = vessel_features(clean, profiles)
    train, unknown = labelled_vessels(feats, profiles, min_points)
    if train.isEmpty():
        return unknown.select("mmsi", F.lit(None).cast("string").alias("predicted_type"), F.lit(None).cast("double").alias("confidence"))
    model, to_text = train_type_model(train)
    return predict_types(model, to_text, unknown)


def holdout_accuracy(clean: DataFrame, profiles: DataFrame, min_points: int = 10) -> tuple[float, float]:
    """(model accuracy, majority-label accuracy) on labelled vessels with mmsi % 5 == 0, trained on the rest."""
    feats = vessel_features(clean, profiles)
    labelled, _ = labelled_vessels(feats, profiles, min_points)
    train = labelled.where(F.col("mmsi") % 5 != 0)
    test = labelled.where(F.col("mmsi") % 5 == 0)
    model, to_text = train_type_model(train)
    pred = predict_types(model, to_text, test).join(test.select("mmsi", "label_text"), "mmsi")
    majority = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first().label_text
    row = pred.agg(
        F.avg((F.col("predicted_type") == F.col("label_text")).cast("double")).alias("acc"),
        F.avg((F.col("label_text") == F.lit(majority)).cast("double")).alias("base"),
    ).first()
    return float(row.acc or 0.0), float(row.base or 0.0)
