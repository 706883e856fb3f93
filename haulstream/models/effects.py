"""A linear model with target encoding for high-cardinality categorical features, such as suppliers and sites.

Instead of getting its own coefficient, each value is encoded by its *effect*, the smoothed mean label residual.
Effects are aggregated, saved as a lookup table and joined back, so MLlib always fits a fixed-size feature vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.operators.lookup import lookup_join
from haulstream.sources.files import Folder
from haulstream.staging import materialize

_NUM_FOLDS = 5
_NUM_HASHED_FEATURES = 512

# Smoothing pseudo-count: each effect is shrunk as if it had this many extra rows with zero residual.
_SHRINKAGE_ROWS = 10

# Ridge penalty on the total loss; it mainly affects rare categories and its influence decreases with more data.
_REGULARIZATION_STRENGTH = 2.0

# Effects are small and already shrunk. Scale them up so the ridge penalty does not shrink them again.
_EFFECT_SCALE = 10


@dataclass(frozen=True)
class EffectsModel:
    """Linear model over ``numbers`` and string columns: low-cardinality ``categories``, high-cardinality ``entities``.

    Any feature may have null or unseen values. A ``binary`` model predicts the probability of label 1.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    entities: Sequence[str] = ()
    binary: bool = False

    def fit(self, df: DataFrame, label: Column, group_key: Column, path: str) -> None:
        """Train on ``df`` and save the model to a new folder at ``path``.

        Effects for training rows are computed out-of-fold to prevent target leakage. Rows with the same
        ``group_key``, such as the reports for one booking, are assigned to the same fold.
        """
        model_dir = Folder(df.sparkSession, path)
        feature_columns = [*self.numbers, *self.categories, *self.entities]
        fold = F.pmod(F.xxhash64(group_key), F.lit(_NUM_FOLDS)).cast("int")
        train_df = materialize(
            df.select(
                *feature_columns,
                label.cast("double").alias("label"),
                fold.alias("fold"),
            )
        )
        num_rows, label_mean, has_label_variance = train_df.agg(
            F.count("*"), F.avg("label"), F.min("label") < F.max("label")
        ).first()
        if has_label_variance:
            for entity in self.entities:
                _effects(train_df, entity, label_mean).write.parquet(
                    model_dir.child(f"effects/{entity}")
                )
            features = materialize(
                self._features(train_df, model_dir, F.col("fold")).select(
                    "features", "label"
                )
            )
            estimator = (
                LogisticRegression(maxIter=40, tol=1e-4)
                if self.binary
                else LinearRegression(solver="normal")
            )
            estimator.setRegParam(
                _REGULARIZATION_STRENGTH / num_rows
            ).setStandardization(False).fit(features).save(model_dir.child("weights"))
        default_prediction = 0.5 if self.binary else 0.0
        model_dir.write_json(
            "summary.json",
            {
                "rows": num_rows,
                "mean": default_prediction if label_mean is None else label_mean,
                "has_weights": bool(has_label_variance),
            },
        )

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using a saved model. A model trained on a constant label predicts its mean."""
        model_dir = Folder(df.sparkSession, path)
        summary = model_dir.read_json("summary.json")
        if not summary["has_weights"]:
            return df.withColumn("prediction", F.lit(summary["mean"]))
        model = (
            LogisticRegressionModel if self.binary else LinearRegressionModel
        ).load(model_dir.child("weights"))
        scored = model.transform(self._features(df, model_dir, F.lit(_NUM_FOLDS)))
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if self.binary
            else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias("prediction"))

    def _features(
        self, df: DataFrame, model_dir: Folder, holdout_fold: Column
    ) -> DataFrame:
        feature_exprs = {
            f"{name}_value": F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            for name in self.numbers
        }
        feature_exprs |= {
            f"{name}_absent": F.isnull(name).cast("double") for name in self.numbers
        }
        joined = df
        for entity in self.entities:
            reader = df.sparkSession.read.schema(
                f"{entity} string, {entity}_effects array<double>"
            )
            effects = reader.parquet(model_dir.child(f"effects/{entity}"))
            joined = lookup_join(joined, effects, [entity], "left", unjoined=df)
            feature_exprs[f"{entity}_effect"] = F.coalesce(
                F.get(f"{entity}_effects", holdout_fold) * _EFFECT_SCALE, F.lit(0.0)
            )
        hasher = FeatureHasher(
            inputCols=[*feature_exprs, *self.categories],
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        return hasher.transform(joined.withColumns(feature_exprs))


def _effects(train_df: DataFrame, entity: str, label_mean: float) -> DataFrame:
    """Return an array per entity value: one out-of-fold effect per fold, followed by the effect over all folds."""

    def compute_effect(holdout_fold: int) -> Column:
        residual = F.when(F.col("fold") != holdout_fold, F.col("label") - label_mean)
        return F.sum(residual) / (F.count(residual) + _SHRINKAGE_ROWS)

    return train_df.groupBy(entity).agg(
        F.array(*map(compute_effect, range(_NUM_FOLDS + 1))).alias(f"{entity}_effects")
    )
