"""A baseline binary text classifier: logistic regression on hashed tokens."""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_extract_all

from casewright.operators.detector import compute_pairwise_auc
from casewright.operators.grouping import aggregate_by

# A token is one Thai or East Asian character, or a run delimited by ASCII whitespace or
# punctuation. Java matches an explicit delimiter list several times faster than Unicode classes.
_SEPARATORS = "".join(
    rf"\x{ord(char):02x}" for char in string.whitespace + string.punctuation
)
_TOKEN_PATTERN = rf"[\x{{e00}}-\x{{e7f}}]|[\x{{2e80}}-\x{{ffff}}]|[^{_SEPARATORS}]+"
_N_FEATURES = 1 << 16
_REGULARIZATION = 0.3
TOLERANCE = 1e-4
MAX_ITERATIONS = 100


def with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Replace a non-null text column with ``features``, a binary token vector of the full text.

    Feature hashing needs no vocabulary, so the model size is independent of the data volume.
    """
    tokenized_df = df.withColumn(
        "_tokens", regexp_extract_all(lower(text_col), lit(_TOKEN_PATTERN), 0)
    )
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(tokenized_df).drop("_tokens", text_col)


@dataclass(frozen=True)
class TextClassifier:
    """A trained model that takes the ``features`` column produced by :func:`with_features`."""

    model: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        tolerance: float = TOLERANCE,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Self:
        """Fit on ``features``, a boolean ``label`` and a ``weight`` until the loss converges.

        One empty example per class is added, so that even an empty or single-class training set
        yields a model with sensible probabilities.
        """
        empty_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "id", "'' AS text"
        )
        prior_df = with_features(empty_examples, "text").selectExpr(
            "features", "double(id)", "1D"
        )
        training_df = examples.selectExpr(
            "features", "double(label)", "double(weight)"
        ).union(prior_df)
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=_REGULARIZATION,
            tol=tolerance,
            maxIter=max_iterations,
        )
        return cls(estimator.fit(training_df))

    def fit_notes(self) -> dict[str, int | bool]:
        """Return the iteration count and convergence status. Requires a freshly trained model."""
        iterations = self.model.summary.totalIterations
        return {
            "iterations": iterations,
            "converged": iterations < self.model.getMaxIter(),
        }

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with ``output_col``, the probability of the positive class."""
        probability = vector_to_array(col(self.model.getProbabilityCol()))[1].alias(
            output_col
        )
        return (
            self.model.transform(df).select(*df.columns, probability).drop("features")
        )


def compute_quality_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the row count, accuracy, Brier score and exact ROC AUC."""
    polarity_sql = f"if({label_col}, 'attack', 'benign')"
    scores = predictions.selectExpr(polarity_sql, polarity_sql, probability_col).toDF(
        "dataset", "polarity", "score"
    )
    (auc,) = compute_pairwise_auc(scores).agg(F.max("auc")).first()
    return aggregate_by(
        predictions,
        [],
        n_rows="count(*)",
        accuracy=f"avg(int({label_col} = ({probability_col} >= 0.5)))",
        brier_score=f"avg(pow({probability_col} - int({label_col}), 2))",
    ).withColumn("auc", lit(auc).cast("double"))
