"""Text classifier: TF-IDF over unigrams and bigrams, then L2-regularised logistic regression.

Counts keep the ``vocab_size`` most frequent unigrams and bigrams; weights
are count times ``ln((1+N)/(1+df)) + 1`` and each row is L2-normalised; the
regression uses ``regParam = 1/N`` without standardisation, which is the usual
``C = 1`` penalty written per example.  It stops at a relative change of
``tol`` (1e-4, the usual tolerance of this solver) or after ``max_iter``
iterations.  Every stage is an MLlib transformer, so scoring runs in the JVM
inside each row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, NGram, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_SLICE = 20_000


@dataclass
class TextClassifier:
    """A fitted classifier over a token-array column named ``tokens``."""

    model: PipelineModel

    @classmethod
    def fit(cls, train: DataFrame, label_col: str = "label", vocab_size: int = 5000,
            max_iter: int = 1000, tol: float = 1e-4) -> "TextClassifier":
        bigrams = NGram(n=2, inputCol="tokens", outputCol="__bigrams")
        grams = SQLTransformer(statement="SELECT *, concat(tokens, __bigrams) AS __grams FROM __THIS__")
        # The solver passes over the training rows hundreds of times, so they are kept, on disk where memory
        # is short, in slices large enough to outweigh the cost of starting a task.
        n = train.count()
        kept = (train.select("tokens", F.col(label_col).alias("__label"))
                .repartition(1 + n // ROWS_PER_SLICE).persist(StorageLevel.MEMORY_AND_DISK))
        prepared = grams.transform(bigrams.transform(kept))
        counts = CountVectorizer(inputCol="__grams", outputCol="__counts", vocabSize=vocab_size).fit(prepared)
        counted = counts.transform(prepared)
        idf = IDF(inputCol="__counts", outputCol="__idf").fit(counted)
        boost = ElementwiseProduct(scalingVec=Vectors.dense([w + 1.0 for w in idf.idf.toArray()]),
                                   inputCol="__counts", outputCol="__weighted")
        norm = Normalizer(p=2.0, inputCol="__weighted", outputCol="__features")
        features = norm.transform(boost.transform(counted)).select("__features", F.col("__label").cast("double"))
        lr = LogisticRegression(featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                                rawPredictionCol="__raw", probabilityCol="__probability", maxIter=max_iter, tol=tol,
                                regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
        fitted = lr.fit(features)
        kept.unpersist()
        return cls(PipelineModel(stages=[bigrams, grams, counts, boost, norm, fitted]))

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add ``out``: the predicted class as an integer."""
        scored = self.model.transform(df)
        scored = scored.withColumn(out, F.col("__prediction").cast("int"))
        return scored.drop("__bigrams", "__grams", "__counts", "__weighted", "__features", "__raw",
                           "__probability", "__prediction")

    def save(self, path: str) -> None:
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        return cls(PipelineModel.load(path))
