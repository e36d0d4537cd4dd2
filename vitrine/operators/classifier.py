"""Learning to tell products from accessories, bundles and junk from manual reviews.

A multinomial logistic regression (Spark ML, trained in a distributed way) on
the words of the product name and on where the price sits relative to its
term's median. It is an alternative to the median band: the band only sees the
price, the model also reads the name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.gold import band_limits, in_band, termed
from vitrine.operators.market import latest_verdicts
from vitrine.session import saved

VERDICTS = ["product", "accessory", "bundle", "other"]
NAME_FEATURES = 1 << 14


def offer_features(silver: DataFrame) -> DataFrame:
    """Per offer with a term: name text, log price ratio to the term median, band flag, store.

    The limits are saved first: few terms are then broadcast, and no name is shuffled.
    """
    rows = termed(silver)
    limits = saved(band_limits(rows), "term-limits")
    ratio = F.log(F.col("price").cast("double") / F.col("median").cast("double"))
    return rows.join(limits, "term").select(
        "offer_id",
        F.lower(F.coalesce(F.col("product_name"), F.lit(""))).alias("name_text"),
        ratio.alias("log_ratio"),
        (ratio * ratio).alias("log_ratio_sq"),
        in_band(F.col("median"), 0.4, 3.0).cast("double").alias("in_band"),
        F.log(F.col("price").cast("double")).alias("log_price"),
        F.coalesce(F.col("store"), F.lit("")).alias("store_label"),
    )


def feature_pipeline() -> Pipeline:
    """Name words (hashed), price position against the term median, and the store."""
    tokens = RegexTokenizer(inputCol="name_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}+]+")
    words = HashingTF(inputCol="tokens", outputCol="words", numFeatures=NAME_FEATURES)
    store = StringIndexer(inputCol="store_label", outputCol="store_ix", handleInvalid="keep")
    features = VectorAssembler(
        inputCols=["words", "log_ratio", "log_ratio_sq", "in_band", "log_price", "store_ix"], outputCol="features"
    )
    return Pipeline(stages=[tokens, words, store, features])


class AccessoryModel:
    """The fitted feature pipeline, verdict index and logistic regression."""

    def __init__(self, features, labels: list[str], regression):
        self.features = features
        self.labels = labels
        self.regression = regression


def train_accessory_classifier(silver: DataFrame, reviews: DataFrame, training_filter=None) -> AccessoryModel:
    """Fit the model on reviewed offers; ``training_filter`` (a Column) limits which reviews train it.

    The reviewed offers are saved, since every step of the fit reads them.
    """
    labeled = offer_features(silver).join(latest_verdicts(reviews), "offer_id")
    if training_filter is not None:
        labeled = labeled.where(training_filter)
    labeled = saved(labeled, "reviewed-offers")
    features = feature_pipeline().fit(labeled)
    label_index = StringIndexer(inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc").fit(labeled)
    train = label_index.transform(features.transform(labeled))
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=60, regParam=1e-3
    ).fit(train)
    return AccessoryModel(features, list(label_index.labels), regression)


def classify_offers(model: AccessoryModel, silver: DataFrame) -> DataFrame:
    """One row per offer with a term: the predicted verdict and its probability."""
    scored = model.regression.transform(model.features.transform(offer_features(silver)))
    to_verdict = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.labels)
    return to_verdict.transform(scored).select(
        "offer_id",
        F.col("predicted").alias("verdict"),
        F.array_max(vector_to_array("probability")).alias("p"),
    )
