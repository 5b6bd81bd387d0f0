"""Classify clients as bots or humans from their behaviour, training on labelled IP addresses."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.functions.text import NOT_AVAILABLE
from logstrata.functions.urls import is_on_site, is_page_view
from logstrata.plans.steps import step
from logstrata.sources.scratch import materialize_with_metrics, output_folder
from logstrata.sources.tables import read_requests, read_table
from logstrata.website import SHOP, Website

log = logging.getLogger(__name__)

# Labels reviewed on or after this date are held out as the test set.
TEST_FROM = date(2024, 3, 18)


class EvaluationMetrics(NamedTuple):
    """Metrics on the held-out clients. ``auc`` is None unless both classes are present."""

    clients: int
    robots: int
    accuracy: float | None
    auc: float | None


def build_client_features(requests: DataFrame, site: Website = SHOP) -> DataFrame:
    """Build each client's ``behaviour`` feature array in one aggregation with fixed-size state."""
    request = F.col("request")
    referer = F.col("referer")
    user_agent = F.col("user_agent")
    status = F.col("status_code")
    method = F.col("method")
    indicators = (
        ~is_page_view(request, site),
        request.startswith(site.product_prefix),
        request.isin(site.cart, site.checkout, site.order),
        request == site.login,
        request.startswith("/robots"),
        referer == NOT_AVAILABLE,
        is_on_site(referer, site),
        method == "POST",
        method == "HEAD",
        status == 304,
        status == 401,
        status.isin(403, 404),
        ~user_agent.contains("("),
        user_agent.rlike("(?i)bot|spider|crawl|http"),
    )
    epoch_seconds = times.epoch_seconds("datetime")
    features = (
        *(F.count_if(indicator) / F.count("*") for indicator in indicators),
        F.log(F.count("*")),
        F.log1p(F.max(epoch_seconds) - F.min(epoch_seconds)),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(datetime))"))),
        F.avg(F.log1p("size_in_kb")),
    )
    feature_array = F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    requests_with_ip = requests.where(F.col("client_ip").isNotNull())
    return requests_with_ip.groupBy("client_ip").agg(feature_array.alias("behaviour"))


def _train_test_split(test_from: date) -> Column:
    return (
        F.when(F.col("is_bot").isNull(), "none")
        .when(F.to_date("reviewed_at") < test_from, "train")
        .otherwise("test")
    )


def score_clients(
    requests: DataFrame,
    labels: DataFrame,
    model_dir: str,
    test_from: date = TEST_FROM,
    site: Website = SHOP,
) -> DataFrame:
    """Fit a logistic regression on labels before ``test_from``, then save, reload and apply it.

    If there are no training labels, every client scores 0.
    """
    labelled = build_client_features(requests, site).join(labels, "client_ip", "left")
    is_train = F.col("label_use") == "train"
    clients, metrics = materialize_with_metrics(
        labelled.withColumn("label_use", _train_test_split(test_from)),
        train=F.count_if(is_train),
    )
    clients = clients.withColumns(
        {
            "features": array_to_vector("behaviour"),
            "label": F.col("is_bot").cast("double"),
        }
    )
    if metrics["train"]:
        estimator = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=30, tol=1e-4
        )
        estimator.fit(clients.where(is_train)).write().overwrite().save(model_dir)
        scored = LogisticRegressionModel.load(model_dir).transform(clients)
        scored = scored.withColumn("bot_score", vector_to_array("probability")[1])
    else:
        log.warning("no client has a verdict from before %s to learn from", test_from)
        scored = clients.withColumn("bot_score", F.lit(0.0))
    predicted = (F.col("bot_score") >= 0.5).alias("predicted_bot")
    return scored.select("client_ip", "label_use", "bot_score", predicted, "is_bot")


def evaluate_holdout(scored: DataFrame) -> EvaluationMetrics:
    """Evaluate the output of :func:`score_clients` against the held-out labels."""
    holdout = scored.where(F.col("label_use") == "test")
    accuracy_col = F.avg((F.col("predicted_bot") == F.col("is_bot")).cast("int"))
    clients, bots, accuracy = holdout.agg(
        F.count("*"), F.count_if("is_bot"), accuracy_col
    ).first()
    if not 0 < bots < clients:
        return EvaluationMetrics(clients, bots, accuracy, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    auc = evaluator.evaluate(
        holdout.withColumn("label", F.col("is_bot").cast("double"))
    )
    return EvaluationMetrics(clients, bots, accuracy, auc)


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
    site: Website = SHOP,
) -> DataFrame:
    """Train the bot classifier, log its holdout metrics, and score every client."""
    model_dir = f"{output_folder(spark, out_dir, 'bots')}/bot_model"
    with step("learn and apply the robot model"):
        labels = read_table(spark, data_dir, "bot_labels")
        scored = score_clients(
            read_requests(spark, data_dir), labels, model_dir, test_from, site
        )
    with step("test the robot model"):
        log.info("on held-out clients: %s", evaluate_holdout(scored))
    return scored.drop("is_bot")
