"""Model jobs over the card feed: sampling, encoders, training, evaluation,
the model registry and batch prediction.

Saved models live in a registry folder under the session's shared folder:
one folder per run plus a ``runs`` table, so the newest model can be found
and reloaded by the prediction jobs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cards, encoding, evaluation, knn, models, sampling, scoring
from payrisk.operators.encoding import CardFeatureModel
from payrisk.plans.common import DEFAULT_AS_OF_DATE
from payrisk.session import new_output_dir, shared_dir, use_utc
from payrisk.sources import feed
from payrisk.sources.files import export_csv, read_csv
from payrisk.sources.sinks import append_new_by_key
from payrisk.sources.tables import read_table

PRED_COLUMNS = ["trans_num", "is_fraud", "split", "fraud_probability", "prediction"]


def registry(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/payrisk-models"


def cards_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return sampling.with_row_id(read_table(spark, folder, "card_transactions"))


def split_cards(spark: SparkSession, card: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified split, written once to the shared folder and read back so
    that fitting and scoring reuse it without recomputing the ranks."""
    return spread(spark, sampling.stratified_split(card, "is_fraud", test_share, seed), "split")


def spread(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder in even parts, one for each core, and read them back.

    Fitting passes over its rows many times, with one task for each part.
    Rows must carry ``_rid``; their order, which seeded sampling depends on,
    is the same in every run.
    """
    path = new_output_dir(spark, name) + "/rows"
    rows.repartition(spark.sparkContext.defaultParallelism, "_rid").sortWithinPartitions("_rid").write.parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 train-test split with exact per-class counts."""
    return sampling.stratified_split(cards_with_ids(spark, folder), "is_fraud", test_share, seed) \
        .select("trans_num", "is_fraud", "split")


def stratified_sample(spark: SparkSession, folder: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Exact-size seeded sample of n card rows that keeps the fraud share."""
    return sampling.stratified_sample(cards_with_ids(spark, folder), n, "is_fraud", seed) \
        .select("trans_num", "trans_date_trans_time", "cc_num", "category", "amt", "is_fraud")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot merchant category over a sorted vocabulary, first value dropped."""
    return encoding.one_hot_encode(read_table(spark, folder, "card_transactions"))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Amount, city population and coordinates standardised by mean and population std."""
    return encoding.standard_scale(read_table(spark, folder, "card_transactions"), ["amt", "city_pop", "lat", "long"])


def label_encode(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Codes per text column; the count of unseen values per column is written
    as a report."""
    out_dir = out_dir or new_output_dir(spark, "label_encode")
    codes, unseen = encoding.label_encode(read_table(spark, folder, "card_transactions"),
                                          ["category", "gender", "state", "job"])
    unseen.write.mode("overwrite").parquet(f"{out_dir}/unseen")
    return codes


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing category and gender filled with the most frequent value."""
    return encoding.impute_mode(read_table(spark, folder, "card_transactions"), ["category", "gender"])


def impute_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numbers filled with the mean of the five nearest rows (exact search)."""
    return knn.impute_knn(cards_with_ids(spark, folder))


def feature_transform(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """The fitted feature vector of each card row: one-hot category and scaled numbers."""
    return encoding.feature_transform(read_table(spark, folder, "card_transactions"), as_of)


def _train_and_predict(spark: SparkSession, folder: str, kind: str, save_as: str,
                       as_of: date = DEFAULT_AS_OF_DATE, **params) -> tuple[models.CardClassifier, DataFrame]:
    split = split_cards(spark, cards_with_ids(spark, folder))
    clf = models.CardClassifier.fit(kind, split.filter(F.col("split") == "train"), as_of, **params)
    clf.save(f"{registry(spark)}/{save_as}-{uuid.uuid4().hex[:12]}")
    return clf, clf.predict(split)


def train_logistic(spark: SparkSession, folder: str, max_iter: int = 100, C: float = 1.0,
                   class_weight=None) -> DataFrame:
    """Logistic regression (L2) on the card features; saved with its parameters."""
    _, pred = _train_and_predict(spark, folder, "logistic", "logistic", max_iter=max_iter, C=C,
                                 class_weight=class_weight)
    return pred.select(*PRED_COLUMNS)


def train_random_forest(spark: SparkSession, folder: str, trees: int = 100, balanced: bool = False) -> DataFrame:
    """Random forest (100 trees, optionally class-balanced) with its predictions on both splits; saved."""
    _, pred = _train_and_predict(spark, folder, "random_forest", "random_forest", trees=trees,
                                 class_weight="balanced" if balanced else None)
    return pred.select(*PRED_COLUMNS)


def train_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (100 stages, depth 3, rate 0.1) with predictions on both splits; saved."""
    _, pred = _train_and_predict(spark, folder, "gbt", "gbt", stages=100, max_depth=3, learning_rate=0.1)
    return pred.select(*PRED_COLUMNS)


def train_svm(spark: SparkSession, folder: str, balanced: bool = False) -> DataFrame:
    """Approximate RBF-kernel SVM with its margins and predictions on both splits; saved."""
    _, pred = _train_and_predict(spark, folder, "svm", "svm", class_weight="balanced" if balanced else None)
    return pred.select("trans_num", "is_fraud", "split", "margin", "prediction")


def train_payment_model(spark: SparkSession, folder: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Fit a logistic regression on the ten risk features to the stored verdicts.

    A fifth of each label's payments is held out.  ``model_dir`` gets the
    coefficients and intercept, for unscaled features as ``model_score`` takes
    them (see ``payment_model``), and the accuracy on the held-out payments.
    """
    use_utc(spark)
    model_dir = model_dir or f"{registry(spark)}/payment-{uuid.uuid4().hex[:12]}"
    # Velocity counts payments without a verdict too, so these are dropped after the features are made.
    risk = scoring.risk_features(read_table(spark, folder, "transactions"), read_table(spark, folder, "users"), ["is_fraud"])
    risk = risk.filter(F.col("is_fraud").isNotNull()).withColumnRenamed("is_fraud", "verdict")
    risk = risk.withColumn("_rid", F.concat_ws("#", "transaction_id", "user_id", "created_at", "amount"))
    sampling.stratified_split(risk, "verdict", seed=seed).write.parquet(f"{model_dir}/rows")
    rows = spark.read.parquet(f"{model_dir}/rows")
    train = rows.filter("split = 'train'").select(array_to_vector("features").alias("features"),
                                                  F.col("verdict").cast("double").alias("label"))
    coefficients, intercept = [0.0] * len(scoring.RISK_FEATURE_NAMES), 0.0
    if not train.isEmpty():
        # Features are scaled for fitting; the coefficients come back for unscaled ones.
        model = LogisticRegression(maxIter=1000, standardization=True).fit(train)
        coefficients, intercept = model.coefficients.toArray().tolist(), float(model.intercept)
    scored = scoring.model_score(rows, coefficients, intercept, carry=["verdict", "split"]).select(
        "transaction_id", F.col("verdict").alias("is_fraud"), "split", "fraud_probability",
        (F.col("fraud_probability") >= 0.7).alias("flagged"))
    right = scored.filter("split = 'test'").agg(F.avg((F.col("flagged") == F.col("is_fraud")).cast("double"))).first()[0]
    spark.createDataFrame([(coefficients, intercept, right)],
                          "coefficients array<double>, intercept double, test_accuracy double"
                          ).write.mode("overwrite").parquet(f"{model_dir}/model")
    return scored


def payment_model(spark: SparkSession, model_dir: str) -> tuple[list[float], float]:
    """Coefficients and intercept of a model that ``train_payment_model`` saved, for ``model_score``."""
    saved = spark.read.parquet(f"{model_dir}/model").first()
    return saved["coefficients"], saved["intercept"]


def feature_importance(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The forest's most important encoded features."""
    clf, _ = _train_and_predict(spark, folder, "random_forest", "random_forest", trees=100)
    names = clf.features.feature_names()
    imp = clf.model.importances(len(names)).tolist()
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def cross_validate(spark: SparkSession, folder: str, folds: int = 10, kind: str = "logistic",
                   as_of: date = DEFAULT_AS_OF_DATE, **params) -> DataFrame:
    """Stratified k-fold accuracy: each fold scored by a model fitted on the
    others (features fitted on those folds too)."""
    params = params or {"max_iter": 100}
    data = spread(spark, sampling.stratified_folds(cards_with_ids(spark, folder), folds), "folds")
    scores = []
    for k in range(folds):
        clf = models.CardClassifier.fit(kind, data.filter(F.col("fold") != k), as_of, **params)
        held = clf.predict(data.filter(F.col("fold") == k))
        acc = held.agg(F.avg((F.col("prediction") == F.col("is_fraud")).cast("double"))).first()[0]
        scores.append(float(acc) if acc is not None else 0.0)
    mean = sum(scores) / len(scores)
    std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
    rows = [(str(k + 1), s) for k, s in enumerate(scores)] + [("mean", mean), ("std", std)]
    return spark.createDataFrame(rows, "fold string, accuracy double")


GRID_C = [1.0, 5.0, 10.0, 15.0, 20.0]
GRID_ITER = [100, 500, 1000]


def grid_search(spark: SparkSession, folder: str, folds: int = 3, as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Three-fold grid search of logistic regression over C and the iteration
    limit; the best setting is refitted on all rows and saved."""
    path = new_output_dir(spark, "grid") + "/rows"
    data = spread(spark, sampling.stratified_folds(cards_with_ids(spark, folder), folds), "folds")
    fm = CardFeatureModel.fit(data, as_of)
    fm.transform(data, "_f").select(array_to_vector("_f").alias("_vec"),
                                    F.col("is_fraud").cast("double").alias("_y"), "fold").write.parquet(path)
    vec = spark.read.parquet(path)
    n_fit = vec.count() * (folds - 1) / folds
    lr = LogisticRegression(featuresCol="_vec", labelCol="_y", elasticNetParam=0.0, standardization=False, tol=1e-4)
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n_fit) for c in GRID_C]) \
        .addGrid(lr.maxIter, GRID_ITER).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, foldCol="fold", numFolds=folds, parallelism=4,
                        evaluator=MulticlassClassificationEvaluator(labelCol="_y", metricName="accuracy"))
    fitted = cv.fit(vec)
    rows = []
    for pm, acc in zip(grid, fitted.avgMetrics):
        reg = pm[lr.regParam]
        c = min(GRID_C, key=lambda v: abs(1.0 / (v * n_fit) - reg))
        rows.append((c, int(pm[lr.maxIter]), float(acc)))
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    clf = models.CardClassifier.fit("logistic", data, as_of, C=best[0], max_iter=best[1])
    clf.save(f"{registry(spark)}/grid_best-{uuid.uuid4().hex[:12]}")
    return spark.createDataFrame([(c, i, a, (c, i) == (best[0], best[1])) for c, i, a in rows],
                                 "c double, max_iter int, mean_accuracy double, best boolean")


def load_cards(spark: SparkSession, source: str, folder_or_path: str) -> DataFrame:
    """The card data for training: a table folder, or a card CSV file shaped
    like the card store."""
    if source == "csv":
        raw = sampling.with_row_id(read_csv(spark, folder_or_path), row_index=False)
        return cards.load_card_history(raw, carry=["_rid"])
    return cards_with_ids(spark, folder_or_path)


def train_models(spark: SparkSession, folder: str, debug: bool = False, sample_n: int = 20000,
                 source: str = "table", as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """The training job: split 80/20 stratified (debug mode: on a stratified
    sample), fit the candidates on the training part, evaluate, save the
    best by test F1 with its parameters and metrics, and record the run."""
    card = load_cards(spark, source, folder)
    if debug:
        path = new_output_dir(spark, "sample") + "/rows"
        sampling.stratified_sample(card, sample_n).write.parquet(path)
        card = spark.read.parquet(path)
    split = split_cards(spark, card)
    features = CardFeatureModel.fit(split.filter(F.col("split") == "train"), as_of)
    # All candidates learn from the same features, each at its own pace: passes of one fill the pauses of the others.
    ready = features.transform(split, "_f").select("is_fraud", "split", "_f").persist()
    train = ready.filter(F.col("split") == "train")

    with ThreadPoolExecutor(len(models.CANDIDATES)) as pool:
        fits = {name: pool.submit(inheritable_thread_target(spark)(models.CardClassifier.fit), kind, train, as_of,
                                  features=features, **params)
                for name, (kind, params) in models.CANDIDATES.items()}
        fitted = {name: fit.result() for name, fit in fits.items()}
    scored = ready
    for name, clf in fitted.items():
        # Each model adds its column to the same rows: one scan, no joins.
        scored = clf.predict(scored).withColumnRenamed("prediction", name).drop("fraud_probability", "margin")
    preds = scored.select(F.col("is_fraud").alias("label"), "split", *models.CANDIDATES)
    metrics = evaluation.split_metrics(preds, list(models.CANDIDATES)).cache()
    best = metrics.orderBy(F.col("test_f1").desc(), F.col("model").asc()).first()
    ready.unpersist()
    counts = split.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    frauds = split.agg(F.avg((F.col("is_fraud") == 1).cast("double"))).first()[0] or 0.0
    reg = registry(spark)
    run_id = models.new_run_id()
    fitted[best["model"]].save(f"{reg}/{run_id}")
    params = {"model": best["model"], **models.CANDIDATES[best["model"]][1],
              "train_accuracy": best["train_accuracy"], "test_accuracy": best["test_accuracy"],
              "train_f1": best["train_f1"]}
    models.record_run(spark, f"{reg}/runs", run_id, best["model"], params, best["test_f1"],
                      sizes.get("train", 0), sizes.get("test", 0), frauds)
    out = metrics.withColumn("selected", F.col("model") == F.lit(best["model"]))
    rows = out.collect()
    metrics.unpersist()
    return spark.createDataFrame(rows, out.schema)


def load_latest_model(spark: SparkSession) -> tuple[models.CardClassifier, dict]:
    run = models.latest_run(spark, f"{registry(spark)}/runs").first()
    return models.CardClassifier.load(f"{registry(spark)}/{run['run_id']}"), run.asDict()


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the selected model, then return the newest run row,
    the one the prediction jobs reload."""
    train_models(spark, folder)
    return models.latest_run(spark, f"{registry(spark)}/runs")


def current_model(spark: SparkSession, folder: str) -> models.CardClassifier:
    """The newest saved model, training one first if the registry is empty."""
    from payrisk.sources.sinks import path_exists
    if not path_exists(spark, f"{registry(spark)}/runs"):
        train_models(spark, folder)
    return load_latest_model(spark)[0]


def predict_records(clf: models.CardClassifier, records: DataFrame) -> DataFrame:
    return clf.predict(records).select(
        "message_id", "row_index", "trans_num", "amt", "category", F.col("prediction").cast("int"),
        (F.col("prediction") == 1).alias("is_fraud"),
        F.when(F.col("prediction") == 1, "high").otherwise("low").alias("confidence"),
        *[c for c in records.columns if c not in ("message_id", "row_index", "trans_num", "amt", "category")])


def predict_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score decoded feed records with the newest model; export predictions
    as CSV, store prediction records (first write of a transaction number
    wins) and write an alert for every record predicted fraud."""
    out_dir = out_dir or new_output_dir(spark, "predict_batch")
    clf = current_model(spark, folder)
    records, _ = feed.decode_feed(read_table(spark, folder, "feed_messages"))
    pred_path = f"{out_dir}/predictions"
    predict_records(clf, records.withColumnRenamed("is_fraud", "label_is_fraud")) \
        .write.mode("overwrite").parquet(pred_path)
    pred = spark.read.parquet(pred_path)
    export_csv(pred.drop("is_fraud", "confidence").withColumnRenamed("label_is_fraud", "is_fraud"),
               f"{out_dir}/export")
    stored = cards.prediction_records(pred.withColumn("is_fraud", F.col("label_is_fraud")))
    first = cards.first_per_key(stored, "trans_num", ["message_id", "row_index"], stored.columns)
    append_new_by_key(spark, first, f"{out_dir}/store", ["trans_num"], f"{out_dir}/store_staging")
    pred.filter(F.col("prediction") == 1).write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return pred.select("message_id", "row_index", "trans_num", "amt", "category", "prediction", "is_fraud",
                       "confidence")


def prediction_records(spark: SparkSession, folder: str, time_unit: str = "ms") -> DataFrame:
    """Decoded feed records with the newest model's prediction, shaped for storage."""
    clf = current_model(spark, folder)
    records, _ = feed.decode_feed(read_table(spark, folder, "feed_messages"))
    pred = clf.predict(records)
    return cards.prediction_records(pred, time_unit).select(
        "message_id", "row_index", "trans_num", "cc_num", "category", "amt", "is_fraud",
        "trans_date_trans_time", "prediction", "created_at")
