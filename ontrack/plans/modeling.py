"""Training, persisting and applying the late-delivery classifier with Spark MLlib.

The feature transform is part of every saved model: population z-scores of
the ten numeric features (a NULL becomes the training mean, i.e. z = 0), then
one indicator per training category of each categorical feature (an unseen
value gives all zeros), assembled into one vector.  It is fitted on training
rows only.  Both candidates weight rows with balanced class weights.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.operators import ranking
from ontrack.plans import evaluation, features
from ontrack.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ontrack.sources import fs, versioned
from ontrack.sources.tables import written

LOGISTIC = "logistic_regression"
BOOSTED = "gradient_boosting"
CANDIDATES = [LOGISTIC, BOOSTED]  # training order: the earlier wins an AUC tie
FEATURES = "features"
WEIGHT = "_class_weight"
VALIDATION = "_is_validation"
_ROWS_PER_TASK = 250_000


def _sql_literal(x: float) -> str:
    return repr(float(x))


def fit_feature_transform(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit scaling and one-hot encoding on training rows; output column ``features``."""
    stats = features.fit_scaler(train, numeric)
    scaled = []
    for c in numeric:
        mean, sd = stats[c]
        mean = mean if mean is not None else 0.0
        z = f"(CAST({c} AS DOUBLE) - {_sql_literal(mean)})"
        if sd:
            z = f"{z} / {_sql_literal(sd)}"
        scaled.append(f"COALESCE({z}, 0.0) AS {c}__z")
    cats = [f"COALESCE({c}, '{features.UNKNOWN}') AS {c}__cat" for c in CATEGORICAL_FEATURES]
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join(scaled + cats)} FROM __THIS__")
    index = StringIndexer(
        inputCols=[f"{c}__cat" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    encode = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}__ohe" for c in CATEGORICAL_FEATURES],
        dropLast=True,  # the last index stands for unseen values, which get no slot
    )
    assemble = VectorAssembler(
        inputCols=[f"{c}__z" for c in numeric] + [f"{c}__ohe" for c in CATEGORICAL_FEATURES],
        outputCol=FEATURES,
    )
    return Pipeline(stages=[prepare, index, encode, assemble]).fit(train)


def encoded_column(feature: str) -> str:
    """The column in which the feature transform leaves a raw feature before it assembles them all."""
    return f"{feature}__z" if feature in NUMERIC_FEATURES else f"{feature}__ohe"


def feature_vectors(training: DataFrame) -> DataFrame:
    """Fit the transform on all rows and return each row's vector as a list of doubles."""
    model = fit_feature_transform(training)
    return model.transform(training).select("order_item_id", vector_to_array(FEATURES).alias("features"))


def with_class_weights(train: DataFrame) -> DataFrame:
    weights = features.class_weights(train).select("is_late", F.col("weight").alias(WEIGHT))
    # Two classes: the weights table has two rows.
    return train.join(F.broadcast(weights), "is_late")


def logistic_estimator(n_train: int, max_iter: int = 2000) -> LogisticRegression:
    """L2 logistic regression of strength 1 on summed weighted loss: regParam = 1 / Σ weights = 1 / n."""
    return LogisticRegression(
        featuresCol=FEATURES, labelCol="is_late", weightCol=WEIGHT, maxIter=max_iter,
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False, family="binomial",
    )


def boosted_estimator(max_iter: int = 250, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with early stopping on a seeded tenth of the training rows."""
    return GBTClassifier(
        featuresCol=FEATURES, labelCol="is_late", weightCol=WEIGHT, maxIter=max_iter, stepSize=0.08,
        maxDepth=7, maxBins=64, minInstancesPerNode=20, seed=seed, validationIndicatorCol=VALIDATION,
        validationTol=0.01, lossType="logistic",
    )


def spread(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, ``n`` of them, dealt so that no task holds too many.

    In memory a row's features take many times the room of the row in its file, and each
    step of a fit reads them again, so file-sized tasks are too large for it.
    """
    if n <= _ROWS_PER_TASK:
        return rows
    return rows.repartition(max(-(-n // _ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism), "order_item_id")


def fitting_rows(train: DataFrame, transform: PipelineModel) -> DataFrame:
    """Features, label and weight of train rows, written out because each fit reads them many times."""
    return written(with_class_weights(transform.transform(train)).select("order_item_id", "is_late", WEIGHT, FEATURES), "fitting_rows")


def fit_candidate(name: str, rows: DataFrame, transform: PipelineModel, seed: int = 42) -> PipelineModel:
    """Fit one candidate classifier on ``fitting_rows``, behind the feature transform fitted on the same train rows."""
    n = rows.count()
    rows = spread(rows, n)
    if name == LOGISTIC:
        clf = logistic_estimator(n).fit(rows)
    elif name == BOOSTED:
        held = (features.split_hash(seed + 1) % 10) == 0
        clf = boosted_estimator(seed=seed).fit(rows.withColumn(VALIDATION, held))
    else:
        raise ValueError(f"unknown candidate {name!r}")
    return PipelineModel(stages=[*transform.stages, clf])


def score(model: PipelineModel, rows: DataFrame, keep: list[str], out: str = "score") -> DataFrame:
    """Probability of late delivery for every row, with the ``keep`` columns."""
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias(out))


def test_metrics(name: str, scored: DataFrame) -> DataFrame:
    """Test rows, exact AUC and F1 at score > 0.5 of one candidate's test scores."""
    auc = ranking.roc_auc(scored.withColumn("_m", F.lit(name)), ["_m"], "is_late", "score")
    conf = scored.agg(
        F.count_if((F.col("score") > 0.5) & (F.col("is_late") == 1)).alias("tp"),
        F.count_if((F.col("score") > 0.5) & (F.col("is_late") != 1)).alias("fp"),
        F.count_if((F.col("score") <= 0.5) & (F.col("is_late") == 1)).alias("fn"),
    ).withColumn("_m", F.lit(name))
    f1 = F.when(F.col("tp") * 2 + F.col("fp") + F.col("fn") == 0, F.lit(0.0)).otherwise(
        (F.col("tp") * 2).cast("double") / (F.col("tp") * 2 + F.col("fp") + F.col("fn")))
    return auc.join(conf, "_m").select(
        F.col("_m").alias("model_name"), F.col("rows").alias("test_rows"), "roc_auc", f1.alias("f1"))


def compare_without(training: DataFrame, split: DataFrame, feature: str) -> DataFrame:
    """Test rows scored by two logistic models, fitted on train rows with and without a numeric feature."""
    rows = written(training.join(split.select("order_item_id", "split"), "order_item_id"), "training")
    train = rows.where(F.col("split") == "train").drop("split")
    scored = rows.where(F.col("split") == "test").drop("split")
    for out, numeric in {"score_with": NUMERIC_FEATURES,
                         "score_without": [c for c in NUMERIC_FEATURES if c != feature]}.items():
        transform = fit_feature_transform(train, numeric)
        model = fit_candidate(LOGISTIC, fitting_rows(train, transform), transform)
        scored = score(model, scored, scored.columns, out)
    return scored.select("order_item_id", "is_late", feature, "score_with", "score_without")


def backtest(dated: DataFrame, warm_up: int = 4) -> tuple[DataFrame, DataFrame]:
    """Score each quarter's rows with a logistic model fitted on all earlier quarters alone.

    ``dated`` is training rows with ``quarter_start``.  The first ``warm_up``
    quarters are only trained on, and a quarter is left out while all rows before
    it have the same label.  Returns the scored rows, and per scored quarter its
    train rows, test rows and exact AUC (NULL where the quarter has one label).
    """
    spark = dated.sparkSession
    rows = written(dated.where(F.col("quarter_start").isNotNull()), "backtest_rows")
    quarters = rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_late").alias("late")).orderBy("quarter_start").collect()
    scored = rows.select("order_item_id", "quarter_start", "is_late", F.lit(0.0).alias("score")).limit(0)
    sizes, seen, late = [], 0, 0
    for i, q in enumerate(quarters):
        if i >= warm_up and 0 < late < seen:
            earlier = rows.where(F.col("quarter_start") < F.lit(q["quarter_start"]))
            transform = fit_feature_transform(earlier)
            model = fit_candidate(LOGISTIC, fitting_rows(earlier, transform), transform)
            own = rows.where(F.col("quarter_start") == F.lit(q["quarter_start"]))
            scored = scored.union(written(score(model, own, ["order_item_id", "quarter_start", "is_late"]), "backtest_scores"))
            sizes.append((q["quarter_start"], seen, q["rows"]))
        seen, late = seen + q["rows"], late + q["late"]
    auc = ranking.roc_auc(scored, ["quarter_start"]).select("quarter_start", "roc_auc")
    report = spark.createDataFrame(sizes, "quarter_start date, train_rows long, test_rows long").join(auc, "quarter_start", "left")
    return scored, report


class ModelMissing(FileNotFoundError):
    """No saved model where one was expected."""


def train_and_save(spark: SparkSession, training: DataFrame, split: DataFrame, root: str,
                   run_at: _dt.datetime | None = None) -> DataFrame:
    """The training job: fit both candidates on train rows, evaluate on test rows, keep the better.

    Saves both candidates, the selected model and the metrics report as a new
    published version under ``root``; returns one metrics row per candidate.
    """
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    rows = written(training.join(split.select("order_item_id", "split"), "order_item_id"), "training")
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    version, folder = versioned.new_version(root)
    results = []
    transform = fit_feature_transform(train)
    fitting = fitting_rows(train, transform)
    for name in CANDIDATES:
        model = fit_candidate(name, fitting, transform)
        model.write().save(f"{folder}/candidates/{name}")
        results.append(test_metrics(name, score(model, test, ["order_item_id", "is_late"])).first())
    best = max(results, key=lambda r: (r["roc_auc"] if r["roc_auc"] is not None else float("-inf"),
                                        -CANDIDATES.index(r["model_name"])))
    PipelineModel.load(f"{folder}/candidates/{best['model_name']}").write().save(f"{folder}/model")
    report = spark.createDataFrame(
        [(r["model_name"], int(r["test_rows"]), r["roc_auc"], r["f1"], r["model_name"] == best["model_name"])
         for r in results],
        "model_name string, test_rows bigint, roc_auc double, f1 double, is_selected boolean",
    )
    report.withColumns({
        "feature_count": F.lit(len(CATEGORICAL_FEATURES) + len(NUMERIC_FEATURES)),
        "trained_at": F.lit(run_at).cast("timestamp"),
    }).coalesce(1).write.mode("errorifexists").option("timestampFormat", evaluation.REPORT_TIME).json(f"{folder}/metrics")
    fs.create_text(spark, f"{folder}/selected", best["model_name"])
    versioned.publish(spark, root, version)
    return spark.read.schema(
        "model_name string, test_rows bigint, roc_auc double, f1 double, is_selected boolean"
    ).json(f"{folder}/metrics")


def model_folder(spark: SparkSession, root: str) -> str:
    folder = versioned.latest(root, spark)
    if folder is None:
        raise ModelMissing(f"no trained model has been published under {root}")
    return folder


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline model, failing with the path named when nothing is saved there."""
    if not fs.exists(spark, f"{path}/metadata"):
        raise ModelMissing(f"no saved model at {path}")
    return PipelineModel.load(path)


def load_selected(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    folder = model_folder(spark, root)
    return fs.read_text(spark, f"{folder}/selected").strip(), load_model(spark, f"{folder}/model")


def load_candidate(spark: SparkSession, root: str, name: str) -> PipelineModel:
    return load_model(spark, f"{model_folder(spark, root)}/candidates/{name}")


def request_rows(requests: DataFrame) -> DataFrame:
    """Scoring requests as model input: one row per request with the derived features."""
    reqs = features.distinct_requests(requests)
    derived = features.request_feature_columns()
    return reqs.withColumns({k: v for k, v in derived.items()})
