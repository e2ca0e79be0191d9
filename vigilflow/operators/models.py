"""Learned views of the reports: fatal-outcome risk, drug symptom-profile clusters, volume forecasts.

All three train on Spark ML or on per-group sufficient statistics, so training
data never has to fit on one machine.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.functions.dates import lenient_month_start, month_of, utc_date
from vigilflow.functions.text import normalise_term, symptom_set

# Reports received before this instant train the fatal-outcome model; later ones are scored.
MODEL_SPLIT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
CATEGORICAL = ["severity_n", "gender_n", "drug_class_n", "reported_by_n", "drug_key"]


def _flag(c: str) -> Column:
    """A boolean as 1.0 / 0.0 / 0.5 (unknown)."""
    return F.when(F.col(c), 1.0).when(~F.col(c), 0.0).otherwise(0.5)


INTAKE_COLUMNS = ["patient_id", "drug_id", "received_at", "source_file", "outcome", "symptoms", "severity", "gender", "drug_class",
                  "reported_by", "age", "has_diabetes", "has_hypertension", "has_kidney_disease", "black_box_warning"]


def store_intake(silver: DataFrame, path: str) -> DataFrame:
    """Write what the outcome model reads of silver, so that its many passes don't join the reports again."""
    silver.select(*INTAKE_COLUMNS).write.option("compression", "zstd").parquet(path)
    return silver.sparkSession.read.parquet(path)


def outcome_features(silver: DataFrame) -> DataFrame:
    """Intake facts usable to predict a fatal outcome; never the outcome or scores computed from it."""
    return silver.select(
        "patient_id", "drug_id", "received_at", "source_file", "outcome",
        symptom_set(F.col("symptoms")).alias("terms"),
        F.coalesce(normalise_term(F.col("severity")), F.lit("?")).alias("severity_n"),
        F.coalesce(F.upper(normalise_term(F.col("gender"))), F.lit("?")).alias("gender_n"),
        F.coalesce(normalise_term(F.col("drug_class")), F.lit("?")).alias("drug_class_n"),
        F.coalesce(normalise_term(F.col("reported_by")), F.lit("?")).alias("reported_by_n"),
        F.coalesce(F.col("drug_id").cast("string"), F.lit("?")).alias("drug_key"),
        F.when((F.col("age") >= 0) & (F.col("age") <= 120), F.col("age") / 100.0).otherwise(0.5).alias("age_x"),
        F.when((F.col("age") >= 0) & (F.col("age") <= 120), 0.0).otherwise(1.0).alias("age_unknown"),
        _flag("has_diabetes").alias("diabetes_x"), _flag("has_hypertension").alias("hypertension_x"),
        _flag("has_kidney_disease").alias("kidney_x"), _flag("black_box_warning").alias("black_box_x"),
        (normalise_term(F.col("outcome")) == "death").alias("died"))


#: Places that symptom terms are hashed into, for the outcome model and for drug profiles.
TERM_BUCKETS = 2**15
PROFILE_BUCKETS = 512


def death_model_pipeline(seed: int = 42) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    terms = HashingTF(inputCol="terms", outputCol="terms_v", binary=True, numFeatures=TERM_BUCKETS)
    assembler = VectorAssembler(
        inputCols=["terms_v", *[f"{c}_v" for c in CATEGORICAL], "age_x", "age_unknown", "diabetes_x",
                   "hypertension_x", "kidney_x", "black_box_x"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=50, standardization=True)
    return Pipeline(stages=[indexer, encoder, terms, assembler, lr])


def train_death_model(silver: DataFrame, model_path: str, split: dt.datetime = MODEL_SPLIT,
                      seed: int = 42) -> PipelineModel:
    """Fit on reports with an outcome received before ``split`` and store the fitted pipeline."""
    train = (outcome_features(silver)
             .where(F.col("outcome").isNotNull() & (F.col("received_at") < F.lit(split)))
             .withColumn("label", F.col("died").cast("double")))
    model = death_model_pipeline(seed).fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_death_model(silver: DataFrame, model_path: str, split: dt.datetime = MODEL_SPLIT) -> DataFrame:
    """Score reports with an outcome received at or after ``split`` with the stored model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(outcome_features(silver).where(
        F.col("outcome").isNotNull() & (F.col("received_at") >= F.lit(split))))
    return scored.select("patient_id", "drug_id", "received_at", "source_file", "died",
                         vector_to_array("probability")[1].alias("p_death"))


def symptom_profile_clusters(events: DataFrame, drugs: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Group drugs by the share of each symptom among their reports' mentions (k-means).

    Every term counts; terms are hashed into ``PROFILE_BUCKETS`` places, so a
    drug's profile has the same small size whatever reporters write.
    """
    mentions = (events.where(F.col("drug_id").isNotNull())
                .select("drug_id", F.explode(symptom_set(F.col("symptoms"))).alias("term"))
                .groupBy("drug_id", "term").agg(F.count(F.lit(1)).alias("n")))
    places = (mentions.groupBy("drug_id", F.pmod(F.xxhash64("term"), F.lit(PROFILE_BUCKETS)).cast("int").alias("i"))
              .agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("drug_id").orderBy(F.desc("n"), "term"))
    top = (mentions.withColumn("rank", rank).where(F.col("rank") <= 3).groupBy("drug_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("top")))
    profiles = places.groupBy("drug_id").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("m"), F.sum("n").alias("mentions")).join(top, "drug_id")
    dense = profiles.select("drug_id", "mentions", F.col("top.term").alias("top_symptoms"), array_to_vector(
        F.transform(F.sequence(F.lit(0), F.lit(PROFILE_BUCKETS - 1)),
                    lambda i: F.coalesce(F.col("m")[i] / F.col("mentions"), F.lit(0.0)))).alias("features"))
    n_drugs = dense.count()
    model = KMeans(k=max(1, min(k, n_drugs)), seed=seed, featuresCol="features", predictionCol="cluster").fit(dense)
    names = drugs.groupBy("drug_id").agg(F.min("drug_name").alias("drug_name"), F.min("drug_class").alias("drug_class"))
    return (model.transform(dense).join(names, "drug_id", "left")
            .select("drug_id", "drug_name", "drug_class", F.col("cluster").cast("int"),
                    F.col("mentions").cast("bigint"), "top_symptoms"))


def event_volume_forecast(silver: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly report volume per drug class for the ``horizon`` months after the last event month.

    A least-squares line per class over all months since the first (gap
    months count 0), fitted from per-class sums in one aggregation, with an
    approximate 95% band from the residual spread. Forecasts are floored at 0.
    An event month after the report's arrival is a mistyped date and left out.
    """
    m = lenient_month_start(F.col("event_date"))
    if "received_at" in silver.columns:  # a day more, as it may be tomorrow already where the event happened
        m = F.when(F.coalesce(m <= F.date_add(utc_date(F.col("received_at")), 1), F.lit(True)), m)
    per = (silver.select("drug_class", m.alias("m")).where(F.col("m").isNotNull())
           .groupBy("drug_class", "m").agg(F.count(F.lit(1)).alias("y")))
    last = per.select(F.max("m")).scalar()
    start = per.select(F.min("m")).scalar()
    classes = per.select("drug_class").distinct()
    grid = classes.select("drug_class", F.explode(F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    counts = per.select(F.col("drug_class").alias("of_class"), F.col("m").alias("of_month"), "y")
    hist = (grid.join(counts, F.col("drug_class").eqNullSafe(F.col("of_class")) & (F.col("m") == F.col("of_month")), "left")
            .fillna(0, ["y"])
            .withColumn("t", F.months_between(F.col("m"), start).cast("double")))
    fit = hist.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(0.0)
    coef = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    resid = F.greatest(F.col("syy") - F.col("a") * F.col("sy") - F.col("b") * F.col("sty"), F.lit(0.0))
    coef = coef.withColumn("sigma", F.sqrt(resid / F.greatest(F.col("n") - 2, F.lit(1))))
    future = coef.select("drug_class", "a", "b", "sigma",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t_future = F.months_between(last, start) + F.col("h")
    yhat = F.col("a") + F.col("b") * t_future
    return future.select(
        "drug_class", month_of(F.add_months(last, F.col("h"))).alias("year_month"),
        F.greatest(yhat, F.lit(0.0)).alias("forecast_events"),
        F.greatest(yhat - 1.96 * F.col("sigma"), F.lit(0.0)).alias("lower_95"),
        (yhat + 1.96 * F.col("sigma")).alias("upper_95"))


def _penalised_odds(factors: np.ndarray, deaths: np.ndarray, reports: np.ndarray) -> np.ndarray:
    """Log-odds coefficients of 0/1 factors, with half their squared sum as penalty and a free intercept.

    Newton's method over grouped rows, halving a step for as long as it overshoots.
    """
    x = np.column_stack([np.ones(len(factors)), factors])
    penalty = np.r_[0.0, np.ones(factors.shape[1])]

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float(reports @ np.logaddexp(0, z) - deaths @ z + penalty @ beta**2 / 2)

    beta = np.zeros(x.shape[1])
    beta[0] = np.log(deaths.sum() / (reports.sum() - deaths.sum()))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (reports * chance - deaths) + penalty * beta
        curve = (x.T * (reports * chance * (1 - chance))) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-12:
            break
    return beta[1:]


def adjusted_death_odds(silver: DataFrame) -> DataFrame:
    """Odds ratio of a fatal report for each patient and drug factor, the others held equal.

    Reports are counted per combination of the six factors, so at most 64 rows
    reach the driver for the fit, however many reports there are.
    """
    factors = {"age_50_64": F.col("age").between(50, 64), "age_65_plus": F.col("age") >= 65,
               **{c: F.col(c) for c in ("has_diabetes", "has_hypertension", "has_kidney_disease", "black_box_warning")}}
    counted = (silver.select(*[F.coalesce(on.cast("int"), F.lit(0)).alias(name) for name, on in factors.items()],
                             (F.col("outcome") == "death").alias("fatal"))
               .groupBy(*factors).agg(F.count_if("fatal").alias("deaths"), F.count("*").alias("reports")).collect())
    table = np.array(counted, float).reshape(-1, len(factors) + 2)
    on, deaths, reports = table[:, :-2], table[:, -2], table[:, -1]
    odds: list[float | None] = [None] * len(factors)
    if 0 < deaths.sum() < reports.sum():
        odds = np.exp(_penalised_odds(on, deaths, reports)).tolist()
    rows = [(name, int(on[:, i] @ reports), int(on[:, i] @ deaths), odds[i]) for i, name in enumerate(factors)]
    return silver.sparkSession.createDataFrame(rows, "factor string, reports bigint, deaths bigint, odds_ratio double")
