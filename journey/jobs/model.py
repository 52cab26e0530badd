"""Model jobs: preparation, statistics, selection, forest training, scoring and evaluation.

A trained model is stored in the shared folder under a key of its input files and settings. ``random_forest_train``
always trains; the evaluation and scoring jobs read the stored model and train only if there is none for their input.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey import config as C
from journey.operators.cohort import label_scores, next_day_label
from journey.plans import model as M
from journey.plans import prep, stats
from journey.plans.customer_days import CustomerDayModel, customer_days
from journey.plans.rolling import RollingBehaviour
from journey.plans.scoring import ScoringRun
from journey.plans.select import LogitSelector, OnePassSelector
from journey.plans.training import TrainingRun, materialise
from journey.session import read_if_there, run_dir, shared_dir
from journey.sources.tables import TABLES, Sources

#: How the stored forest is trained, and which code made its features: to be raised when their meaning changes.
FOREST = C.ForestConfig()
FEATURE_VERSION = 2

#: The days after the training month, on which models are tried.
TEST_DAYS = dt.date(2023, 8, 1), dt.date(2023, 8, 10)

CHI_VARIABLES = ("star_level", "cust_type", "sex_code", "age_code", "access_channel_cnt")


def _model(spark: SparkSession, folder: str) -> M.ModelRun:
    return M.ModelRun(TrainingRun(Sources(spark, folder)), run_dir(spark, "model"))


def model_dir(spark: SparkSession, folder: str) -> str:
    """Where the model of these input files and settings is kept. A changed file or setting gives another place."""
    src = Sources(spark, folder)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([src.path(t) for t in TABLES])
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    key = repr((FEATURE_VERSION, tuple(state), C.TrainingConfig(), FOREST))
    return f"{shared_dir(spark)}/models/{hashlib.sha256(key.encode()).hexdigest()[:16]}"


def trained(spark: SparkSession, folder: str, again: bool = False) -> tuple[str, DataFrame]:
    """The stored model's folder and its hold-out predictions."""
    path = model_dir(spark, folder)
    found = None if again else read_if_there(spark, f"{path}/holdout")
    return path, M.ModelRun(TrainingRun(Sources(spark, folder)), path, FOREST).holdout_predictions() if found is None else found


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with the channel count 0-filled and the browsed price mean-filled."""
    return _model(spark, folder).imputed()


def standardise(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen numeric features standardised with population statistics, with the label."""
    return _model(spark, folder).standardised


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-first dummies of star level, customer type, sex and age band."""
    return _model(spark, folder).dummies()


def encoded_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The 54-column encoded training frame."""
    return _model(spark, folder).encoded_frame()


def correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of the standardised features, as (f1, f2, r) rows."""
    return stats.correlation(_model(spark, folder).standardised, prep.FEATURES)


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of each categorical attribute against the three-level flag."""
    rows = _model(spark, folder).rows.select(
        "executed_flag", "star_level", "cust_type", F.col("sex").alias("sex_code"), F.col("age_group").alias("age_code"),
        "access_channel_cnt",
    )
    return stats.chi_square(rows, CHI_VARIABLES)


def anova_f(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of each numeric feature between converted and unconverted orders."""
    m = _model(spark, folder)
    rows = prep.impute(m.rows, m.stats.price_mean)
    return stats.anova_f(rows, prep.FEATURES)


def _selector(spark: SparkSession, folder: str) -> LogitSelector:
    return LogitSelector(_model(spark, folder).standardised, prep.FEATURES)


def logit_aic(spark: SparkSession, folder: str) -> DataFrame:
    """AIC of the conversion logit on all fifteen standardised features."""
    sel = _selector(spark, folder)
    fit = sel.fit(prep.FEATURES)
    return spark.createDataFrame(
        [(sel.n_rows, len(prep.FEATURES) + 1, fit.log_likelihood, fit.aic)],
        "n_rows bigint, n_params int, log_likelihood double, aic double",
    )


def stepwise_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Forward selection by AIC."""
    return spark.createDataFrame(_selector(spark, folder).forward(), "step int, feature string, aic double")


def stepwise_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Backward elimination by AIC."""
    return spark.createDataFrame(_selector(spark, folder).backward(), "step int, feature string, aic double")


def stepwise_both(spark: SparkSession, folder: str) -> DataFrame:
    """Bidirectional stepwise selection by AIC."""
    steps, _ = _selector(spark, folder).both()
    return spark.createDataFrame(steps, "step int, action string, feature string, aic double")


def logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient table of the logit on the features kept by bidirectional selection."""
    sel = _selector(spark, folder)
    _, kept = sel.both()
    return spark.createDataFrame(
        sel.coefficients(kept), "term string, coef double, std_err double, z double, p_value double"
    )


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor of each standardised feature, no constant term."""
    return stats.vif(_model(spark, folder).standardised, prep.FEATURES)


def vif_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Features dropped one at a time while any VIF exceeds 10."""
    return stats.vif_prune(_model(spark, folder).standardised, prep.FEATURES)


def selected_feature_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The forest trained only on features that stepwise selection and pruning of collinear ones leave, and what became of all 51.

    Written beside the model: the correlations of all features and of the selected ones, the hold-out's AUC and
    confusion matrix, and the scores of the scoring table by the same features.
    """
    path = run_dir(spark, "selected_features")
    m = M.ModelRun(TrainingRun(Sources(spark, folder)), path, FOREST)
    every = (*prep.dummy_names(), *prep.NUMERIC_35)
    frame = materialise(prep.encoded(m.rows, m.stats, every, ("order_id", "y")).na.fill(0.0), "all_features")
    _, selected = OnePassSelector(frame, every).both()
    materialise(stats.correlation(frame, every), "correlation_of_all_features")
    materialise(stats.correlation(frame, selected), "correlation_of_selected_features")
    pruned = materialise(stats.vif_prune(frame, selected), "pruned_features")
    m.features = tuple(r.feature for r in pruned.where("dropped_step is null").collect())
    shares = spark.createDataFrame([], "feature string, importance double")
    if m.features:
        holdout = m.holdout_predictions()
        materialise(M.auc_score(holdout), "holdout_auc")
        materialise(M.confusion(holdout), "holdout_confusion")
        materialise(M.score_rows(spark, ScoringRun(m.run.src).model_inputs(), path), "scores_by_selected_features")
        shares = M.importances(spark, path).select("feature", "importance")
    names = spark.createDataFrame([(c,) for c in every], "feature string")
    return names.join(pruned, "feature", "left").join(shares, "feature", "left").select(
        "feature", F.col("vif").isNotNull().alias("selected"), F.col("dropped_step").alias("vif_step"), "vif", "importance"
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 80/20 split of the model rows by a seeded hash of the order id."""
    return M.holdout_split(_model(spark, folder).rows, "order_id", 42)


def random_forest_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train, store and reload the forest; predict the hold-out part."""
    return trained(spark, folder, again=True)[1]


def importances(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of the stored forest."""
    return M.importances(spark, trained(spark, folder)[0])


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return trained(spark, folder)[1]


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Two-by-two confusion matrix of the hold-out predictions."""
    return M.confusion(_holdout(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support on the hold-out."""
    return M.classification_report(spark, M.confusion(_holdout(spark, folder)))


def auc_hard(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from hard hold-out predictions."""
    return M.auc_hard(spark, M.confusion(_holdout(spark, folder)))


def auc_score(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the hold-out probabilities."""
    return M.auc_score(_holdout(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the hold-out at thresholds 0.05 .. 0.95."""
    return M.threshold_sweep(_holdout(spark, folder))


def _scores(spark: SparkSession, folder: str, cfg: C.ScoringConfig = C.ScoringConfig()):
    """The scoring run of one day, and its scores by the stored model."""
    scoring = ScoringRun(Sources(spark, folder), cfg)
    return scoring, M.score_rows(spark, scoring.model_inputs(), trained(spark, folder)[0])


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the scoring table, written partitioned by scoring day and read back."""
    cfg = C.ScoringConfig()
    _, scores = _scores(spark, folder, cfg)
    out = run_dir(spark, "scores")
    write_scores(scores, cfg, out)
    return spark.read.parquet(out).where(F.col("score_date") == F.lit(cfg.score_date)).drop("score_date")


def write_scores(scores: DataFrame, cfg: C.ScoringConfig, path: str) -> None:
    """Write one scoring day; a rerun of the day replaces that day's partition only."""
    scores.write.mode("overwrite").parquet(f"{path}/score_date={cfg.score_date}")


def next_day_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-time evaluation: scores of the score day against that day's conversions."""
    scoring, scores = _scores(spark, folder)
    joined = scores.join(scoring.labels().withColumnRenamed("cust_executed_flag", "y"), "cust_id")
    return M.evaluation_summary(spark, M.confusion(joined))


def daily_scoring_run(spark: SparkSession, folder: str, run_date: dt.date | None = None, out: str | None = None) -> DataFrame:
    """The job of one day: score the customers active the day before, and label the scores of the previous run.

    ``run_date`` defaults to the scoring day of ``ScoringConfig``, ``out`` to a folder that lasts between runs. Scores are
    stored by run date, and a rerun replaces its own date only. Returns this run's scores, whose labels are still
    unknown, and the previous run's with what happened on their day. Orders come from the newest snapshot.
    """
    src = Sources(spark, folder)
    newest = src.tour_orders.agg(F.max("dt")).first()[0]
    cfg = C.ScoringConfig(score_date=run_date or C.ScoringConfig().score_date, snapshot=newest, as_known_then=True)
    out = out or f"{shared_dir(spark)}/daily_scores/{model_dir(spark, folder).rpartition('/')[2]}"
    write_scores(_scores(spark, folder, cfg)[1], cfg, out)
    stored = spark.read.parquet(out)
    before = stored.where(F.col("score_date") < F.lit(cfg.score_date)).agg(F.max("score_date")).first()[0]
    now = stored.where(F.col("score_date") == F.lit(cfg.score_date))
    if before is None:
        return now.withColumns({"cust_executed_flag": F.lit(None).cast("int"), "executed_count": F.lit(None).cast("long")})
    past = stored.where(F.col("score_date") == F.lit(before))
    labels = next_day_label(src, past, C.ScoringConfig(score_date=before, snapshot=newest))
    return now.unionByName(past.join(labels, "cust_id"), allowMissingColumns=True)


def scoring_backtest(
    spark: SparkSession, folder: str, first: dt.date = TEST_DAYS[0], last: dt.date = TEST_DAYS[1], out: str | None = None
) -> DataFrame:
    """The daily scoring job for every day from ``first`` to ``last``, with what the customers did on that day.

    All days are built in one pass. Each uses only what was known before it, and the one stored model, so a day's rows don't
    depend on which other days run. Scores are stored by run date in ``out``, by default a new folder. The confusion matrix and the area under
    the ROC curve of each date are written as a table.
    """
    src, out = Sources(spark, folder), out or run_dir(spark, "backtest")
    newest = src.tour_orders.agg(F.max("dt")).first()[0]
    days = customer_days(spark, src, first, last, newest)
    scores = M.score_rows(spark, days, trained(spark, folder)[0], ("run_date", "cust_id"))
    write_by_day(scores, out, "score_date")
    stored = spark.read.parquet(out).where(F.col("score_date").between(F.lit(first), F.lit(last)))
    found = materialise(label_scores(src, stored, first, last, newest).withColumnRenamed("score_date", "run_date"), "labelled_scores")
    materialise(M.daily_evaluation(found.withColumnRenamed("cust_executed_flag", "y"), "run_date"), "backtest_report")
    return found.select("run_date", "cust_id", "probability", "prediction", "cust_executed_flag", "executed_count")


def write_by_day(rows: DataFrame, path: str, name: str = "run_date") -> DataFrame:
    """Writes rows by their run date, replacing only the dates that they hold, and reads all back."""
    rows = rows.withColumnRenamed("run_date", name).repartition(name)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path)
    return rows.sparkSession.read.parquet(path)


def labelled_days(spark: SparkSession, src: Sources, first: dt.date, last: dt.date, snapshot: str) -> DataFrame:
    """The customer-days of these run dates with their inputs and whether the customer bought on that day."""
    days = customer_days(spark, src, first, last, snapshot).withColumnRenamed("run_date", "score_date")
    found = label_scores(src, days, first, last, snapshot).drop("executed_count").withColumnRenamed("score_date", "run_date")
    return write_by_day(found, run_dir(spark, "customer_days"))


def customer_day_model(spark: SparkSession, folder: str) -> DataFrame:
    """The next-day model trained on July's customer-days, compared per August day with the model trained on orders.

    Scoring asks who buys tomorrow among all active customers. The order-trained model has only seen customers who
    ordered; this one learns from the customers that it will score. It uses the July order snapshot, so nothing
    later trains it. The model, its training table and its scores by run date are written.
    """
    src, (first, last) = Sources(spark, folder), TEST_DAYS
    july = C.TrainingConfig()
    newest = src.tour_orders.agg(F.max("dt")).first()[0]
    learned = CustomerDayModel(run_dir(spark, "customer_day_model"))
    learned.train(labelled_days(spark, src, july.order_start, july.activity_end, july.snapshot))
    days, keys = labelled_days(spark, src, first, last, newest), ["run_date", "cust_id"]
    labels = days.select(*keys, F.col("cust_executed_flag").alias("y"))
    inputs = days.drop("cust_executed_flag")
    scores = {"auc_customer_days": learned.score(inputs), "auc_orders": M.score_rows(spark, inputs, trained(spark, folder)[0], tuple(keys))}
    found = labels.groupBy("run_date").agg(F.count("*").alias("customers"), F.sum("y").cast("long").alias("buyers"))
    for name, rows in scores.items():
        stored = write_by_day(rows, run_dir(spark, name))
        found = found.join(M.daily_evaluation(stored.join(labels, keys), "run_date").select("run_date", F.col("auc").alias(name)), "run_date")
    return found


def rolling_behaviour(spark: SparkSession, folder: str, first: dt.date = dt.date(2023, 6, 16), last: dt.date = TEST_DAYS[1]) -> DataFrame:
    """Browsing and contacts in the fifteen days before each run date, for the customers active the day before."""
    behaviour, july = RollingBehaviour(spark, run_dir(spark, "rolling_behaviour")), C.TrainingConfig()
    start = first - dt.timedelta(days=behaviour.lookback)
    behaviour.update(Sources(spark, folder), start, last - dt.timedelta(days=1), last, july.snapshot, july.call_order_start, first)
    return behaviour.results()


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per model input, how differently it is distributed among scored customers and training orders."""
    m, scored = _model(spark, folder), ScoringRun(Sources(spark, folder)).model_inputs()
    plain = lambda rows: prep.one_hot(prep.impute(rows, m.stats.price_mean), keep=prep.FEATURES)
    return stats.drift(plain(m.rows), plain(prep.coded_categories(scored, star_col="cust_level")), list(m.features))
