"""Model frame, hold-out split, random forest training, storage, scoring and evaluation.

The split is exact and reproducible: rows are ordered by a seeded 64-bit hash of the key; the hash
space is cut into 65,536 buckets whose counts (a bounded table) locate the bucket that holds the
20 % boundary, and only that bucket is ordered to place the last held-out row. No step ranks the
whole frame in one task.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey import config as C
from journey.functions.columns import count_if
from journey.plans import prep
from journey.plans.training import TrainingRun, decision_days, materialise
from journey.session import run_dir
from journey.sources.tables import joined_by_key

BUCKET_BITS = 16

#: What the forest learns from.
MODEL_FEATURES = (*prep.FEATURES, *prep.dummy_names())


def model_rows(run: TrainingRun) -> DataFrame:
    """Orders of customers who are not staff, distributors or scalpers, with every model input."""
    prof = run.profile.where(
        (F.col("is_inside_staff") == 0) & (F.col("is_distribution") == 0) & (F.col("is_scalper") == 0)
    ).select("cust_id", "cust_type", "sex", "age_group", "access_channel_cnt")
    hist = run.history.select("order_id", "executed_orders_count", "complaint_orders_count")
    br = run.browse.drop("cust_id", "order_date", "browsing_flag")
    co = run.contact.drop("cust_id", "executed_date", "executed_flag", "order_date", "comm_flag")
    decided = decision_days(F.col("order_date"), F.col("first_operate_date"), F.col("first_create_time"))
    rows = (
        run.base.select("cust_id", "order_id", "executed_flag", "star_level", "order_date")
        .join(prof, "cust_id")
        .join(hist, "order_id", "left")
        .join(br, "order_id", "left")
        .join(co, "order_id", "left")
        .withColumn("decision_time", decided)
        .drop("order_date", "first_operate_date", "first_create_time")
        .withColumn("y", F.when(F.col("executed_flag") == 1, 1).otherwise(0))
    )
    return prep.coded_categories(rows)


def split_hash(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def holdout_split(frame: DataFrame, key: str = "order_id", seed: int = 42, share: float = 0.2) -> DataFrame:
    """(key, in_test): exactly round(share * n) rows held out (at least one row on each side)."""
    h = split_hash(key, seed)
    rows = frame.select(F.col(key), h.alias("h")).withColumn("bucket", F.shiftrightunsigned("h", 64 - BUCKET_BITS))
    counts = sorted((r["bucket"], r["count"]) for r in rows.groupBy("bucket").count().collect())
    n = sum(c for _, c in counts)
    target = min(max(round(share * n), 1), max(n - 1, 1)) if n > 1 else 0
    before = 0
    cut_bucket, within = -1, 0
    for b, c in counts:
        if before + c >= target:
            cut_bucket, within = b, target - before
            break
        before += c
    if target == 0:
        return rows.select(key, F.lit(False).alias("in_test"))
    last = (
        rows.where(F.col("bucket") == cut_bucket)
        .orderBy("h", key)
        .select("h", key)
        .offset(within - 1)
        .limit(1)
        .first()
    )
    h_edge, key_edge = F.lit(last["h"]).cast("bigint"), F.lit(last[key])
    before_edge = (F.col("h") < h_edge) | ((F.col("h") == h_edge) & (F.col(key) <= key_edge))
    in_test = (F.col("bucket") < cut_bucket) | ((F.col("bucket") == cut_bucket) & before_edge)
    return rows.select(key, in_test.alias("in_test"))


class ModelRun:
    """Preparation, split, forest, storage and evaluation on the training month of ``run``."""

    def __init__(self, run: TrainingRun, model_dir: str, forest: C.ForestConfig = C.ForestConfig(), features: tuple[str, ...] = MODEL_FEATURES):
        self.run = run
        self.model_dir = model_dir.rstrip("/")
        self.forest = forest
        self.features = features

    @cached_property
    def rows(self) -> DataFrame:
        return materialise(model_rows(self.run), "model_rows")

    @cached_property
    def stats(self) -> prep.PrepStats:
        return prep.fit_prep(self.rows, prep.NUMERIC_35)

    def imputed(self) -> DataFrame:
        return prep.impute(self.rows, self.stats.price_mean).select("order_id", "access_channel_cnt", "lowest_price_avg")

    @cached_property
    def standardised(self) -> DataFrame:
        return prep.standardise(self.rows, self.stats, prep.FEATURES, keep=("order_id", "y"))

    def dummies(self) -> DataFrame:
        return prep.one_hot(self.rows, prep.LEVELS, keep=("order_id",))

    def encoded_frame(self) -> DataFrame:
        """Keys, label, 16 dummies and 35 standardised numeric features (54 columns)."""
        return prep.encoded(self.rows, self.stats, (*prep.dummy_names(), *prep.NUMERIC_35), ("cust_id", "order_id", "y"))

    @cached_property
    def frame(self) -> DataFrame:
        """The model's features per model row, with the split flag."""
        split = holdout_split(self.rows, "order_id", self.forest.seed)
        rows = prep.encoded(self.rows, self.stats, self.features, ("order_id", "y"))
        return materialise(rows.join(split, "order_id"), "model_frame")

    def train(self) -> None:
        """Fit the forest on the training part and store it with its metadata.

        Trees grow with the rows and pass through Spark's driver. So the more rows there are, the fewer trees are fitted
        at once; each group of trees is stored before the next is fitted. At most about ``most_training_rows`` rows are used, chosen
        by a hash of their order id.
        """
        spark = self.frame.sparkSession
        # Every tree level is one pass over the rows: spread them over all cores first.
        train = self.frame.where(~F.col("in_test")).repartition(spark.sparkContext.defaultParallelism, "order_id")
        n_train = train.count()
        if n_train > self.forest.most_training_rows:
            share = int(self.forest.most_training_rows / n_train * 2**31)
            train = train.where(F.pmod(F.xxhash64("order_id", F.lit("train")), F.lit(2**31)) < share)
        groups = tree_groups(self.forest, min(n_train, self.forest.most_training_rows))
        for i, trees in enumerate(groups):
            forest = RandomForestClassifier(
                labelCol="y",
                featuresCol="features",
                numTrees=trees,
                maxDepth=self.forest.max_depth,
                # Far apart, as Spark adds the number of each partition.
                seed=self.forest.seed + 1_000_003 * i,
                featureSubsetStrategy="sqrt",
                subsamplingRate=1.0,
                bootstrap=True,
                # Deep trees: larger node groups per pass and cached node ids cut the passes per level.
                maxMemoryInMB=self.forest.node_memory_mb,
                cacheNodeIds=True,
                checkpointInterval=10,
            )
            pipeline = Pipeline(stages=[VectorAssembler(inputCols=list(self.features), outputCol="features"), forest])
            pipeline.fit(train).write().overwrite().save(trees_path(self.model_dir, i))
        meta = {
            "features": self.features,
            "training_rows": n_train,
            "forest": asdict(self.forest),
            "tree_groups": groups,
            "prep": json.loads(self.stats.to_json()),
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{self.model_dir}/meta"
        )

    def holdout_predictions(self) -> DataFrame:
        """order_id, y, probability of class 1, prediction at 0.5, from the reloaded model.

        They are written last, beside the model, and so also say that the model is complete.
        """
        self.train()
        test, path = self.frame.where(F.col("in_test")), f"{self.model_dir}/holdout"
        forest_scores(test, self.model_dir, ["order_id", "y"]).write.mode("overwrite").parquet(path)
        return test.sparkSession.read.parquet(path)


def tree_groups(forest: C.ForestConfig, rows: int) -> list[int]:
    """How many trees each fit on this many rows grows, as evenly as possible."""
    at_once = max(1, min(forest.trees, forest.tree_rows_at_once // max(rows, 1)))
    fits = -(-forest.trees // at_once)
    return [forest.trees // fits + (i < forest.trees % fits) for i in range(fits)]


def trees_path(model_dir: str, group: int) -> str:
    return f"{model_dir.rstrip('/')}/model/{group}"


def decided(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    return rows.withColumn("prediction", F.when(F.col("probability") >= threshold, 1).otherwise(0))


def predict(model: PipelineModel, frame: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    prob = vector_to_array(F.col("probability"))[1]
    return decided(model.transform(frame).select(*keep, prob.alias("probability")), threshold)


def forest_scores(frame: DataFrame, model_dir: str, keep: list[str]) -> DataFrame:
    """The rows scored by a stored forest: the mean over all its trees.

    Only one group of trees is in memory at a time. Its scores are written before the next group is loaded.
    """
    spark = frame.sparkSession
    groups = load_meta(spark, model_dir)["tree_groups"]
    if len(groups) == 1:
        return predict(PipelineModel.load(trees_path(model_dir, 0)), frame, keep)
    # Keys may repeat, so each row gets a number of its own.
    rows = materialise(frame.withColumn("row_number", F.monotonically_increasing_id()), "rows_to_score")
    path = run_dir(spark, "scores_by_trees")
    for i, trees in enumerate(groups):
        scores = predict(PipelineModel.load(trees_path(model_dir, i)), rows, ["row_number"])
        share = F.col("probability") * F.lit(trees / sum(groups))
        scores.select("row_number", share.alias("share")).write.mode("append").parquet(path)
    total = spark.read.parquet(path).groupBy("row_number").agg(F.sum("share").alias("probability"))
    return decided(rows.select("row_number", *keep).join(joined_by_key(total), "row_number").select(*keep, F.least("probability", F.lit(1.0)).alias("probability")))


def load_meta(spark: SparkSession, model_dir: str) -> dict:
    return json.loads(spark.read.text(f"{model_dir.rstrip('/')}/meta").first()[0])


def importances(spark: SparkSession, model_dir: str) -> DataFrame:
    """Feature importances of the stored forest, largest first (ties by feature order)."""
    meta = load_meta(spark, model_dir)
    names, groups = meta["features"], meta["tree_groups"]
    by_group = (PipelineModel.load(trees_path(model_dir, i)).stages[-1].featureImportances.toArray() * n for i, n in enumerate(groups))
    imp = sum(by_group) / sum(groups)
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], float(imp[i]), rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def score_rows(spark: SparkSession, scoring_mart: DataFrame, model_dir: str, keep: tuple[str, ...] = ("cust_id",)) -> DataFrame:
    """Prepare scoring rows with the stored features, statistics and levels and apply the stored model."""
    meta = load_meta(spark, model_dir)
    stats = prep.PrepStats(**meta["prep"])
    rows = prep.coded_categories(scoring_mart, star_col="cust_level")
    return forest_scores(prep.encoded(rows, stats, meta["features"], keep), model_dir, list(keep))


def confusion(pred: DataFrame, label: str = "y", predicted: str = "prediction") -> DataFrame:
    """All four (actual, predicted) cells with their counts, zero where none."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = pred.agg(
        *[F.sum(F.when((F.col(label) == a) & (F.col(predicted) == p), 1).otherwise(0)).alias(f"c{a}{p}") for a, p in cells]
    )
    entries = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.coalesce(F.col(f"c{a}{p}"), F.lit(0)).cast("bigint").alias("n")) for a, p in cells]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _cells(conf: DataFrame) -> dict[tuple[int, int], int]:
    return {(r["actual"], r["predicted"]): r["n"] for r in conf.collect()}


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def classification_report(spark: SparkSession, conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    c = _cells(conf)
    tn, fp, fn, tp = c.get((0, 0), 0), c.get((0, 1), 0), c.get((1, 0), 0), c.get((1, 1), 0)
    total = tn + fp + fn + tp
    per = {}
    for lbl, (t, f_pos, f_neg) in {"0": (tn, fn, fp), "1": (tp, fp, fn)}.items():
        p = _div(t, t + f_pos)
        r = _div(t, t + f_neg)
        per[lbl] = (p, r, _div(2 * p * r, p + r), t + f_neg)
    rows = [(k, *v) for k, v in per.items()]
    rows.append(("macro avg", *[sum(per[k][i] for k in per) / 2 for i in range(3)], total))
    rows.append(("weighted avg", *[_div(sum(per[k][i] * per[k][3] for k in per), total) for i in range(3)], total))
    acc = _div(tn + tp, total)
    rows.append(("accuracy", acc, acc, acc, total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")


def auc_hard(spark: SparkSession, conf: DataFrame) -> DataFrame:
    """(TPR + TNR) / 2 from hard predictions, rounded half away from zero to 4 decimals."""
    c = _cells(conf)
    tn, fp, fn, tp = c.get((0, 0), 0), c.get((0, 1), 0), c.get((1, 0), 0), c.get((1, 1), 0)
    tpr, tnr = _div(tp, tp + fn), _div(tn, tn + fp)
    df = spark.createDataFrame([(tpr, tnr)], "tpr double, tnr double")
    return df.withColumn("auc_hard", F.round((F.col("tpr") + F.col("tnr")) / 2, 4))


def auc_score(pred: DataFrame, label: str = "y", score: str = "probability") -> DataFrame:
    """ROC AUC of the scores (ties count one half), with the class sizes; null if a class is absent."""
    spark = pred.sparkSession
    counts = pred.agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("n_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n_neg"),
    ).first()
    n_pos, n_neg = int(counts["n_pos"] or 0), int(counts["n_neg"] or 0)
    auc = None
    if n_pos and n_neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(pred.select(F.col(score).cast("double"), F.col(label).cast("double"))))
    return spark.createDataFrame([(auc, n_pos, n_neg)], "auc double, n_pos bigint, n_neg bigint")


def daily_evaluation(pred: DataFrame, day: str, label: str = "y", score: str = "probability") -> DataFrame:
    """Per day: the four cells of the confusion matrix and the ROC AUC, null if a class is absent.

    The AUC is the share of (positive, negative) pairs that the scores put in order, ties counting half. Rows are counted
    per distinct score first.
    """
    hit, real = F.col("prediction") == 1, F.col(label) == 1
    by_score = pred.groupBy(day, score).agg(
        count_if(real).alias("pos"), count_if(~real).alias("neg"), count_if(hit & real).alias("tp"), count_if(hit & ~real).alias("fp")
    )
    below = F.sum("neg").over(Window.partitionBy(day).orderBy(score)) - F.col("neg") / 2
    days = by_score.withColumn("ordered", F.col("pos") * below).groupBy(day).agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "tp", "fp", "ordered")])
    cells = {"fn": F.col("pos") - F.col("tp"), "tn": F.col("neg") - F.col("fp")}
    auc = F.try_divide("ordered", F.col("pos") * F.col("neg"))
    return days.withColumns(cells).select(day, "tn", "fp", "fn", "tp", auc.alias("auc"))


def threshold_sweep(pred: DataFrame, steps: int = 20, label: str = "y", score: str = "probability") -> DataFrame:
    """Counts, precision and recall at thresholds k/steps for k = 1..steps-1, in one pass."""
    ts = [k / steps for k in range(1, steps)]
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(ts):
        hit = F.col(score) >= F.lit(t)
        aggs += [
            F.sum(F.when(hit & y, 1).otherwise(0)).alias(f"tp{i}"),
            F.sum(F.when(hit & ~y, 1).otherwise(0)).alias(f"fp{i}"),
            F.sum(F.when(~hit & y, 1).otherwise(0)).alias(f"fn{i}"),
            F.sum(F.when(~hit & ~y, 1).otherwise(0)).alias(f"tn{i}"),
        ]
    entries = [
        F.struct(
            F.lit(t).alias("threshold"),
            *[F.coalesce(F.col(f"{m}{i}"), F.lit(0)).cast("bigint").alias(m) for m in ("tp", "fp", "fn", "tn")],
        )
        for i, t in enumerate(ts)
    ]
    long = pred.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.withColumn("precision", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    )


def evaluation_summary(spark: SparkSession, conf: DataFrame) -> DataFrame:
    """One row: the four cells, accuracy, precision and recall of class 1, F1 and hard-label AUC."""
    c = _cells(conf)
    tn, fp, fn, tp = c.get((0, 0), 0), c.get((0, 1), 0), c.get((1, 0), 0), c.get((1, 1), 0)
    total = tn + fp + fn + tp
    p, r = _div(tp, tp + fp), _div(tp, tp + fn)
    row = (tn, fp, fn, tp, total, _div(tn + tp, total), p, r, _div(2 * p * r, p + r), round((r + _div(tn, tn + fp)) / 2 + 0.0, 4))
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("tn", "fp", "fn", "tp", "rows")]
        + [T.StructField(n, T.DoubleType()) for n in ("accuracy", "precision", "recall", "f1", "auc_hard")]
    )
    return spark.createDataFrame([row], schema)
