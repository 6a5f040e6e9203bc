"""Boosted-tree classification: split, encode, fit, assign classes, score, evaluate and save.

MLlib's GBTClassifier is binary, so a label with more than two classes gets one
binary model per class on the same cached training rows, and the class
probabilities are normalised across them. Categorical features are indexed
(unseen values and nulls get their own index), numeric nulls get a sentinel far
below any value, so missing features never fail a row. Scoring is a Spark ML
``transform`` plus column expressions; nothing leaves the JVM except the
optional per-row explanations.

Trees look at numbers only through some thirty limits. Of a large table, rows that
are alike within these limits are therefore learned from as one weighted row, so
that the many passes of the fit grow with the kinds of rows and not with the rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventml.functions import draws
from eventml.functions.schema import col
from eventml.session import path_exists

MISSING = -1.0e9
# Bumped whenever the way features are built or models are fitted changes, so saved models are refitted.
MODEL_FORMAT = 5
# A label with more values than this is an id or a measurement, not a class.
MAX_CLASSES = 30
# Stands for every value of a field that is not among the ones it names.
OTHER = "<other>"
# Training rows from which on alike ones are folded; fewer are learned from one by one.
FOLD_FROM = 50_000
# Of a kind with more than ``PART_ROWS`` rows these are folded into up to ``FOLD_PARTS`` parts, so that a tree that leaves out a
# share of the rows doesn't leave out all of a common kind.
PART_ROWS = 100
FOLD_PARTS = 10
# Rows that one task looks at for each level of a tree, about.
TASK_ROWS = 20_000


@dataclass
class Feature:
    path: str
    kind: str  # "numeric", "boolean", "categorical", or "contains": whether an array holds one of ``values``
    values: list[str] | None = None  # the categories told apart (all where None); the others count as one
    limits: list[float] | None = None  # rising; numbers between two of them count as one (all are told apart where None)


@dataclass
class JobSpec:
    """What a classification job learns: label, features, split and boosting parameters."""
    name: str
    label: str
    features: list[Feature]
    objective: str = "maximize_minimum_recall"
    training_percent: int = 80
    validation_percent: int = 20
    seed: int = 7
    max_iter: int = 60
    max_depth: int = 4
    step_size: float = 0.1
    subsampling_rate: float = 0.9
    validation_tol: float = 1e-5
    weight_grid: list[float] = field(default_factory=lambda: [2 ** (j / 2) for j in range(-6, 7)])

    def fingerprint(self, inputs: Sequence[str]) -> str:
        payload = json.dumps({"spec": asdict(self), "format": MODEL_FORMAT,
                              "inputs": [_input_identity(p) for p in inputs]}, sort_keys=True)
        return hashlib.sha1(payload.encode()).hexdigest()[:16]


def _input_identity(path: str) -> str:
    """A path with its files' count, total size and latest change, from whatever store holds it."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return path
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return path
    summary = fs.getContentSummary(p)
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


# ---------------------------------------------------------------- preparation

def value_set(values: Column) -> Column:
    """An array as one category: its distinct values in order, so neither repeats nor order matter and none is lost."""
    return F.to_json(F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull()))))


def _leaf_types(schema: T.StructType, prefix: str = ""):
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            yield from _leaf_types(f.dataType, prefix + f.name + ".")
        else:
            yield prefix + f.name, f.dataType


def training_side(label: Column, spec: JobSpec) -> Column:
    """Whether a document may be learned from: it has a label and the draw of its ``row_id`` falls below the share."""
    drawn = draws.uniform(spec.seed, "split", F.col("row_id")) < F.lit(spec.training_percent / 100.0)
    return label.isNotNull() & drawn


def _raw_feature(f: Feature, types: dict[str, T.DataType]) -> Column:
    """A feature as stored; fields that the documents lack are null."""
    cast = {"categorical": "string", "boolean": "boolean", "contains": "boolean"}.get(f.kind, "double")
    if f.path not in types or f.kind == "contains" and not f.values:
        return F.lit(None).cast(cast)
    c = col(f.path)
    if f.kind == "contains":
        return F.arrays_overlap(c.cast("array<string>"), F.array(*[F.lit(v) for v in f.values]))
    if isinstance(types[f.path], T.ArrayType):
        c = value_set(c.cast("array<string>"))
    if f.values is not None:
        c = F.when(c.cast("string").isin(f.values), c.cast("string")).when(c.isNotNull(), F.lit(OTHER))
    return c.cast(cast)


def prepare(df: DataFrame, spec: JobSpec, keys: Sequence[str] = ("source", "row_id"), carry: bool = False) -> DataFrame:
    """(keys, label y, split flags, raw features f0..fn), one row per document.

    With ``carry`` the whole document travels along as ``doc``, so that results can be written beside it.
    """
    types = dict(_leaf_types(df.schema))
    feats = [_raw_feature(f, types).alias(f"f{i}") for i, f in enumerate(spec.features)]
    label = col(spec.label).cast("string") if spec.label in types else F.lit(None).cast("string")
    # the table name travels as ``_source`` so it cannot clash with a ``source`` event field
    key_cols = [F.col("_source").alias(k) if k == "source" and "_source" in df.columns else F.col(k) for k in keys]
    whole = [F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")] if carry else []
    out = df.select(*key_cols, label.alias("y"), *feats, *whole)
    v = draws.uniform(spec.seed, "validation", F.col("row_id"))
    return out.withColumn("is_training", training_side(F.col("y"), spec)).withColumn(
        "is_validation", F.col("is_training") & (v < F.lit(spec.validation_percent / 100.0)))


def _place(number: Column, limits: Sequence[float], start: int = 0) -> Column:
    """How many of the rising limits lie below a number, found by halving."""
    if not limits:
        return F.lit(float(start))
    half = len(limits) // 2
    return F.when(number <= F.lit(limits[half]), _place(number, limits[:half], start)).otherwise(
        _place(number, limits[half + 1:], start + half + 1))


def _numeric_inputs(spec: JobSpec) -> list[Column]:
    out = []
    for i, f in enumerate(spec.features):
        c = F.col(f"f{i}")
        if f.kind in ("boolean", "contains"):
            out.append(F.when(c.isNull(), F.lit(MISSING)).when(c, F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"n{i}"))
        elif f.kind == "numeric":
            out.append(F.coalesce(c if f.limits is None else _place(c, f.limits), F.lit(MISSING)).alias(f"n{i}"))
    return out


def encoder_pipeline(spec: JobSpec) -> Pipeline:
    texts = [i for i, f in enumerate(spec.features) if f.kind == "categorical"]
    inputs = [f"x{i}" if i in texts else f"n{i}" for i in range(len(spec.features))]
    indexer = StringIndexer(inputCols=[f"f{i}" for i in texts], outputCols=[f"x{i}" for i in texts],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    return Pipeline(stages=([indexer] if texts else []) + [
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")])


def with_numeric(df: DataFrame, spec: JobSpec) -> DataFrame:
    return df.select("*", *_numeric_inputs(spec))


# ---------------------------------------------------------------- model

@dataclass
class TrainedModel:
    spec: JobSpec
    classes: list[str]
    encoder: PipelineModel
    models: list[GBTClassificationModel]   # one per class (multi-class) or one (binary)
    weights: list[float]
    path: str | None = None
    trained_at: str | None = None

    @property
    def binary(self) -> bool:
        return len(self.classes) == 2

    def stats(self) -> list[dict]:
        out = []
        names = [self.classes[1]] if self.binary else self.classes
        for name, m in zip(names, self.models):
            out.append({"model": self.spec.name, "class_name": name, "num_trees": int(m.getNumTrees),
                        "max_depth": int(m.getMaxDepth()), "step_size": float(m.getStepSize()),
                        "subsampling_rate": float(m.getSubsamplingRate()), "max_iter": int(m.getMaxIter()),
                        "max_bins": int(m.getMaxBins()), "objective": self.spec.objective,
                        "trained_at": self.trained_at, "path": self.path})
        return out


def _max_categories(encoder: PipelineModel) -> int:
    return max((len(labels) + 1 for stage in encoder.stages[:-1] for labels in stage.labelsArray), default=2)


def _with_limits(train: DataFrame, spec: JobSpec, max_bins: int) -> JobSpec:
    """The job with limits for its numeric features, about as many rows between any two, as many as the trees can use."""
    numeric = [i for i, f in enumerate(spec.features) if f.kind == "numeric"]
    if not numeric:
        return spec
    shares = [j / (max_bins - 1) for j in range(1, max_bins - 1)]  # one place is left for missing values
    found = train.agg(*[F.percentile_approx(f"f{i}", shares, 10_000).alias(f"f{i}") for i in numeric]).first()
    return replace(spec, features=[replace(f, limits=sorted(set(found[f"f{i}"] or []))) if i in numeric else f
                                   for i, f in enumerate(spec.features)])


def _counted(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal in all ``columns`` as one row, or a few if they are many, with their number as ``weight``."""
    kinds = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    parts = F.least(F.lit(FOLD_PARTS), F.ceil(F.col("weight") / PART_ROWS)).cast("int")
    whole = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.floor((F.col("weight") + i) / parts).cast("double"))
    return kinds.select(*columns, F.explode(whole).alias("weight"))


def _folded(train: DataFrame, spec: JobSpec) -> DataFrame:
    """Training rows that no tree can tell apart as one row, or a few if they are many, with their number as ``weight``."""
    inputs = [f"f{i}" if f.kind == "categorical" else f"n{i}" for i, f in enumerate(spec.features)]
    return _counted(with_numeric(train, spec), ["y", "is_validation", *inputs])


def alike_as_one(train: DataFrame, spec: JobSpec, keys: Sequence[str]) -> DataFrame:
    """Prepared rows for many fits of one job: those alike in label, ``keys`` and features are one row with a ``weight``.

    Numbers are replaced by their places among limits that hold for all these rows, so ``spec`` stays as it is.
    """
    max_bins = max(32, _max_categories(encoder_pipeline(spec).fit(with_numeric(train, spec))) + 1)
    features = [F.col(f"f{i}") if f.limits is None else F.when(F.col(f"f{i}").isNotNull(), _place(F.col(f"f{i}"), f.limits))
                for i, f in enumerate(_with_limits(train, spec, max_bins).features)]
    names = [f"f{i}" for i in range(len(features))]
    return _counted(train.select("y", *keys, *[c.alias(n) for c, n in zip(features, names)]), ["y", *keys, *names])


def fit(prepared: DataFrame, spec: JobSpec, fold_from: int = FOLD_FROM) -> TrainedModel:
    """Fit encoders and boosted trees on training rows; pick class weights on validation rows.

    Where ``prepared`` has a ``weight``, each row stands for so many and is learned from as it is.
    """
    train = with_numeric(prepared.where(F.col("is_training")), spec).persist()
    classes = sorted(r["y"] for r in train.select("y").distinct().limit(MAX_CLASSES + 1).collect())
    if not 2 <= len(classes) <= MAX_CLASSES:
        raise ValueError(f"label {spec.label} needs 2 to {MAX_CLASSES} classes in the training rows")
    encoder = encoder_pipeline(spec).fit(train)
    max_bins = max(32, _max_categories(encoder) + 1)
    targets = [classes[1]] if len(classes) == 2 else classes
    # early stopping needs validation rows on both sides of the split
    flags = train.agg(F.count_if(F.col("is_validation")).alias("v"), F.count_if(~F.col("is_validation")).alias("f"))
    flags = flags.collect()[0]
    stop_early = flags["v"] > 0 and flags["f"] > 0
    weighted = "weight" in train.columns
    rows, n = train if weighted else train.withColumn("weight", F.lit(1.0)), flags["v"] + flags["f"]
    if n >= fold_from and not weighted:
        raw = train.drop(*[c for c in train.columns if c.startswith("n") and c[1:].isdigit()])
        spec = _with_limits(raw, spec, max_bins)
        rows = _folded(raw, spec).persist()
        n = rows.count()
    # each level of each tree is a job of its own: more tasks than cores only cost time, and what they report grows with their square
    tasks = min(prepared.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
    encoded = encoder.transform(rows).coalesce(max(tasks, 1)).persist()

    def fit_one(c):
        known = encoded.withColumn("target", (F.col("y") == c).cast("double"))
        if not stop_early:
            known = known.withColumn("is_validation", F.lit(False))
        gbt = GBTClassifier(labelCol="target", featuresCol="features", weightCol="weight", maxIter=spec.max_iter, maxDepth=spec.max_depth,
                            stepSize=spec.step_size, subsamplingRate=spec.subsampling_rate, maxBins=max_bins,
                            seed=spec.seed, validationTol=spec.validation_tol, featureSubsetStrategy="all")
        if stop_early:
            gbt.setValidationIndicatorCol("is_validation")
        return gbt.fit(known)

    # the per-class models share the cached rows and are fitted side by side
    with ThreadPoolExecutor(max_workers=min(8, len(targets))) as pool:
        models = list(pool.map(fit_one, targets))
    model = TrainedModel(spec, classes, encoder, models, [1.0] * len(classes))
    if spec.objective == "maximize_minimum_recall":
        valid = prepared.where(F.col("is_validation"))
        model.weights = choose_weights(probabilities(valid, model), classes, spec.weight_grid)
    for kept in (encoded, rows, train):
        kept.unpersist()
    return model


def probabilities(prepared: DataFrame, model: TrainedModel, keep_inputs: bool = False) -> DataFrame:
    """Adds ``margins`` (raw ensemble score per model) and ``probs`` (per class, summing to 1).

    With ``keep_inputs`` the numbers that the trees saw stay as the array ``fx``, for explanations.
    """
    df = model.encoder.transform(with_numeric(prepared, model.spec))
    if keep_inputs:
        df = df.withColumn("fx", vector_to_array("features"))
    margins = []
    for i, m in enumerate(model.models):
        m = m.copy()
        m.setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}").setPredictionCol(f"_pred{i}")
        df = m.transform(df)
        margins.append(vector_to_array(F.col(f"_raw{i}"))[1])
    df = df.withColumn("margins", F.array(*margins))
    if model.binary:
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("margins")[0]))
        df = df.withColumn("probs", F.array(F.lit(1.0) - p1, p1))
    else:
        raw = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("margins")[i])) for i in range(len(margins))]
        total = sum(raw[1:], raw[0])
        df = df.withColumn("probs", F.array(*[r / total for r in raw]))
    drop = [c for c in df.columns if c.startswith("_raw") or c.startswith("_prob") or c.startswith("_pred")
            or c.startswith("x") and c[1:].isdigit() or c.startswith("n") and c[1:].isdigit() or c == "features"]
    # unpacked from an array, so that a filter on what follows from them looks at finished numbers: pushed below, it would
    # ask the trees again at each mention
    made = ["margins", "probs"]
    return df.select(*[c for c in df.columns if c not in drop + made], F.inline(F.array(F.struct(*made))))


def weighted_argmax(probs: Column, weights: Sequence[float] | Column, n: int) -> Column:
    """Index of the largest weight x probability; ties go to the earlier (alphabetical) class."""
    w = weights if isinstance(weights, Column) else F.array(*[F.lit(float(x)) for x in weights])
    init = F.struct(F.lit(-1.0).alias("v"), F.lit(0).alias("i"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), init,
                       lambda acc, i: F.when(w[i] * probs[i] > acc["v"],
                                             F.struct((w[i] * probs[i]).alias("v"), i.alias("i"))).otherwise(acc))["i"]


def _line_counts(scored: DataFrame, weights: list[float], grid: list[float]) -> list:
    """How rows, ``n`` of each kind, are decided when one class's weight moves along the grid and the others stay.

    Per class c and true class t: how many of the grid's largest weights make c win, and whether the best of the
    other classes is t. One aggregate; each row counts once per class.
    """
    n = len(weights)
    votes = F.transform(F.col("probs"), lambda p, i: p * F.array(*[F.lit(w) for w in weights])[i])
    scored = scored.select("t", "probs", "n", votes.alias("votes")).select("t", "probs", "n", "votes", F.explode(
        F.sequence(F.lit(0), F.lit(n - 1))).alias("c"))
    others = F.transform("votes", lambda v, i: F.when(i != F.col("c"), v).otherwise(F.lit(-1.0)))
    best = F.array_max(others)
    rival = F.array_position(others, best).cast("int") - 1
    own = F.col("probs")[F.col("c")]
    wins = F.filter(F.array(*[F.lit(g) for g in grid]),
                    lambda g: (g * own > best) | ((g * own == best) & (F.col("c") < rival)))
    return scored.groupBy("c", "t", F.size(wins).alias("wins"), (rival == F.col("t")).alias("else_right")).agg(
        F.sum("n").alias("n")).collect()  # bounded: classes x classes x grid rows


def choose_weights(scored: DataFrame, classes: list[str], grid: Sequence[float]) -> list[float]:
    """Class weights that maximise the worst per-class recall on the given rows (ties: higher accuracy).

    Starting from equal weights, each step looks at every class and every grid weight for it, all in one aggregate,
    and takes the change that helps the worst-off classes most, until none helps. A step's work grows with the number
    of classes, not with the number of weight sets.
    """
    n, grid = len(classes), sorted(float(g) for g in grid)
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("y")).cast("int") - 1
    # trees give many rows the same probabilities: each kind is looked at once
    number = F.col("weight").cast("long") if "weight" in scored.columns else F.lit(1)
    rows = scored.select(label.alias("t"), "probs", number.alias("n")).where("t >= 0").groupBy("t", "probs").agg(F.sum("n").alias("n")).persist()
    weights, kept = [1.0] * n, ((-1.0, -1.0), [1.0] * n)
    current: tuple = ()
    for _ in range(4 * n):
        right = {(c, g): [0] * n for c in range(n) for g in range(len(grid))}
        totals, now = [0] * n, [0] * n
        for r in _line_counts(rows, weights, grid):
            if r["c"] == 0:
                totals[r["t"]] += r["n"]
            for g in range(len(grid)):
                won = g >= len(grid) - r["wins"]
                if won if r["c"] == r["t"] else not won and r["else_right"]:
                    right[r["c"], g][r["t"]] += r["n"]
        present = [t for t in range(n) if totals[t]]
        if not present:
            break

        def recalls(counts: list[int]) -> list[float]:
            return sorted(counts[t] / totals[t] for t in present)

        # equal weights are the first candidate even where the grid lacks 1
        if not current:
            pred = weighted_argmax(F.col("probs"), weights, n)
            for r in rows.where(pred == F.col("t")).groupBy("t").agg(F.sum("n").alias("n")).collect():
                now[r["t"]] = r["n"]
            current = (recalls(now), sum(now))
            kept = ((current[0][0], current[1]), list(weights))
        (c, g), counts = max(right.items(), key=lambda x: (recalls(x[1]), sum(x[1]), -abs(x[0][1] - len(grid) // 2)))
        if (recalls(counts), sum(counts)) <= current:
            break
        weights[c], current = grid[g], (recalls(counts), sum(counts))
        kept = max(kept, ((current[0][0], current[1]), list(weights)), key=lambda k: k[0])
    rows.unpersist()
    return kept[1]


def predict(df: DataFrame, model: TrainedModel, weights: Sequence[float] | None = None) -> DataFrame:
    """Adds ``prediction`` (class name) and ``top_classes`` (all classes, likeliest first)."""
    w = model.weights if weights is None else weights
    names = F.array(*[F.lit(c) for c in model.classes])
    idx = weighted_argmax(F.col("probs"), w, len(model.classes))
    pairs = F.transform(names, lambda c, i: F.struct(c.alias("class_name"), F.col("probs")[i].alias("class_probability")))
    ranked = F.array_sort(pairs, lambda a, b: F.when(a["class_probability"] > b["class_probability"], -1)
                          .when(a["class_probability"] < b["class_probability"], 1)
                          .when(a["class_name"] < b["class_name"], -1)
                          .when(a["class_name"] > b["class_name"], 1).otherwise(0))
    return df.withColumn("prediction", names[idx]).withColumn("top_classes", ranked)


def top_k(top_classes: Column, k: int) -> Column:
    """The k likeliest classes; -1 means all."""
    return top_classes if k is None or k < 0 else F.slice(top_classes, 1, k)


# ---------------------------------------------------------------- evaluation

def confusion(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Actual against predicted class on test rows, every cell present (0 when empty)."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    test = scored.where(F.col("y").isNotNull() & ~F.col("is_training"))
    counts = test.groupBy(F.col("y").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("docs"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("docs", F.lit(0)).cast("long").alias("docs"))


def write_results(scored: DataFrame, model: TrainedModel, ml: Column, dest: str, label: str | None = None) -> DataFrame:
    """Write each document (carried as ``doc``) with an ``ml`` struct, and reports built from what was written.

    ``ml`` needs ``prediction`` and ``is_training``. The confusion matrix goes to ``<dest>_confusion``, precision and
    recall per class to ``<dest>_metrics``; both count test documents only. Returns the written documents.
    """
    spark = scored.sparkSession
    scored.select("doc.*", ml.alias("ml")).write.mode("overwrite").parquet(dest)
    written = spark.read.parquet(dest)
    judged = written.select(col(label or model.spec.label).cast("string").alias("y"), F.col("ml.is_training"),
                            F.col("ml.prediction").cast("string").alias("prediction"))
    confusion(judged, model.classes).write.mode("overwrite").parquet(f"{dest}_confusion")
    class_metrics(spark.read.parquet(f"{dest}_confusion")).write.mode("overwrite").parquet(f"{dest}_metrics")
    return written


def class_metrics(matrix: DataFrame) -> DataFrame:
    """Precision and recall per class and overall accuracy, from a confusion matrix."""
    per_actual = matrix.groupBy(F.col("actual").alias("class_name")).agg(
        F.sum("docs").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("docs"))).alias("tp"))
    per_pred = matrix.groupBy(F.col("predicted").alias("class_name")).agg(F.sum("docs").alias("predicted"))
    totals = matrix.agg(F.sum("docs").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("docs")))
                        .alias("correct"))
    # one row of totals, read back as two numbers
    t = totals.collect()[0]
    acc = (t["correct"] / t["n"]) if t["n"] else None
    out = per_actual.join(per_pred, "class_name")
    return out.select(
        "class_name", F.col("support").cast("long"),
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        F.lit(acc).cast("double").alias("accuracy"))


# ---------------------------------------------------------------- persistence

def save(model: TrainedModel, spark: SparkSession, path: str) -> None:
    model.encoder.write().overwrite().save(f"{path}/encoder")
    for i, m in enumerate(model.models):
        m.write().overwrite().save(f"{path}/model_{i}")
    meta = {"spec": asdict(model.spec), "classes": model.classes, "weights": model.weights,
            "trained_at": model.trained_at}
    meta["stats"] = model.stats()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")


def load(spark: SparkSession, path: str) -> TrainedModel:
    meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
    s = meta["spec"]
    s["features"] = [Feature(**f) for f in s["features"]]
    spec = JobSpec(**s)
    encoder = PipelineModel.load(f"{path}/encoder")
    n = 1 if len(meta["classes"]) == 2 else len(meta["classes"])
    models = [GBTClassificationModel.load(f"{path}/model_{i}") for i in range(n)]
    return TrainedModel(spec, meta["classes"], encoder, models, meta["weights"], path, meta.get("trained_at"))


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/meta/_SUCCESS")
