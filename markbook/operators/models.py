"""Measurement and prediction models over mastery data, fitted as Spark jobs.

* `fit_rasch`: a dichotomous Rasch model (ability per student, difficulty per
  standard) by joint maximum likelihood. Each student's responses are packed into
  one row, so an iteration is one scan that moves no student between tasks.
* `kmeans_profiles`: Lloyd's k-means on students' per-standard mastery, for
  every (grade, subject) group in the same plan. A student's profile lists the
  standards they were tested on, so groups may test different ones.
* `unit_test_features` / `predict_unit_mastery`: logistic regression (Spark ML)
  predicting unit-test mastery from a unit's weekly scores.
* `mastery_trend`: least-squares line through each school's weekly share of
  students mastering a standard, extended one week ahead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import is_mastered, pct, strict_sum
from markbook.functions.dates import in_school_year, year_start
from markbook.operators.sequence import salted_hash
from markbook.session import Scratch

# Estimates are kept within +-MAX_LOGIT: students or standards with all or no
# mastery have no finite maximum-likelihood estimate.
MAX_LOGIT = 6.0
MAX_STEP = 1.0
# Students and standards are stepped together, and both steps answer the same
# residuals: full Newton steps overshoot by about two and oscillate, half steps
# converge.
STEP_DAMPING = 0.5


# Abilities follow from the difficulties of earlier iterations. After so many they are stored.
STORE_EVERY = 8


def _clip(c, lo: float, hi: float):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _damped(residual: np.ndarray, info: np.ndarray) -> np.ndarray:
    return np.clip(STEP_DAMPING * residual / info, -MAX_STEP, MAX_STEP)


class _Responses:
    """The packed responses of a batch of students."""

    def __init__(self, batch: pa.RecordBatch):
        lists = batch["_places"]
        self.at, self.x = lists.flatten().to_numpy(), batch["_x"].flatten().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.first = np.cumsum(self.sizes) - self.sizes

    def fit(self, ability: np.ndarray, difficulty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each response's residual and information."""
        p = 1.0 / (1.0 + np.exp(difficulty[self.at] - np.repeat(ability, self.sizes)))
        return self.x - p, p * (1.0 - p)

    def moved(self, ability: np.ndarray, residual: np.ndarray, info: np.ndarray) -> np.ndarray:
        step = _damped(np.add.reduceat(residual, self.first), np.add.reduceat(info, self.first))
        return np.clip(ability + step, -MAX_LOGIT, MAX_LOGIT)

    def after(self, ability: np.ndarray, past: list[tuple[np.ndarray, float]]) -> np.ndarray:
        """Abilities after the iterations of `past`: the difficulties and the shift of each."""
        for difficulty, shift in past:
            ability = ability - shift
            ability = self.moved(ability, *self.fit(ability, difficulty))
        return ability


def fit_rasch(responses: DataFrame, max_iter: int = 100, tol: float = 1e-2
              ) -> tuple[DataFrame, DataFrame]:
    """Fit abilities and difficulties to (student, item, x in {0, 1}) responses.

    Returns (persons, items): measure, standard error, responses and
    successes per key. Difficulties are centred on zero. `converged` is false
    where the fit stopped at `max_iter` with measures still moving by `tol` or more.

    Only sums per item, which grow with the curriculum and not with the students, pass
    from one iteration to the next.
    """
    spark = responses.sparkSession
    scratch = Scratch(spark, "rasch")
    resp = scratch.store(responses.select("student", "item", F.col("x").cast("double")), "responses")
    items = scratch.store(
        resp.where("item is not null").groupBy("item").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n"))
        .withColumn("_place", F.row_number().over(Window.orderBy("item")) - 1), "items")
    given = F.when(F.col("_place").isNotNull(), F.struct("_place", "x"))
    packed = (resp.where("student is not null").join(F.broadcast(items.select("item", "_place")), "item", "left")
              .groupBy("student").agg(F.sum("x").alias("r"), F.count(F.lit(1)).alias("n"),
                                      F.sort_array(F.collect_list(given)).alias("_given")).where(F.size("_given") > 0))
    start = _clip(F.log((F.col("r") + 0.5) / (F.col("n") - F.col("r") + 0.5)), -MAX_LOGIT, MAX_LOGIT)
    students = scratch.store(packed.select("student", "r", "n", start.alias("_ability"), F.col("_given._place").alias("_places"),
                                           F.col("_given.x").alias("_x")), "students")

    known = items.orderBy("_place").toArrow()
    s, n = known["s"].to_numpy(), known["n"].to_numpy()
    b = np.clip(-np.log((s + 0.5) / (n - s + 0.5)), -MAX_LOGIT, MAX_LOGIT)
    # The model identifies differences of measures only, and simultaneous steps drift the
    # common location. Every iteration therefore works on measures centred on the mean difficulty.
    shift = float(b.mean()) if len(b) else 0.0
    past, converged = [], not len(b)
    for i in range(0 if converged else max_iter):
        b = b - shift
        residual, info, hi, lo = _item_sums(students, past, b, shift)
        past = [*past, (b, shift)]
        if len(past) == STORE_EVERY:
            students, past = scratch.store(_moved_students(students, past), f"students-{i}"), []
        new = np.clip(b - _damped(residual, info), -MAX_LOGIT, MAX_LOGIT)
        hi, lo = max(hi, (new - b).max()), min(lo, (new - b).min())
        b, shift = new, float(new.mean())
        # Net of the common shift; a student or standard with all or no mastery rests
        # at the bound and stops moving.
        converged = bool(max(hi - shift, shift - lo) < tol)
        if converged:
            break
    b = b - shift
    info = _item_sums(students, past, b, shift)[1] if len(b) else b

    def measured(batches):
        for batch in batches:
            if batch.num_rows:
                own = _Responses(batch)
                ability = own.after(batch["_ability"].to_numpy(), past) - shift
                error = 1.0 / np.sqrt(np.add.reduceat(own.fit(ability, b)[1], own.first))
                yield pa.RecordBatch.from_pydict({
                    "student": batch["student"], "measure": ability, "std_error": error, "n_responses": batch["n"],
                    "n_mastered": batch["r"].cast(pa.int64())})

    kind = dict(students.dtypes)["student"]
    out_p = students.mapInArrow(
        measured, f"student {kind}, measure double, std_error double, n_responses long, n_mastered long")
    out_i = spark.createDataFrame(
        list(zip(known["item"].to_pylist(), b.tolist(), (1.0 / np.sqrt(info)).tolist(), n.tolist(), map(int, s.tolist()))),
        f"item {dict(items.dtypes)['item']}, measure double, std_error double, n_responses long, n_mastered long")
    return out_p.withColumn("converged", F.lit(converged)), out_i.withColumn("converged", F.lit(converged))


def _moved_students(students: DataFrame, past: list[tuple[np.ndarray, float]]) -> DataFrame:
    def moved(batches):
        for batch in batches:
            if batch.num_rows:
                ability = _Responses(batch).after(batch["_ability"].to_numpy(), past)
                yield batch.set_column(batch.schema.get_field_index("_ability"), "_ability", pa.array(ability))

    return students.mapInArrow(moved, students.schema)


def _item_sums(students: DataFrame, past: list[tuple[np.ndarray, float]], difficulty: np.ndarray, shift: float
               ) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Residuals and information summed per item, and the largest and smallest moves of the students."""
    n = len(difficulty)

    def sums(batches):
        residual, info, hi, lo = np.zeros(n), np.zeros(n), -np.inf, np.inf
        for batch in batches:
            if batch.num_rows:
                own = _Responses(batch)
                ability = own.after(batch["_ability"].to_numpy(), past) - shift
                each = own.fit(ability, difficulty)
                move = own.moved(ability, *each) - ability
                hi, lo = max(hi, move.max()), min(lo, move.min())
                residual += np.bincount(own.at, each[0], n)
                info += np.bincount(own.at, each[1], n)
        yield pa.RecordBatch.from_pydict({"place": np.arange(n), "residual": residual, "info": info,
                                          "hi": np.full(n, hi), "lo": np.full(n, lo)})

    found = (students.select("_ability", "_places", "_x")
             .mapInArrow(sums, "place long, residual double, info double, hi double, lo double").groupBy("place")
             .agg(F.sum("residual").alias("residual"), F.sum("info").alias("info"), F.max("hi").alias("hi"), F.min("lo").alias("lo"))
             .orderBy("place").toArrow())
    residual, info, hi, lo = (found[c].to_numpy() for c in ("residual", "info", "hi", "lo"))
    return residual, info, float(hi.max()), float(lo.min())


def kmeans_profiles(profiles: DataFrame, group: list[str], k: int = 4, max_iter: int = 50,
                    salt: str = "markbook") -> DataFrame:
    """Cluster students within each group by their per-standard values.

    `profiles` holds one row per group, student, standard and value. Students are
    compared with a cluster on the standards they were tested on, and only those
    count in its centre; where none of a cluster's students was tested, the centre
    takes the group's mean. `distance` is the mean squared difference. Clusters start
    from a salted-hash split of the students, so a rerun gives the same clusters.
    `converged` is false where students still moved after `max_iter` iterations.

    Each student's profile is packed into one row and stored, so an iteration is one
    scan without moving students between tasks. Only the centres, which grow with the
    curriculum and not with the students, pass from one iteration to the next.
    """
    scratch = Scratch(profiles.sparkSession, "kmeans")
    keys = [*group, "student"]
    x = scratch.store(profiles.select(*keys, "standard", F.col("value").cast("double")), "x")
    # Every standard of every group has a place in the centres.
    places = scratch.store(
        x.where(F.col("standard").isNotNull()).groupBy(*group, "standard").agg(F.avg("value").alias("_mean"))
        .withColumn("_place", F.row_number().over(Window.orderBy(*group, "standard")) - 1), "places")
    tested = F.when(F.col("_place").isNotNull() & F.col("value").isNotNull(), F.struct("_place", "value"))
    packed = (x.join(F.broadcast(places.drop("_mean")), [*group, "standard"], "left").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n_standards"), F.avg("value").alias("mean_value"),
                   F.sort_array(F.collect_list(tested)).alias("_tested"))
              .where(F.col("student").isNotNull() & (F.size("_tested") > 0)))
    students = scratch.store(packed.select(
        *keys, "n_standards", "mean_value", F.pmod(salted_hash(salt, *keys), F.lit(k)).cast("int").alias("_start"),
        F.col("_tested._place").alias("_places"), F.col("_tested.value").alias("_values")), "students")

    found = places.select("_place", "_mean").toArrow()
    means = np.zeros(found.num_rows)
    means[found["_place"].to_numpy()] = found["_mean"].to_numpy()
    before, centres = None, _centres(students, means, k, None, None)[0]
    converged = False
    for i in range(max_iter):
        following, moved = _centres(students, means, k, before, centres)
        converged = moved == 0
        if converged or i == max_iter - 1:
            break
        before, centres = centres, following
    nearest = _nearest_centre(centres)

    def assigned(batches):
        for b in batches:
            cluster, distance = nearest(b)
            for name, column in (("cluster", pa.array(cluster, pa.int32())), ("distance", pa.array(distance))):
                b = b.append_column(name, column)
            yield b.select([*keys, "cluster", "distance", "n_standards", "mean_value"])

    kinds = dict(students.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keys), "cluster int, distance double, n_standards long, mean_value double"])
    return students.mapInArrow(assigned, schema).withColumn("converged", F.lit(converged))


def _nearest_centre(centres: np.ndarray | None):
    """A function from packed students to their nearest centre and its distance; without centres, to
    the cluster they start in."""
    def nearest(batch):
        if centres is None:
            return batch["_start"].to_numpy(), None
        lists = batch["_places"]
        at, values = lists.flatten().to_numpy(), batch["_values"].flatten().to_numpy()
        sizes = lists.value_lengths().to_numpy()
        first = np.cumsum(sizes) - sizes
        # Rounded, so that the order of a sum can't decide between equally near clusters.
        apart = np.stack([np.round(np.add.reduceat((values - c[at]) ** 2, first) / sizes, 12) for c in centres])
        return apart.argmin(axis=0), apart.min(axis=0)

    return nearest


def _centres(students: DataFrame, means: np.ndarray, k: int, before: np.ndarray | None,
             centres: np.ndarray | None) -> tuple[np.ndarray, int]:
    """The centres of the students nearest to each of `centres`, and how many students were nearer
    to another one of `before`."""
    now, earlier, n = _nearest_centre(centres), _nearest_centre(before), len(means)

    def sums(batches):
        total, count, moved = np.zeros(k * n), np.zeros(k * n, np.int64), 0
        for b in batches:
            if b.num_rows:
                cluster = now(b)[0]
                moved += int((cluster != earlier(b)[0]).sum())
                lists = b["_places"]
                slot = np.repeat(cluster, lists.value_lengths().to_numpy()) * n + lists.flatten().to_numpy()
                total += np.bincount(slot, b["_values"].flatten().to_numpy(), k * n)
                count += np.bincount(slot, minlength=k * n)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1), "total": np.append(total[used], 0.0),
                                          "n": np.append(count[used], moved)})

    found = (students.select("_start", "_places", "_values").mapInArrow(sums, "slot long, total double, n long")
             .groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    slot, total, count = (found[c].to_numpy() for c in ("slot", "total", "n"))
    own, out = slot >= 0, np.tile(means, k)
    out[slot[own]] = total[own] / count[own]
    return out.reshape(k, n), int(count[~own].sum())


UNIT_KEYS = ("student_number", "academic_year", "assm_grade", "assm_subj", "assm_unit")


def unit_test_features(rows: DataFrame) -> DataFrame:
    """Per student and unit of a year, grade and subject: weekly (FSA) scores as features
    and the unit test's mastery as the label (NULL when the unit test is not taken).

    Weeks without a score are left out, so the last week is the last one scored.
    """
    # Both kinds of test in one pass: first per week, then per unit.
    weekly = rows.where(F.col("assm_type").isin("FSA", "Unit")).groupBy(*UNIT_KEYS, "assm_type", "week_number").agg(
        strict_sum(F.col("points")).alias("_points"), strict_sum(F.col("points_possible")).alias("_possible"))
    is_unit = F.col("assm_type") == "Unit"
    score = F.when(~is_unit, pct(F.col("_points"), F.col("_possible")))

    def of_unit(c: str) -> Column:
        value = F.when(is_unit, F.col(c))
        return F.when(F.count(value) == F.count_if(is_unit), F.sum(value))

    return (weekly.withColumn("_score", score).groupBy(*UNIT_KEYS).agg(
        F.avg("_score").alias("fsa_score"), F.count("_score").alias("n_weeks"),
        F.coalesce(F.max_by("_score", F.when(F.col("_score").isNotNull(), F.col("week_number"))),
                   F.avg("_score")).alias("last_week_score"),
        F.min("_score").alias("lowest_week_score"), pct(of_unit("_points"), of_unit("_possible")).alias("unit_score"))
            .where("n_weeks > 0").withColumn("unit_mastered", is_mastered(F.col("unit_score"))))


FEATURES = ("fsa_score", "n_weeks", "last_week_score", "lowest_week_score")


def predict_unit_mastery(features: DataFrame, holdout_share: int = 5, salt: str = "markbook"
                         ) -> DataFrame:
    """Fit a logistic regression on students with a unit test score and score
    every student with weekly scores. One student in `holdout_share` (by a
    salted hash) is held out of training, and marked, for an honest accuracy."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    # Stored, because the fit and the prediction both read them.
    features = Scratch(features.sparkSession, "unit_prediction").store(features, "features")
    data = features.withColumn("in_holdout", F.pmod(salted_hash(salt, "student_number"),
                                                F.lit(holdout_share)) == 0)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    train = (assembler.transform(data.where(F.col("unit_mastered").isNotNull()
                                            & ~F.col("in_holdout")))
             .withColumn("_label", F.col("unit_mastered").cast("double")))
    model = LogisticRegression(featuresCol="_features", labelCol="_label",
                               probabilityCol="_prob", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(data))
    from pyspark.ml.functions import vector_to_array
    return scored.select(
        *UNIT_KEYS, *FEATURES,
        vector_to_array(F.col("_prob"))[1].alias("p_mastery"),
        (F.col("prediction") == 1.0).alias("predicted_mastery"), "unit_mastered",
        "in_holdout")


def weekly_mastery_share(rows: DataFrame) -> DataFrame:
    """Per school, year, standard and school-year week: share of students at mastery.

    Assessments dated outside their school year are left out: they belong to no week of it.
    """
    week = F.floor(F.datediff(F.col("administered_date"), year_start(F.col("academic_year")))
                   / 7).cast("int")
    dated = rows.where(in_school_year(F.col("administered_date"), F.col("academic_year"))
                       ).withColumn("week_index", week)
    student = (dated.groupBy("schoolid", "academic_year", "custom_code", "week_index",
                             "student_number")
               .agg(pct(strict_sum(F.col("points")), strict_sum(F.col("points_possible")))
                    .alias("_score")))
    return (student.where(F.col("_score").isNotNull())
            .groupBy("schoolid", "academic_year", "custom_code", "week_index")
            .agg(F.avg(is_mastered(F.col("_score")).cast("double")).alias("share"),
                 F.count(F.lit(1)).alias("n_students")))


def mastery_trend(weekly: DataFrame) -> DataFrame:
    """A least-squares line per school, year and standard through its weekly
    shares, and the share it predicts for the week after the last one
    (clipped to 0-1). With one week the forecast is that week's share."""
    x, y = F.col("week_index").cast("double"), F.col("share")
    fit = weekly.groupBy("schoolid", "academic_year", "custom_code").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max("week_index").alias("last_week"),
        F.max_by("share", "week_index").alias("last_share"))
    n = F.col("n_weeks").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(
        F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    nxt = F.col("last_week") + 1
    return fit.select("schoolid", "academic_year", "custom_code", "n_weeks", "last_week",
                      "last_share", slope.alias("slope"), nxt.alias("forecast_week"),
                      _clip(intercept + slope * nxt, 0.0, 1.0).alias("forecast_share"))
