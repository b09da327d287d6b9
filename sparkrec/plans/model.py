"""Model jobs: id dictionaries, rating splits, ALS tuning and selection,
training on all ratings, batch scoring and the per-state top 20.

A model folder holds everything a trained model needs to be used again: the
ALS factors, the two id dictionaries it was trained with, the tuning grid
and the parameter file. It is named after a digest of the review files, so
its stored pieces are reused only while the reviews are unchanged.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.operators.ids import dense_index, extended_index
from sparkrec.operators.model import (
    ITEM,
    RATING,
    SPLIT_NAMES,
    SPLIT_SEED,
    USER,
    best_point,
    fit,
    grid_search,
    known_pairs,
    parameter_grid,
    predict,
    rmse,
    split_ratings as with_split,
    top_k_per_state,
)
from sparkrec.operators.loading import typed_businesses, typed_users
from sparkrec.operators.ranking import attach_attributes, ratings, round_rating
from sparkrec.session import input_fingerprint, run_dir
from sparkrec.sources.params import parse_params, read_param_lines, write_param_file
from sparkrec.sources.records import read_table, table_path
from sparkrec.sources.tables import newest_folder, path_exists, read_keyed_table, store_keyed_table, write_keyed_table

# The tuning run whose parameters train the production model.
TRAINING_RUN = "tuning-run-00"


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """The model folder for the reviews of ``data_dir``."""
    tag = input_fingerprint(spark, table_path(data_dir, "review_records"))
    return run_dir(spark, data_dir, f"model/{tag}")


def stored(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, writing it with ``build()`` first if it
    has not been written yet."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _dictionary(spark: SparkSession, data_dir: str, column: str, table: str) -> DataFrame:
    """The stored numbers of the ids in ``column`` of the review records.

    For changed reviews the last dictionary of the same folder is carried on:
    known ids keep their numbers and new ones follow. Only where ids have gone,
    which would leave gaps, are all numbered anew.
    """
    def build() -> DataFrame:
        ids = read_table(spark, data_dir, "review_records").select(column)
        last = newest_folder(spark, run_dir(spark, data_dir, "model"), f"{table}/_SUCCESS")
        if last is not None:
            known = spark.read.parquet(f"{last}/{table}")
            if known.join(ids, column, "left_anti").isEmpty():
                return extended_index(known, ids, column)
        return dense_index(ids, column)

    return stored(spark, f"{model_dir(spark, data_dir)}/{table}", build)


def dictionaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored user and business id dictionaries of the model, over every
    review record (null stars included)."""
    return (_dictionary(spark, data_dir, "user_id", "user_index"),
            _dictionary(spark, data_dir, "business_id", "business_index"))


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with both string ids and their dictionary numbers."""
    users, items = dictionaries(spark, data_dir)
    rows = ratings(read_table(spark, data_dir, "review_records"))
    return rows.join(users.withColumnRenamed("idx", USER), "user_id").join(
        items.withColumnRenamed("idx", ITEM), "business_id"
    )


def split_encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, validation and test ratings, stored in the model folder.

    Every grid fit passes over these; read from files, their partitions
    follow their size.
    """
    rows = stored(
        spark, f"{model_dir(spark, data_dir)}/splits",
        lambda: with_split(encoded_ratings(spark, data_dir), seed=SPLIT_SEED),
    )
    train, validation, test = (rows.where(F.col("split") == name).drop("split") for name in SPLIT_NAMES)
    return train, validation, test


def training_params(
    spark: SparkSession, params_path: str, fmt: str = "parquet", run_id: str | None = TRAINING_RUN
) -> tuple[int, int, float]:
    """Rank, iterations and regularisation of one saved tuning run.

    ``params_path`` is a table of parameter lines (``fmt="parquet"``) or
    parameter text files as model selection writes them (``fmt="text"``);
    ``run_id=None`` takes the only run there is."""
    params = parse_params(read_param_lines(spark, params_path, fmt))
    if run_id is not None:
        params = params.where(F.col("run_id") == F.lit(run_id))
    rows = params.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one tuning run {run_id or ''} under {params_path}, found {len(rows)}")
    row = rows[0]
    if None in (row["best_rank"], row["best_iteration"], row["best_regularizer"]):
        raise ValueError(f"tuning run {row['run_id']!r} lacks a complete parameter set")
    return int(row["best_rank"]), int(row["best_iteration"]), float(row["best_regularizer"])


def trained_model(
    spark: SparkSession, data_dir: str, params_path: str | None = None,
    params_fmt: str = "parquet", run_id: str | None = TRAINING_RUN,
) -> ALSModel:
    """The factor model trained on all ratings with saved parameters (by
    default those of the data folder's parameter lines), stored in the model
    folder beside its dictionaries."""
    path_of_params = params_path or table_path(data_dir, "param_lines")
    rank, iterations, reg = training_params(spark, path_of_params, params_fmt, run_id)
    path = f"{model_dir(spark, data_dir)}/als_r{rank}_i{iterations}_g{reg}"
    # The item factors are written last, so with them the model is whole.
    if path_exists(spark, f"{path}/itemFactors/_SUCCESS"):
        return ALSModel.load(path)
    # A fit passes over its ratings more than once; stored, they are joined only once.
    rows = stored(spark, f"{model_dir(spark, data_dir)}/encoded_ratings",
                  lambda: encoded_ratings(spark, data_dir).select(USER, ITEM, RATING))
    model = fit(rows, rank, iterations, reg)
    model.write().overwrite().save(path)
    return model


# Jobs over a folder of input tables.

def read_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuning run's rank, iteration count and regularisation."""
    return parse_params(read_param_lines(spark, table_path(data_dir, "param_lines")))


def user_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user ids of the model."""
    return dictionaries(spark, data_dir)[0]


def business_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense business ids of the model."""
    return dictionaries(spark, data_dir)[1]


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with dense user and business ids."""
    return encoded_ratings(spark, data_dir).select("review_id", USER, ITEM, RATING)


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users, businesses and pairs, and the mean stars."""
    rows = ratings(read_table(spark, data_dir, "review_records"))
    return rows.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.count_distinct("user_id", "business_id").alias("n_pairs"),
        F.avg(F.col("stars").cast("double")).alias("mean_stars"),
    )


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its train, validation or test split."""
    rows = ratings(read_table(spark, data_dir, "review_records"))
    return with_split(rows, seed=SPLIT_SEED).select("review_id", "user_id", "business_id", "stars", "split")


def grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-point tuning grid, fit on train and scored on validation;
    stored in the model folder."""
    def build() -> DataFrame:
        train, validation, _ = split_encoded(spark, data_dir)
        return grid_search(spark, train, validation, parameter_grid())

    return stored(spark, f"{model_dir(spark, data_dir)}/grid", build)


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of every tuning grid point."""
    return grid_results(spark, data_dir)


def _refit_best(spark: SparkSession, data_dir: str):
    best = best_point(grid_results(spark, data_dir)).first()
    if best is None:
        raise ValueError("no grid point has a finite validation error")
    train, _, test = split_encoded(spark, data_dir)
    model = fit(train, best["rank"], best["iterations"], best["reg_param"])
    known, cold = known_pairs(test, train)
    return best, model, known, cold


def select_model_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Pick the best grid point, refit it on the training split, score the
    test split and write the parameter file under ``output_dir``."""
    best, model, known, cold = _refit_best(spark, data_dir)
    test_error = predict(model, known).agg(rmse(known).alias("e")).first()["e"]
    result = spark.createDataFrame(
        [(best["rank"], best["iterations"], best["reg_param"], best["validation_rmse"],
          float(test_error) if test_error is not None else None, known.count(), cold.count())],
        "best_rank int, best_iteration int, best_regularizer double, validation_rmse double, "
        "test_rmse double, n_test_scored bigint, n_test_cold bigint",
    )
    write_param_file(result, output_dir)
    return result


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best parameters, their validation and test errors; the parameter
    file is written to the model folder."""
    return select_model_job(spark, data_dir, f"{model_dir(spark, data_dir)}/params")


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model's predictions for the scorable test ratings."""
    _, model, known, _ = _refit_best(spark, data_dir)
    return predict(model, known).select(
        "review_id", "user_id", "business_id", F.col(RATING).cast("int").alias("stars"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors of the model trained on all ratings, by string id."""
    model = trained_model(spark, data_dir)
    users, items = dictionaries(spark, data_dir)
    user_rows = model.userFactors.join(users, model.userFactors["id"] == users["idx"]).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").cast("array<float>")
    )
    item_rows = model.itemFactors.join(items, model.itemFactors["id"] == items["idx"]).select(
        F.lit("business").alias("kind"), F.col("business_id").alias("id"), F.col("features").cast("array<float>")
    )
    return user_rows.unionByName(item_rows)


def chosen_users(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest rated user ids in byte order."""
    return rows.select("user_id").distinct().orderBy("user_id").limit(n)


def candidate_pair_rows(rows: DataFrame, n_users: int = 10, numbers: DataFrame | None = None) -> DataFrame:
    """The chosen users crossed with every rated business.

    The chosen ids are at most ``n_users`` values, so they travel as a
    literal list and each business row is expanded into its ``n_users``
    pairs in place: one pass over the businesses, no join. ``numbers``, an id
    dictionary, adds each user's number to the list."""
    chosen = chosen_users(rows, n_users)
    if numbers is not None:
        chosen = chosen.join(numbers.withColumnRenamed("idx", USER), "user_id")
    fields = ", ".join(f"{name}:{kind}" for name, kind in chosen.dtypes)
    users = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in r.asDict().items()]) for r in chosen.collect()])
    items = rows.select("business_id").distinct()
    return items.select(F.inline(users.cast(f"array<struct<{fields}>>")), "business_id")


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs to score: ten users by every rated business."""
    return candidate_pair_rows(ratings(read_table(spark, data_dir, "review_records")))


def predict_ratings_job(
    spark: SparkSession, data_dir: str, output_path: str, params_path: str | None = None,
    params_fmt: str = "parquet", run_id: str | None = TRAINING_RUN, n_users: int = 10,
) -> None:
    """Score the candidate pairs with the model trained on all ratings (with
    the parameters saved at ``params_path``) and store the rounded
    predictions keyed by (user_id, business_id)."""
    model = trained_model(spark, data_dir, params_path, params_fmt, run_id)
    users, items = dictionaries(spark, data_dir)
    pairs = candidate_pair_rows(ratings(read_table(spark, data_dir, "review_records")), n_users, users)
    encoded = pairs.join(items.withColumnRenamed("idx", ITEM), "business_id")
    scored = predict(model, encoded).select(
        "user_id", "business_id", round_rating(F.col("prediction")).alias("user_pred_rating")
    )
    write_keyed_table(scored, output_path, ["user_id", "business_id"], mode="overwrite")


PREDICTIONS_SCHEMA = "user_id string, business_id string, user_pred_rating decimal(6,2)"


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded predictions of ten users against every rated business."""
    out = run_dir(spark, data_dir, "tables/predictions")
    predict_ratings_job(spark, data_dir, out)
    return read_keyed_table(spark, out, T.StructType.fromDDL(PREDICTIONS_SCHEMA))


def model_top_k_per_state(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Every known rated user's 20 best-predicted businesses in each state,
    scored over the whole user by business matrix; stored as a table."""
    model = trained_model(spark, data_dir)
    users, items = dictionaries(spark, data_dir)
    known_users = read_table(spark, data_dir, "user_records").select("user_id")
    # Two short columns look small enough to broadcast long after they fill the driver.
    places = read_table(spark, data_dir, "business_records").select("business_id", "state").hint("merge")
    user_factors = (
        model.userFactors.join(users, model.userFactors["id"] == users["idx"])
        .join(known_users, "user_id", "left_semi")
        .select("user_id", "features")
    )
    item_factors = (
        model.itemFactors.join(items, model.itemFactors["id"] == items["idx"])
        .join(places, "business_id")
        .select("business_id", "state", "features")
    )
    top = top_k_per_state(user_factors, item_factors, k=k)
    out = run_dir(spark, data_dir, "tables/model_recommendations")
    return store_keyed_table(top, out, ["user_id", "state", "rank"], mode="overwrite")


# Expected results as DuckDB SQL for the jobs above whose result is fixed by
# the input; learned values have none.

READ_BEST_PARAMS_SQL = r"""
WITH parts AS (
    SELECT run_id, line_no,
           CASE WHEN strpos(line, ':') > 0
                THEN regexp_replace(substr(line, 1, strpos(line, ':') - 1), '^\s+|\s+$', '', 'g') END AS key,
           CASE WHEN strpos(line, ':') > 0
                THEN regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') END AS value
    FROM param_lines
)
SELECT run_id,
       TRY_CAST(arg_min(value, line_no) FILTER (WHERE key = 'best_rank') AS INTEGER) AS best_rank,
       TRY_CAST(arg_min(value, line_no) FILTER (WHERE key = 'best_iteration') AS INTEGER) AS best_iteration,
       TRY_CAST(arg_min(value, line_no) FILTER (WHERE key = 'best_regularizer') AS DOUBLE) AS best_regularizer
FROM parts
GROUP BY run_id
"""

RATINGS_CTE = """
ratings AS (
    SELECT DISTINCT review_id, user_id, business_id, stars
    FROM review_records WHERE stars IS NOT NULL
)
"""

RATING_MATRIX_SUMMARY_SQL = f"""
WITH {RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM ratings)) AS n_pairs,
       avg(stars) AS mean_stars
FROM ratings
"""

SPLIT_RATINGS_SQL = f"""
WITH {RATINGS_CTE},
buckets AS (
    SELECT *, CAST(('0x' || substr(md5('0:' || user_id || ':' || business_id), 1, 15)) AS BIGINT) % 1000 AS b
    FROM ratings
)
SELECT review_id, user_id, business_id, stars,
       CASE WHEN b < 600 THEN 'train' WHEN b < 800 THEN 'validation' ELSE 'test' END AS split
FROM buckets
"""

CANDIDATE_PAIRS_SQL = f"""
WITH {RATINGS_CTE},
chosen AS (SELECT DISTINCT user_id FROM ratings ORDER BY user_id LIMIT 10)
SELECT c.user_id, b.business_id
FROM chosen c CROSS JOIN (SELECT DISTINCT business_id FROM ratings) b
"""


def model_recommendations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The recommendations serving table built from the model's per-state
    top ``k``: business fields prefixed ``business_``, the user's name and a
    rerun-stable ``uid``; stored as a table keyed by uid."""
    top = model_top_k_per_state(spark, data_dir, k)
    serving = attach_attributes(top, typed_businesses(read_table(spark, data_dir, "business_records")),
                                typed_users(read_table(spark, data_dir, "user_records")))
    out = run_dir(spark, data_dir, "tables/model_recommendations_serving")
    return store_keyed_table(serving, out, ["uid"], mode="overwrite")
