"""Models learned from the trade records: quantity per kilogram, imputation,
country export profiles, category prediction and export forecasts.

Closed-form models (ratio through the origin, linear trend) are plain grouped
sums.  Clustering and text classification use Spark MLlib, which trains on
partitioned data without gathering it on one machine.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import is_positive, is_value, usd
from tradelens.operators.analytics import export_rows, export_value_by_country_year
from tradelens.operators.joins import null_safe_join
from tradelens.operators.revisions import dedupe_records
from tradelens.schema import NO_QUANTITY_UNIT, TOTAL_CODE


def _model_rows(records: DataFrame) -> DataFrame:
    usable = ~F.col("comm_code").eqNullSafe(F.lit(TOTAL_CODE)) & ~F.col("unit").eqNullSafe(F.lit(NO_QUANTITY_UNIT))
    return dedupe_records(records.where(usable), "comm_code", "unit", "quantity", "weight_kg")


def quantity_per_kg_model(records: DataFrame, min_rows: int = 2) -> DataFrame:
    """Per code and unit, the least-squares ratio of quantity to net weight
    through the origin: sum(q * w) / sum(w * w)."""
    q, w = F.col("quantity"), F.col("weight_kg")
    train = _model_rows(records).where(is_positive(q) & is_positive(w))
    return (
        train.groupBy("comm_code", "unit")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(q * w).alias("qw"), F.sum(w * w).alias("ww"))
        .where(F.col("n_rows") >= min_rows)
        .select("comm_code", "unit", "n_rows", (F.col("qw") / F.col("ww")).alias("ratio"))
    )


def impute_missing_quantity(records: DataFrame) -> DataFrame:
    """Missing quantities filled as ratio * net weight, for records with a model."""
    model = quantity_per_kg_model(records)
    q = F.col("quantity")
    missing = _model_rows(records).where(~is_value(q) & is_positive(F.col("weight_kg")))
    return null_safe_join(
        missing.select("record_id", "comm_code", "unit", "weight_kg"), model.select("comm_code", "unit", "ratio"),
        ["comm_code", "unit"],
    ).select("record_id", "comm_code", "unit", "weight_kg", (F.col("ratio") * F.col("weight_kg")).alias("imputed_quantity"))


def country_export_profile_clusters(records: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Countries grouped by the category mix of their exports (k-means on shares).

    Each country's feature vector holds the share of each category in its total
    export value; the result names the cluster, the country's top category and
    its share, and the distance to the cluster centre.  There are at most ``k``
    clusters, two at least, and no more than countries.
    """
    rows = export_rows(records).where(F.col("category").isNotNull() & is_positive(F.col("trade_usd")))
    by_category = rows.groupBy("country", "category").agg(F.sum(usd()).alias("v"))
    # Categories are commodity chapters, about a hundred labels that don't grow with the data.
    categories = by_category.agg(F.sort_array(F.collect_set("category"))).first()[0]
    profiles = by_category.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "v"))).alias("of"),
        F.sum("v").alias("total"),
        F.max(F.struct("v", "category")).alias("top"),
    )
    labels = F.lit(categories) if categories else F.array().cast("array<string>")
    shares = F.transform(labels, lambda c: F.coalesce(F.try_element_at("of", c), F.lit(0.0)) / F.col("total"))
    # k-means passes over its input once per iteration, so the small table is written once.
    vectors = profiles.select(
        "country", array_to_vector(shares).alias("features"), F.col("top.category").alias("top_category"), (F.col("top.v") / F.col("total")).alias("top_share")
    ).checkpoint(eager=True)
    n_countries = vectors.count()
    if not n_countries:
        return vectors.select("country", F.lit(0).alias("cluster"), "top_category", "top_share", F.lit(0.0).alias("distance"))
    # k-means needs two rows. Counting every country twice moves no centre and provides them for one alone.
    model = KMeans(k=max(2, min(k, n_countries)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors.union(vectors))
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    squares = F.zip_with(vector_to_array("features"), F.element_at(centres, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda sum_, x: sum_ + x))
    return model.transform(vectors).select("country", F.col("cluster").cast("int").alias("cluster"), "top_category", "top_share", distance.alias("distance"))


def category_classifier() -> Pipeline:
    """Text pipeline: description words, hashed term frequencies weighted by
    IDF, multinomial naive Bayes over category indices in ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1),
        ]
    )


def with_description(df: DataFrame) -> DataFrame:
    """Adds ``text``: the commodity description followed by the code."""
    text = F.concat_ws(" ", F.coalesce(F.col("commodity"), F.lit("")), F.coalesce(F.col("comm_code"), F.lit("")))
    return df.withColumn("text", text)


def has_category() -> Column:
    """True for rows whose category is known (neither null nor empty)."""
    return F.col("category").isNotNull() & (F.col("category") != F.lit(""))


def train_category_model(labelled: DataFrame):
    """Fit the classifier on rows with a known category; returns (labels, model).

    The indexer, IDF and naive Bayes each pass over the training rows, so the
    three columns they need are materialized once.
    """
    train = labelled.select("comm_code", "commodity", "category").checkpoint(eager=True)
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    model = category_classifier().fit(indexer.transform(with_description(train)))
    return indexer.labels, model


def predict_categories(labels: list[str], model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_category`` and the model's ``confidence``."""
    scored = model.transform(with_description(rows))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability")))).drop(
        "text", "words", "tf", "features", "rawPrediction", "probability", "prediction"
    )


def predict_category_from_description(records: DataFrame) -> DataFrame:
    """Predicted category for records whose category is missing or empty, from a
    model trained on the records that have one."""
    recs = dedupe_records(records, "comm_code", "commodity", "category").checkpoint(eager=True)
    labels, model = train_category_model(recs.where(has_category()))
    todo = recs.where(~has_category()).select("record_id", "comm_code", "commodity")
    return predict_categories(labels, model, todo).select(
        "record_id", "comm_code", "commodity", "predicted_category", "confidence"
    )


def forecast_country_exports(records: DataFrame) -> DataFrame:
    """Next-year export value per country from a least-squares linear trend over
    its yearly export values (the last value when it has a single year)."""
    yearly = export_value_by_country_year(records)
    x, y = F.col("year").cast("double"), F.col("export_usd")
    stats = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max("year").alias("last_year"),
        F.max_by("export_usd", "year").alias("last_usd"),
    )
    n = F.col("n_years").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    intercept = (F.col("sy") - F.coalesce(slope, F.lit(0.0)) * F.col("sx")) / n
    nxt = (F.col("last_year") + 1).cast("double")
    trend = F.when(slope.isNotNull(), intercept + slope * nxt).otherwise(F.col("last_usd"))
    return stats.select(
        "country",
        "n_years",
        "last_year",
        "last_usd",
        (F.col("last_year") + 1).alias("forecast_year"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_usd"),
        F.coalesce(slope, F.lit(0.0)).alias("trend_per_year"),
    )
