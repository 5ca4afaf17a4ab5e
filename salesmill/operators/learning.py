"""Small models fitted with Spark and returned as column expressions, so scoring is map-only.

Fitted parameters are rounded to remove noise caused by floating-point summation order, so the same
rows produce the same model under any partitioning.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    rint,
    stddev_pop,
)

from salesmill.sources.workspace import materialise


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, weight: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label_col``.

    Features should be non-null and of roughly unit scale, such as logarithms and log-odds.
    Training rows are first aggregated into bins of width 0.05, so the optimiser iterates over
    weighted bins instead of individual rows.
    """
    binned_features = [(rint(col(name) * 20) / 20).alias(name) for name in feature_cols]
    bins = train_df.groupBy(
        *binned_features, col(label_col).cast("double").alias("label")
    ).agg(F.sum(weight).cast("double").alias("weight"))
    bins = materialise(bins, "training_cells")
    class_totals = dict(bins.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return lit((class_totals.get(1.0, 0) + 0.5) / (sum(class_totals.values()) + 1))
    # Regularisation has the weight of one example, so it only matters for separable classes.
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / sum(class_totals.values())
    )
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(bins)
    model = regression.fit(vectors)
    terms = [
        col(name) * round(float(c), 5)
        for name, c in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 5)))))


def standardise(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Scale each column to mean 0 and variance 1 over ``df``. Constant columns become 0."""
    moments = df.agg(
        *[array(avg(column), stddev_pop(column)) for column in columns]
    ).first()
    rounded = [[round(moment or 0.0, 9) for moment in pair] for pair in moments]
    return [
        (column - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(columns, rounded)
    ]


def k_means(
    points: DataFrame, feature_cols: Sequence[str], start: str, tolerance: float = 0.02
) -> Column:
    """Run Lloyd's algorithm from the cluster assignment in ``start`` and return the final one.

    No iteration increases the within-cluster sum of squares, so the result is no worse than the
    initial assignment. At most a ``tolerance`` fraction of the points end up closer to another
    centroid than to their own. Each iteration aggregates the materialised ``points`` once, to one
    row per cluster.
    """

    def update_centroids(
        current: Column, previous: Column
    ) -> tuple[dict[int, list[float]], float]:
        clusters = points.groupBy(current.alias("cluster")).agg(
            array(*[F.round(avg(name), 9) for name in feature_cols]).alias("mean"),
            count("*").alias("points"),
            count_if(current != previous).alias("moved"),
        )
        rows = clusters.collect()
        reassigned_fraction = sum(row.moved for row in rows) / max(
            sum(row.points for row in rows), 1
        )
        return {row.cluster: row.mean for row in rows}, reassigned_fraction

    assignment = col(start)
    centroids, _ = update_centroids(assignment, assignment)
    while len(centroids) > 1:
        new_assignment = _nearest_centroid(feature_cols, centroids)
        centroids, reassigned_fraction = update_centroids(new_assignment, assignment)
        if reassigned_fraction <= tolerance:
            break
        assignment = new_assignment
    return assignment


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: dict[int, list[float]]
) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = [
            f"(`{name}` - {coordinate!r}D)"
            for name, coordinate in zip(feature_cols, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    candidates = [
        f"struct({squared_distance_sql(centroid)} AS d, {cluster} AS id)"
        for cluster, centroid in centroids.items()
    ]
    return expr(f"least({', '.join(candidates)}).id")
