"""Segments users by their sending and receiving activity using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.legs import explode_legs
from tallyhouse.sources.workspace import Workspace

FEATURE_COLUMNS = ("sent_count", "received_count", "payees", "payers")

Point = Sequence[float]


def build_user_features(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count each user's sent and received transactions and their distinct payees and payers."""
    # After aggregating by sender and receiver, each leg represents one distinct counterparty.
    pair_counts = transactions.groupBy("sender_id", "receiver_id").agg(
        F.expr("count(*) AS amount")
    )
    aggregations = zip(
        ("sum(sent)", "sum(received)", "count(sent)", "count(received)"),
        FEATURE_COLUMNS,
    )
    activity = (
        explode_legs(pair_counts)
        .groupBy("user_id")
        .agg(*(F.expr(f"{expr} AS {name}") for expr, name in aggregations))
    )
    return users.select("user_id").join(activity, "user_id", "left").fillna(0)


def segment_users(
    transactions: DataFrame, users: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's features and ``segment``, with segments numbered from least to most active.

    Features are log-transformed so that a few very large accounts do not dominate the clustering.
    Users with identical features are collapsed into one weighted point, which leaves far fewer points than users.
    """
    work = Workspace(transactions.sparkSession)
    user_features = work.save(build_user_features(transactions, users))
    features_sql = f"array({', '.join(f'log1p({feature})' for feature in FEATURE_COLUMNS)}) AS features"
    points, point_count = work.save_counted(
        user_features.groupBy(*FEATURE_COLUMNS).count().selectExpr("*", features_sql)
    )
    if point_count <= num_segments:
        centroids = [row.features for row in points.collect()]
    else:
        vectors = points.withColumn("features", array_to_vector("features"))
        model = KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.01).fit(
            vectors
        )
        centroids = _reseed_empty_clusters(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_segments,
        )
    return _assign_clusters(user_features, sorted(centroids, key=sum)).drop("distances")


def _assign_clusters(df: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the squared ``distances`` to each centroid and ``segment``, the 1-based index of the nearest one."""
    distance_exprs = (
        " + ".join(
            f"pow(log1p({feature}) - {coord!r}D, 2)"
            for feature, coord in zip(FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    with_distances = df.selectExpr(
        "*", f"cast(array({', '.join(distance_exprs)}) AS array<double>) AS distances"
    )
    return with_distances.selectExpr(
        "*", "int(array_position(distances, array_min(distances))) AS segment"
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed each cluster that k-means left empty at the point farthest from its nearest centroid."""
    while True:
        farthest_point = F.expr(
            "max((array_min(distances) AS distance, features)) AS worst"
        )
        farthest_by_segment = dict(
            _assign_clusters(points, centroids)
            .groupBy("segment")
            .agg(farthest_point)
            .collect()
        )
        if len(farthest_by_segment) == num_clusters:
            return centroids
        centroids = [
            *(centroids[segment - 1] for segment in sorted(farthest_by_segment)),
            max(farthest_by_segment.values()).features,
        ]
