import numpy as np
import pyarrow as pa
import pytest
from riskloom.operators.projection_forest import approximate_neighbors


def make_points_df(spark, points):
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(points)),
                "point": pa.array(points.tolist(), pa.list_(pa.float64())),
            }
        )
    )


def brute_force_knn(points, k=5):
    """Return exact k-nearest neighbors as (id, rank, neighbor_id, distance) rows by comparing all pairs."""
    rows = []
    with np.errstate(over="ignore"):
        for point_id, point in enumerate(points):
            distances = np.linalg.norm(points - point, axis=1)
            nearest_ids = [
                neighbor_id
                for neighbor_id in np.argsort(distances, kind="stable")[: k + 1]
                if neighbor_id != point_id
            ][:k]
            rows += [
                (point_id, rank, neighbor_id, distances[neighbor_id])
                for rank, neighbor_id in enumerate(nearest_ids, 1)
            ]
    return rows


def make_point_clouds():
    rng = np.random.default_rng(1)
    anisotropic = rng.normal(size=(500, 6)) * [1e6, 1e4, 1, 1, 1, 0] + 1e9
    with_duplicates = rng.normal(size=(450, 3))
    with_duplicates[::3] = with_duplicates[0]
    with_outliers = rng.normal(size=(200, 3))
    with_outliers[:4] = [
        [1e300, 0, 0],
        [-1.7e308, 1, 1],
        [1.7e308, 0, 0],
        [1e12, 1e12, 0],
    ]
    return {
        "stretched": anisotropic,
        "full of ties": rng.integers(0, 4, (400, 4)).astype(float),
        "a third identical": with_duplicates,
        "all identical": np.ones((100, 2)),
        "outliers": with_outliers,
        "fewer than k": rng.normal(size=(3, 2)),
        "single": np.zeros((1, 2)),
        "none": np.zeros((0, 2)),
    }


def test_approximate_neighbors_reach_high_recall_with_few_comparisons_in_high_dimensions(
    spark,
):
    points = np.random.default_rng(4).normal(size=(6000, 16))
    result = approximate_neighbors(make_points_df(spark, points), recall=0.93)
    neighbors_pdf = result.neighbors.toPandas()
    kth_distances = np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points]
    )
    assert (neighbors_pdf.groupby("id").neighbor_id.nunique() == 5).all() and len(
        neighbors_pdf
    ) == 30_000
    assert np.allclose(
        neighbors_pdf.distance,
        np.linalg.norm(
            points[neighbors_pdf.id] - points[neighbors_pdf.neighbor_id], axis=1
        ),
    )
    assert (
        0.9
        < (
            neighbors_pdf.distance <= kth_distances[neighbors_pdf.id] * (1 + 1e-12)
        ).mean()
        < 1
        and result.n_compared < len(points) / 4
    )


@pytest.mark.parametrize(
    "shape", ["a third identical", "outliers", "fewer than k", "single", "none"]
)
def test_approximate_neighbors_handle_edge_cases(spark, shape):
    points = make_point_clouds()[shape]
    actual = sorted(
        approximate_neighbors(
            make_points_df(spark, points), cell_rows=64
        ).neighbors.collect()
    )
    expected = brute_force_knn(points)
    kth_distances = {point_id: distance for point_id, _, _, distance in expected}
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert sum(row.distance <= kth_distances[row.id] for row in actual) >= 0.9 * len(
        actual
    )


def make_labelled_points(spark, n_rows, n_fraud):
    points = np.random.default_rng(5).integers(0, 50, (n_rows, 3)).astype(float)
    labels = pa.array(np.arange(n_rows) < n_fraud).cast(pa.int32())
    return points, spark.createDataFrame(
        pa.table(
            {
                "transactionid": np.arange(n_rows),
                "isfraud": labels,
                "features": points.tolist(),
            }
        )
    )
