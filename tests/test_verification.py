import numpy as np

from squall.operators.verify import edges_of_data, joint_histogram, uniform_edges
from squall.plans import models
from squall.plans import verification as V

from conftest import assert_same


def test_persistence_verification_matches_sql(spark, small):
    df = V.persistence_verification(spark, small)
    assert df.count() == 12
    assert_same(df, V.PERSISTENCE_VERIFICATION_SQL, small)


def test_persistence_verification_odd(spark, odd):
    assert_same(V.persistence_verification(spark, odd), V.PERSISTENCE_VERIFICATION_SQL, odd)


def test_histogram_with_even_bins_and_weights(spark):
    pairs = spark.createDataFrame([("m", 0.0, 9.9, 0.5), ("m", 4.9, 10.0, 2.0), ("m", 5.0, 0.0, 1.0), ("m", 11.0, 1.0, 1.0)],
                                  "model string, truth double, pred double, area double")
    edges = uniform_edges(2, 0, 10)
    assert edges == [0, 5, 10]
    assert sorted(map(tuple, joint_histogram(pairs, edges).collect())) == [("m", 0, 1, 2), ("m", 1, 0, 1)]
    assert sorted(map(tuple, joint_histogram(pairs, edges, weight="area").collect())) == [("m", 0, 1, 2.5), ("m", 1, 0, 1.0)]


def test_histogram_over_the_range_of_the_data(spark):
    rng = np.random.default_rng(7)
    values = [("m", float(a), float(b)) for a, b in rng.normal(10, 40, (300, 2))]
    pairs = spark.createDataFrame([*values, ("m", float("nan"), 900.0), ("m", None, -900.0)], "model string, truth double, pred double")
    edges = edges_of_data(pairs, 7)
    truth, pred = np.array([v[1:] for v in values]).T
    want, _, _ = np.histogram2d(truth, pred, 7, [[min(truth.min(), pred.min()), max(truth.max(), pred.max())]] * 2)
    found = np.zeros((7, 7))
    for r in joint_histogram(pairs, edges).collect():
        found[r.truth_bin, r.pred_bin] = r.n
    assert np.array_equal(found, want)
    assert edges_of_data(pairs.where("false"), 2) == [0.0, 0.5, 1.0]
    assert edges_of_data(spark.createDataFrame([(3.0, 3.0)], "truth double, pred double"), 1) == [2.5, 3.5]


def test_stored_forecasts_in_equal_bins(spark, small):
    found = models.joint_histogram(spark, small, edges=4)
    assert found.agg({"truth_bin": "max", "pred_bin": "max"}).first() == (3, 3)
    pairs = models.stored_pairs(spark, small).where("NOT isnan(truth) AND NOT isnan(pred)")
    assert found.agg({"n": "sum"}).first()[0] == pairs.count()
