import pytest

from squall.plans import features as FE

from conftest import assert_same, data_dir

CASES = [
    (FE.gram_matrix, FE.GRAM_MATRIX_SQL),
    (FE.style_content_distance, FE.STYLE_CONTENT_DISTANCE_SQL),
    (FE.feature_mse, FE.FEATURE_MSE_SQL),
    (FE.perceptual_distance, FE.PERCEPTUAL_DISTANCE_SQL),
    (FE.distance_by_lead, FE.DISTANCE_BY_LEAD_SQL),
    (FE.two_afc_score, FE.TWO_AFC_SCORE_SQL),
    (FE.precision_recall_curve, FE.PRECISION_RECALL_CURVE_SQL),
    (FE.average_precision, FE.AVERAGE_PRECISION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root, digits=5)


def test_average_precision_worked_example(spark):
    from squall.operators import features as ft
    pairs = spark.createDataFrame([("x", 1, 0.1, 1.0), ("x", 2, 0.2, 0.0), ("x", 3, 0.3, 1.0)],
                                  "dataset string, pair_id long, distance double, same double")
    row = ft.average_precision(ft.precision_recall_curve(pairs)).collect()[0]
    assert abs(row.ap - 5 / 6) < 1e-12


def test_curve_ignores_partitioning(spark):
    from squall.operators import features as ft
    rows = [("a" if i % 3 else "b", i, float(i % 7), float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "dataset string, pair_id long, distance double, same double")
    one = sorted(ft.precision_recall_curve(df.repartition(1)).select("pair_id", "rank", "tp").collect())
    many = sorted(ft.precision_recall_curve(df.repartition(7)).select("pair_id", "rank", "tp").collect())
    assert one == many


def test_gram_matrix_groups_by_matrix_row(spark):
    from squall.operators import features as ft
    maps = spark.createDataFrame([("e", 0, 1, "truth", 1, 0, [1.0, 2.0]), ("e", 0, 1, "truth", 1, 1, [3.0, 4.0, 5.0])],
                                 "id string, start int, lead int, source string, layer int, loc int, feats array<float>").repartition(2)
    gram = ft.gram_matrix(maps)
    assert {(r.c, r.d): r.g for r in gram.collect()} == {
        (0, 0): 5.0, (0, 1): 7.0, (1, 0): 7.0, (1, 1): 10.0, (0, 2): 15.0, (2, 0): 15.0, (1, 2): 20.0, (2, 1): 20.0, (2, 2): 25.0}
    aggregates = [line for line in gram._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert len(aggregates) == 1 and " d#" not in aggregates[0]
