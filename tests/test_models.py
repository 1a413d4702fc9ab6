import numpy as np
import pytest

from squall.plans import models as M

from conftest import assert_same, data_dir, duck

CASES = [
    (M.pair_truth_pred, M.PAIR_TRUTH_PRED_SQL),
    (M.binarize_pairs, M.BINARIZE_PAIRS_SQL),
    (M.scores_by_lead, M.SCORES_BY_LEAD_SQL),
    (M.pod_by_model, M.POD_BY_MODEL_SQL),
    (M.success_rate_by_model, M.SUCCESS_RATE_BY_MODEL_SQL),
    (M.csi_by_model, M.CSI_BY_MODEL_SQL),
    (M.bias_by_model, M.BIAS_BY_MODEL_SQL),
    (M.contingency_stats, M.CONTINGENCY_STATS_SQL),
    (M.joint_histogram, M.JOINT_HISTOGRAM_SQL),
    (M.score_histogram, M.SCORE_HISTOGRAM_SQL),
    (M.performance_table, M.PERFORMANCE_TABLE_SQL),
    (M.pixel_errors, M.PIXEL_ERRORS_SQL),
    (M.adversarial_scores, M.ADVERSARIAL_SCORES_SQL),
    (M.reconstruction_scores, M.RECONSTRUCTION_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root, digits=5)


def _ssim(a, b, r=255.0):
    c1, c2 = (0.01 * r) ** 2, (0.03 * r) ** 2
    vals = []
    for y in range(a.shape[0] - 6):
        for x in range(a.shape[1] - 6):
            pa, pb = a[y:y + 7, x:x + 7].ravel(), b[y:y + 7, x:x + 7].ravel()
            ma, mb = pa.mean(), pb.mean()
            va, vb = pa.var(ddof=1), pb.var(ddof=1)
            cov = ((pa - ma) * (pb - mb)).sum() / 48
            vals.append((2 * ma * mb + c1) * (2 * cov + c2) / ((ma * ma + mb * mb + c1) * (va + vb + c2)))
    return float(np.mean(vals))


def test_dssim_matches_brute_force(spark, small):
    got = {(r.model, r.id, r.start, r.lead): r.dssim for r in M.dssim_by_frame(spark, small).collect()}
    rows = duck(small).execute(
        "WITH j AS (" + M.PAIR_TRUTH_PRED_SQL + ") SELECT model, id, start, lead, list(truth ORDER BY k), "
        "list(pred ORDER BY k) FROM j GROUP BY ALL").fetchall()
    assert len(got) == len(rows)
    for model, i, s, lead, tr, pr in rows[:150]:
        a, b = np.array(tr).reshape(16, 16), np.array(pr).reshape(16, 16)
        want = None if np.isnan(a).any() or np.isnan(b).any() else (1 - _ssim(a, b)) / 2
        g = got[(model, i, s, lead)]
        assert (g is None) == (want is None)
        if want is not None:
            assert abs(g - want) < 1e-9


def test_dssim_identical_frames_is_zero(spark):
    df = spark.createDataFrame(
        [("m", 1, 16, 16, list(map(float, range(256))), list(map(float, range(256))))],
        "model string, k int, h int, w int, truth_px array<double>, pred_px array<double>")
    from squall.operators.verify import dssim
    assert abs(dssim(df, ["model", "k"]).collect()[0].dssim) < 1e-12


def test_forecast_skill_report_stored_rows_match_contingency(spark, small):
    rep = M.forecast_skill_report(spark, small)
    stats = {(r.model, r.lead): r for r in M.contingency_stats(spark, small).collect()}
    rows = rep.where("threshold = 74 and model <> 'persistence'").collect()
    assert len(rows) == len(stats)
    for r in rows:
        s = stats[(r.model, r.lead)]
        assert (r.hits, r.misses, r.false_alarms, r.correct_rejections) == \
            (s.hits, s.misses, s.false_alarms, s.correct_rejections)
    assert rep.where("model = 'persistence'").count() > 0
