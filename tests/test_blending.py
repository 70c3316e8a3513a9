"""Calibration and blend-weight searches over saved scores, against NumPy
versions of the same procedures on the collected rows."""

import os

import numpy as np
import pytest

from oracle import assert_same

from kernelwise.plans import saved_scores as ss

RUN = ["view", "seed", "model"]


def _pav_knots(x, y):
    """Knots of the least-squares non-decreasing fit, equal x pooled (pool-adjacent-violators)."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    ux, start = np.unique(x, return_index=True)
    counts = np.diff(np.append(start, len(x)))
    means = np.add.reduceat(y, start) / counts
    blocks = []  # [sum_wy, sum_w, first_x, last_x]
    for xi, mi, ci in zip(ux, means, counts):
        blocks.append([mi * ci, float(ci), xi, xi])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            b = blocks.pop()
            blocks[-1][0] += b[0]
            blocks[-1][1] += b[1]
            blocks[-1][3] = b[3]
    kx, ky = [], []
    for swy, sw, fx, lx in blocks:
        kx.append(fx)
        ky.append(swy / sw)
        if lx != fx:
            kx.append(lx)
            ky.append(swy / sw)
    return np.array(kx), np.array(ky)


def _oof_frame(spark, root):
    return ss._oof_with_truth(spark, root).select(*RUN, "row_id", "code", "probability").toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_isotonic_matches_pav(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = ss.isotonic_calibration(spark, root).toPandas()
    oof = _oof_frame(spark, root)
    test = ss._test_scores(spark, root).select("row_id", *RUN, "probability").toPandas()
    assert len(got) == len(test)
    got = got.set_index(["row_id", *RUN])
    for run, part in test.groupby(RUN):
        o = oof[(oof[RUN] == run).all(axis=1)]
        po = np.stack(o["probability"].to_numpy())
        pt = np.stack(part["probability"].to_numpy())
        mapped = np.zeros_like(pt)
        for j in range(pt.shape[1]):
            kx, ky = _pav_knots(po[:, j], (o["code"].to_numpy() == j).astype(float))
            mapped[:, j] = np.interp(pt[:, j], kx, ky)
        want = mapped / (mapped.sum(axis=1, keepdims=True) + 1e-10)
        for rid, w in zip(part["row_id"], want):
            np.testing.assert_allclose(got.loc[(rid, *run), "probability"], w, rtol=1e-9, atol=1e-12)
        # monotone: a higher raw entry never maps lower (before normalising)
        for j in range(pt.shape[1]):
            order = np.argsort(pt[:, j])
            assert np.all(np.diff(mapped[order, j]) >= -1e-12)


def _aligned_numpy(spark, root):
    runs, aligned = ss._aligned_oof(spark, root)
    pdf = aligned.toPandas()
    probs = np.stack([np.stack(p) for p in pdf["probs"]])
    return runs, probs, pdf["code"].to_numpy()


def _blend_loss(probs, code, w):
    b = np.clip(np.einsum("nrj,r->nj", probs, w), 1e-15, 1 - 1e-15)
    b = b / b.sum(axis=1, keepdims=True)
    return -np.log(b[np.arange(len(code)), code]).mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logloss_weights_reach_the_minimum(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = ss.blend_search_logloss(spark, root).toPandas()
    runs, probs, code = _aligned_numpy(spark, root)
    assert [tuple(r) for r in got[RUN].itertuples(index=False)] == [(v, int(s), m) for v, s, m in runs]
    w = got["weight"].to_numpy()
    assert (w >= 0).all() and abs(w.sum() - 1) < 1e-9
    loss = got["blend_log_loss"].iloc[0]
    assert abs(loss - _blend_loss(probs, code, w)) < 1e-9
    # expectation-maximisation for mixture weights converges to the global minimum
    q = probs[np.arange(len(code)), :, code]
    v = np.full(len(runs), 1.0 / len(runs))
    for _ in range(20000):
        v = v * (q / np.maximum(q @ v, 1e-300)[:, None]).mean(axis=0)
        v /= v.sum()
    assert loss <= _blend_loss(probs, code, v) + 1e-4
    assert loss <= min(_blend_loss(probs, code, np.eye(len(runs))[r]) for r in range(len(runs))) + 1e-12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hill_climb_equals_sequential_walk(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = ss.blend_search_accuracy(spark, root).toPandas()
    runs, probs, code = _aligned_numpy(spark, root)
    r = len(runs)

    def acc(w):
        return (np.einsum("nrj,r->nj", probs, w).argmax(axis=1) == code).mean()

    rng = np.random.default_rng(42)
    noise = rng.normal(0.0, 0.05, size=(1000, r))
    w = np.full(r, 1.0 / r)
    best = acc(w)
    equal = best
    for i in range(1000):
        c = np.clip(w + noise[i], 0.0, None)
        if c.sum() <= 0:
            continue
        c = c / c.sum()
        a = acc(c)
        if a > best:
            w, best = c, a
    np.testing.assert_allclose(got["weight"].to_numpy(), w, rtol=0, atol=1e-12)
    assert got["blend_accuracy"].iloc[0] == pytest.approx(best, abs=1e-12)
    assert best >= equal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lid_temperature_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(ss.lid_temperature(spark, root), ss.LID_TEMPERATURE_SQL, root, ["row_id"])
