import numpy as np
from tallyfold.llm.darts import band_keys, signature
from tallyfold.llm.hashing import mixed


def _mean_agreement(a, b, weights_a=None, weights_b=None):
    agree = []
    for seed in range(40):
        salt = mixed(np.array([seed], np.uint64))
        x, y = (signature(mixed(e ^ salt), 128, w) for e, w in ((a, weights_a), (b, weights_b)))
        agree.append((x == y).mean())
    return np.mean(agree)


def test_agreement_estimates_similarity():
    numbers = np.arange(3000, dtype=np.uint64)
    for a, b in ((numbers[:900], numbers[100:1000]), (numbers[:9], numbers[1:10]), (numbers[:2000], numbers[1000:3000]), (numbers[:1], numbers[:1])):
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(_mean_agreement(a, b) - exact) < 0.03


def test_weights_count():
    elements = np.arange(50, dtype=np.uint64)
    rng = np.random.default_rng(1)
    a, b = rng.uniform(0.1, 4, 50), rng.uniform(0.1, 4, 50)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(_mean_agreement(elements, elements, a, b) - exact) < 0.03


def test_bands_agree_where_all_their_values_do():
    a = np.arange(1.0, 126.0)
    b = a.copy()
    b[7] = 0.5
    assert np.flatnonzero(band_keys(a, 25) != band_keys(b, 25)).tolist() == [1]
