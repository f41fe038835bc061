import numpy as np
import pytest

from sensorgrid.llm.whitening import whiten


@pytest.fixture()
def embeddings(spark):
    def build(vectors):
        rows = [(i, v, "clash") for i, v in enumerate(vectors)]
        return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")

    return build


def plain_whitening(vectors, components=4):
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return (x - fit.mean(axis=0)) @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(fit)), x, fit


def test_components_match_the_eigenvectors_of_the_covariance(embeddings):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) * np.geomspace(1, 0.02, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).tolist()
    vectors += vectors[:30] + vectors[:1] * 50
    odd = [None, [], [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("-inf")] + vectors[0][1:]]
    got = whiten(embeddings(vectors + odd)).toPandas()
    whitened, explained, x, fit = plain_whitening(vectors)
    assert len(got) == 4 * len(vectors)
    assert set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-10
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign((table * whitened).sum(axis=0))
    np.testing.assert_allclose(table * sign, whitened, atol=1e-8)
    np.testing.assert_allclose(got["explained"][:4], explained, rtol=1e-9)
    n, total = len(fit), fit.sum(axis=0)
    assert got["deviation"][::4].tolist() == [sum(int(n * a - b) ** 2 for a, b in zip(row, total)) for row in x]


def test_directions_without_variance_have_no_component(embeddings):
    plane = [[float(c) for c in (i % 7, i % 5, 1, i % 7 + i % 5, 0)] for i in range(35)]
    got = whiten(embeddings(plane)).toPandas()
    assert set(got["component"]) == {1, 2}
    whitened, _, _, _ = plain_whitening(plane, 2)
    np.testing.assert_allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 2)), np.abs(whitened), atol=1e-7)
    assert whiten(embeddings([[1.0, 2.0]] * 3)).count() == 0
    assert whiten(embeddings([])).count() == 0
    with pytest.raises(ValueError):
        whiten(embeddings([[1.0, 2.0], [1.0]]))
