"""Vector compression and clustering against plain Python with exact integers."""

import hashlib
import math
import random

import pytest

from scoutbook.llm import centroids, jobs, vector_codes, vectors
from scoutbook.llm.tables import ship_package

SCHEMA = "vec_id long, embedding array<float>, label int, row string, x string, code string"


def usable(vector, dims=64):
    return vector is not None and len(vector) == dims and all(c is not None and math.isfinite(c) for c in vector)


def squares(a, b):
    return sum((p - q) ** 2 for p, q in zip(a, b))


def nearest(x, entries):
    return min((squares(x, e), k) for k, e in enumerate(entries))


def refined(rows, entries, rounds):
    """Entries after so many rounds of assignment and floored means."""
    for _ in range(rounds):
        groups = [[] for _ in entries]
        for x in rows:
            groups[nearest(x, entries)[1]].append(x)
        entries = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, entries)]
    return entries


def plain_codes(table, dims=64, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * c) for c in v], label) for i, v, label in table if usable(v, dims))
    w = dims // parts
    books = [refined([x[p * w:(p + 1) * w] for _, x, _ in kept], [x[p * w:(p + 1) * w] for _, x, _ in kept[:entries]], rounds)
             for p in range(parts)]
    coded = {i: [nearest(x[p * w:(p + 1) * w], books[p]) for p in range(parts)] for i, x, _ in kept}
    errors = {i: sum(d for d, _ in found) for i, found in coded.items()}
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in coded[i]), errors[i], sum(errors[j] for j, _, m in kept if m == label), digest)
            for i, _, label in kept}


def plain_clusters(table, dims=64, clusters=16, rounds=3):
    kept = {i: [math.floor(64 * c) for c in v] for i, v, _ in table if usable(v, dims)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middles = refined(list(kept.values()), [kept[i] for i in order[:clusters]], rounds)
    found = {i: nearest(x, middles) for i, x in kept.items()}
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    return {(i, k, d, sum(e for e, j in found.values() if j == k), sum(e for e, _ in found.values()), digests[k])
            for i, (d, k) in found.items()}


@pytest.fixture(scope="module")
def table():
    """Made-up vectors in loose clusters, with ties, copies, and unusable ones."""
    pick = random.Random(3)
    middles = [[pick.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = [(10 * i - 500, [c + pick.gauss(0, 0.1) for c in pick.choice(middles)], pick.choice([None, 1, 2])) for i in range(300)]
    rows += [(5000 + i, [float(pick.choice([-1, 0, 1])) for _ in range(64)], 3) for i in range(60)]
    rows += [(6000 + i, rows[i % 3][1], i) for i in range(40)]
    rows += [(7000, None, 1), (7001, [], 1), (7002, [0.5] * 63, 1), (7003, [None] + [0.5] * 63, 1),
             (7004, [math.nan] * 64, 1), (7005, [math.inf] + [0.0] * 63, 1), (7006, [0.0] * 64, None), (7007, [9.0] * 64, None)]
    # Steps of 1/8192 are exact in the table's single precision.
    return [(i, v if not usable(v, len(v or [])) else [round(c * 8192) / 8192 for c in v], label) for i, v, label in rows]


def write(spark, rows, folder):
    ship_package(spark)
    spark.createDataFrame([(*r, "made", "up", "text") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize("rows", [slice(None), slice(5), slice(0)])
def test_codes_and_clusters_equal_plain_python(spark, scratch, table, rows):
    folder = write(spark, table[rows], scratch)
    assert {tuple(r) for r in jobs.coded_vectors(spark, folder).collect()} == plain_codes(table[rows])
    assert {tuple(r) for r in jobs.clustered_vectors(spark, folder).collect()} == plain_clusters(table[rows])


def test_given_embeddings_equal_plain_python(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in jobs.coded_vectors(spark, folder).collect()} == plain_codes(rows)
    assert {tuple(r) for r in jobs.clustered_vectors(spark, folder).collect()} == plain_clusters(rows)


def test_huge_components_are_limited(spark, scratch):
    """Sums that no longer fit 64 bits are null."""
    rows = [(k, [3e38 * (-1) ** (k % 3 * c) for c in range(64)], 1) for k in range(40)] + [(None, [1.0] * 64, None)]
    folder = write(spark, rows, scratch)
    assert len(jobs.coded_vectors(spark, folder).collect()) == 41
    assert len(jobs.clustered_vectors(spark, folder).collect()) == 41


def test_other_numbers_of_parts_and_clusters(spark, scratch, table):
    short = [(i, None if v is None else v[:12], label) for i, v, label in table]
    read = spark.read.parquet(f"{write(spark, short, scratch)}/embeddings.parquet")
    coded, books = vector_codes.compress(read, ["label", "row"], dims=12, parts=3, entries=5, rounds=2)
    assert coded.columns == ["vec_id", "label", "row", "code", "error"]
    want = plain_codes(short, 12, 3, 5, 2)
    assert {(r["vec_id"], r["code"].hex(), r["error"], vectors.digest(books)) for r in coded.collect()} == {(*w[:3], w[4]) for w in want}
    found, _ = centroids.cluster(read, ["label"], dims=12, clusters=4, rounds=2)
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()} == {w[:3] for w in plain_clusters(short, 12, 4, 2)}
