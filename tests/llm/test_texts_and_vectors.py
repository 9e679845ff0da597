"""Fingerprints, fill-in-the-middle texts and whitened vectors against plain versions, on rows made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrolens.llm import fill_in_middle, fingerprint, whitening
from petrolens.llm.common import followers

ODD = ["", None, " ", "a", " two words ", "é ü　ß 油田 gas\n", "has <M> inside", "x" * 3000, "a\x00b c", "tab\tand\r\nline  end \n", "word " * 500, "almost <P sentinel < M>"]


def prose(seed, words):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, words))


def test_the_next_document_is_found_across_ranges(spark):
    ids = [None, None, -5, 0, 3, 3, 3, 2**62, -(2**62), *range(100, 400)]
    rows = [(i, f"text {k}", "kept", k) for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, next string, _range int").repartition(5)
    got = followers(docs.drop("_range"), ["doc_id", "text"]).collect()
    after = {r["text"]: r["next"]["text"] for r in got}
    assert len(got) == len(rows) and sorted(after.values()) == sorted(after)  # one ring over all rows
    at, seen = next(r["text"] for r in got if r["doc_id"] == -(2**62)), []
    for _ in rows:
        seen.append(at)
        at = after[at]
    assert [ids[int(t.split()[1])] for t in seen] == sorted((i for i in ids if i is not None)) + [None, None]
    alone = followers(docs.where("doc_id = -5"), ["text"]).first()
    assert alone["next"]["text"] == alone["text"]
    assert followers(docs.limit(0), ["text"]).count() == 0


def test_entropies_are_those_of_byte_counts():
    data = np.frombuffer(("aaaaaaaaaaaaaaaaaaaaaab" + prose(1, 40)).encode(), np.uint8)
    want = []
    for i in range(len(data) - fingerprint.WINDOW + 1):
        share = np.bincount(data[i : i + fingerprint.WINDOW]) / fingerprint.WINDOW
        want.append(-(share[share > 0] * np.log2(share[share > 0])).sum() / np.log2(fingerprint.WINDOW) * (fingerprint.STEPS - 1))
    assert np.abs(fingerprint.entropy_steps(data) - want).max() <= 1


def test_features_are_the_rarest_of_their_neighbourhoods(monkeypatch):
    texts = [(t or "").encode() for t in [*ODD, prose(2, 900), prose(3, 40)]]
    ranks = np.random.default_rng(4).permutation(fingerprint.STEPS)
    side = fingerprint.Texts.of(texts)
    want = []
    for start, text in zip(side.starts, texts):
        windows = range(max(1, len(text) - fingerprint.WINDOW + 1)) if text else []
        rank = [ranks[fingerprint.entropy_steps(side.data[start + i : start + i + fingerprint.WINDOW])[0]] for i in windows]
        wins = [0] * len(rank)
        for first in range(1 - fingerprint.NEAR, len(rank)) if rank else ():
            near = range(max(0, first), min(len(rank), first + fingerprint.NEAR))
            wins[min(near, key=lambda i: (rank[i], i))] += 1
        want += [start + i for i, n in enumerate(wins) if n >= fingerprint.LEAST]
    for block in (fingerprint.BLOCK, 100):  # in one block, and in blocks that cut texts
        monkeypatch.setattr(fingerprint, "BLOCK", block)
        assert fingerprint.features(side, ranks).tolist() == want


def test_likeness_follows_what_texts_share(spark):
    base = prose(5, 400)
    texts = [*ODD, base, base, base + " and more", base[: len(base) // 2] + prose(6, 200), prose(7, 400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rarity = fingerprint.learn_rarity(docs)
    assert sum(rarity.counts) == sum(max(1, len(t.encode()) - fingerprint.WINDOW + 1) for t in texts if t)
    made = {r["doc_id"]: bytes(r["f"]) for r in docs.select("doc_id", rarity.fingerprint(F.col("text")).alias("f")).collect()}
    at = len(ODD)
    assert made[at] == made[at + 1] and made[0] == made[1] == b""
    near = [fingerprint.likeness(made[at], made[at + i]) for i in range(1, 5)]
    assert near[0] == 1 and near[1] > 0.9 and 0.3 < near[2] < 0.7 and near[3] < 0.1
    assert fingerprint.learn_rarity(docs.limit(0)).counts == (0,) * fingerprint.STEPS


def test_edited_documents_stay_alike(spark, data_root):
    told = fingerprint.document_fingerprints(spark, f"{data_root}/sf0.01").where("n_chars >= 400")
    likely, unlikely = told.agg(F.avg((F.col("near_edited") > 0.4).cast("int")), F.avg((F.col("near_next") > 0.2).cast("int"))).first()
    assert likely > 0.97 and unlikely < 0.02


def test_rearranged_texts_match_their_definition_and_come_back(spark):
    texts = [t for t in [*ODD, prose(8, 50)] for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = docs.withColumn("made", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"), share=90))
    made = made.withColumn("back", fill_in_middle.restored(F.col("made.output"), F.col("made.form")))
    forms = set()
    for r in made.collect():
        text, got = r["text"] or "", r["made"]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        drawn = hashlib.sha256(f"42:{r['doc_id']}".encode()).hexdigest()
        h = [int(drawn[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        form = "plain" if not text or "<M>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(got) == (len(tokens), form, *sizes, output)
        assert r["back"] == text and r["form"] == "kept"
        forms.add(form)
    assert forms == {"plain", "spm", "psm"}
    nameless = docs.limit(3).select(fill_in_middle.fill_in_middle(F.col("text"), F.lit(None)).alias("made"))
    assert nameless.count() == 3 and nameless.limit(0).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 5, 2, 1, 0, 0], list(range(1, 40)), [1e-3, 1, 1e3], [0, 0], [3], [7] * 30])
def test_the_largest_eigenvalues_are_found(spectrum):
    n = len(spectrum)
    turned = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = (turned * spectrum) @ turned.T
    values, vectors = whitening.principal_components((matrix + matrix.T) / 2)
    assert values == pytest.approx([v for v in sorted(spectrum, reverse=True) if v][:16], rel=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * max(spectrum))


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    x = np.random.default_rng(9).normal(size=(400, 20)) * np.linspace(0.1, 2, 20)
    x[100:250] = x[0]  # many copies of one vector count once
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    odd = [(1000, None, 0), (1001, [None] * 20, 0), (1002, [float("nan")] * 20, 0), (1003, [float("inf")] + [0.0] * 19, 0), (None, x[5].tolist(), 0), (7, x[7].tolist(), 7)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x long").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    whole = np.floor(64 * x).astype(np.int64)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((whole - fit.mean(0)) @ axes[:, ::-1][:, :16]) / np.sqrt(values[::-1][:16])
    table = got[got["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(table.to_numpy()), np.abs(want), atol=1e-8)
    assert len(got) == (len(x) + 2) * 16 and set(got["n"]) == {len(fit)}
    assert got["identity_error"].max() < 1e-9
    assert got[got["component"] == 1].set_index("vec_id")["deviation"].loc[3] == ((len(fit) * whole[3] - fit.sum(0)) ** 2).sum()
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(values[::-1][:16] / values.sum())


def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path):
    for name, rows in {"none": [], "null": [(1, None)], "one": [(1, [1.0, 2.0])], "empty": [(1, []), (2, [])], "lengths": [(1, [1.0]), (2, [1.0, 0.0, 3.0]), (3, [])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_embeddings(spark, str(tmp_path / name)).count() == (6 if name == "lengths" else 0)
