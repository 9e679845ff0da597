"""Results over whole data folders, on small made-up tables: digests, empty tables and the pipeline."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from petrolens.llm import decontaminate, neighbours, repeats, url_filter, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=70):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(3, 9))) for _ in range(n))


def folder_of(spark, path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def documents(texts):
    return [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], DOCUMENTS


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_digests_of_texts_without_their_repeats(spark, tmp_path):
    shared, odd = words(1, 90), "é" * 450
    texts = [shared + words(2), words(3) + shared + " x " + shared[:420], odd, None, "", words(4), words(5, 5) + shared[50:449], words(6), words(6)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    want = []
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        want.append((k, len(d), sum(gone), len(re.findall(b"\1+", gone)), sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g))))
    got = repeats.cut_document_repeats(spark, folder_of(spark, tmp_path, documents=documents(texts)))
    assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect())) == want
    assert sum(w[3] for w in want) >= 6


def test_items_found_in_documents_and_the_share_that_contaminates(spark, tmp_path):
    passage, tail = words(10, 13), words(11, 247)
    texts = [passage + " " + tail, passage + " " + tail + " more", "say tiny item now", tail, None, passage.upper() + "! tiny ITEM"]
    items = [("b", passage), ("a10", "tiny item"), ("a9", passage + " and on"), ("c", ""), ("d", None)]
    folder = folder_of(spark, tmp_path, documents=documents(texts), benchmark=(items, "item_id string, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in decontaminate.contaminated_documents(spark, folder).collect()}
    both, none = sha256(b"a9,b"), sha256(b"")
    assert got == {
        0: (260, 13, 2, both, True), 1: (261, 13, 2, both, False), 2: (4, 2, 1, sha256(b"a10"), True),
        3: (247, 0, 0, none, False), 4: (0, 0, 0, none, False), 5: (15, 15, 3, sha256(b"a10,a9,b"), True),
    }


@pytest.mark.parametrize("job", [url_filter.judge_pages, warc.archive_pages, neighbours.nearest_embeddings], ids=["urls", "archives", "neighbours"])
def test_empty_tables_have_empty_results(spark, tmp_path, job):
    folder = folder_of(spark, tmp_path, pages=([], "page_id long, url string, html string"), embeddings=([], "vec_id long, embedding array<float>"))
    assert job(spark, folder).count() == 0


def test_the_pipeline_keeps_each_clean_document_once(spark, tmp_path):
    shared, passage = words(20), words(21, 20)
    good = [words(100 + i) + ".\n" + words(300 + i) + "." for i in range(80)]
    good[11], good[12] = shared + "\n" + good[11], shared + "\n" + good[12]
    near, copied = "start " + good[3] + " end", good[7]  # no whole line of the near copy repeats
    junk = [" ".join(random.Random(i).choices(["$$$", "!!!", "###", "11", "0", ">>>", "@"], k=120)) for i in range(60)]
    texts = [*good, near, words(500) + "\n" + passage, copied, *junk]
    labels = [(i, int(i < 83), 0) for i in range(len(texts))]
    folder = folder_of(spark, tmp_path, documents=documents(texts), labels=(labels, "doc_id long, quality int, toxic int"), benchmark=([("i", passage)], "item_id string, text string"))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    rows = out.collect()
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert sorted(r["doc_id"] for r in rows) == list(range(80))
    assert [i for i in kept if kept[i] != good[i]] == [12]
    assert shared not in kept[12] and kept[12].strip() == good[12].removeprefix(shared).strip()
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
