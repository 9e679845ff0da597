"""Corpus operators against plain versions of what they compute, on rows made up for the tests."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petrolens.llm import decontaminate, line_dedup, mixing, neighbours, quality, repeats, similarity, toxicity, url_filter, warc
from petrolens.llm.labels import held_out

DOCS = "doc_id long, text string, source string, size string, _document int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed, words=60, lines=4):
    draw = np.random.default_rng(seed)
    return "\n".join(" ".join(f"w{x}" for x in draw.integers(0, 5000, words // lines)) for _ in range(lines))


@pytest.fixture(scope="module")
def odd_texts():
    a, b = prose(1), prose(2)
    return [a, b, a, a.replace("w1", "W1"), a + " end", b[:150], "", None, " \n\t", "short text", "Short  TEXT", "é ü ß " * 200, "x" * 1500,
            prose(3) + "\n" + b, "\n".join([prose(5, 60, 1)] * 3), prose(4, 6000, 40), "a\r\nb", "\x00 odd"]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    """Null ids, repeated rows, and columns whose names the operators use themselves."""
    rows = [(i, t, "s" if i % 3 else None, "kept", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, (0, odd_texts[0], None, "kept", 0), (None, odd_texts[1], "t", None, None), (None, None, None, None, None)], DOCS)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_every_operator_takes_empty_and_odd_tables(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2, None if i == 5 else int(i % 5 == 0)) for i in range(12)] + [(None, 1, 1), (99, None, None)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, prose(2)[:100]), (2, None), (None, "short text"), (3, "")], "item_id long, text string")
    jobs = {
        "lines": line_dedup.dedup_lines, "repeats": repeats.cut_repeats, "similar": similarity.group_similar, "one of similar": similarity.drop_similar,
        "mixture": mixing.mixture, "mix": mixing.mix, "quality": lambda d: quality.score_quality(d, labels),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels), "benchmark": lambda d: decontaminate.drop_contaminated(d, bench),
        "hits": lambda d: decontaminate.benchmark_hits(d, bench), "no labels": lambda d: quality.score_quality(d, labels.limit(0)),
        "no benchmark": lambda d: decontaminate.benchmark_hits(d, bench.limit(0)), "no toxic labels": lambda d: toxicity.score_toxicity(d, labels.limit(0)),
    }
    whole = {"lines", "repeats", "similar", "mixture", "quality", "toxicity", "no labels", "no toxic labels"}
    for name, job in jobs.items():
        assert job(odd_docs.limit(0)).count() == 0, name
        count = job(odd_docs).count()
        assert count == odd_docs.count() if name in whole else count > 0, name
    assert {r["quality_score"] for r in jobs["no labels"](odd_docs).collect()} == {0.5}


def test_columns_of_the_caller_keep_their_values(spark):
    names = ["document", "_document", "size", "source_size", "target", "copies", "copy", "carried", "lines", "quality_score", "removed_lines", "hit", "stays", "next"]
    text = prose(6)
    bench, labels = spark.createDataFrame([(1, prose(2)[:100])], "item_id long, text string"), spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    rows = [(i, t, "s", len(t), *(f"{n} {i}" for n in names)) for i, t in enumerate([text, text, prose(7), prose(8) + "\n" + text])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    jobs = {
        "similar": similarity.drop_similar, "mix": mixing.mix, "benchmark": lambda d: decontaminate.drop_contaminated(d, bench),
        "quality stage": lambda d: corpus_pipeline.carrying(d, ["doc_id", "text"], lambda r: quality.score_quality(r, labels)),
        "lines stage": lambda d: corpus_pipeline.cut_repeated_lines(spark, d, ""),
    }
    for name, job in jobs.items():
        got = job(docs)
        assert got.columns == docs.columns, name
        kept = got.collect()
        assert kept and all(r[n] == f"{n} {r['doc_id']}" for r in kept for n in names), name


def test_long_lists_of_many_shapes_judge_exactly(spark, monkeypatch):
    draw = np.random.default_rng(12)
    part = lambda: f"x{draw.integers(40)}"
    rules = {".".join(part() for _ in range(draw.integers(1, 5))) + "/" + "p" * draw.integers(15) for _ in range(3000)}
    rules = {r: ("block", "allow")[int(draw.integers(2))] for r in sorted(rules)}
    urls = ["http://" + ".".join(part() for _ in range(draw.integers(1, 6))) + "/" + "p" * draw.integers(20) for _ in range(1500)]
    pages, listed = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), spark.createDataFrame(list(rules.items()), "rule string, verdict string")

    def judged(url):
        host, _, path = url[7:].partition("/")
        labels, path = host.split("."), "/" + path
        fits = [r for n in range(len(labels)) for p in range(1, len(path) + 1) if (r := ".".join(labels[n:]) + path[:p]) in rules]
        rule = max(fits, key=lambda r: (len(r), len(r.partition("/")[0]), r), default=None)
        return rule, rules.get(rule, "allow")

    want = [(i, *judged(u)) for i, u in enumerate(urls)]
    for most in (url_filter.MOST_RULES, 10):  # held in filters, and found by a join
        monkeypatch.setattr(url_filter, "MOST_RULES", most)
        assert sorted(map(tuple, url_filter.judge_urls(pages, listed).select("page_id", "rule", "verdict").collect())) == want


def test_mixture_reaches_targets_and_never_exceeds_them_by_much(spark):
    sizes = {None: 10, "a": 1000, "b": 3000, "c": 50, "d": 2000, "é": 400}
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    want, open_to = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_to:
        rest = sum(sizes.values()) - sum(want[s] for s in sizes if s not in open_to)
        share = {s: rest * weight[s] / sum(weight[x] for x in open_to) for s in open_to}
        full = {s for s in open_to if share[s] > 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] for s in full} if full else share
        open_to = open_to - full if full else set()
    assert got == {s: pytest.approx(v) for s, v in want.items()}
    docs = spark.createDataFrame([(i, "w " * (1 + i % 40), "ab"[i % 7 == 0]) for i in range(4000)], "doc_id long, text string, source string")
    planned = mixing.mixture(docs).withColumn("taken", F.col("size") * F.col("copies"))
    for r in planned.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
    assert planned.where("copies > 3").count() == 0
    assert mixing.mix(docs).count() == planned.agg(F.sum("copies")).first()[0]


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"w{i} " * 10, "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    planned = mixing.mixture(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.01) for r in planned.collect())


def test_rules_judge_urls_exactly(spark):
    draw = np.random.default_rng(3)
    hosts = ["com", "example.com", "www.example.com", "notexample.com", "shop.net", "net", "a.b.c.org", ""]
    paths = ["", "/", "/en/", "/en/x", "/english", "/es/a?b", "/fr/", "/EN/", "/es"]
    urls = [None, "no scheme", "HTTP://WWW.Example.COM/en/#x", "x://com?://net/es/", *(f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(300))]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = dict(url_filter.RULES) | {f"h{i}.org/p{i}": "block" for i in range(200)}
    got = url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string"))

    def judged(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [r for r in rules if (h := r.partition("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h):])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule, "allow")

    assert rows_of(got, "page_id", "host", "path", "rule", "verdict") == sorted(((i, *judged(u)) for i, u in enumerate(urls)), key=repr)


def test_a_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(universe.where("cast(key as int) % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key").cast("int") % 7 == 0)).count() == 0


def test_later_copies_of_line_runs_go(spark):
    texts = ["a b c\nd e f\ng h", "x\na b c\nd e f\n\ng h", "a b c\nd e f\ng h\nq", "a b c\nz", "m n o p q\nr\nm n o p q", "m n o\np q", "g h\na b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(rows_of(line_dedup.dedup_lines(docs, 5), "doc_id", "text"))
    seen, want = set(), {}
    for i, t in enumerate(texts):
        lines = t.split("\n")
        at = [k for k, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(at)):
            for b in range(a, len(at)):
                run = tuple(lines[k] for k in at[a : b + 1])
                if sum(len(x.split()) for x in run) >= 5:
                    if run in seen:
                        gone |= set(range(at[a], at[b] + 1))
                    seen.add(run)
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert got == want


def test_copies_of_which_only_blank_lines_are_left_go(spark):
    text = "\n\n".join(" ".join(f"p{k}w{i}" for i in range(60)) for k in range(4))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert rows_of(corpus_pipeline.cut_repeated_lines(spark, docs, ""), "doc_id", "text") == [(1, text)]


def test_strings_that_occur_again_are_cut(spark, odd_texts):
    for long, gram in ((60, 20), (31, 30)):
        data = [(t or "").encode() for t in odd_texts]
        seen = Counter(d[p : p + long] for d in data for p in range(len(d) - long + 1))
        want = []
        for i, d in enumerate(data):
            covered = bytearray(len(d))
            for p in range(len(d) - long + 1):
                if seen[d[p : p + long]] > 1:
                    covered[p : p + long] = b"\x01" * long
            want.append((i, len(d), bytes(x for x, c in zip(d, covered) if not c)))
        docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
        got = sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in repeats.cut_repeats(docs, long, gram).collect())
        assert got == want


def test_texts_that_share_only_short_strings_stay_whole(spark):
    texts = [prose(20 + i)[:12] + prose(7)[:45] + prose(60 + i)[:12] for i in range(30)]  # made up: 45 bytes in common, of 60 needed
    got = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 60, 20).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == list(enumerate(texts))


def test_anchors_with_many_segments_are_compared_by_hash(spark, odd_texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    want = rows_of(repeats.cut_repeats(docs, 60, 20), "doc_id", "kept")
    monkeypatch.setattr(repeats, "TOGETHER", 1)
    assert rows_of(repeats.cut_repeats(docs, 60, 20), "doc_id", "kept") == want


def ngrams(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_groups_of_similar_documents(spark):
    draw, texts = np.random.default_rng(5), []
    for group in range(12):
        base = prose(100 + group, 30 + 20 * group, 1).split()
        for _ in range(14):
            words = list(base)
            for _ in range(draw.integers(0, 2 + len(base) // 25)):
                words[draw.integers(len(words))] = f"new{draw.integers(10**6)}"
            texts.append(" ".join(words))
    texts += ["", None, "a b", "A  b", "a b c d e", "a b c d e f"]
    sets, parent = [ngrams(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = top(i), top(j)
                parent[max(x, y)] = min(x, y)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = sorted((i, len(s), top(i)) for i, s in enumerate(sets))
    assert rows_of(similarity.group_similar(docs), "doc_id", "size", "component_id") == sorted(want, key=repr)
    kept = {r["doc_id"] for r in similarity.drop_similar(docs).collect()}
    assert kept == {top(i) for i in range(len(texts))}


def test_one_of_each_group_stays_where_ids_are_missing_or_repeat(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(None, one), (None, one + " x"), (None, one + " y"), (7, two), (7, two + " x"), (None, two + " y"), (7, three), (None, three + " x")]
    kept = similarity.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", None), ("b", 7), ("c", 7)]


def test_pairs_that_nothing_else_resembles_are_linked(spark):
    sizes, texts = [(48, 58), (48, 59), (48, 60), (47, 58), (38, 47), (48, 61)], []
    for i in range(40 * len(sizes)):
        small, large = sizes[i % len(sizes)]
        words = [f"w{i}x{j}" for j in range(large + 4)]
        texts += [" ".join(words[: small + 4]), " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similarity.group_similar(docs).collect()}
    assert got == {i: i - i % 2 if sizes[i // 2 % len(sizes)] != (48, 61) else i for i in range(len(texts))}


def test_benchmark_windows_are_found_exactly(spark, odd_texts):
    items = {1: prose(2)[:200], 2: prose(3, 60, 4), 3: "short TEXT", 4: "", 5: None, 6: prose(77), 10: "end"}
    texts = [*odd_texts, "so, short-text! short text", "the end."]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = []
    for i, t in enumerate(texts):
        doc, hit, found = words(t), set(), set()
        for item, text in items.items():
            w = words(text)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k : k + 13]
                for p in range(len(doc) - len(window) + 1):
                    if doc[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found.add(str(item))
        want.append((i, len(doc), len(hit), sorted(found)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for at_once in (200_000, 7):  # in one pass, and in several
        got = decontaminate.benchmark_hits(docs, bench, at_once=at_once)
        assert rows_of(got, "doc_id", "n_words", "n_hit", "items") == sorted(want, key=repr)


def test_archives_return_every_payload(spark, odd_texts, tmp_path):
    html = [*odd_texts, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "0\r\n\r\n", "é" * 5000]
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://x/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), least_revisit=3, segment=700)
    records = warc.read_archives(spark, str(tmp_path / "w")).collect()
    rows = {int(r["page_id"]): r for r in records}
    assert sorted(int(r["page_id"]) for r in records) == list(range(len(html)))
    assert len({r["record"] for r in records}) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        newest = max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        assert rows[i]["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        if newest != i and len(data) >= 3:
            assert (rows[i]["type"], rows[i]["refers_to"]) == ("revisit", rows[newest]["record"])
        else:
            assert rows[i]["type"] == "response" and bytes(rows[i]["payload"]) == data


def test_pages_without_an_id_and_repeated_pages_are_archived(spark, tmp_path):
    long = "z" * 600_000
    pages = [(None, "http://a/", "x"), (None, "http://b/", "y"), (None, "http://b/", "y"), (1, "http://c/", long), (1, "http://c/", long), (1, "http://d/", long), (2, None, "v"), (2, None, "w"), (3, "http://e/", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = rows_of(warc.archive_pages(spark, str(tmp_path)), "page_id", "payload_bytes", "record_type", "refers_to")
    want = [(None, 1, "revisit", 3), (None, 1, "response", None), (None, 1, "revisit", None), (1, 600_000, "response", None), (1, 600_000, "revisit", 1), (1, 600_000, "revisit", 1), (2, 1, "response", None), (2, 1, "response", None), (3, 1, "response", None)]
    assert got == sorted(want, key=repr)


def test_a_missing_segment_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x/", "y" * 3000)], "page_id long, url string, html string")
    records = warc.page_records(pages, segment=700).where("value not like '%WARC-Segment-Number: 2%'")
    records.write.option("lineSep", "\r\n\r\n").text(str(tmp_path / "w"))
    with pytest.raises(Exception, match="lacks segments"):
        warc.read_archives(spark, str(tmp_path / "w")).collect()


def test_neighbours_are_exact_in_small_tables_and_mostly_right_in_larger_ones(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0, 2.0, 3.0]), (7, [1.0, None]), (8, [2.0, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert [(r["rank"], r["vec_id"]) for r in neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 8), (2, 1), (3, 2)]
    x = np.random.default_rng(1).normal(size=(3000, 24))
    x[100:1100] = x[7]  # a third of all rows are one vector
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    unit, found = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 3000, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        best = set(np.lexsort((np.arange(3000), -cosine))[:5].tolist())
        found += len(best & {r["vec_id"] for r in got if r["query_id"] == q})
    assert len(got) == 300 and found >= 0.9 * 300


def test_vectors_are_never_broadcast(spark):
    table = lambda n: spark.range(n).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # above the size of the queries, below that of the vectors
    try:
        search = neighbours._search(neighbours._bucketed(table(5000), 2, 1), neighbours._bucketed(table(4), 2, 2), 5)
        plan = spark._jvm.PythonSQLUtils.explainString(search._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sent = re.findall(r"\) BroadcastExchange\n(Input.*)", plan)
    assert sent and not [columns for columns in sent if "embedding" in columns]


def test_every_labelled_document_is_learned_from(spark):
    text = F.concat(F.sha2(F.col("id").cast("string"), 512), F.lit(" "), F.expr("repeat('x', cast(id % 997 as int))"))  # made-up texts with worths of their own
    docs = spark.range(27_000).where(~held_out(F.col("id"))).select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 7 < 3).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels)
    # The cut leaves exactly as many documents above it as are labelled good, which no part of them can tell.
    assert scored.where("quality_score >= 0.5").count() == labels.where("quality = 1").count() > 7000


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_labels_are_predicted(spark, data_root, job, label, least):
    scored = job(spark, f"{data_root}/sf0.1")
    right = scored.where("held_out").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_places_of_words_are_one_text_each(spark):
    known = spark.createDataFrame([("a B a b", 1), ("b", 0), (" \n", 0), ("b", 0)], "text string, label int")
    assert sorted(tuple(r) for r in toxicity.places_of(known).collect()) == [("a 1",), ("a b1",), ("b 0",), ("b a1",)]
