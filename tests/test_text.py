import itertools
from collections import Counter

from petrolens.operators import text as T


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "title_id long, line string")


def pairs_of(tokens):
    return [(tokens[i], tokens[j]) for i in range(len(tokens)) for j in range(i)]


def java_split(line):
    if line and not line.strip(" "):
        return []
    return line.rstrip(" ").split(" ")


def test_pairs_put_the_later_token_first(spark):
    got = [tuple(r) for r in T.cooccurrence_pairs(lines(spark, ["a b c"])).collect()]
    assert sorted(got) == [("b", "a"), ("c", "a"), ("c", "b")]


def test_repeated_tokens_pair_with_themselves_and_distinct_removes_copies(spark):
    df = lines(spark, ["a b a", "a b a"])
    assert T.cooccurrence_pairs(df).count() == 6
    assert sorted(tuple(r) for r in T.distinct_pairs(df).collect()) == [("a", "a"), ("a", "b"), ("b", "a")]


def test_long_line_gives_n_choose_2_pairs(spark):
    assert T.cooccurrence_pairs(lines(spark, [" ".join(str(i) for i in range(22))])).count() == 231


ODD_LINES = ["1 2 3", "", "  ", "1  2", "3 3 4 ", "5", "2 1", "1 2 3", "Ω 🙂 Ω"]  # made-up cast lines


def test_pair_counts_and_word_counts_match_brute_force(spark):
    df = lines(spark, ODD_LINES)
    expected_pairs = Counter(p for ln in ODD_LINES for p in pairs_of(java_split(ln)))
    got = {(r.src, r.dst): r.n for r in T.pair_counts(df).collect()}
    assert got == dict(expected_pairs)
    words = Counter(t for ln in ODD_LINES for t in java_split(ln))
    assert {r.word: r["count"] for r in T.word_count(df).collect()} == dict(words)


def test_coactor_degree_exact_and_approximate(spark):
    df = lines(spark, ODD_LINES)
    partners = {}
    for ln in ODD_LINES:
        toks = {t for t in java_split(ln) if t}
        for a, b in itertools.permutations(toks, 2):
            partners.setdefault(a, set()).add(b)
        for t in toks:
            partners.setdefault(t, set())
    expected = {k: len(v) for k, v in partners.items()}
    assert {r.performer: r.partners for r in T.coactor_degree(df).collect()} == expected
    approx = {r.performer: r.partners for r in T.approx_coactor_degree(df).collect()}
    assert approx.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_word_order_is_utf16_code_unit_order(spark):
    df = lines(spark, ["！ \U0001F600 a"])
    assert [r.word for r in T.word_count(df).collect()] == ["a", "\U0001F600", "！"]


def test_total_length_counts_utf16_units_and_is_zero_when_empty(spark):
    df = lines(spark, ["ab", "油田a", "\U0001F600"])
    assert T.total_length(df).first()[0] == 7
    assert T.total_length(df.limit(0)).first()[0] == 0


def test_top_words_ranks_by_count_then_word(spark):
    df = lines(spark, ["b a", "a c", "c"])
    got = [(r["rank"], r.word, r["count"]) for r in T.top_words(df, 2).collect()]
    assert got == [(1, "a", 2), (2, "c", 2)]


def test_distinct_words_per_path(spark):
    df = spark.createDataFrame([("p", 1, "a b"), ("p", 2, "  "), ("p", 3, "b c"), ("q", 1, "")],
                               "path string, line_no long, line string")
    got = {r.path: (r.lines, r.distinct_words) for r in T.approx_distinct_words(df).collect()}
    assert got == {"p": (3, 3), "q": (1, 1)}


def test_text_and_vector_scans_read_files(spark, tmp_path):
    from petrolens.sources.text_io import tagged_range, text_scan, vector_scan
    path = tmp_path / "points.txt"
    path.write_text("1.0 2.0 3.0\n1.0  2.0 3.0\n4 5 6 \nx 1 2\n\n")  # made-up vector lines
    assert [r.line for r in text_scan(spark, str(path)).collect()] == [
        "1.0 2.0 3.0", "1.0  2.0 3.0", "4 5 6 ", "x 1 2", ""]
    got = [(r.features, r.reason is None) for r in vector_scan(spark, str(path)).collect()]
    assert got == [([1.0, 2.0, 3.0], True), (None, False), ([4.0, 5.0, 6.0], True), (None, False), (None, False)]
    rng = tagged_range(spark, 200, 2, "hello")
    assert rng.rdd.getNumPartitions() == 2
    assert rng.count() == 200 and rng.where("tag = 'hello'").count() == 200


def test_pair_text_sink_refuses_to_overwrite(spark, tmp_path):
    import pytest
    from petrolens.sources.text_io import write_pair_text
    pairs = T.cooccurrence_pairs(lines(spark, ["a b c"]))
    out = str(tmp_path / "pairs")
    write_pair_text(pairs, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(b,a)", "(c,a)", "(c,b)"]
    with pytest.raises(Exception):
        write_pair_text(pairs, out)
