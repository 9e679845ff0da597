"""Jobs over the daily report lines and the cast lines of a data folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from petrolens.operators import network
from petrolens.operators import text as T
from petrolens.sources.storage import job_dir
from petrolens.sources.tables import read_table
from petrolens.sources.text_io import write_pair_text


def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _cast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cast_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token of the report lines."""
    return T.word_count(_report_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent report tokens with their rank."""
    return T.top_words(_report_lines(spark, data_dir), n)


def report_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each report file apart from the others."""
    return T.keywords(_report_lines(spark, data_dir), n)


def total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total UTF-16 length of all report lines."""
    return T.total_length(_report_lines(spark, data_dir))


def text_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width of every report line (wide characters count two)."""
    return T.text_width(_report_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: lines and an estimate of its distinct tokens."""
    return T.approx_distinct_words(_report_lines(spark, data_dir))


def cooccurrence_pairs(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Ordered performer pairs of every cast line, also written as text.

    The pairs are written as ``(src,dst)`` lines to ``out_path`` (default: a
    new folder under the job folder); an existing folder is never overwritten.
    """
    pairs = T.cooccurrence_pairs(_cast_lines(spark, data_dir))
    if out_path is None:
        out_path = posixpath.join(job_dir(spark, "cooccurrence_pairs", data_dir), uuid.uuid4().hex)
    write_pair_text(pairs, out_path)
    return pairs


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered performer pairs sharing a cast line."""
    return T.distinct_pairs(_cast_lines(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ordered performer pair occurs over all cast lines."""
    return T.pair_counts(_cast_lines(spark, data_dir))


def coactor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct co-performers of every performer."""
    return T.coactor_degree(_cast_lines(spark, data_dir))


def approx_coactor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct co-performers of every performer."""
    return T.approx_coactor_degree(_cast_lines(spark, data_dir))


def coactor_distance(spark: SparkSession, data_dir: str, performer: str = "7000001") -> DataFrame:
    """Fewest co-star links from ``performer`` to every performer."""
    return network.distances(_cast_lines(spark, data_dir), performer)


def coactor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every performer in the co-star network; all scores add up to 1."""
    return network.ranks(_cast_lines(spark, data_dir))


def recurring_teams(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Teams of three or more performers who appear together on ``share`` of all cast lines or more."""
    return network.teams(_cast_lines(spark, data_dir), share)


# DuckDB SQL stating the exact results of the jobs above.  Lines split on
# U+0020 with trailing empty tokens dropped; a line of spaces has no tokens.
DUCKDB_TOKENS = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({DUCKDB_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

TOP_100_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
"""

REPORT_KEYWORDS_SQL = f"""
WITH w AS (SELECT path, unnest({DUCKDB_TOKENS}) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS count FROM w WHERE word <> '' GROUP BY path, word),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c),
s AS (SELECT *, count * ln((SELECT count(DISTINCT path) FROM text_lines) / files) AS score FROM f)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, files, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

TOTAL_UTF16_LENGTH_SQL = r"""
SELECT CAST(coalesce(sum(length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]'))), 0) AS BIGINT)
       AS total_length
FROM text_lines
"""

TEXT_WIDTH_SQL = r"""
SELECT path, line_no,
       CAST(length(line) + len(regexp_extract_all(line, '[\x{0391}-\x{FFE5}]'))
            + 3 * len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS BIGINT) AS width
FROM text_lines
"""

_PAIRS = f"""
WITH t AS (SELECT {DUCKDB_TOKENS} AS tok FROM cast_lines),
i AS (SELECT tok, unnest(range(1, len(tok) + 1)) AS i FROM t),
p AS (SELECT tok[i] AS src, unnest(tok[1:i - 1]) AS dst FROM i)
"""

PAIRS_SQL = _PAIRS + "SELECT src, dst FROM p"
DISTINCT_PAIRS_SQL = _PAIRS + "SELECT DISTINCT src, dst FROM p"
PAIR_COUNTS_SQL = _PAIRS + "SELECT src, dst, count(*) AS n FROM p GROUP BY src, dst"

COACTOR_DEGREE_SQL = f"""
WITH t AS (SELECT list_distinct(list_filter({DUCKDB_TOKENS}, lambda x: x <> '')) AS m FROM cast_lines),
e AS (SELECT unnest(m) AS a, m FROM t),
p AS (SELECT a, unnest(m) AS b FROM e)
SELECT a AS performer, count(DISTINCT b) FILTER (WHERE b <> a) AS partners FROM p GROUP BY a
"""
