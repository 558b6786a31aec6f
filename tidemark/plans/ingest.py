"""Raw behaviour lines and documents: parsing with quarantine, merged feeds, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import text_counts
from tidemark.operators.parsing import parse_behavior_lines
from tidemark.sources.tables import read_table

BEHAVIOR_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "ts")


def behavior_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every line of ``behavior_lines`` with its parse: valid rows typed, others flagged."""
    parsed = parse_behavior_lines(read_table(spark, base, "behavior_lines"))
    return parsed.select("line_id", "valid", *BEHAVIOR_COLUMNS)


def merged_behavior_feed(spark: SparkSession, base: str) -> DataFrame:
    """The live feed plus the valid file lines, duplicates kept, tagged by source."""
    feed = read_table(spark, base, "user_behavior").select(
        F.lit("feed").alias("source"), F.col("seq").alias("src_id"), *BEHAVIOR_COLUMNS)
    lines = behavior_file_ingest(spark, base).where("valid").select(
        F.lit("file").alias("source"), F.col("line_id").alias("src_id"), *BEHAVIOR_COLUMNS)
    return feed.unionByName(lines)


def behavior_lines_publish(spark: SparkSession, base: str) -> DataFrame:
    """Payload of the topic publication: every raw line unchanged, with its id for checking."""
    return read_table(spark, base, "behavior_lines").select("line_id", "value")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return text_counts.word_count(read_table(spark, base, "documents").select("text"))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    return text_counts.running_word_count(
        read_table(spark, base, "documents").select("doc_id", "text"))


# Reference SQL (DuckDB): the same tokens, spelled with list functions.
_TOKENS_SQL = """
WITH l AS (
  SELECT doc_id, i AS line_no, arr[i + 1] AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS arr FROM documents WHERE text IS NOT NULL),
       LATERAL (SELECT unnest(range(len(arr))) AS i)
), t AS (
  SELECT doc_id, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM l
), w AS (
  SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, CAST(j AS INTEGER) AS pos,
         toks[j + 1] AS word
  FROM t, LATERAL (SELECT unnest(range(len(toks))) AS j)
)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT doc_id, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM w
"""

BEHAVIOR_FILE_INGEST_SQL = """
WITH p AS (
  SELECT line_id, value,
         regexp_full_match(value, '([0-9]+),([0-9]+),([0-9]+),([^,]*),([0-9]+)') AS shape,
         string_split(value, ',') AS f
  FROM behavior_lines
), c AS (
  SELECT line_id, f,
         shape AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
           AND TRY_CAST(f[5] AS BIGINT) <= 253402300799 AS ok
  FROM p
)
SELECT line_id, coalesce(ok, false) AS valid,
       CASE WHEN ok THEN CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN ok THEN CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN ok THEN CAST(f[3] AS BIGINT) END AS category_id,
       CASE WHEN ok THEN f[4] END AS behavior,
       CASE WHEN ok THEN to_timestamp(CAST(f[5] AS BIGINT)) END AS ts
FROM c
"""

MERGED_BEHAVIOR_FEED_SQL = f"""
SELECT 'feed' AS source, seq AS src_id, user_id, item_id, category_id, behavior, ts
FROM user_behavior
UNION ALL
SELECT 'file', line_id, user_id, item_id, category_id, behavior, ts
FROM ({BEHAVIOR_FILE_INGEST_SQL}) WHERE valid
"""

BEHAVIOR_LINES_PUBLISH_SQL = "SELECT line_id, value FROM behavior_lines"
