"""Jobs over the order lifecycle feed and the payment provider's receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.aggregates import quartiles
from tidemark.operators.joins import earliest_per_key, reconcile, window_join
from tidemark.operators.patterns import next_event_timeout, payment_timeout
from tidemark.sources.tables import read_table

ORDER = ["ts", "event_id"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def _receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payment_receipts")


def order_payment_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Each create closed as ``paid`` by a pay within 5 s, or ``timeout`` at its deadline."""
    ev = _events(spark, base).select("order_id", "event_id", "event_type", "ts")
    out = payment_timeout(ev, "order_id", ORDER, "event_type", "ts", within="5 seconds")
    return out.select("order_id", F.col("event_id").alias("create_event_id"),
                      F.col("ts").alias("create_ts"), "status", "resolved_ts")


def order_next_event_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Each create whose very next event is a pay within 5 s (``paid``) or that has no next
    event in time (``timeout``)."""
    ev = _events(spark, base).select("order_id", "event_id", "event_type", "ts")
    out = next_event_timeout(ev, "order_id", ORDER, "event_type", "ts", "create", "pay",
                             within="5 seconds")
    return out.select("order_id", F.col("event_id").alias("create_event_id"), "status")


def payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per order, the app's first pay against the provider's first receipt, 5 s tolerance."""
    pays = _events(spark, base).where(F.col("event_type") == "pay")
    left = earliest_per_key(pays, "order_id", ["ts", "event_id"], "ts") \
        .withColumnRenamed("ts", "app_ts")
    right = earliest_per_key(_receipts(spark, base), "order_id", ["ts", "receipt_id"], "ts") \
        .withColumnRenamed("ts", "receipt_ts")
    return reconcile(left, right, "order_id", "app_ts", "receipt_ts", "5 seconds")


def order_receipt_join(spark: SparkSession, base: str) -> DataFrame:
    """Every app pay event with every receipt of the same order."""
    pays = _events(spark, base).where(F.col("event_type") == "pay") \
        .select("event_id", "order_id", F.col("ts").alias("pay_ts"))
    rec = _receipts(spark, base).select("receipt_id", "order_id", F.col("ts").alias("receipt_ts"))
    return pays.join(rec, "order_id").select("event_id", "receipt_id", "order_id", "pay_ts",
                                             "receipt_ts")


def order_receipt_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Order events and receipts of the same order in the same five-second window."""
    ev = _events(spark, base).select("event_id", "order_id", F.col("ts").alias("__lt"))
    rec = _receipts(spark, base).select("receipt_id", "order_id", F.col("ts").alias("__rt"))
    return window_join(ev, rec, "order_id", "__lt", "__rt", "5 seconds") \
        .select("event_id", "receipt_id", "order_id", "window_start")


def receipt_amount_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles (medians of halves) of receipt amounts per channel."""
    return quartiles(_receipts(spark, base), ["channel"], "amount") \
        .select("channel", "n", "q1", "q2", "q3")


ORDER_PAYMENT_TIMEOUT_SQL = """
WITH r AS (
  SELECT order_id, event_id, event_type, ts,
         lead(event_type) OVER w AS nk, lead(ts) OVER w AS nts
  FROM order_events WHERE event_type IN ('create', 'pay')
  WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)
), s AS (
  SELECT *, CASE WHEN nk IS NULL THEN 'timeout'
                 WHEN nk = 'pay' AND nts <= ts + INTERVAL 5 SECOND THEN 'paid'
                 WHEN nk = 'create' AND nts < ts + INTERVAL 5 SECOND THEN NULL
                 ELSE 'timeout' END AS status
  FROM r WHERE event_type = 'create'
)
SELECT order_id, event_id AS create_event_id, ts AS create_ts, status,
       CASE WHEN status = 'paid' THEN nts ELSE ts + INTERVAL 5 SECOND END AS resolved_ts
FROM s WHERE status IS NOT NULL
"""

ORDER_NEXT_EVENT_TIMEOUT_SQL = """
WITH r AS (
  SELECT order_id, event_id, event_type, ts,
         lead(event_type) OVER w AS nk, lead(ts) OVER w AS nts
  FROM order_events
  WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)
), s AS (
  SELECT order_id, event_id,
         CASE WHEN nk IS NULL OR nts >= ts + INTERVAL 5 SECOND THEN 'timeout'
              WHEN nk = 'pay' THEN 'paid' END AS status
  FROM r WHERE event_type = 'create'
)
SELECT order_id, event_id AS create_event_id, status FROM s WHERE status IS NOT NULL
"""

PAYMENT_RECONCILE_SQL = """
WITH l AS (
  SELECT order_id, min(ts) AS app_ts FROM order_events WHERE event_type = 'pay' GROUP BY order_id
), r AS (
  SELECT order_id, min(ts) AS receipt_ts FROM payment_receipts GROUP BY order_id
), j AS (
  SELECT coalesce(l.order_id, r.order_id) AS order_id, app_ts, receipt_ts
  FROM l FULL OUTER JOIN r ON l.order_id = r.order_id
)
SELECT order_id, 'matched' AS status, app_ts, receipt_ts FROM j
WHERE app_ts IS NOT NULL AND receipt_ts IS NOT NULL
  AND abs(epoch_us(app_ts) - epoch_us(receipt_ts)) <= 5000000
UNION ALL
SELECT order_id, 'left_only', app_ts, NULL FROM j
WHERE app_ts IS NOT NULL AND (receipt_ts IS NULL
  OR abs(epoch_us(app_ts) - epoch_us(receipt_ts)) > 5000000)
UNION ALL
SELECT order_id, 'right_only', NULL, receipt_ts FROM j
WHERE receipt_ts IS NOT NULL AND (app_ts IS NULL
  OR abs(epoch_us(app_ts) - epoch_us(receipt_ts)) > 5000000)
"""

ORDER_RECEIPT_JOIN_SQL = """
SELECT e.event_id, r.receipt_id, e.order_id, e.ts AS pay_ts, r.ts AS receipt_ts
FROM order_events e JOIN payment_receipts r ON r.order_id = e.order_id
WHERE e.event_type = 'pay'
"""

ORDER_RECEIPT_WINDOW_JOIN_SQL = """
SELECT e.event_id, r.receipt_id, e.order_id,
       to_timestamp(0) + to_microseconds(epoch_us(e.ts) - epoch_us(e.ts) % 5000000) AS window_start
FROM order_events e JOIN payment_receipts r
  ON r.order_id = e.order_id
 AND epoch_us(e.ts) - epoch_us(e.ts) % 5000000 = epoch_us(r.ts) - epoch_us(r.ts) % 5000000
"""

RECEIPT_AMOUNT_QUARTILES_SQL = """
WITH v AS (
  SELECT channel, CAST(amount AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY channel ORDER BY amount) AS r,
         count(*) OVER (PARTITION BY channel) AS n
  FROM payment_receipts WHERE amount IS NOT NULL
), k AS (SELECT *, n // 2 AS h FROM v)
SELECT channel, n,
       CASE WHEN n = 1 THEN NULL ELSE
         (max(x) FILTER (WHERE r = (h + 1) // 2) + max(x) FILTER (WHERE r = h // 2 + 1)) / 2 END
         AS q1,
       (max(x) FILTER (WHERE r = (n + 1) // 2) + max(x) FILTER (WHERE r = n // 2 + 1)) / 2 AS q2,
       CASE WHEN n = 1 THEN NULL ELSE
         (max(x) FILTER (WHERE r = n - h + (h + 1) // 2)
          + max(x) FILTER (WHERE r = n - h + h // 2 + 1)) / 2 END AS q3
FROM k GROUP BY channel, n
"""
