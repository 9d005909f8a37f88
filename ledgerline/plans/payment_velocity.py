"""What a customer spent just before each payment, and whether the merchant is new to them, as input for risk scoring.

Nearly all customers make few payments, so one task takes a customer's whole history, and each payment moves there once.
A busy customer may make a large part of all payments, so no task holds the whole history of one.  It is split by day, and
each day starts with the payments of the day before.  What may lie further back comes from two small summaries: the last
payment of each customer and day, and the first one of each customer and merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date
from ledgerline.sources.files import read_table

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR

BUSY = 10_000  # payments; a customer with more is busy
MOST_BUSY = 10_000  # customers at most, those with the most payments, so that their list is small at any data size

FOUND = ("transaction_id", "customer_id", "at", "prior_count_1h", "prior_count_24h", "prior_amount_24h")


def payment_velocity(payments: DataFrame, busy: int = BUSY) -> DataFrame:
    """Each payment with the customer's earlier ones of the last hour and day, the last one, and a new-merchant flag.

    Payments at the same instant do not count for each other, and both ends of the two spans belong to them.  The sum
    takes payments of the same currency.  Later payments change no earlier row.  Payments without customer or time are
    left out.  Customers with more than ``busy`` payments have theirs split by day, which changes no result.
    """
    rows = (payments.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
            .select("transaction_id", "customer_id", "merchant_id", "currency", "transaction_amount",
                    F.unix_micros("transaction_date").alias("at")))
    busiest = F.broadcast(payments.groupBy("customer_id").count().where(F.col("count") > busy)
                          .orderBy(F.desc("count"), "customer_id").limit(MOST_BUSY).select("customer_id"))
    found = (_whole_histories(rows.join(busiest, "customer_id", "left_anti"))
             .union(_split_histories(rows.join(busiest, "customer_id", "left_semi"))))
    return found.select("transaction_id", "customer_id", F.timestamp_micros("at").alias("transaction_date"),
                        "prior_count_1h", "prior_count_24h", "prior_amount_24h",
                        F.timestamp_micros("last_at").alias("last_payment_at"),
                        (F.col("at") == F.col("first_at")).alias("is_new_merchant"))


def _whole_histories(rows: DataFrame) -> DataFrame:
    """The payments with what came before them; one task has all payments of a customer."""
    found = _with_earlier(_dealt(rows, "customer_id").withColumns({"in_hour": F.lit(1), "leaves": F.lit(1)}), "customer_id")
    first = F.min("at").over(Window.partitionBy("customer_id", "merchant_id"))
    return found.select(*FOUND, "last_at", F.when(F.col("merchant_id").isNotNull(), first).alias("first_at"))


def _split_histories(rows: DataFrame) -> DataFrame:
    """The same by customer and day; the task that has a day also gets the payments of the day before."""
    paid = utc_date(F.timestamp_micros("at"))
    own = paid == F.col("day")
    both = (rows.withColumn("day", F.explode(F.array(paid, F.date_add(paid, 1))))
            .select("customer_id", "day", "currency", "transaction_amount", "at",
                    *[F.when(own, F.col(name)).alias(name) for name in ("transaction_id", "merchant_id")]))
    hour_ends = utc_date(F.timestamp_micros(F.col("at") + HOUR))
    found = _with_earlier(_dealt(both, "customer_id", "day").withColumns({
        "in_hour": F.when(own | (hour_ends == F.col("day")), 1).otherwise(0),
        "leaves": F.when(own, 0).otherwise(1)}), "customer_id", "day").where(own)

    days = (rows.groupBy("customer_id", paid.alias("day")).agg(F.max("at").alias("last_of_day"))
            .select("customer_id", "day", F.lag("last_of_day").over(
                Window.partitionBy("customer_id").orderBy("day")).alias("before_day")))
    merchants = (rows.where("merchant_id IS NOT NULL").groupBy("customer_id", "merchant_id")
                 .agg(F.min("at").alias("first_at")))
    return (found.join(days, ["customer_id", "day"]).join(merchants, ["customer_id", "merchant_id"], "left")
            .select(*FOUND, F.coalesce("last_at", "before_day").alias("last_at"), "first_at"))


def _dealt(rows: DataFrame, *group: str) -> DataFrame:
    """The rows with each group in one partition.

    Each row becomes three afterwards.  With a given number of partitions, none are merged for being small before that.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group)


def _with_earlier(rows: DataFrame, *group: str) -> DataFrame:
    """The payments with counts, sum and time of the earlier ones in their group.

    A payment adds to the counts after it, and is taken off again an hour and a day later.  Running totals then take the
    same few steps for each payment, however many fall within an hour.  ``in_hour`` is 0 for payments whose hour is over
    before any result of the group is needed, and ``leaves`` is 0 for those whose day ends after that.
    """
    at, in_hour, amount = F.col("at"), F.col("in_hour"), F.col("transaction_amount")
    none, one = F.lit(0), F.lit(1)

    def change(at, hour_count, day_count, value, paid):
        return F.struct(at.alias("at"), hour_count.alias("in_hour"), day_count.alias("in_day"), value.alias("value"),
                        paid.alias("paid_at"))

    never, nothing = F.lit(None).cast("long"), F.lit(None).cast(rows.schema["transaction_amount"].dataType)
    changes = (rows.withColumn("change", F.explode(F.array(
        change(at, in_hour, one, amount, at),
        change(at + HOUR, -in_hour, none, nothing, never),
        change(at + DAY, none, -F.col("leaves"), -amount, never))))
        .select(*group, "currency", "transaction_id", "merchant_id", "change.*").where("in_hour != 0 OR in_day != 0"))

    earlier = (Window.unboundedPreceding, -1)
    by_time = Window.partitionBy(*group).orderBy("at").rangeBetween(*earlier)
    by_currency = Window.partitionBy(*group, "currency").orderBy("at").rangeBetween(*earlier)
    return (changes.select(
        "*", F.coalesce(F.sum("in_hour").over(by_time), F.lit(0)).alias("prior_count_1h"),
        F.coalesce(F.sum("in_day").over(by_time), F.lit(0)).alias("prior_count_24h"),
        F.max("paid_at").over(by_time).alias("last_at"))
        .withColumn("prior_amount_24h", F.coalesce(F.sum("value").over(by_currency), F.lit(0)).cast("decimal(25,2)"))
        .where("paid_at IS NOT NULL"))


def payment_velocity_query(spark: SparkSession, root: str) -> DataFrame:
    return payment_velocity(read_table(spark, root, "payments"))


PAYMENT_VELOCITY_SQL = """
WITH p AS (SELECT *, epoch_us(transaction_date) AS micros FROM payments)
SELECT transaction_id, customer_id, transaction_date,
       COUNT(*) OVER (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
         AS prior_count_1h,
       COUNT(*) OVER (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
         AS prior_count_24h,
       COALESCE(SUM(transaction_amount) OVER (PARTITION BY customer_id, currency ORDER BY micros
                                              RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING), 0) AS prior_amount_24h,
       MAX(transaction_date) OVER (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS last_payment_at,
       CASE WHEN merchant_id IS NOT NULL THEN micros = MIN(micros) OVER (PARTITION BY customer_id, merchant_id) END
         AS is_new_merchant
FROM p
"""
