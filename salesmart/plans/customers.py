"""Customer analyses: RFM scoring and segments, activity, retention,
cohorts, lifetime value, the customer profile and repeat buying.

Sale lines are first reduced to one row per buyer, or per buyer and month,
with partial aggregation on each partition. Only those reduced rows are
joined to the customer dimension, so the counter customer, which holds a
tenth of all lines, arrives at a join as one row per month rather than as
millions of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import (
    decimal_sum,
    line_gross,
    line_net_from_parts,
    month_start,
    safe_div,
)
from salesmart.functions.labels import rfm_segment
from salesmart.functions.params import parse_date
from salesmart.operators.materialize import materialize
from salesmart.operators.quantiles import quintile_scores
from salesmart.operators.small import checked_broadcast

DEFAULT_AS_OF = dt.date(2025, 1, 1)
LTV_REPURCHASE_RATE = 0.3
LTV_LIFETIME_MONTHS = 24
ACTIVE_STATUS = "ativo"


def buyers(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("customer_id").isNotNull())


def rfm_base(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per non-null buyer: days since the latest sale, line count, stored net revenue."""
    day = parse_date(as_of, "as_of", required=True)
    return buyers(sales).groupBy("customer_id").agg(
        F.datediff(F.lit(day), F.max("sale_date")).cast("int").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        decimal_sum("net_revenue").cast("double").alias("monetary"),
    )


def score_rfm(base: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quintile scores, three-digit code and segment for an RFM base table."""
    scored = quintile_scores(
        base,
        {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"},
        reversed_measures=("recency",),
        exact=exact,
        accuracy=accuracy,
    )
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_code"),
        rfm_segment().alias("segment"),
    )


def rfm_customers(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM mart: per buyer, recency, frequency, monetary, exact quintile scores,
    code and segment."""
    return score_rfm(materialize(rfm_base(sales, as_of)))


def approx_rfm_scores(sales: DataFrame, as_of=DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """RFM mart with quintile edges from mergeable quantile sketches."""
    return score_rfm(materialize(rfm_base(sales, as_of)), exact=False, accuracy=accuracy)


RFM_CUSTOMERS_SQL = """
WITH base AS (
  SELECT customer_id, CAST(date_diff('day', MAX(sale_date), DATE '2025-01-01') AS INTEGER) AS recency,
         CAST(COUNT(*) AS BIGINT) AS frequency, CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS monetary
  FROM sale_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
), n AS (SELECT COUNT(*) AS n FROM base),
r AS (SELECT recency AS v, ROW_NUMBER() OVER (ORDER BY recency) - 1 AS i FROM base),
f AS (SELECT frequency AS v, ROW_NUMBER() OVER (ORDER BY frequency) - 1 AS i FROM base),
m AS (SELECT monetary AS v, ROW_NUMBER() OVER (ORDER BY monetary) - 1 AS i FROM base),
edges AS (
  SELECT 'r' AS measure, k, v FROM r, n, range(1, 5) t(k) WHERE i = (k * (n - 1)) // 5
  UNION ALL SELECT 'f', k, v FROM f, n, range(1, 5) t(k) WHERE i = (k * (n - 1)) // 5
  UNION ALL SELECT 'm', k, v FROM m, n, range(1, 5) t(k) WHERE i = (k * (n - 1)) // 5
), scored AS (
  SELECT b.*,
    CAST(6 - (1 + (SELECT COUNT(*) FROM edges e WHERE e.measure = 'r' AND b.recency > e.v)) AS INTEGER) AS r_score,
    CAST(1 + (SELECT COUNT(*) FROM edges e WHERE e.measure = 'f' AND b.frequency > e.v) AS INTEGER) AS f_score,
    CAST(1 + (SELECT COUNT(*) FROM edges e WHERE e.measure = 'm' AND b.monetary > e.v) AS INTEGER) AS m_score
  FROM base b
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score BETWEEN 3 AND 4 THEN 'Leais'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Potencial'
            WHEN r_score BETWEEN 2 AND 3 AND f_score BETWEEN 2 AND 4 THEN 'Em Risco'
            ELSE 'Perdidos' END AS segment
FROM scored
"""


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Buyers per RFM segment."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))


RFM_SEGMENT_COUNTS_SQL = (
    "SELECT segment, CAST(COUNT(*) AS BIGINT) AS customer_count FROM (" + RFM_CUSTOMERS_SQL + ") GROUP BY segment"
)


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: buyers, their mean revenue and mean line count."""
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("monetary").alias("avg_revenue"),
        F.avg("frequency").alias("avg_frequency"),
    )


SEGMENT_SUMMARY_SQL = (
    "SELECT segment, CAST(COUNT(*) AS BIGINT) AS customer_count, AVG(monetary) AS avg_revenue, "
    "AVG(frequency) AS avg_frequency FROM (" + RFM_CUSTOMERS_SQL + ") GROUP BY segment"
)


def rfm_standardize(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw RFM values with z-scores over all buyers (population deviation;
    a constant measure standardises to 0)."""
    base = materialize(rfm_base(sales, as_of))
    return standardize(base, ["recency", "frequency", "monetary"])


def standardization_stats(base: DataFrame, columns) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = base.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def z_expr(c: str, mean: float | None, std: float | None):
    if mean is None or std is None or std == 0:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)


def standardize(base: DataFrame, columns) -> DataFrame:
    stats = standardization_stats(base, columns)
    return base.withColumns({f"z_{c}": z_expr(c, *stats[c]) for c in columns})


def _active_flags(customers: DataFrame) -> DataFrame:
    """customer_id -> active, status equal to Ativo ignoring case only (no trimming)."""
    return customers.select(
        "customer_id", (F.lower(F.col("status")) == F.lit(ACTIVE_STATUS)).alias("_active")
    )


def active_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month with lines: distinct buyers, active buyers, gross revenue of all
    lines and gross revenue per active buyer (0 without active buyers)."""
    y = F.year("sale_date").cast("int").alias("year")
    m = F.month("sale_date").cast("int").alias("month")
    gross = line_gross()
    month_totals = sales.groupBy(y, m).agg(decimal_sum(gross).alias("_gross"))
    pairs = buyers(sales).groupBy(y, m, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = pairs.join(_active_flags(customers), "customer_id", "left")
    month_buyers = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_active"), 1)).alias("active_customers"),
    )
    out = month_totals.join(month_buyers, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.col("_gross").cast("double").alias("gross_revenue"),
        safe_div("_gross", F.coalesce("active_customers", F.lit(0))).alias("revenue_per_customer"),
    )


ACTIVE_CUSTOMERS_SQL = """
WITH s AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, * FROM sale_facts)
SELECT year, month,
       CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(DISTINCT CASE WHEN lower(c.status) = 'ativo' THEN s.customer_id END) AS BIGINT) AS active_customers,
       CAST(SUM(quantity * unit_price) AS DOUBLE) AS gross_revenue,
       CASE WHEN COUNT(DISTINCT CASE WHEN lower(c.status) = 'ativo' THEN s.customer_id END) = 0 THEN 0.0
            ELSE CAST(SUM(quantity * unit_price) AS DOUBLE)
                 / COUNT(DISTINCT CASE WHEN lower(c.status) = 'ativo' THEN s.customer_id END) END AS revenue_per_customer
FROM s LEFT JOIN customers c ON s.customer_id = c.customer_id
GROUP BY year, month
"""


def new_customers(sales: DataFrame, customers: DataFrame, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Distinct buyers whose signup lies from the first of as_of's month through as_of."""
    day = parse_date(as_of, "as_of", required=True)
    first = day.replace(day=1)
    signed = customers.where(F.col("signup_date").between(F.lit(first), F.lit(day))).select("customer_id")
    # The month's signups are the small side: lines are filtered against them
    # (broadcast when the check allows) before any distinct over buyers.
    n = (
        buyers(sales).select("customer_id")
        .join(checked_broadcast(signed), "customer_id", "left_semi")
        .distinct()
    )
    return n.agg(F.count(F.lit(1)).alias("new_customers")).select(
        F.lit(day).alias("as_of"), F.col("new_customers").cast("bigint")
    )


NEW_CUSTOMERS_SQL = """
SELECT DATE '2024-12-31' AS as_of, CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS new_customers
FROM customers c
WHERE c.signup_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND c.customer_id IN (SELECT customer_id FROM sale_facts WHERE customer_id IS NOT NULL)
"""


def buyer_months(sales: DataFrame) -> DataFrame:
    """Distinct (month start, buyer) pairs, the sets B(m)."""
    return buyers(sales).select(month_start("sale_date").alias("month_start"), "customer_id").distinct()


def calendar_months(calendar_days: DataFrame) -> DataFrame:
    return calendar_days.select(month_start("cal_date").alias("month_start")).distinct()


def retention_monthly(sales: DataFrame, calendar_days: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month M: |B(M-1)|, |B(M-1) and B(M)|, the literal buyer ratio
    |B(month before as_of)| / |B(M-1)| and the true retention rate.

    A buyer's next month tells whether they stayed, so the fact is read once
    and only the counts per month are kept."""
    day = parse_date(as_of, "as_of", required=True)
    ref_month = F.add_months(F.lit(day.replace(day=1)), -1)
    following = F.lead("month_start").over(Window.partitionBy("customer_id").orderBy("month_start"))
    stays = following == F.add_months("month_start", 1)
    counts = materialize(
        buyer_months(sales).select("month_start", stays.alias("_stays")).groupBy("month_start").agg(
            F.count(F.lit(1)).alias("_prev"), F.count_if("_stays").alias("_retained")
        )
    )
    ref = counts.where(F.col("month_start") == ref_month).first()
    ref_value = ref["_prev"] if ref else 0
    months = calendar_months(calendar_days)
    out = months.join(counts.withColumn("month_start", F.add_months("month_start", 1)), "month_start", "left")
    previous = F.coalesce("_prev", F.lit(0))
    return out.select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        previous.cast("bigint").alias("previous_buyers"),
        F.coalesce("_retained", F.lit(0)).cast("bigint").alias("retained"),
        safe_div(F.lit(ref_value), previous).alias("buyer_ratio"),
        safe_div(F.coalesce("_retained", F.lit(0)), previous).alias("retention_rate"),
    )


RETENTION_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT date_trunc('month', sale_date)::DATE AS m, customer_id FROM sale_facts WHERE customer_id IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days),
cnt AS (SELECT m, COUNT(*) AS n FROM b GROUP BY m),
ref AS (SELECT COALESCE((SELECT n FROM cnt WHERE m = DATE '2024-12-01'), 0) AS r),
x AS (
  SELECT months.m,
         COALESCE((SELECT n FROM cnt WHERE cnt.m = (months.m - INTERVAL 1 MONTH)::DATE), 0) AS prev,
         (SELECT COUNT(*) FROM b b1 JOIN b b2 ON b1.customer_id = b2.customer_id
           WHERE b1.m = (months.m - INTERVAL 1 MONTH)::DATE AND b2.m = months.m) AS kept
  FROM months
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(prev AS BIGINT) AS previous_buyers, CAST(kept AS BIGINT) AS retained,
       CASE WHEN prev = 0 THEN 0.0 ELSE (SELECT r FROM ref) / prev END AS buyer_ratio,
       CASE WHEN prev = 0 THEN 0.0 ELSE kept / prev END AS retention_rate
FROM x
"""


def first_purchase(sales: DataFrame) -> DataFrame:
    """Per buyer over the whole history: first and last sale date, first month."""
    return buyers(sales).groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase_date"),
        month_start(F.min("sale_date")).alias("first_purchase_month"),
        F.max("sale_date").alias("last_purchase_date"),
    )


FIRST_PURCHASE_SQL = """
SELECT customer_id, MIN(sale_date) AS first_purchase_date,
       date_trunc('month', MIN(sale_date))::DATE AS first_purchase_month, MAX(sale_date) AS last_purchase_date
FROM sale_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def cohort_matrix(sales: DataFrame) -> DataFrame:
    """Buyers and gross revenue by first-purchase month and months since it."""
    pairs = buyers(sales).groupBy(month_start("sale_date").alias("month_start"), "customer_id").agg(
        decimal_sum(line_gross()).alias("_gross")
    )
    # A buyer has at most one row per month, so the window per buyer is small.
    joined = pairs.withColumn("cohort_month", F.min("month_start").over(Window.partitionBy("customer_id")))
    index = (
        (F.year("month_start") - F.year("cohort_month")) * 12 + (F.month("month_start") - F.month("cohort_month"))
    ).cast("int")
    return (
        joined.groupBy("cohort_month", index.alias("cohort_index"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_gross").cast("double").alias("gross_revenue"))
    )


COHORT_MATRIX_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', MIN(sale_date))::DATE AS cm FROM sale_facts
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT f.cm AS cohort_month,
       CAST(12 * (year(s.sale_date) - year(f.cm)) + month(s.sale_date) - month(f.cm) AS INTEGER) AS cohort_index,
       CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS customers,
       CAST(SUM(s.quantity * s.unit_price) AS DOUBLE) AS gross_revenue
FROM sale_facts s JOIN f ON s.customer_id = f.customer_id
GROUP BY 1, 2
"""


def customer_ltv(
    sales: DataFrame, repurchase_rate: float = LTV_REPURCHASE_RATE, lifetime_months: int = LTV_LIFETIME_MONTHS
) -> DataFrame:
    """Lifetime value: ticket per purchase day x purchase days x rate x lifetime."""
    per_day = buyers(sales).groupBy("customer_id", "sale_date").agg(
        F.sum(line_net_from_parts()).alias("_net")
    )
    per_buyer = per_day.groupBy("customer_id").agg(
        decimal_sum("_net").alias("_net"), F.count(F.lit(1)).alias("purchase_days")
    )
    ticket = F.col("_net").cast("double") / F.col("purchase_days")
    return per_buyer.select(
        "customer_id",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("purchase_days").cast("bigint"),
        ticket.alias("ticket"),
        (ticket * F.col("purchase_days") * F.lit(repurchase_rate) * F.lit(lifetime_months)).alias("ltv"),
    )


CUSTOMER_LTV_SQL = """
SELECT customer_id,
       CAST(SUM(quantity * unit_price * (1 - COALESCE(discount, 0))) AS DOUBLE) AS net_revenue,
       CAST(COUNT(DISTINCT sale_date) AS BIGINT) AS purchase_days,
       CAST(SUM(quantity * unit_price * (1 - COALESCE(discount, 0))) AS DOUBLE) / COUNT(DISTINCT sale_date) AS ticket,
       CAST(SUM(quantity * unit_price * (1 - COALESCE(discount, 0))) AS DOUBLE) * 7.2 AS ltv
FROM sale_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def clean_status(c: str = "status"):
    """Trimmed, case-folded status: Ativo, Inativo or null for anything else."""
    s = F.lower(F.trim(F.col(c)))
    return F.when(s == "ativo", "Ativo").when(s == "inativo", "Inativo").otherwise(F.lit(None).cast("string"))


def customer_360(sales: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer, buyers and non-buyers alike.

    The fact is read once, into sums per buyer that also give the scores."""
    day = parse_date(as_of, "as_of", required=True)
    per_buyer = materialize(buyers(sales).groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase_date"),
        F.max("sale_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("_frequency"),
        decimal_sum("net_revenue").alias("_monetary"),
        decimal_sum(line_net_from_parts()).alias("_net_parts"),
    ))
    base = per_buyer.select(
        "customer_id",
        F.datediff(F.lit(day), "last_purchase_date").cast("int").alias("recency"),
        F.col("_frequency").alias("frequency"),
        F.col("_monetary").cast("double").alias("monetary"),
    )
    segments = score_rfm(base).select("customer_id", "segment")
    prof = customers.select("customer_id", clean_status().alias("status"), "signup_date")
    out = prof.join(per_buyer, "customer_id", "left").join(segments, "customer_id", "left")
    signed_after = F.when(
        F.col("signup_date").isNull() | F.col("first_purchase_date").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.col("signup_date") > F.col("first_purchase_date"))
    return out.select(
        "customer_id",
        "status",
        "signup_date",
        "first_purchase_date",
        "last_purchase_date",
        F.coalesce("_frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.col("_monetary").cast("double").alias("monetary"),
        "segment",
        (F.col("_net_parts").cast("double") * F.lit(LTV_REPURCHASE_RATE * LTV_LIFETIME_MONTHS)).alias("ltv"),
        signed_after.alias("signed_after_first_purchase"),
    )


def repeat_buyer_share(sales: DataFrame) -> DataFrame:
    """Per month: buyers, buyers who had bought in an earlier month, and their
    share of buyers and of the month's revenue from lines with a customer."""
    pairs = buyers(sales).groupBy(month_start("sale_date").alias("month_start"), "customer_id").agg(
        decimal_sum("net_revenue").alias("_net")
    )
    joined = pairs.withColumn("_first", F.min("month_start").over(Window.partitionBy("customer_id")))
    returning = F.col("_first") < F.col("month_start")
    per_month = joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(returning, 1)).alias("returning_buyers"),
        decimal_sum(F.when(returning, F.col("_net"))).alias("_ret_net"),
        decimal_sum("_net").alias("_net"),
    )
    return per_month.select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        F.col("buyers").cast("bigint"),
        F.col("returning_buyers").cast("bigint"),
        (F.col("returning_buyers") / F.col("buyers")).alias("returning_share"),
        safe_div("_ret_net", "_net").alias("returning_revenue_share"),
    )


REPEAT_BUYER_SHARE_SQL = """
WITH p AS (SELECT date_trunc('month', sale_date)::DATE AS m, customer_id, COALESCE(SUM(net_revenue), 0) AS net
           FROM sale_facts WHERE customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, MIN(m) AS fm FROM p GROUP BY 1)
SELECT CAST(year(p.m) AS INTEGER) AS year, CAST(month(p.m) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE f.fm < p.m) AS BIGINT) AS returning_buyers,
       COUNT(*) FILTER (WHERE f.fm < p.m) / COUNT(*) AS returning_share,
       CASE WHEN SUM(p.net) = 0 THEN 0.0
            ELSE CAST(COALESCE(SUM(p.net) FILTER (WHERE f.fm < p.m), 0) AS DOUBLE) / CAST(SUM(p.net) AS DOUBLE) END
         AS returning_revenue_share
FROM p JOIN f ON p.customer_id = f.customer_id GROUP BY p.m
"""


def approx_monthly_buyers(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month and store from mergeable HLL sketches.

    Sketches combine on each partition before the shuffle, so memory per
    group stays bounded (2^lg_k registers) however many lines a store sells.
    Small counts are kept exactly by the sketch's coupon list mode.
    """
    y = F.year("sale_date").cast("int").alias("year")
    m = F.month("sale_date").cast("int").alias("month")
    return sales.groupBy(y, m, "store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("line_count"),
    )
