"""How buyers come and go: segments from quarter to quarter, and the risk of losing a buyer."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import rfm_segment
from salesmart.functions.params import parse_date
from salesmart.operators.materialize import materialize
from salesmart.operators.ordered import running_totals
from salesmart.operators.small import checked_broadcast
from salesmart.plans.customers import DEFAULT_AS_OF, buyers

#: The anonymous counter customer, who stands for many people.
COUNTER_CUSTOMER = 1


def _quarter_edges(states: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per quarter, the four quintile edges of each measure, as one array column for each.

    Values collapse to one row per quarter and measure, and one running count
    serves all quarters, so no quarter's buyers are sorted in one task.
    """
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures))).alias("v")
    counts = states.select("quarter_end", values).groupBy("quarter_end", "v.measure", "v.value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, [F.col("value").asc()], {"upto": F.col("n")}, partition_by=["quarter_end", "measure"])
    sizes = states.groupBy("quarter_end").agg(F.count(F.lit(1)).alias("size"))  # one row for each quarter
    rank = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: F.floor(k * (F.col("size") - 1) / 5))
    here = F.filter(rank, lambda r: (r >= F.col("upto") - F.col("n")) & (r < F.col("upto")))
    edges = placed.join(F.broadcast(sizes), "quarter_end").select("quarter_end", "measure", "value", F.explode(here))
    return edges.groupBy("quarter_end").agg(*(F.collect_list(F.when(F.col("measure") == m, F.col("value"))).alias(f"{m}_edges") for m in measures))


def segment_migration(sales: DataFrame) -> DataFrame:
    """Per quarter, how many buyers went from one RFM segment to another since the quarter before.

    Lines are summed once per buyer and quarter. A buyer's state at every
    later quarter's end follows from running sums, also where it bought
    nothing, and is scored against all buyers known by then.
    """
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    quarter = F.trunc("sale_date", "quarter").alias("quarter")
    bought = buyers(sales).groupBy("customer_id", quarter).agg(F.max("sale_date").alias("latest"), F.count(F.lit(1)).alias("lines"))
    own = Window.partitionBy("customer_id").orderBy("quarter")
    end = F.coalesce(F.add_months(F.lead("quarter").over(own), -3), F.trunc(F.lit(last).cast("date"), "quarter"))
    states = bought.select("customer_id", "latest", F.sum("lines").over(own).alias("frequency"), F.sequence("quarter", end, F.expr("interval 3 months")).alias("quarters"))
    states = states.select("customer_id", "latest", "frequency", F.explode("quarters").alias("quarter"))
    quarter_end = F.last_day(F.add_months("quarter", 2))
    states = materialize(states.select("customer_id", quarter_end.alias("quarter_end"), (F.datediff(quarter_end, "latest") + 1).alias("recency"), "frequency"))

    def score(measure: str) -> Column:
        return 1 + F.size(F.filter(f"{measure}_edges", lambda edge: edge < F.col(measure)))

    scored = states.join(F.broadcast(_quarter_edges(states, ("recency", "frequency"))), "quarter_end")
    scored = scored.select("customer_id", "quarter_end", rfm_segment(6 - score("recency"), score("frequency")).alias("to_segment"))
    moved = scored.withColumn("from_segment", F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("quarter_end")))
    counted = moved.groupBy("quarter_end", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("buyers"))
    left = F.sum("buyers").over(Window.partitionBy("quarter_end", "from_segment"))
    return counted.select("quarter_end", "from_segment", "to_segment", "buyers", (F.col("buyers") / left).alias("share"))


SEGMENT_MIGRATION_SQL = """
WITH q AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS quarter_end
           FROM (SELECT unnest(generate_series(date_trunc('quarter', MIN(sale_date)), date_trunc('quarter', MAX(sale_date)), INTERVAL 3 MONTH)) + INTERVAL 2 MONTH AS m FROM sale_facts)),
b AS (SELECT q.quarter_end, s.customer_id, date_diff('day', MAX(s.sale_date), q.quarter_end) + 1 AS r, COUNT(*) AS f
      FROM q JOIN sale_facts s ON s.sale_date <= q.quarter_end WHERE s.customer_id IS NOT NULL GROUP BY 1, 2),
v AS (SELECT quarter_end, list_sort(list(r)) AS rs, list_sort(list(f)) AS fs, COUNT(*) AS n FROM b GROUP BY 1),
s AS (SELECT b.quarter_end, b.customer_id,
             5 - len(list_filter([1, 2, 3, 4], lambda k: b.r > v.rs[1 + k * (v.n - 1) // 5])) AS r_score,
             1 + len(list_filter([1, 2, 3, 4], lambda k: b.f > v.fs[1 + k * (v.n - 1) // 5])) AS f_score
      FROM b JOIN v USING (quarter_end)),
g AS (SELECT quarter_end, customer_id, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions' WHEN r_score >= 3 AND f_score BETWEEN 3 AND 4 THEN 'Leais' WHEN r_score >= 4 AND f_score <= 2 THEN 'Potencial' WHEN r_score BETWEEN 2 AND 3 AND f_score BETWEEN 2 AND 4 THEN 'Em Risco' ELSE 'Perdidos' END AS segment FROM s),
m AS (SELECT quarter_end, LAG(segment) OVER (PARTITION BY customer_id ORDER BY quarter_end) AS from_segment, segment AS to_segment FROM g)
SELECT quarter_end, from_segment, to_segment, COUNT(*) AS buyers, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY quarter_end, from_segment) AS share
FROM m GROUP BY 1, 2, 3
"""


# Churn --------------------------------------------------------------------------

#: Days before a date whose lines are counted apart.
RECENT_DAYS = (30, 90, 180)
CHURN_FEATURES = ["log_lines", "log_recency", "log_tenure", *(f"log_lines_{n}" for n in RECENT_DAYS)]


def _known_at(day: dt.date, horizon: int) -> Column:
    """What a buyer's lines before ``day`` say, and whether none follow within ``horizon`` days; its lines are null without any."""
    before = F.col("sale_date") < F.lit(day)

    def lines(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    def days_since(date: Column) -> Column:
        return F.datediff(F.lit(day), date)

    recent = (lines(before & (F.col("sale_date") >= F.lit(day - dt.timedelta(days=n)))) for n in RECENT_DAYS)
    values = (lines(before), days_since(F.max(F.when(before, F.col("sale_date")))), days_since(F.min(F.when(before, F.col("sale_date")))), *recent)
    follows = F.col("sale_date").between(F.lit(day), F.lit(day + dt.timedelta(days=horizon - 1)))
    return F.struct(
        F.max(F.when(before, F.col("sale_date"))).alias("last_purchase_date"), lines(before).alias("frequency"), (lines(follows) == 0).alias("churned"),
        *(F.log1p(v).alias(name) for name, v in zip(CHURN_FEATURES, values)),
    )


def _examples(known: DataFrame, at: str) -> DataFrame:
    return known.where(F.col(f"{at}.frequency") > 0).select("customer_id", f"{at}.*")


def fit_churn(examples: DataFrame) -> PipelineModel:
    """A model that gives the ``risk`` of churn; an even one where there are no examples."""
    if examples.isEmpty():
        return PipelineModel([SQLTransformer(statement="SELECT *, 0.5D AS risk FROM __THIS__")])
    features = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    labelled = features.transform(examples.withColumn("label", F.col("churned").cast("double")))
    return PipelineModel([features, LogisticRegression(maxIter=100, regParam=1e-4, probabilityCol="risk").fit(labelled)])


def churn_risks(model: PipelineModel, examples: DataFrame) -> DataFrame:
    found = model.transform(examples)
    return found.withColumn("risk", vector_to_array("risk")[1]) if dict(found.dtypes)["risk"] != "double" else found


def churn_model_job(sales: DataFrame, path: str, as_of=DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """Every buyer's risk of buying nothing in the ``horizon`` days from ``as_of``, with a check on the horizon before.

    Two models learn from what was known one horizon before the date they
    score: the checked one at the horizon's start, the final one at
    ``as_of``. So neither sees a line from the days it predicts. The final
    model is saved at ``path``, and the risks come from it as loaded again.
    All dates are read from one aggregate over the lines.
    """
    now = parse_date(as_of, "as_of", required=True)
    checked, earlier = (now - dt.timedelta(days=horizon * n) for n in (1, 2))
    named = sales.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != COUNTER_CUSTOMER) & (F.col("sale_date") < F.lit(now)))
    known = materialize(named.groupBy("customer_id").agg(*(_known_at(day, horizon).alias(name) for name, day in (("now", now), ("checked", checked), ("earlier", earlier)))))

    fit_churn(_examples(known, "checked")).write().save(path)
    risks = churn_risks(PipelineModel.load(path), _examples(known, "now"))
    held_out = churn_risks(fit_churn(_examples(known, "earlier")), _examples(known, "checked"))
    held_out = held_out.select("customer_id", F.col("churned").alias("holdout_churned"), F.col("risk").alias("holdout_risk"))
    return risks.select("customer_id", "last_purchase_date", "frequency", F.col("risk").alias("churn_risk")).join(held_out, "customer_id", "left")
