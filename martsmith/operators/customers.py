"""Analyses of customers: segments by buying habits, recommendations, and sales by delivery region."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators.reports import money_sum
from martsmith.sources.tables import materialize_shared

#: Starts of the clustering, of which the tightest result is kept.
STARTS = 5
#: Parts that a confidence of 1 is counted in, so that sums are exact in any order.
UNITS = 10**12
#: Purchases whose recommendations one task works out.
PURCHASES_PER_TASK = 200_000

#: Invoices and revenue per region of the buyers. An invoice counts in full in each region of its customer.
REPORT_REGION = """
WITH codes AS (SELECT DISTINCT customer_id, customer_code FROM {customers}),
     amounts AS (SELECT customer_id, invoice_id, sum(CAST(total_amount AS DECIMAL(28, 6))) AS amount
                 FROM {fact} GROUP BY customer_id, invoice_id),
     invoices AS (SELECT depot_id, depot_name, invoice_id, sum(amount) AS amount
                  FROM amounts JOIN codes USING (customer_id) LEFT JOIN {regions} USING (customer_code)
                  GROUP BY depot_id, depot_name, invoice_id)
SELECT depot_id, depot_name, count(*) AS total_transactions, CAST(sum(amount) AS DOUBLE) AS total_revenue
FROM invoices GROUP BY depot_id, depot_name"""


def customer_regions(nearest: DataFrame, depots: DataFrame) -> DataFrame:
    """(customer_code, depot_id, depot_name): the depots nearest to each customer's sites, once each."""
    names = depots.groupBy("depot_id").agg(F.min("depot_name").alias("depot_name"))
    return (nearest.select(F.col("CustomerID").alias("customer_code"), "depot_id").dropna().distinct()
            .join(names, "depot_id").select("customer_code", "depot_id", "depot_name"))


def buying_habits(fact: DataFrame, customers: DataFrame, datetimes: DataFrame) -> DataFrame:
    """Days since the last sale, number of invoices and revenue of every customer that bought."""
    invoices = (fact.groupBy("customer_id", "invoice_id")
                .agg(F.max("datetime_id").alias("datetime_id"), money_sum("total_amount").alias("amount"))
                .join(customers.select("customer_id", "customer_code").distinct(), "customer_id")
                .join(datetimes.select("datetime_id", "date").distinct(), "datetime_id")
                .groupBy("customer_code", "invoice_id").agg(F.max("date").alias("date"), F.sum("amount").alias("amount")))
    habits = invoices.groupBy("customer_code").agg(
        F.max("date").alias("last"), F.count("*").alias("frequency"), F.sum("amount").cast("double").alias("monetary"))
    latest = datetimes.join(fact, "datetime_id", "left_semi").agg(F.max("date")).scalar()
    return habits.select("customer_code", F.date_diff(latest, "last").cast("bigint").alias("recency_days"),
                         "frequency", "monetary")


def customer_segments(habits: DataFrame, segments: int = 4) -> DataFrame:
    """``habits`` with ``segment``: k-means clusters of their scaled logarithms, from 1 by mean revenue.

    Customers with fewer different habits than ``segments`` get a segment per habit.
    """
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(None).cast("bigint"))
    logs = habits.select("*", F.log1p("recency_days").alias("_r"), F.log("frequency").alias("_f"), F.log("monetary").alias("_m"))
    points = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_logs").transform(logs)
    scaler = StandardScaler(inputCol="_logs", outputCol="_point", withMean=True, withStd=True)
    points = scaler.fit(points).transform(points).drop("_r", "_f", "_m", "_logs")
    models = [KMeans(k=segments, featuresCol="_point", predictionCol="_cluster", seed=seed, maxIter=200, tol=1e-6).fit(points)
              for seed in range(1, STARTS + 1)]
    found = min(models, key=lambda m: m.summary.trainingCost).transform(points).drop("_point")
    means = found.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
    # One row per segment.
    numbers = means.select("_cluster", F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")).cast("bigint").alias("segment"))
    return found.join(F.broadcast(numbers), "_cluster").drop("_cluster")


def recommend_products(bought: DataFrame, pairs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products that go best with what each customer bought, without those bought already.

    ``bought`` holds (customer_code, stock_code) once each. ``pairs`` are products bought together; a
    product's score is the sum of its confidences given each product bought. Where fewer than ``top`` products
    go with a customer's own, the products that most customers bought fill up the list, with a score of 0.
    Every task holds all ``pairs``: those in a fixed share of the baskets are few, however many baskets there are.
    """
    units = (F.col("confidence").cast("decimal(20,12)") * UNITS).cast("double").alias("units")
    links = pairs.select("stock_code", "other_stock_code", units).toPandas()
    codes = sorted(set(links.other_stock_code))
    place_of = {code: i for i, code in enumerate(codes)}
    links["other"] = links.other_stock_code.map(place_of).astype("int64")
    links_of = {code: (rows.other.to_numpy(), rows.units.to_numpy()) for code, rows in links.groupby("stock_code")}

    @F.pandas_udf("array<struct<stock_code: string, score: double>>")
    def best(purchases: pd.Series) -> pd.Series:
        def of(own):
            found = [links_of[code] for code in own if code in links_of]
            if not found:
                return []
            others = np.concatenate([other for other, _ in found])
            sums = np.bincount(others, np.concatenate([units for _, units in found]))
            offered = np.setdiff1d(others, [place_of[code] for code in own if code in place_of])
            # Places follow the order of the codes, which decides between equal scores.
            first = offered[np.argsort(-sums[offered], kind="stable")[:top]]
            return [{"stock_code": codes[i], "score": sums[i] / UNITS} for i in first]
        return purchases.map(of)

    # Few bytes of purchases make much work, so tasks are sized by rows.
    tasks = bought.count() // PURCHASES_PER_TASK + 1
    ranked = materialize_shared(
        bought.repartition(tasks, "customer_code").groupBy("customer_code").agg(F.collect_list("stock_code").alias("own"))
        .select("customer_code", F.posexplode(best("own")).alias("place", "offer"))
        .select("customer_code", "offer.*", (F.col("place") + 1).alias("place")), "recommended")
    # Popular products are offered in order. A customer can have bought or been offered some of them, so each
    # offer is passed by where it was, until enough are left.
    offers = (bought.select("customer_code", "stock_code")
              .unionByName(ranked.select("customer_code", "stock_code")).distinct())
    popular = bought.groupBy("stock_code").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "stock_code")
    had = offers.groupBy("customer_code").agg(F.count("*").alias("had"))
    short = (had.join(ranked.groupBy("customer_code").agg(F.count("*").alias("have")), "customer_code", "left")
             .select("customer_code", "had", F.coalesce("have", F.lit(0)).alias("have")).where(F.col("have") < top))
    most = short.agg(F.max("had")).first()[0]
    if not most:
        return ranked
    numbered = popular.limit(most + top).withColumn("popularity", F.row_number().over(Window.orderBy(F.desc("n"), "stock_code")))
    # As many popular products as a customer had, and ``top`` more, always hold enough new ones.
    wanted = short.select("*", F.explode(F.sequence(F.lit(1), (F.col("had") + top).cast("int"))).alias("popularity"))
    fresh = wanted.join(numbered, "popularity").join(offers, ["customer_code", "stock_code"], "left_anti")
    by_popularity = Window.partitionBy("customer_code").orderBy("popularity")
    filled = (fresh.withColumn("place", (F.col("have") + F.row_number().over(by_popularity)).cast("int"))
              .where(F.col("place") <= top).select("customer_code", "stock_code", F.lit(0.0).alias("score"), "place"))
    return ranked.unionByName(filled)
