"""Next-day price direction model per symbol, trained on daily features from stored trades.

Daily bars are built once per (symbol, exchange date); every feature is a
window over that small daily table, partitioned by symbol. The label is
whether the next trading date's close is above today's. Dates are split in
time order: the model (logistic regression, distributed by Spark ML) learns
on the earlier dates and is scored on the later ones, so the reported
accuracy is a held-out, forward-looking figure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.time import exchange_date
from tickflow.operators import bars as B
from tickflow.sources.tables import read_table

FEATURES = (
    "ret_1d",
    "ret_5d",
    "sma_ratio",
    "range_pct",
    "volume_ratio",
    "imbalance",
)
TRAIN_FRACTION = 0.7


def daily_features(trades: DataFrame) -> DataFrame:
    """Per (symbol, date): features known at the close and the next-day direction label."""
    bars = B.ohlcv(trades, B.bucket_column("1D"), "date", count_trades=True)
    flow = trades.groupBy("symbol", exchange_date("time").alias("date")).agg(
        F.sum(F.when(F.col("match_type") == "Buy", F.col("volume")).otherwise(0)).alias("buy"),
        F.sum(F.when(F.col("match_type") == "Sell", F.col("volume")).otherwise(0)).alias("sell"),
    )
    d = bars.join(flow, ["symbol", "date"])
    w = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close_price").cast("double")
    lag1, lag5 = F.lag(close, 1).over(w), F.lag(close, 5).over(w)
    sma5 = F.avg(close).over(w.rowsBetween(-4, 0))
    sma20 = F.avg(close).over(w.rowsBetween(-19, 0))
    vol5 = F.avg(F.col("volume").cast("double")).over(w.rowsBetween(-5, -1))
    nxt = F.lead(close, 1).over(w)
    flow_total = (F.col("buy") + F.col("sell")).cast("double")
    out = d.select(
        "symbol",
        "date",
        "close_price",
        F.coalesce(F.try_divide(close, lag1) - 1, F.lit(0.0)).alias("ret_1d"),
        F.coalesce(F.try_divide(close, lag5) - 1, F.lit(0.0)).alias("ret_5d"),
        (F.try_divide(sma5, sma20) - 1).alias("sma_ratio"),
        F.coalesce(F.try_divide((F.col("high") - F.col("low")).cast("double"), close), F.lit(0.0)).alias("range_pct"),
        F.coalesce(F.try_divide(F.col("volume").cast("double"), vol5) - 1, F.lit(0.0)).alias("volume_ratio"),
        F.when(flow_total > 0, (F.col("buy") - F.col("sell")).cast("double") / flow_total)
        .otherwise(0.0)
        .alias("imbalance"),
        F.when(nxt.isNotNull(), (nxt > close).cast("double")).alias("label"),
    )
    return out


def split_dates(features: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Tag rows 'train' or 'test' by a date cut-off at the given fraction of trading dates."""
    dates = features.select("date").distinct()
    # One row per trading date: ranking them needs a single ordered pass.
    tagged = dates.select(
        "date",
        F.when(F.percent_rank().over(Window.orderBy("date")) <= train_fraction, F.lit("train"))
        .otherwise(F.lit("test"))
        .alias("split"),
    )
    return features.join(F.broadcast(tagged), "date")


def trend_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down probability of the next trading day per symbol and date, with the held-out split.

    Columns: symbol, date, close_price, split ('train'/'test'), label (1.0 when
    the next close is higher, null on a symbol's last date), prob_up and
    direction ('up'/'down').
    """
    trades = read_table(spark, data_dir, "trade_store")
    # Training passes over the features many times: write them once to the
    # shared scratch folder and train from that table (also cutting lineage).
    path = new_work_dir(spark, "trend_features")
    split_dates(daily_features(trades)).write.parquet(path)
    feats = spark.read.parquet(path)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    train = feats.where((F.col("split") == "train") & F.col("label").isNotNull() & F.col("sma_ratio").isNotNull())
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(feats.where(F.col("sma_ratio").isNotNull()))
    prob_up = vector_to_array("probability")[1]
    return scored.select(
        "symbol",
        "date",
        "close_price",
        "split",
        "label",
        prob_up.alias("prob_up"),
        F.when(prob_up >= 0.5, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy on test rows with a known label, next to the always-'up' baseline."""
    test = predictions.where((F.col("split") == "test") & F.col("label").isNotNull())
    hit = ((F.col("direction") == "up") == (F.col("label") == 1.0)).cast("double")
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("accuracy"),
        F.avg(F.col("label")).alias("up_rate"),
    )
