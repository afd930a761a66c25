"""Churn probability model trained on staged observations with Spark ML.

Features are the staged service, contract, billing and demographic columns
(one-hot encoded) and the tenure and charge amounts; the churn label, value,
score, reason and lifetime value are never features. Customers whose
``xxhash64(customerid)`` falls in a fixed fifth are held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.plans.staged_jobs import staged
from tidemark.session import new_workspace
from tidemark.sources.tables import TableSet

CATEGORICAL = ["gender", "seniorcitizen", "partner", "dependents", "phoneservice",
               "multiplelines", "internetservice", "onlinesecurity", "onlinebackup",
               "deviceprotection", "techsupport", "streamingtv", "streamingmovies",
               "contract", "paperlessbilling", "paymentmethod", "state"]
NUMERIC = ["tenure", "monthlycharges", "totalcharges"]
HOLDOUT_BUCKETS = 5


def holdout_flag() -> F.Column:
    """True for the fixed fifth of customers held out of training."""
    return F.pmod(F.xxhash64("customerid"), F.lit(HOLDOUT_BUCKETS)) == 0


def training_rows(rows: DataFrame) -> DataFrame:
    """Labelled staged rows: non-null customer id and churn value 0 or 1."""
    return (rows.where(F.col("customerid").isNotNull() & F.col("churn_value").isin(0, 1))
                .withColumn("label", F.col("churn_value").cast("double"))
                .withColumns({c: F.col(c).cast("double") for c in NUMERIC}))


def churn_pipeline(seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_num" for c in NUMERIC])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_num" for c in NUMERIC],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, lr])


def train_and_score(rows: DataFrame) -> tuple[DataFrame, float]:
    """Fit on the training customers; return per-customer probabilities and holdout AUC."""
    labelled = training_rows(rows).withColumn("_holdout", holdout_flag())
    known = labelled.select("label", "_holdout", *CATEGORICAL, *NUMERIC).persist()
    model = churn_pipeline().fit(known.where(~F.col("_holdout")))
    held = model.transform(known.where(F.col("_holdout")))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    known.unpersist()
    others = [c for c in labelled.columns if c not in ("customerid", S.STAMP)]
    latest = (labelled.groupBy("customerid").agg(F.max(F.struct(S.STAMP, *others)).alias("_r"))
                      .select("customerid", "_r.*"))
    scored = model.transform(latest).select(
        "customerid", vector_to_array("probability")[1].alias("churn_probability"))
    return scored, auc


def predict_churn_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of the latest state of each customer with a labelled observation."""
    rows = staged(TableSet(spark, tables_dir), store=new_workspace(spark, "model") + "/staged")
    scored, _ = train_and_score(rows)
    return scored
