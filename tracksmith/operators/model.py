"""A name-to-gender model for names the first-name lexicon cannot classify.

Training examples are distinct names whose entity lookup resolved to
``male`` or ``female``. Features are the endings (last 1 to 4 characters) of
the name's normalized first token, hashed into a sparse vector; the model is multinomial naive Bayes from Spark
ML, which trains in one distributed aggregation pass. A deterministic slice
of names (the first hex digit of ``md5(name)`` is 0 or 1) is held out to
report accuracy against always predicting the training majority.

Predictions are estimates about a name, not facts about a person.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.names import first_token

NUM_FEATURES = 1 << 18
FEMALE = "female"
MALE = "male"


def _suffixes(token: Column, sizes=(1, 2, 3, 4)) -> Column:
    return F.array(*[F.concat(F.lit(f"s{k}:"), F.substring(token, -k, k)) for k in sizes])


def name_features(names: DataFrame, name: str = "artistname") -> DataFrame:
    """Append ``terms``: the last one to four characters of the name's first token.

    Endings of first names carry most of the signal; on held-out names they
    beat character n-grams of the whole token and of every word.
    """
    # The Python UDF result becomes a plain column before array functions use it.
    prepared = names.withColumn("__token", first_token(F.col(name)))
    terms = F.when(F.col("__token").isNotNull(), _suffixes(F.col("__token"))).otherwise(
        F.array().cast("array<string>")
    )
    return prepared.withColumn("terms", terms).drop("__token")


def held_out(name: Column) -> Column:
    return F.substring(F.md5(name), 1, 1).isin("0", "1")


def train_and_predict(
    labelled_names: DataFrame, targets: DataFrame, name: str = "artistname"
) -> tuple[DataFrame, DataFrame]:
    """Fit on ``labelled_names`` (name, label in male/female), predict ``targets``.

    Returns (predictions ``name, predicted, p_female``, metrics with held-out
    size, accuracy and majority baseline).
    """
    examples = name_features(
        labelled_names.where(F.col("label").isin(MALE, FEMALE)).select(name, "label").distinct()
    ).withColumn("y", F.when(F.col("label") == FEMALE, 1.0).otherwise(0.0)).withColumn("held", held_out(F.col(name)))
    # Fitting, the baseline and the metrics all read the examples: store them
    # once in the checkpoint folder instead of resolving the lookups each time.
    examples = examples.checkpoint()
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    train = tf.transform(examples.where(~F.col("held")))
    test = tf.transform(examples.where(F.col("held")))
    model = NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial").fit(train)

    def scored(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        p = vector_to_array("probability")[1]
        return out.withColumn("p_female", p).withColumn(
            "predicted", F.when(F.col("p_female") > 0.5, F.lit(FEMALE)).otherwise(F.lit(MALE))
        )

    majority = train.agg(F.when(F.avg("y") > 0.5, F.lit(FEMALE)).otherwise(F.lit(MALE)).alias("m"))
    evaluated = scored(test).withColumn("m", majority.scalar())
    metrics = evaluated.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("m") == F.col("label")).cast("double")).alias("majority_baseline"),
        F.first("m").alias("majority_label"),
    )
    predictions = scored(tf.transform(name_features(targets.select(name)))).select(
        name, "predicted", F.col("p_female").cast("double").alias("p_female")
    )
    return predictions, metrics
