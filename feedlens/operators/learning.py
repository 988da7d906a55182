"""Learn a post's category from its text.

A Spark ML pipeline: the title, description and tags are tokenised,
hashed into term counts (no vocabulary to collect on the driver) and fed
to multinomial naive Bayes, which trains in one aggregation pass and
predicts row by row inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_text(df: DataFrame) -> DataFrame:
    """One text per post from title, description and tags (NULL parts skipped)."""
    tags = F.regexp_replace("tag_list", ",", " ")
    return df.withColumn("text", F.concat_ws(" ", "title", "description", tags))


def train_category_model(labelled: DataFrame, num_features: int = 1 << 18,
                         smoothing: float = 0.5):
    """Fit the pipeline on posts with a category; returns the fitted model."""
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="error",
                            stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\p{Punct}]+",
                            toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                    modelType="multinomial")
    pipeline = Pipeline(stages=[indexer, tokens, tf, nb])
    model = pipeline.fit(post_text(labelled))
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return model, to_name


def predict_category(model_and_names, posts: DataFrame) -> DataFrame:
    """Posts with a ``predicted_category`` (always a category seen in training)."""
    model, to_name = model_and_names
    tokens, tf, nb = model.stages[1], model.stages[2], model.stages[3]
    scored = nb.transform(tf.transform(tokens.transform(post_text(posts))))
    return to_name.transform(scored)


def category_classifier(posts: DataFrame, holdout) -> DataFrame:
    """Train on labelled posts outside ``holdout``; predict holdout and unlabelled posts.

    ``holdout`` is a Column predicate over the posts marking rows kept out
    of training for measuring accuracy.
    """
    labelled = posts.where(F.col("category").isNotNull())
    train = labelled.where(~holdout)
    model = train_category_model(train)
    targets = posts.where((F.col("category").isNotNull() & holdout) | F.col("category").isNull())
    return predict_category(model, targets).select(
        "ind", "unique_id", "category", "predicted_category")
