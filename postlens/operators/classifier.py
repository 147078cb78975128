"""A trainable two-class sentiment classifier, standing in for a fine-tuned model.

Spark ML pipeline over the cleaned full text: word unigrams and bigrams
hashed into a fixed feature space, IDF weighting, the lexicon hit counts, and
logistic regression.  Training and scoring are distributed; the fitted
pipeline is saved so later runs score without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import scoring, text
from postlens.sources.wordlists import Lexicon
from postlens.workspace import cut_lineage


#: Every pass of a fit has each task send a weight vector back, whatever the number of its rows.
ROWS_PER_TASK = 50_000


def features(df: DataFrame, text_col: str, lex: Lexicon) -> DataFrame:
    """Tokens and lexicon counts of the cleaned text."""
    cleaned = df.withColumn("_clean", text.clean_text(F.col(text_col)))
    tok = F.filter(F.split(F.coalesce(F.col("_clean"), F.lit("")), " "), lambda t: t != "")
    out = cleaned.withColumn("words", tok)
    return (out.withColumn("neg_hits", scoring.count_in(F.col("words"), lex.of("negative")).cast("double"))
            .withColumn("pos_hits", scoring.count_in(F.col("words"), lex.of("positive")).cast("double"))
            .drop("_clean"))


def vectors(num_features: int = 1 << 14) -> Pipeline:
    """Hashed unigrams and bigrams, ``num_features`` buckets each, and the lexicon counts as one vector.

    Training rows are hand-labelled posts, so their number stays small however
    large the feed grows; the cost of each L-BFGS step is set by the weight
    vector, which is shipped and summed once per step.  2**14 buckets per
    n-gram order score as well as 2**16 or 2**18 on held-out posts at a
    fraction of the fitting time."""
    return Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=num_features),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=num_features),
        IDF(inputCol="tf1", outputCol="idf1", minDocFreq=1),
        IDF(inputCol="tf2", outputCol="idf2", minDocFreq=1),
        VectorAssembler(inputCols=["idf1", "idf2", "neg_hits", "pos_hits"], outputCol="features"),
    ])


def training_rows(train: DataFrame) -> DataFrame:
    """``train`` written once and dealt to as few tasks as its number of rows asks for.

    A fit makes about a hundred passes over its rows.  In many small tasks these passes do little but
    start tasks and add up weight vectors, the longer the more tasks the tables behind the rows were read in."""
    written = cut_lineage(train)
    return written.coalesce(-(-written.count() // ROWS_PER_TASK) or 1)


def fit(train: DataFrame, model_path: str | None = None, reg: float = 0.02) -> PipelineModel:
    """Fit on rows with ``words``, ``neg_hits``, ``pos_hits`` and ``y`` (1 = Pos);
    save to ``model_path`` when given."""
    to_vectors = vectors().fit(train)
    # Assembled vectors carry a description of each of their features, which every task of every pass would
    # be sent; the passes read written vectors without it.
    rows = training_rows(to_vectors.transform(train).select(F.col("features").alias("features", metadata={}), "y"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0, maxIter=100)
    model = PipelineModel([*to_vectors.stages, lr.fit(rows)])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, feats: DataFrame, keep: list[str]) -> DataFrame:
    """predict (probability of the predicted class) and label for every row."""
    out = model.transform(feats)
    p_pos = vector_to_array(F.col("probability"))[1]
    return out.select(*keep,
                      F.greatest(p_pos, F.lit(1.0) - p_pos).alias("predict"),
                      F.when(p_pos > 0.5, "Pos").otherwise("Neg").alias("label"))


def load(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)
