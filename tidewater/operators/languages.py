"""Detect the language a text is written in, learned from labelled texts.

A text is its letters and the pairs and triples of adjoining letters, counted in
hashed buckets; links, handles and tags are no language and are left out.  The
detector is naive Bayes, which one pass over the texts fits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
_GRAMS = ", ".join(rf"regexp_extract_all(said, '(?=(\\p{{L}}{{{n}}})).', 1)" for n in (1, 2, 3))
_FEATURISE = f"""SELECT *, concat({_GRAMS}) AS grams
FROM (SELECT *, lower(regexp_replace(text, 'https?://[^ ]*|[@#][^ ]*', ' ')) AS said FROM __THIS__)"""


def fit_detector(labelled: DataFrame) -> PipelineModel:
    """A model that adds ``language`` to rows with a ``text``.

    ``labelled`` has ``text`` and ``lang``, and one row at least; every distinct
    ``lang`` is a language.
    The model can be saved and loaded like any other.
    """
    index = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    stages = [SQLTransformer(statement=_FEATURISE), HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES),
              NaiveBayes(smoothing=0.1)]
    fitted = Pipeline(stages=stages).fit(index.transform(labelled).select("text", "label"))
    return PipelineModel([*fitted.stages, IndexToString(inputCol="prediction", outputCol="language", labels=index.labels)])


def declared_texts(statuses: DataFrame) -> DataFrame:
    """``(text, lang)`` of statuses whose senders declared a language, each once."""
    return (statuses.where((F.col("text") != "") & (F.col("lang") != "und"))
            .dropDuplicates(["status_id"]).select("text", "lang"))


def post_languages(detector: PipelineModel, posts: DataFrame) -> DataFrame:
    """``(id, declared, language)`` for every post with a body: the author's
    declared languages and the one the body is written in."""
    bodies = (posts.where(F.col("object.body") != "").dropDuplicates(["id"])
              .select("id", F.col("object.actor.languages").alias("declared"), F.col("object.body").alias("text")))
    return detector.transform(bodies).select("id", "declared", "language")
