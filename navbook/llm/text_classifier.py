"""Logistic regression over hashed words, trained and applied inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navbook.session import written

LEARN_PARTITIONS = 4
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of a text, NULL as empty, without the empty strings at its ends."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``keys``: a second run chooses the same.

    Every task passes on its share of the sample only, however many rows it reads.
    """
    draw = F.pmod(F.xxhash64(*keys), F.lit(1 << 40))
    share = min(1.0, 1.1 * most / max(1, rows.count()))
    return rows.where(draw < int(share * (1 << 40))).orderBy(draw, *keys).limit(most)


class TextClassifier:
    """Class probabilities of rows with a ``terms`` array.

    With fewer than two classes to learn from there is nothing to tell apart: every
    row then belongs to the only class, or to ``classes[0]``. ``balanced`` gives rare
    classes more weight, which finds more of them but overstates how probable they are.
    Terms are hashed to ``n_features`` numbers; with ``min_docs``, only the commonest that
    so many labelled rows have are used instead, which suits long texts full of rare words.
    """

    def __init__(
        self, classes: list[str], n_features: int = 1 << 15, regularisation: float = 1e-3, balanced: bool = True,
        min_docs: int = 0, sparse: bool = False,
    ) -> None:
        self.classes = classes
        self.balanced = balanced
        columns = {"inputCol": "terms", "outputCol": "features", "binary": True}
        self.features = HashingTF(numFeatures=n_features, **columns)
        self.vocabulary = CountVectorizer(vocabSize=n_features, minDF=min_docs, **columns) if min_docs else None
        self.regularisation = regularisation
        self.sparse = sparse
        self.model: LogisticRegressionModel | None = None
        self.only = classes[0]

    def fit(self, labelled: DataFrame) -> TextClassifier:
        """Learn from rows (terms, label); one with a column ``n`` stands for so many."""
        n = F.col("n") if "n" in labelled.columns else F.lit(1)
        place = F.array_position(F.array(*map(F.lit, self.classes)), F.col("label")) - 1
        rows = labelled.withColumns({"place": place.cast("double"), "n": n.cast("double")}).where("place >= 0")
        if self.vocabulary:
            rows = written(rows.select("terms", "place", "n"), "labelled")
            # A term that all rows have, as a vocabulary must not be empty.
            every = F.concat("terms", F.array(F.lit("")))
            self.features = self.vocabulary.fit(rows.select(every.alias("terms")))
        rows = self.features.transform(rows).select("features", "place", "n")
        # Learning goes over the few labelled rows many times: few partitions, kept in memory.
        # They are found in as many tasks as the texts have, and only then gathered.
        rows = rows.repartition(LEARN_PARTITIONS).persist()
        counts = {int(row.place): row.n for row in rows.groupBy("place").agg(F.sum("n").alias("n")).collect()}
        if len(counts) < 2:
            self.only = self.classes[next(iter(counts), 0)]
        else:
            total = sum(counts.values())
            power = 0.5 if self.balanced else 0.0
            weight = F.create_map(*(F.lit(float(x)) for k, n in counts.items() for x in (k, (total / (len(counts) * n)) ** power)))
            learner = LogisticRegression(
                labelCol="place", weightCol="weight", family="multinomial", maxIter=40, regParam=self.regularisation,
                standardization=False, elasticNetParam=float(self.sparse),
            )
            self.model = learner.fit(rows.withColumn("weight", weight[F.col("place")] * F.col("n")))
        rows.unpersist()
        return self

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``terms`` replaced by ``p``, the probability of each class in order."""
        if self.model is None:
            sure = F.array(*(F.lit(float(c == self.only)) for c in self.classes))
            return rows.withColumn("p", sure).drop("terms")
        scored = self.model.transform(self.features.transform(rows))
        # The model has no entry for classes after the last one it saw.
        padded = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(self.classes)))
        scored = scored.withColumn("p", F.slice(padded, 1, len(self.classes)))
        return scored.select(*(c for c in rows.columns if c != "terms"), "p")
