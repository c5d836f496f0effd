"""Transaction category classifier, trained on the labels that some banks include in exports.

The model is naive Bayes over hashed terms. It trains in one pass over any number of rows, and
its size depends only on the number of categories.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import null_if_empty, or_default, strip
from ledgerflow.operators.merge import deduplicate_by_key
from ledgerflow.sources.checked import read_checked_bank_records
from ledgerflow.sources.dataset import Tables
from ledgerflow.sources.layouts import BANK_EXPORTS
from ledgerflow.sources.outcome import accepted

# Bank exports with the column that holds the bank's own category.
_LABELLED_EXPORTS = BANK_EXPORTS.with_field("label", "Kategorie")
# Input columns required for prediction.
INPUT_COLUMNS = ("counterpart", "description", "amount")

_MAX_MODEL_WEIGHTS = 2**22
_MIN_HASH_BUCKETS = 2**6
_MAX_HASH_BUCKETS = 2**16


@dataclass(frozen=True)
class CategoryModel:
    """Predicts a category from a transaction's counterpart, description and amount."""

    stages: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame) -> "CategoryModel":
        """Train a model on every ``label`` in the examples, including rare ones.

        The model has one weight per label and hash bucket and is sent to every executor. The
        bucket count shrinks as the label count grows, to keep the model near 32 MB.
        """
        label_counts = (
            examples.groupBy("label").count().orderBy(F.desc("count"), "label")
        )
        labels = [row.label for row in label_counts.collect()]
        if not labels:
            raise ValueError("There are no labelled transactions to learn from.")
        label_indexer = StringIndexerModel.from_labels(labels, "label", "_label")
        num_buckets = min(
            max(_MAX_MODEL_WEIGHTS // len(labels), _MIN_HASH_BUCKETS), _MAX_HASH_BUCKETS
        )
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="_features",
            numFeatures=num_buckets,
            binary=True,
        )
        classifier = NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=0.1,
        ).fit(
            hashing_tf.transform(
                label_indexer.transform(examples).withColumn("_terms", _terms())
            )
        )
        label_decoder = IndexToString(
            inputCol="_prediction", outputCol="category", labels=labels
        )
        return cls(PipelineModel([hashing_tf, classifier, label_decoder]))

    @classmethod
    def load(cls, path: str) -> "CategoryModel":
        """Load a saved model from the directory ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to the directory ``path``, which must not exist yet."""
        self.stages.save(path)

    def categorize(self, transactions: DataFrame) -> DataFrame:
        """Add the predicted ``category``, which is always one of the training labels."""
        predictions = self.stages.transform(transactions.withColumn("_terms", _terms()))
        return predictions.select(*transactions.columns, "category")

    def accuracy(self, examples: DataFrame) -> DataFrame:
        """Return one row with the count of labelled ``examples`` and the prediction accuracy."""
        is_correct = (F.col("category") == F.col("label")).cast("int")
        metrics = [
            F.count("*").alias("example_count"),
            F.avg(is_correct).alias("accuracy"),
        ]
        return self.categorize(examples).agg(*metrics)


def extract_labelled_transactions(raw_tables: Tables) -> DataFrame:
    """Return the first record with a bank-assigned ``label`` for each id in the bank exports."""
    records = accepted(read_checked_bank_records(raw_tables, _LABELLED_EXPORTS))
    label = null_if_empty(strip("label_cell")).alias("label")
    labelled = records.select("id", "record_id", *INPUT_COLUMNS, label).filter(
        F.isnotnull("label")
    )
    return deduplicate_by_key(labelled, "id", ["record_id"])


def _terms() -> Column:
    """Build feature terms: payee and description tokens, full payee, amount sign and magnitude.

    Payee tokens are uppercased to distinguish them from the lowercased description tokens.
    """
    payee_tokens = _tokenize(F.upper("counterpart"))
    description_tokens = _tokenize(F.lower("description"))
    amount_bucket = F.concat_ws(
        ":", F.signum("amount"), F.floor(F.log2(F.abs("amount") + 1))
    )
    return F.concat(
        payee_tokens,
        description_tokens,
        F.array(F.array_join(payee_tokens, " "), amount_bucket),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(or_default(text, ""), F.lit(r"([\p{L}\p{M}]+)"))
