"""Train the category model and apply it to the ledger."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.classifier import INPUT_COLUMNS, CategoryModel
from ledgerflow.operators.partitions import spread
from ledgerflow.session import run_in_parallel, create_local_dataframe, materialize

log = logging.getLogger(__name__)


def train_and_predict_categories(
    labelled_df: DataFrame, ledger_df: DataFrame, folder: str
) -> DataFrame:
    """Return a predicted ``category`` for each ledger id, with its ``held_out_label`` if any.

    The model is trained only on labelled transactions outside the ledger, so those in the ledger
    form a held-out evaluation set. The ``model`` is saved under ``folder`` for later loads, along
    with a JSON ``accuracy`` report. Without training data, nothing is saved and all categories
    are null.
    """
    ledger_inputs_df = ledger_df.select("id", F.struct(*INPUT_COLUMNS).alias("stored"))
    examples_df = materialize(labelled_df.join(ledger_inputs_df, "id", "left"))
    training_df = examples_df.filter(F.isnull("stored"))
    held_out = examples_df.filter(F.isnotnull("stored")).select(
        "id", "label", "stored.*"
    )
    if training_df.isEmpty():
        log.warning(
            "There are no labelled transactions outside the ledger to learn from."
        )
        categorized_df = ledger_df.withColumn("category", F.lit(None).cast("string"))
    else:
        model = CategoryModel.train(training_df)
        save_model = partial(model.save, f"{folder}/model")
        run_in_parallel(
            ledger_df.sparkSession,
            [save_model, partial(_write_accuracy_report, model, held_out, folder)],
        )
        categorized_df = model.categorize(spread(ledger_df))
    labels_df = held_out.select("id", F.col("label").alias("held_out_label"))
    return categorized_df.select("id", "category").join(labels_df, "id", "left")


def _write_accuracy_report(
    model: CategoryModel, held_out: DataFrame, folder: str
) -> None:
    report_df = model.accuracy(held_out)
    metrics = report_df.first().asDict()
    log.info("The model in %s scores %s on the held-out labels.", folder, metrics)
    create_local_dataframe(
        report_df.sparkSession, report_df.schema, [metrics]
    ).write.json(f"{folder}/accuracy")
