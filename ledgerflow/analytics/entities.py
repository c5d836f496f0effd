"""Entity resolution for securities and payees that appear under several names and identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import total, sum_or_zero
from ledgerflow.functions.text import collapse_whitespace, strip
from ledgerflow.operators.graph import with_component_id
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.merge import deduplicate_by_key
from ledgerflow.reports.securities import SECURITY_KEY, is_executed, signed_quantity
from ledgerflow.schemas import QUANTITY_TOTAL
from ledgerflow.session import materialize
from ledgerflow.sources.bank import MISSING_IBAN, UNKNOWN_PAYEE


def resolve_security_lineages(orders: DataFrame) -> DataFrame:
    """Map each (ISIN, name) pair to its lineage and the net quantity held across that lineage.

    A rename keeps the ISIN and an ISIN change keeps the name, so a lineage is a connected
    component of pairs linked by a shared ISIN or name. It is identified by its lowest ISIN.
    """
    valid_orders = orders.filter((F.col("isin") != "") & (F.col("security_name") != ""))
    quantity = F.sum(F.when(is_executed(), signed_quantity())).alias("quantity")
    pairs = materialize(valid_orders.groupBy(*SECURITY_KEY).agg(quantity))
    components = with_component_id(pairs, member="isin", link="security_name")
    lineages = components.groupBy("group").agg(
        F.min("isin").alias("lineage_isin"),
        F.count("*").alias("pair_count"),
        sum_or_zero("quantity", QUANTITY_TOTAL).alias("lineage_quantity"),
    )
    return lookup_join(components, lineages, ["group"]).drop("group", "quantity")


def resolve_payees(export_records: DataFrame) -> DataFrame:
    """Map each payee name in the accepted exports to its canonical payee and that payee's totals.

    Names are normalised for case and whitespace. A payee is a connected component of names
    linked by shared bank accounts, and is identified by the name that sorts first.
    """
    columns = ["id", "record_id", "counterpart", "account_iban", "amount"]
    payments = deduplicate_by_key(export_records.select(*columns), "id", ["record_id"])
    iban = strip("account_iban")
    name_account_totals = (
        payments.filter(F.col("counterpart") != UNKNOWN_PAYEE)
        .groupBy(
            collapse_whitespace(F.lower("counterpart")).alias("name"),
            F.when(~iban.isin("", MISSING_IBAN), iban).alias("account"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    components = with_component_id(
        materialize(name_account_totals), member="name", link="account"
    )
    totals = components.groupBy("group").agg(
        F.min("name").alias("payee"),
        F.count_distinct("name").alias("name_count"),
        F.sum("payments").alias("transaction_count"),
        total("amount").alias("total"),
    )
    return lookup_join(
        components.select("group", "name").distinct(), totals, ["group"]
    ).drop("group")
