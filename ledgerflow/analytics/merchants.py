"""Resolve the name variants printed by card terminals to canonical merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import total
from ledgerflow.functions.text import null_if_empty, strip
from ledgerflow.operators.columns import union_all
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.running import (
    Partitioner,
    with_preceding_aggregates,
    apply_with_skew_handling,
)
from ledgerflow.reports.categories import (
    DEFAULT_RULES,
    DEFAULT_CATEGORY,
    CategoryRules,
    first_matching_rule_index,
)
from ledgerflow.session import materialize
from ledgerflow.sources.bank import CARD_MARKER, UNKNOWN_PAYEE
from ledgerflow.sources.feed import UNKNOWN_FEED_PAYEE

# Accented characters and the ASCII equivalents that terminals print instead.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"
# Branch number prefixes, and stop words (legal forms and "and").
_BRANCH_WORDS = ("fil", "filiale", "nr", "store")
_STOP_WORDS = ("ag", "co", "gmbh", "inc", "kg", "ltd", "ohg", "se", "ug", "und")

# Below this length, a one-character difference indicates a different merchant, not a typo.
_MIN_TYPO_LENGTH = 8
# Names this long rarely differ by one character by chance, so a lower frequency ratio suffices.
_LONG_NAME_LENGTH = 16
_LONG_NAME_RATIO = 3


def union_payments(transactions: DataFrame, card_lines: DataFrame) -> DataFrame:
    """Union ledger transactions and card statement lines, tagging each row with its ``origin``.

    Ledger rows have an ``id`` and card lines a ``payment_id``.
    """
    ledger = transactions.withColumn("origin", F.lit("ledger"))
    cards = card_lines.withColumns(
        {"origin": F.lit("card"), "description": F.lit(CARD_MARKER)}
    )
    return union_all([ledger, cards])


def merchant_key(name: Column | str) -> Column:
    """Normalise a name by removing case, accents, whitespace, branch number and legal form."""
    normalized = F.replace(
        F.translate(F.lower(name), _ACCENTED_CHARS, _UNACCENTED_CHARS),
        F.lit("ß"),
        F.lit("ss"),
    )
    # Drop combining marks and the "e" of transliterated umlauts (ae, oe, ue).
    normalized = F.regexp_replace(
        F.regexp_replace(normalized, r"\p{M}", ""), "(?<=[aou])e+", ""
    )
    words = F.trim(
        F.regexp_replace(normalized, r"[^\p{L}\p{N}]+|(?<=\p{L}{3})(?=\d{3,}\z)", " ")
    )
    noise_pattern = (
        rf" (?:(?:(?:{'|'.join(_BRANCH_WORDS)}) ?)?\d+|{'|'.join(_STOP_WORDS)})(?= |\z)"
    )
    key = F.replace(F.regexp_replace(words, noise_pattern, ""), F.lit(" "))
    return F.coalesce(null_if_empty(key), name)


def resolve_merchant_names(transactions: DataFrame, typo_ratio: int = 20) -> DataFrame:
    """Map each spelling to its canonical name, for merchants with at least one card payment.

    Card payments have no IBAN, so matching relies on names. Spellings match if they have the same
    :func:`merchant_key`. A key is also treated as a typo of another key that differs by one
    character and is at least ``typo_ratio`` times as frequent (three times for long names),
    provided some account has paid both. A typo of a typo resolves to the same merchant. The
    canonical name is the most frequent spelling, preferring those without digits.
    """
    payee = F.col("counterpart")
    has_payee = (strip(payee) != "") & ~payee.isin(UNKNOWN_PAYEE, UNKNOWN_FEED_PAYEE)
    spellings = materialize(
        transactions.groupBy(payee)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.contains("description", F.lit(CARD_MARKER))).alias(
                "card_count"
            ),
        )
        .filter(has_payee)
        .withColumn("letters", merchant_key(payee))
        .withColumn("key", F.xxhash64("letters"))
    )
    key_counts = spellings.groupBy("key", "letters").agg(
        F.sum("transaction_count").alias("uses")
    )
    candidate_typos = materialize(_find_typos(key_counts, typo_ratio))
    confirmed_typos = materialize(
        _filter_by_shared_customer(candidate_typos, spellings, transactions)
    )
    corrections = lookup_join(
        confirmed_typos, confirmed_typos.toDF("meant", "origin"), ["meant"], "left"
    )
    resolved = lookup_join(spellings, corrections, ["key"], "left")
    resolved = resolved.withColumn("merchant_key", F.coalesce("origin", "meant", "key"))
    spelling_priority = F.struct(
        F.isnotnull("meant"), payee.rlike(r"\d"), F.negative("transaction_count"), payee
    )
    merchants = resolved.groupBy("merchant_key").agg(
        F.min_by(payee, spelling_priority).alias("merchant"),
        F.count("*").alias("spelling_count"),
        F.sum("transaction_count").alias("merchant_transaction_count"),
        F.sum("card_count").alias("merchant_card_count"),
    )
    card_merchants = merchants.filter(F.col("merchant_card_count") > 0)
    return lookup_join(resolved, card_merchants, ["merchant_key"]).select(
        payee,
        "merchant",
        "transaction_count",
        "spelling_count",
        "merchant_transaction_count",
    )


def with_merchants(
    payments: DataFrame, merchant_names: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Add each payment's ``merchant`` from :func:`resolve_merchant_names` and its ``category``.

    An unmatched counterpart is used as its own merchant name. A merchant gets the first rule that
    matches any of its spellings, so canonicalising a name never leaves a payment uncategorised.
    """
    counterpart_rule = first_matching_rule_index(F.col("counterpart"), rules)
    merchant_rules = merchant_names.groupBy("merchant").agg(
        F.min(counterpart_rule).alias("rule")
    )
    merchant_lookup = lookup_join(
        merchant_names, merchant_rules, ["merchant"], "left"
    ).select("counterpart", "merchant", "rule")
    category = F.get(
        F.lit([*rules, DEFAULT_CATEGORY]), F.coalesce("rule", counterpart_rule)
    )
    return (
        lookup_join(payments, merchant_lookup, ["counterpart"], "left")
        .withColumns(
            {"merchant": F.coalesce("merchant", "counterpart"), "category": category}
        )
        .drop("rule")
    )


def compute_merchant_spending(
    payments: DataFrame, merchant_names: DataFrame, rules: CategoryRules = DEFAULT_RULES
) -> DataFrame:
    """Compute total spending per merchant and its rank (``place``) within its category.

    Ties are broken by name. Payments without a counterpart are grouped as one null merchant,
    which sorts last in a tie.
    """
    expenses = with_merchants(payments.filter("amount < 0"), merchant_names, rules)
    merchants = expenses.groupBy("merchant", "category").agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("bank_name").alias("bank_count"),
        total("amount").alias("balance"),
    )
    ranking_columns = {
        "one": F.lit(1).cast("long"),
        "is_nameless": F.isnull("merchant"),
    }
    order_by = ["balance", "is_nameless", "merchant"]

    def rank_merchants(df: DataFrame, arrange: Partitioner) -> DataFrame:
        return with_preceding_aggregates(
            arrange(df, order_by), ["category"], order_by, {"ahead": "one"}
        ).select(
            "merchant",
            "category",
            (F.col("ahead") + 1).alias("place"),
            "payment_count",
            "bank_count",
            F.negative("balance").alias("spent"),
        )

    return apply_with_skew_handling(
        materialize(merchants.withColumns(ranking_columns)),
        ["category"],
        rank_merchants,
    )


def _find_typos(key_counts: DataFrame, typo_ratio: int) -> DataFrame:
    """Map each suspected typo ``key`` to its candidate correction, ``meant``.

    Uses symmetric deletion: keys one edit apart match after deleting at most one character from
    each. Only the most frequent key per deletion variant is a candidate, which avoids pairwise
    comparisons.
    """
    key, length = F.col("key"), F.length("letters")
    min_ratio = min(typo_ratio, _LONG_NAME_RATIO)
    required_count = F.col("uses") * F.when(
        length >= _LONG_NAME_LENGTH, min_ratio
    ).otherwise(typo_ratio)
    deletion_variant = F.overlay("letters", F.lit(""), "left_out", 1)
    variants = (
        key_counts.filter(length >= _MIN_TYPO_LENGTH)
        .withColumn("left_out", F.explode(F.sequence(F.lit(1), length + 1)))
        .select(
            key,
            "uses",
            required_count.alias("needed"),
            F.xxhash64(deletion_variant).alias("remainder"),
        )
    )
    frequent_variants = variants.filter(F.col("uses") >= min_ratio)
    candidates = frequent_variants.groupBy("remainder").agg(
        F.max(F.struct("uses", key)).alias("nominee")
    )
    typo_matches = lookup_join(variants, candidates, ["remainder"]).filter(
        (F.col("nominee.uses") >= F.col("needed")) & (F.col("nominee.key") != key)
    )
    return typo_matches.groupBy(key).agg(F.max("nominee")["key"].alias("meant"))


def _filter_by_shared_customer(
    candidate_typos: DataFrame, spellings: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Keep typo pairs where at least one account has paid both keys.

    Among millions of merchants, many names differ by one character, but few share a customer.
    """
    candidate_keys = candidate_typos.select(
        F.explode(F.array("key", "meant")).alias("key")
    ).distinct()
    candidate_spellings = lookup_join(spellings, candidate_keys, ["key"]).select(
        "counterpart", "key"
    )
    customers = (
        lookup_join(transactions, candidate_spellings, ["counterpart"])
        .select("key", "bank_name")
        .distinct()
    )
    typo_customers = lookup_join(customers, candidate_typos, ["key"])
    shared_customers = typo_customers.join(
        customers.toDF("meant", "bank_name"), ["meant", "bank_name"]
    )
    return shared_customers.select("key", "meant").distinct()
