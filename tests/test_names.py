"""Test entity resolution for securities, payees and merchants."""

from ledgerflow import schemas
from ledgerflow.analytics import entities, queries
from ledgerflow.analytics.merchants import resolve_merchant_names, with_merchants
from ledgerflow.sources.checked import read_checked_bank_records
from ledgerflow.sources.dataset import Dataset
from ledgerflow.sources.outcome import accepted
from tests.support import column_values, raw_tables, table, values


def card_payments(frame, counts, account="Giro"):
    rows = [
        {"counterpart": name} for name, count in counts.items() for _ in range(count)
    ]
    return frame(
        schemas.BANK_TRANSACTIONS,
        rows,
        description="| Karte: Kasse 1",
        bank_name=account,
    )


def test_security_lineage_spans_name_and_isin_changes(frame):
    rows = table(
        "isin security_name status direction quantity_executed",
        ("C", "Old", "Ausgeführt", "Kauf", 5),
        ("C", "New", "Offen", "Kauf", 100),
        ("A", "New", "ausgeführt", None, 7),
        ("A", "", "Ausgeführt", "Kauf", 100),
        ("B", "", "Ausgeführt", "Kauf", 100),
        ("B", "A", "Ausgeführt", "Kauf", None),
    )
    assert sorted(
        values(
            entities.resolve_security_lineages(frame(schemas.SECURITIES_ORDERS, rows))
        )
    ) == [
        ("A", "New", "A", 3, "-2"),
        ("B", "A", "B", 1, "0"),
        ("C", "New", "A", 3, "-2"),
        ("C", "Old", "A", 3, "-2"),
    ]


def test_payee_resolution_ignores_placeholder_names_and_ibans(spark):
    payments = [("Zoë  A", " DE1"), ("ZOË\tA", "DE2"), ("Bo", "DE2 "), ("Cy", "DE1")]
    payments += [("Unbekannt", "DE1"), ("Unbekannt", "DE3"), ("Di", "DE3")]
    payments += [("Ed", "N/A"), ("Ed", ""), ("Flo", "N/A"), ("Flo", "")]
    lines = [
        f"1.1.2025,-1,{name},{n},,{iban}" for n, (name, iban) in enumerate(payments)
    ]
    result_df = entities.resolve_payees(
        accepted(read_checked_bank_records(raw_tables(spark, bank=lines + lines)))
    )
    assert sorted(values(result_df)) == [
        ("bo", "bo", 3, 4, "-4"),
        ("cy", "bo", 3, 4, "-4"),
        ("di", "di", 1, 1, "-1"),
        ("ed", "ed", 1, 2, "-2"),
        ("flo", "flo", 1, 2, "-2"),
        ("zoë a", "bo", 3, 4, "-4"),
    ]


def test_name_variants_resolve_to_canonical_merchant(frame):
    canonical_name = "Bäckerei Weiß & Söhne"
    variants = [
        "BÄCKEREI WEISS & SÖHNE",
        "Baeckerei Weiss und Soehne GmbH",
        "ba\N{COMBINING DIAERESIS}ckerei  weiß & söhne Fil. 12",
        "Bäckerei Weiß & Shöne",
        "Bäckrei Weiß & Söhne",
    ]
    counts = {canonical_name: 10, f"{canonical_name} 4711": 30} | dict.fromkeys(
        variants, 1
    )
    result_df = resolve_merchant_names(card_payments(frame, counts))
    assert sorted(values(result_df)) == sorted(
        (name, canonical_name, n, 7, 45) for name, n in counts.items()
    )


def test_typos_in_long_names_have_lower_merge_threshold(frame):
    counts = {
        "Backstube am Nordtor": 9,
        "Backsttube am Nordtor": 3,
        "BACKSTTUBE AM NORDTR4711": 1,
    }
    result_df = resolve_merchant_names(card_payments(frame, counts))
    assert column_values(result_df, "merchant") == ["Backstube am Nordtor"] * 3


def test_distinct_merchants_are_not_merged(frame):
    counts = {
        "Kiosk Nordtor": 30,
        "Kiosk Nordtal": 1,
        "Hotel Sonnig": 10,
        "Hotel Wonnig": 1,
    }
    counts |= {"Bar Uno": 30, "Bar Una": 1, "1a": 1, "2a": 1, "🙂": 1, "🙃": 1}
    unnamed_counts = dict.fromkeys([None, " ", "Unbekannt"], 1)
    rent_row = {"counterpart": "Landlord", "description": "Rent"}
    transfer_df = frame(schemas.BANK_TRANSACTIONS, [rent_row])
    result_df = resolve_merchant_names(
        card_payments(frame, counts | unnamed_counts).union(transfer_df)
    )
    assert dict(values(result_df, "counterpart merchant")) == {
        name: name for name in counts
    }


def test_similar_names_without_shared_account_are_not_merged(frame):
    other_account_df = card_payments(frame, {"Kiosk Nordtur": 1}, account="Other")
    result_df = resolve_merchant_names(
        card_payments(frame, {"Kiosk Nordtor": 30}).union(other_account_df)
    )
    assert sorted(column_values(result_df, "merchant")) == [
        "Kiosk Nordtor",
        "Kiosk Nordtur",
    ]


def test_merchant_category_uses_first_rule_matching_any_variant(frame):
    ledger_df = card_payments(frame, {"Rewe Markt": 2, "REWE MARKT 7": 1, None: 1})
    enriched_df = with_merchants(ledger_df, resolve_merchant_names(ledger_df)).orderBy(
        "id"
    )
    expected = [("Rewe Markt", "Groceries")] * 3 + [(None, "Other")]
    assert values(enriched_df, "merchant category") == expected


def test_sample_merchant_grouping_ignores_case_whitespace_and_numbers(spark, data_root):
    ledger_df = Dataset(spark, f"{data_root}/sf0.01")["bank_transactions"]
    actual = queries.merchant_name_grouping(
        spark, {"bank_transactions": ledger_df}
    ).collect()
    merchants = {}
    for row in actual:
        tokens = tuple(
            token for token in row.counterpart.casefold().split() if not token.isdigit()
        )
        assert merchants.setdefault(tokens, row.merchant) == row.merchant
    assert len(actual) == len({row.counterpart for row in actual})
    assert 0.9 * len(merchants) < len(set(merchants.values())) < len(actual) / 2


def test_card_statements_add_variants_without_merging_ledger_merchants(
    spark, data_root
):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    before = dict(
        values(
            resolve_merchant_names(dataset["bank_transactions"]), "counterpart merchant"
        )
    )
    rows = queries.merchant_name_grouping(spark, dataset).collect()
    after = {row.counterpart: row.merchant for row in rows}
    assert len({after[name] for name in before}) == len(set(before.values()))
    # One in six card payments has a typo. An unmatched typo becomes a new, low-volume merchant.
    unmatched = [
        row
        for row in rows
        if row.merchant_transaction_count <= 3 and row[0] not in before
    ]
    assert (
        sum(row.transaction_count for row in unmatched)
        < 0.2 * dataset["card_payments"].count() / 6
    )
