"""Field-to-column mappings for bank and broker CSV exports."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layouts keyed by name. Each maps fields to header names and may omit fields.
Layouts = Mapping[str, Mapping[str, str]]

# Fallback layout for sources with an unknown layout name.
GENERIC_LAYOUT = "generic"


@dataclass(frozen=True, eq=False)
class ExportFormat:
    """A CSV export format and its built-in layouts.

    A record that ends before one of the ``optional`` fields is still considered complete.
    """

    kind: str
    separator: str
    default_layout: str
    layouts: Layouts
    optional: frozenset[str]

    @property
    def fields(self) -> list[str]:
        """All fields of this format, as defined by its default layout."""
        return list(self.layouts[self.default_layout])

    def with_field(self, field: str, header: str) -> "ExportFormat":
        """Return a copy with an optional field mapped to ``header`` in every built-in layout."""
        layouts = {
            name: {**headers, field: header} for name, headers in self.layouts.items()
        }
        return replace(self, layouts=layouts, optional=self.optional | {field})


# Header names as they appear in bank and broker exports.
BANK_EXPORTS = ExportFormat(
    kind="bank_csv",
    separator=",",
    default_layout="c24",
    layouts={
        "c24": {
            "date": "Buchungsdatum",
            "amount": "Betrag",
            "counterpart": "Zahlungsempfänger",
            "description": "Verwendungszweck",
            "card": "Karteneinsatz",
            "iban": "IBAN",
        },
        GENERIC_LAYOUT: {
            "date": "Datum",
            "amount": "Betrag",
            "counterpart": "Empfänger",
            "description": "Verwendungszweck",
        },
    },
    optional=frozenset({"iban"}),
)
BROKER_EXPORTS = ExportFormat(
    kind="broker_csv",
    separator=";",
    default_layout="finanzen_zero",
    layouts={
        "finanzen_zero": {
            "name": "Name",
            "isin": "ISIN",
            "wkn": "WKN",
            "quantity": "Anzahl",
            "status": "Status",
            "type": "Orderart",
            "created": "Erstellt Datum",
            "direction": "Richtung",
            "value": "Wert",
            "executed": "Ausführung Datum",
            "price": "Ausführung Kurs",
            "filled": "Anzahl ausgeführt",
        },
        GENERIC_LAYOUT: {
            "name": "Name",
            "isin": "ISIN",
            "quantity": "Anzahl",
            "direction": "Richtung",
            "value": "Wert",
            "executed": "Datum",
        },
    },
    optional=frozenset({"quantity", "value", "price", "filled"}),
)


def validate_layouts(layouts_by_kind: Mapping[str, Layouts]) -> None:
    """Raise ``ValueError`` if a layout references an unknown export kind or field."""
    fields = {
        export_format.kind: export_format.fields
        for export_format in (BANK_EXPORTS, BROKER_EXPORTS)
    }
    for kind, layouts in layouts_by_kind.items():
        if kind not in fields:
            raise ValueError(f"Layouts are for {' and '.join(fields)}, not for {kind}.")
        for name, headers in layouts.items():
            if unknown := sorted(set(headers) - set(fields[kind])):
                raise ValueError(
                    f"Layout {name} maps {unknown}; the fields are {fields[kind]}."
                )


def with_layouts(
    registry: DataFrame, layouts_by_kind: Mapping[str, Layouts]
) -> DataFrame:
    """Set ``headers`` in the registry for sources that use one of the given custom layouts."""
    validate_layouts(layouts_by_kind)
    header_overrides = [
        F.when(
            (F.col("kind") == kind) & (F.col("layout") == name),
            F.create_map(*(F.lit(text) for pair in headers.items() for text in pair)),
        )
        for kind, layouts in layouts_by_kind.items()
        for name, headers in layouts.items()
    ]
    return registry.withColumn("headers", F.coalesce(*header_overrides, "headers"))
