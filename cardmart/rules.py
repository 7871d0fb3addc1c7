"""Business rules that a card issuer can configure without code changes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

# Date formats in order of precedence: slashes are day-first and dashes month-first, unless
# that gives an invalid date. Y, M and D are year, month and day; H is a time of day.
DATE_FORMATS = (
    "Y-M-D",
    "D/M/Y",
    "M-D-Y",
    "D-M-Y",
    "M/D/Y",
    "Y/M/D",
    "Y-M-D H",
    "Y-M-DTH",
    "YMD",
)

# Exact-match corrections for names that title-casing gets wrong.
NAME_FIXES = {"Mcdonald'S": "McDonald's", "Pos": "POS", "App Móvil": "App móvil"}

# Opt-in default synonyms for each label column, mapping match keys to canonical labels.
DEFAULT_SYNONYMS = {
    "genero": {"masculino": "Masculino", "femenino": "Femenino"},
    "tipo_tarjeta": {"credito": "Crédito"},
    "categoria_tarjeta": {"clasica": "Clásica", "gold": "Gold", "platinum": "Platinum"},
    "categoria_comercio": {
        "supermercado": "Supermercado",
        "tecnologia": "Tecnología",
        "restaurante": "Restaurante",
        "transporte": "Transporte",
    },
    "estado_transaccion": {
        "aprobada": "Aprobada",
        "en revision": "En revisión",
        "rechazada": "Rechazada",
    },
    "canal_transaccion": {"app movil": "App móvil", "web": "Web", "pos": "POS"},
    "estado_civil": {
        "soltero": "Soltero",
        "casado": "Casado",
        "divorciado": "Divorciado",
        "viudo": "Viudo",
    },
    "profesion": {
        "ingeniero": "Ingeniero",
        "ing.": "Ingeniero",
        "abogado": "Abogado",
        "abog.": "Abogado",
        "comerciante": "Comerciante",
        "comerc.": "Comerciante",
        "docente": "Docente",
        "profesor": "Docente",
    },
    "departamento": {
        "antioquia": "Antioquia",
        "cundinamarca": "Cundinamarca",
        "valle del cauca": "Valle del Cauca",
        "valle": "Valle del Cauca",
    },
    "ciudad": {"medellin": "Medellín", "bogota": "Bogotá", "cali": "Cali"},
}


@dataclass(frozen=True)
class Rules:
    """Configuration for cleaning the feed and deriving its measures.

    Attributes:
        tax_rate: Rate applied to the net amount to impute a missing tax.
        minimum_payment_floor: Lower bound on the minimum payment, regardless of the balance.
        minimum_payment_rate: Fraction of the closing balance that is due.
        points_rate: Loyalty points earned per unit spent.
        commission_rate: Rate that reports apply to the total when the commission is missing.
        date_layouts: Accepted date formats, in order of precedence.
        free_form_dates: Whether to fall back to free-form parsing (e.g. month names) when no format matches.
        last_short_year: Latest year a two-digit year can map to in a free-form date; None disables two-digit years.
        name_fixes: Exact-match name replacements applied after title-casing.
        strict: Whether a rebuild fails when no records are accepted.
        refuse_malformed: Whether a CSV record with extra fields fails the load instead of being quarantined.
    """

    tax_rate: Decimal = Decimal("0.19")
    minimum_payment_floor: Decimal = Decimal("30000")
    minimum_payment_rate: Decimal = Decimal("0.04")
    points_rate: Decimal = Decimal("0.001")
    commission_rate: Decimal = Decimal("0.02")
    date_layouts: Sequence[str] = DATE_FORMATS
    free_form_dates: bool = False
    last_short_year: int | None = 2049
    name_fixes: Mapping[str, str] = field(default_factory=NAME_FIXES.copy)
    strict: bool = True
    refuse_malformed: bool = False

    @classmethod
    def from_json(cls, json_text: str) -> Rules:
        """Create rules from a JSON object, using the defaults for omitted fields."""
        return cls(**json.loads(json_text, parse_float=Decimal))


DEFAULT_RULES = Rules()
