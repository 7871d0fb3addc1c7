"""Small test feeds. All people, card numbers and corrupted values here are synthetic."""

from __future__ import annotations

import csv
import io
import random
import shutil
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardmart.rules import DEFAULT_SYNONYMS
from cardmart.schema import CATALOGS, FEED_COLUMNS, SYNONYMS
from tests.support import get_data_folder

BASE_RECORD = dict.fromkeys(FEED_COLUMNS) | {
    "nombre_cliente": "ana ruiz",
    "genero": "femenino",
    "fecha_nacimiento": "1990-05-01",
    "ingresos_mensuales": "4000000",
    "score_crediticio": "700",
    "estado_civil": "soltero",
    "profesion": "ing.",
    "numero_tarjeta": "0000-0000-0000-0001",
    "tipo_tarjeta": "credito",
    "fecha_emision": "2022-01-01",
    "fecha_vencimiento": "2027-01-01",
    "limite_credito": "10000000",
    "tasa_interes": "2,1",
    "categoria_tarjeta": "gold",
    "fecha_transaccion": "2025-01-15",
    "nombre_comercio": "Ébano",
    "categoria_comercio": "supermercado",
    "departamento": "Cundinamarca",
    "ciudad": "bogota",
    "monto_transaccion": "100000",
    "es_fraude": "0",
    "estado_transaccion": "aprobada",
    "canal_transaccion": "pos",
}

SMALL_CATALOGS = {
    "dim_departamento": [
        (2, "Cundinamarca", "Colombia"),
        (3, "Valle del Cauca", "Colombia"),
    ],
    "dim_ciudad": [(2, "Bogotá", 2), (3, "Cali", 3), (7, "Chía", 2)],
    "dim_estado_civil": [(1, "Soltero"), (2, "Casado")],
    "dim_profesion": [(1, "Ingeniero", "Industria"), (4, "Docente", None)],
    "dim_categoria_tarjeta": [(2, "Gold", "Medio")],
    "dim_categoria_comercio": [
        (1, "Supermercado", "Despensa"),
        (3, "Restaurante", "Ocio"),
    ],
    "dim_trimestre": [
        (10 + quarter, quarter, f"T{quarter}") for quarter in (1, 2, 3, 4)
    ],
    "sinonimos": [
        (column, *entry)
        for column, entries in DEFAULT_SYNONYMS.items()
        for entry in entries.items()
    ],
}

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_POSITION_TYPES = {"id_registro": pa.int64(), "fecha_lote": pa.date32()}
_FEED_SCHEMA = pa.schema(_POSITION_TYPES | dict.fromkeys(FEED_COLUMNS, pa.string()))


def record(**overrides: object) -> dict:
    """Return a valid raw record with the given fields overridden."""
    return BASE_RECORD | overrides


_LUIS_FIELDS = {"nombre_cliente": "Luis Mora", "genero": "null"}

# Five valid records and three that are rejected, each for a different reason.
GOLDEN_RECORDS = [
    record(es_fraude="1"),
    record(
        nombre_cliente="ANA RUIZ",
        fecha_transaccion="10/03/2025",
        nombre_comercio="EBANO",
        ciudad="BOGOTÁ",
        monto_transaccion="$ 300,000.00",
        es_fraude="Sí",
    ),
    record(
        **_LUIS_FIELDS,
        profesion="Piloto",
        numero_tarjeta="0000 0000 0000 0002",
        fecha_transaccion="04-02-2025",
        nombre_comercio="MCDONALD'S",
        categoria_comercio="restaurante",
        departamento="valle",
        ciudad="cali",
        monto_transaccion="200.000,00",
        es_fraude="true",
    ),
    record(
        **_LUIS_FIELDS,
        profesion="Chef",
        numero_tarjeta="0000000000000002",
        fecha_transaccion="2025-07-01",
        monto_transaccion="118950,71",
        interes_generado="1000",
        descuento_aplicado="500",
        cashback="200",
        saldo_anterior="1.000.000",
        cuotas="2.5",
    ),
    record(impuesto="0", saldo_posterior="50", puntos_generados="7.9", es_fraude="yes"),
    record(monto_transaccion="N/A"),
    record(categoria_comercio="Viajes", ciudad="Pasto"),
    record(ciudad="Cali"),
]


def to_csv_text(
    header: Sequence[str], rows: Iterable[Sequence], **dialect: object
) -> str:
    """Serialize a header and rows as CSV text."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def to_feed_csv(
    records: Sequence[dict], columns: Sequence[str] = FEED_COLUMNS, **dialect: object
) -> str:
    """Serialize records as CSV text with the given columns."""
    return to_csv_text(
        columns, ([row.get(column) for column in columns] for row in records), **dialect
    )


def write_feed(path: Path, records: Sequence[dict], first_id: int = 1) -> str:
    """Write records as a Parquet feed, assigning sequential ids to those without an ``id_registro``."""
    rows = [
        {"id_registro": first_id + i, "fecha_lote": date(2025, 1, 1), **row}
        for i, row in enumerate(records)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _FEED_SCHEMA), path)
    return str(path)


def write_data_folder(
    folder: Path, records: Sequence[dict], **catalog_overrides: Sequence[tuple] | None
) -> str:
    """Write a data folder with the records and the small catalogs. An override of None omits that catalog."""
    write_feed(folder / "transacciones.parquet", records)
    for catalog in (
        table
        for table in (*CATALOGS, SYNONYMS)
        if catalog_overrides.get(table.name, ()) is not None
    ):
        rows = [
            dict(zip(catalog.columns, row))
            for row in (SMALL_CATALOGS | catalog_overrides)[catalog.name]
        ]
        schema = pa.schema(
            {
                name: _ARROW_TYPES[data_type]
                for name, data_type in catalog.columns.items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{catalog.name}.parquet"
        )
    return str(folder)


def write_csv_catalogs(folder: Path) -> str:
    """Write the small catalogs as CSV files with byte order marks."""
    folder.mkdir(exist_ok=True)
    for catalog in (*CATALOGS, SYNONYMS):
        text = to_csv_text(catalog.columns, SMALL_CATALOGS[catalog.name])
        (folder / f"{catalog.name}.csv").write_text(
            text, encoding="utf-8-sig", newline=""
        )
    return str(folder)


def _fuzz_number(rng: random.Random) -> str:
    tokens = [
        "0",
        "5",
        "12",
        "345",
        "995",
        "9" * 9,
        ",",
        ",",
        ".",
        ".",
        "-",
        " ",
        "$",
        "x",
        "\t",
    ]
    return "".join(rng.choices(tokens, k=rng.randint(1, 6)))


def _fuzz_date(rng: random.Random) -> str:
    date_parts = rng.choices(
        ["0", "1", "02", "2", "04", "12", "13", "29", "30", "31", "32", "007"], k=2
    )
    date_parts.insert(
        rng.choice([0, 2]),
        rng.choice(["2024", "2024", "2025", "2025", "1677", "1678", "2262", "25"]),
    )
    time_suffix = rng.choice(
        [
            "",
            "",
            "",
            "",
            " 1:2:3",
            "T23:59:59",
            "\t 10:00:00",
            " 24:00:00",
            " 10:30",
            "\n",
        ]
    )
    return (
        rng.choice(["", "", "\u00a0"])
        + rng.choice(["-", "-", "/", "/", ""]).join(date_parts)
        + time_suffix
    )


def _fuzz_text(rng: random.Random, text: str | None) -> str:
    text = text or ""
    edge_cases = ["", " ", " #N/A ", "#NA", "-1.#IND", " nOnE\n", "\u0301"]
    edge_cases += ["pos", "APP MÓVIL", "${user.name}", 'a\\"b,c', "24h"]
    variants = [
        text.upper(),
        text.lower(),
        f"\u2003{text}\r\n",
        text.replace(" ", " \t"),
        text[1:],
        f"{text}ña",
    ]
    return rng.choice(edge_cases + variants * 3)


def _fuzz_record(rng: random.Random, original: dict) -> dict:
    overrides = {}
    for column in rng.sample(FEED_COLUMNS, 6):
        if column.startswith("fecha"):
            overrides[column] = _fuzz_date(rng)
        elif (
            any(char.isalpha() for char in BASE_RECORD[column] or "")
            or rng.random() < 0.15
        ):
            overrides[column] = _fuzz_text(rng, original[column])
        else:
            overrides[column] = _fuzz_number(rng)
    return original | overrides


def copy_side_tables(source: str, folder: Path) -> None:
    """Copy all of a data folder's tables except the feed."""
    for name in ("archivos_csv", "sinonimos", *(catalog.name for catalog in CATALOGS)):
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")


def write_fuzzed_folder(folder: Path) -> str:
    """Copy the smallest test dataset and add fuzzed records, duplicates and one hot card key to skew the data."""
    source = get_data_folder("sf0.001")
    copy_side_tables(source, folder)
    rng = random.Random(11)
    records = pq.read_table(f"{source}/transacciones.parquet").to_pylist()
    hot_card = {
        "numero_tarjeta": "0000 1111 2222 3333",
        "nombre_cliente": "FLOTA ÚNICA",
        "fecha_nacimiento": None,
    }
    hot_merchant_day = {
        "fecha_transaccion": "2025-02-03",
        "nombre_comercio": "Peaje Único",
    }
    extra_records = [
        *(_fuzz_record(rng, row) for row in rng.choices(records, k=1500)),
        *(row | hot_card for row in rng.choices(records, k=800)),
        *(row | hot_card | hot_merchant_day for row in rng.choices(records, k=800)),
        *[records[0]] * 200,
        dict.fromkeys(FEED_COLUMNS),
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(extra_records))
    batch_dates = (
        date(2025, 1, 1) + timedelta(rng.randrange(365)) for _ in extra_records
    )
    extra_records = [
        row | {"id_registro": record_id, "fecha_lote": day}
        for row, record_id, day in zip(extra_records, ids, batch_dates)
    ]
    write_feed(folder / "transacciones.parquet", records + extra_records)
    return str(folder)
