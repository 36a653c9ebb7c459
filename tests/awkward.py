"""A small edge-case dataset with ties, duplicates and nulls wherever they can occur.

All data is synthetic, including the deliberately malformed files.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.dataset import FEED_FILES, LANDING_FILE
from tallyhouse.sources.feeds import FEEDS, MASTER, SALES, STOCK, Feed
from tallyhouse.sources.landing import ARCHIVE_SCHEMA
from tests.building import make_feed_path, make_feed_df, make_feed_text

# Boundaries of the reporting period, of ISO years, and of the 28 days before the period's end.
EDGE_CASE_DATES = [date.fromisoformat(day) for day in """
        2021-01-03 2025-08-23 2025-08-24 2025-08-25 2025-08-31 2025-10-20 2025-10-21 2025-11-09
        2025-11-10 2025-11-16 2025-11-17 2025-11-18 2025-12-29
    """.split()]

# The first value of each column is oversampled to create skew.
EDGE_CASE_VALUES = {
    "fecha_cierre": EDGE_CASE_DATES[3:] + EDGE_CASE_DATES[:3],
    "sucursal": [7, -1, 0, *range(10, 22), 2**40],
    "cliente": [5, -1, 0, *range(100, 130)],
    "distribuidor": [1, 2, 3],
    "provincia": [
        "Córdoba",
        "Co\N{COMBINING ACUTE ACCENT}rdoba",
        "CORDOBA ",
        "Salta",
        "",
    ],
    "ciudad": [
        "Río",
        "rio",
        "Zárate",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ],
    "tipo_negocio": ["Kiosco", "Almacén"],
    "coordenada_latitud": [-31.4, -31.404, -31.408, -31.415, 0.0, 91.0],
    "coordenada_longitud": [179.998, -179.999, -179.99, 0.0],
    "nombre_cliente": [
        "Don Ñato",
        "don nato!",
        "Don Pato",
        "Don Patos",
        "Dona Pata",
        "¿?",
        "A",
        "b",
    ],
    "razon_social": [
        "Uno S.A.",
        'Dos "y, medio"',
        "Tres\r\nlíneas\n\naquí",
        "barra\\",
        '"',
    ],
    "cuit": ["S/D", "00-00000000-0", *(f"{n:02d}-1" for n in range(60)), "011"],
    "telefono": ["0", "sin teléfono", *(f"({n:02d}) 1" for n in range(60))],
    "dia_visita": [
        "Lunes",
        " MIÉRCOLES ",
        "Sa\N{COMBINING ACUTE ACCENT}bado",
        "domingo",
        "x",
    ],
    "deuda_vencida": [
        *map(Decimal, ["0.00", "-5.00", "10.00", "10.01", "999999.99", "0.01"])
    ],
    "fecha_alta": EDGE_CASE_DATES[2:],
    "fecha_baja": [None, None, *EDGE_CASE_DATES[:7]],
    "sku": ["A", "a", "A ", "B", "Ñ", "", "b"],
    "condicion_venta": [
        "CONTADO",
        "contado ",
        "30 días",
        "30 DI\N{COMBINING ACUTE ACCENT}AS",
        " ",
    ],
    "venta_unidades": [2, 1, 3, 8, 0, -1],
    "venta_importe": [
        *map(Decimal, ["10.01", "10.00", "25.50", "0.01", "0.00", "-40.00", "900.00"])
    ],
    "producto": ["Yerba", "Aceite"],
    "unidad": ["kg"],
    "stock": [4, 0, -2, 1, 90],
}

ROW_COUNTS = {MASTER: 60, SALES: 400, STOCK: 300}


def write_edge_case_data(spark: SparkSession, data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    for feed, file_name in FEED_FILES.items():
        rows = [
            (*_random_row(rng, feed), rng.choice([1, 2]), _random_timestamp(rng))
            for _ in range(ROW_COUNTS[feed])
        ]
        rows += rng.sample(rows, 8) + [
            (*row[:-1], _random_timestamp(rng)) for row in rng.sample(rows, 8)
        ]
        df = make_feed_df(
            spark, feed, " ".join([*feed.columns, "sender", "landed_at"]), rows
        )
        df.coalesce(2).write.parquet(str(data_dir / file_name))
    files = [
        (path, _random_timestamp(rng), text)
        for path, text in generate_edge_case_files(rng).items()
    ]
    create_literal_df(spark, files, ARCHIVE_SCHEMA).coalesce(2).write.parquet(
        str(data_dir / LANDING_FILE)
    )
    return str(data_dir)


def generate_edge_case_files(rng: random.Random) -> dict[str, str]:
    """Generate valid deliveries in every supported format and uploads with every kind of error."""
    files = {}
    for feed in FEEDS:
        header = ",".join(feed.columns)
        commas = "," * (len(feed.columns) - 1)
        for distributor in range(1, 6):
            files[make_feed_path(feed, "2025-09-01_1", distributor)] = (
                _random_file_text(rng, feed)
            )
        files |= {
            make_feed_path(feed, "2025-09-31", 6): make_feed_text(
                feed, ",1", "", ",", '""'
            ),
            make_feed_path(feed, "empty"): "",
            make_feed_path(feed, "blank"): "\N{BYTE ORDER MARK}\r\n\n",
            make_feed_path(feed, "only header"): "\n" + header,
            make_feed_path(feed, "no last LF"): header + "\r",
            make_feed_path(feed, "100%+ñ")
            + ".bak": files[make_feed_path(feed, "2025-09-01_1")],
            make_feed_path(feed, "old", 2, "data/historico"): files[
                make_feed_path(feed, "2025-09-01_1")
            ],
            make_feed_path(feed, "lower").lower(): "not a feed file",
            make_feed_path(feed, "sound", top="inbox"): _random_file_text(rng, feed),
            make_feed_path(feed, "faults", top="inbox"): make_feed_text(
                feed,
                commas + ",",
                ",s/d",
                ", 1",
                ",1.0",
                ",9223372036854775808",
                ",1",
                commas,
            ),
            make_feed_path(feed, "inches", top="inbox"): make_feed_text(
                feed, ',,,1/2"', ",1", ',,,3/4"'
            ),
            make_feed_path(feed, "even open", top="inbox"): make_feed_text(
                feed, ',,,1/2"', ',,,"open'
            ),
            make_feed_path(feed, "open", top="inbox"): make_feed_text(
                feed, ',1,2,"open', ",1"
            ),
            make_feed_path(feed, "semicolons", top="inbox"): make_feed_text(
                feed, ",1"
            ).replace(",", ";"),
            make_feed_path(
                feed, "added", top="inbox"
            ): f"nota,{header},otra\nx,,1,2\nx,,no\n",
            make_feed_path(feed, "twice", top="inbox"): f"{header},sucursal\n,1\n",
            make_feed_path(feed, "nameless", top="inbox"): f"{header},\n,1\n",
        }
    return files


def _random_row(rng: random.Random, feed: Feed) -> list:
    def sample_value(column: str) -> object:
        # Some codes occur in one feed only.
        candidates = (
            EDGE_CASE_VALUES[column][:-1]
            if (feed, column) in [(STOCK, "sku"), (MASTER, "cliente")]
            else EDGE_CASE_VALUES[column]
        )
        return rng.choices([None, candidates[0], rng.choice(candidates)], [1, 2, 9])[0]

    return [sample_value(column) for column in feed.columns]


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime.combine(rng.choice(EDGE_CASE_DATES[1:-1]), datetime.min.time())
    return midnight + rng.choice(
        [timedelta(0), timedelta(hours=72), timedelta(microseconds=-1)]
    )


def _random_file_text(rng: random.Random, feed: Feed) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows(
        [feed.columns, *(_random_row(rng, feed) for _ in range(ROW_COUNTS[feed] // 15))]
    )
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
