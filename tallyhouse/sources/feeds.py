"""Landing paths and schemas for the three distributor feeds."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract

from tallyhouse.functions.measures import MONEY

# Files under this folder are deliveries. All other landed files are unvalidated uploads.
DELIVERY_FOLDER = "data/"

# The distributors whose files a strict load expects.
FOUNDING_DISTRIBUTORS = (1, 2, 3, 4, 5)

# Delivery metadata: each row's sender and arrival time (UTC).
DELIVERY_COLUMNS = {"sender": "bigint", "landed_at": "timestamp_ntz"}

# Error message prefix for rejected files.
LOAD_ERROR_PREFIX = "cannot load "


class FeedError(Exception):
    """Raised when a feed's landed files cannot be loaded."""


class NoFilesError(FeedError):
    """Raised when no landed file matches a required pattern."""


@dataclass(frozen=True, eq=False)
class Feed:
    """One kind of file, landing as ``data/distribuidor_<n>/<name>/<prefix>*.csv``."""

    name: str
    prefix: str
    table: str
    columns: Mapping[str, str]

    @property
    def pattern(self) -> str:
        """The path substring that identifies this feed's files."""
        return f"/{self.name}/{self.prefix}"

    def glob(self, distributor: int) -> str:
        """Return the glob pattern for a distributor's expected files in this feed."""
        return f"{DELIVERY_FOLDER}distribuidor_{distributor}{self.pattern}*.csv"

    def is_upload(self) -> Column:
        """Check whether ``file_path`` belongs to this feed, in any folder."""
        return col("file_path").contains(self.pattern)

    def is_delivery(self, path_prefix: str = DELIVERY_FOLDER) -> Column:
        """Check whether ``file_path`` is a delivery of this feed, ignoring depth and extension."""
        return col("file_path").startswith(path_prefix) & self.is_upload()

    def matches_glob(self, distributor: int) -> Column:
        """Check whether ``file_path`` fully matches the distributor's glob pattern."""
        regex = "[^/]*".join(map(re.escape, self.glob(distributor).split("*")))
        return col("file_path").rlike(rf"\A{regex}\z")


MASTER = Feed(
    name="maestro",
    prefix="Maestro_",
    table="raw.Maestro",
    columns={
        "sucursal": "bigint",
        "cliente": "bigint",
        "distribuidor": "bigint",
        "provincia": "string",
        "ciudad": "string",
        "tipo_negocio": "string",
        "coordenada_latitud": "double",
        "coordenada_longitud": "double",
        "nombre_cliente": "string",
        "razon_social": "string",
        "cuit": "string",
        "telefono": "string",
        "dia_visita": "string",
        "deuda_vencida": MONEY,
        "fecha_alta": "date",
        "fecha_baja": "date",
    },
)

SALES = Feed(
    name="ventas",
    prefix="Venta_Clientes_",
    table="raw.Ventas",
    columns={
        "fecha_cierre": "date",
        "sucursal": "bigint",
        "cliente": "bigint",
        "sku": "string",
        "condicion_venta": "string",
        "venta_unidades": "bigint",
        "venta_importe": MONEY,
    },
)

STOCK = Feed(
    name="stock",
    prefix="StockPeriodo_",
    table="raw.Stock",
    columns={
        "fecha_cierre": "date",
        "sucursal": "bigint",
        "distribuidor": "bigint",
        "sku": "string",
        "producto": "string",
        "unidad": "string",
        "stock": "bigint",
    },
)

FEEDS = (MASTER, SALES, STOCK)


def sender_from_path() -> Column:
    """Return the ID from the first ``distribuidor_<n>`` folder in ``file_path``, or null."""
    return regexp_extract("file_path", "(?:^|/)distribuidor_([0-9]+)/", 1).try_cast(
        "bigint"
    )


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
