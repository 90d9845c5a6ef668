"""Advert fetches in the scraper's CSV format.

The scraper delivers headered CSV files with French column names. Reading uses
a declared schema (no inference pass over the data) and renames the columns by
position. Quoting doubles embedded quotes, and records may span lines, so titles
with commas, quotes and line breaks survive a round trip. Values are never
trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolens.sources.tables import ADVERT_COLUMNS

# The scraper's header row, in table order (advert_id and scraped_at keep their names).
FRENCH_HEADERS = [
    "advert_id", "scraped_at", "nom", "prix", "ville", "secteur", "date", "Chambres",
    "Salle de bain", "Surface totale", "link", "categories", "Subcategories",
]

# ISO-8601 with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_SCHEMA = T.StructType(
    [T.StructField(FRENCH_HEADERS[0], T.LongType()), T.StructField(FRENCH_HEADERS[1], T.TimestampType())]
    + [T.StructField(h, T.StringType()) for h in FRENCH_HEADERS[2:]]
)

# A file whose records may span lines is read by one task, so files are kept small.
RECORDS_PER_FILE = 100_000

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_adverts_csv(adverts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes advert fetches as headered CSV files under the French headers."""
    renamed = adverts.select(*[F.col(c).alias(h) for c, h in zip(ADVERT_COLUMNS, FRENCH_HEADERS)])
    renamed.write.mode(mode).options(maxRecordsPerFile=RECORDS_PER_FILE, **_OPTIONS).csv(path)


def read_adverts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads scraper CSV files with the declared schema into advert columns."""
    raw = spark.read.schema(CSV_SCHEMA).options(mode="FAILFAST", **_OPTIONS).csv(path)
    return raw.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(FRENCH_HEADERS, ADVERT_COLUMNS)])
