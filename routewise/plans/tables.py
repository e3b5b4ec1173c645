"""Access to the exported tables a plan reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routewise.config import read_table
from routewise.operators.lookup import CityLookup
from routewise.sources.dictionary import load_dictionary, scan_lines
from routewise.sources.topic import distinct_messages

TOPIC_RECORDS = "topic_records"
COMMITTED_OFFSETS = "committed_offsets"
LANDING_FILES = "landing_files"
SOURCE_CANDIDATES = "source_candidates"
CITY_LINES = "city_lines"


@dataclass
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def topic_records(self) -> DataFrame:
        return self.read(TOPIC_RECORDS)

    def records(self, columns: tuple[str, ...] = ("topic", "partition", "offset", "timestamp", "value")) -> DataFrame:
        """Landed topic records with ``columns``; copies of a message are still present."""
        return self.topic_records().select(*columns)

    def messages(self, columns: tuple[str, ...] = ("topic", "partition", "offset", "timestamp", "value")) -> DataFrame:
        """One row per distinct (topic, partition, offset), with ``columns``."""
        return distinct_messages(self.topic_records().select(*columns))

    def commits(self) -> DataFrame:
        return self.read(COMMITTED_OFFSETS)

    def landing_files(self) -> DataFrame:
        return self.read(LANDING_FILES)

    def source_candidates(self) -> DataFrame:
        return self.read(SOURCE_CANDIDATES)

    def dictionary_fields(self) -> DataFrame:
        return scan_lines(self.read(CITY_LINES))

    def dictionary_keys(self, on_missing: str = "fail") -> DataFrame:
        return load_dictionary(self.spark, self.path(CITY_LINES), on_missing=on_missing)

    def lookup(self) -> CityLookup:
        return CityLookup(self.dictionary_keys())
