"""Reading the five stored league tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LANDED_RESPONSES, STORED_TABLES, TABLE_ORDER


@dataclass(frozen=True)
class LeagueTables:
    """The five stored tables as DataFrames: the state left by earlier loads."""

    competitions: DataFrame
    seasons: DataFrame
    teams: DataFrame
    season_teams: DataFrame
    matches: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}

    def replace(self, **changes: DataFrame) -> LeagueTables:
        values = self.as_dict()
        values.update(changes)
        return LeagueTables(**values)


def table_paths(folder: str, suffix: str = ".parquet") -> dict[str, str]:
    """Locations of the five stored tables and the landing table inside one folder."""
    names = (*TABLE_ORDER, "landed_responses")
    return {name: f"{folder.rstrip('/')}/{name}{suffix}" for name in names}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One stored table, read as Parquet with its declared schema (never inferred)."""
    return spark.read.schema(STORED_TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, paths: Mapping[str, str]) -> LeagueTables:
    return LeagueTables(**{name: read_table(spark, name, paths[name]) for name in TABLE_ORDER})


def read_folder(spark: SparkSession, folder: str) -> LeagueTables:
    """The five stored tables kept as `<name>.parquet` inside one folder."""
    return read_tables(spark, table_paths(folder))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landed API responses, read with the landing schema (never inferred)."""
    return spark.read.schema(LANDED_RESPONSES).parquet(path)


def as_stream_glob(path: str) -> str:
    """A glob naming exactly `path`, so a file stream source can watch a single file as well
    as a folder (the source needs a folder or a glob, not a plain file path)."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
