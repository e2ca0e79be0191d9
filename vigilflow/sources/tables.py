"""Columnar (Parquet) readers for the raw tables, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigilflow.schemas import RAW_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the raw tables under one root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def adverse_events(self) -> DataFrame:
        return self.table("adverse_events")

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def drugs(self) -> DataFrame:
        return self.table("drugs")

    @property
    def patient_updates(self) -> DataFrame:
        return self.table("patient_updates")

    @property
    def drug_updates(self) -> DataFrame:
        return self.table("drug_updates")

    @property
    def report_lines(self) -> DataFrame:
        return self.table("report_lines")

    @property
    def regulator_submissions(self) -> DataFrame:
        return self.table("regulator_submissions")
