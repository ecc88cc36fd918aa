"""Shared inputs of the jobs: one folder of input tables, read lazily and reused within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from viewrate.operators import parse as P
from viewrate.operators.encode import (CustomGroup, EncodedTable, EncodeOptions, LookupSet,
                                       encode)
from viewrate.operators.layout import Layout, collect_layout, feature_layout
from viewrate.operators.lookups import read_rate_table, read_vocabulary
from viewrate.operators.settings import ProfileSettings, collect_profile, load_settings
from viewrate.plans.validated_log import validated_log
from viewrate.session import new_run_dir
from viewrate.sources.tables import read_table


class Workload:
    """The input tables of one folder (``impression_log``, ``lookup_files``, ...) and the
    frames derived from them that several steps of a job share."""

    def __init__(self, spark: SparkSession, tables_dir: str, validate_lookups: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.validate_lookups = validate_lookups

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def log(self) -> DataFrame:
        return P.with_parse_parallelism(self.table("impression_log"))

    @cached_property
    def validated(self) -> DataFrame:
        """Every distinct log line, parsed; written once and shared by all jobs over the same log."""
        return validated_log(self.table("impression_log"))

    def valid(self, extra_columns: list[str] | None = None) -> DataFrame:
        """Distinct valid impressions, bucketed by ``(file_name, line_no)``."""
        return self.validated.where("reason IS NULL").select(*P.VALID_COLUMNS, *(extra_columns or []))

    @cached_property
    def lookups(self) -> LookupSet:
        return LookupSet.from_lines(self.table("lookup_files"), validate=self.validate_lookups)

    def with_lookups(self, vocabulary: DataFrame | None = None, rates: DataFrame | None = None) -> "Workload":
        """The same tables encoded with other vocabularies or rates (typed tables, keys as they are)."""
        if vocabulary is None and rates is None:
            return self
        other = Workload(self.spark, self.tables_dir, self.validate_lookups)
        lines = self.table("lookup_files")
        other.lookups = LookupSet.from_tables(vocabulary if vocabulary is not None else read_vocabulary(lines),
                                              rates if rates is not None else read_rate_table(lines), self.validate_lookups)
        return other

    @cached_property
    def settings(self) -> DataFrame:
        return load_settings(self.table("settings_files")).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def layouts(self) -> DataFrame:
        return feature_layout(self.settings, self.lookups.vocabulary).persist(StorageLevel.MEMORY_AND_DISK)

    def profile(self, name: str) -> ProfileSettings:
        return collect_profile(self.settings, name)

    def layout(self, profile: str) -> Layout:
        return collect_layout(self.layouts, profile)

    def encoded(self, profile: str, impressions: DataFrame | None = None,
                keep: list[str] | None = None, custom: tuple[CustomGroup, ...] = (),
                opts: EncodeOptions = EncodeOptions()) -> EncodedTable:
        settings = self.profile(profile)
        layout = self.layout(profile)
        source = impressions if impressions is not None else self.valid()
        samples = encode(source, settings, layout, self.lookups, keep=keep, custom=custom, opts=opts)
        return EncodedTable(samples, layout, settings, custom)

    def run_dir(self, job: str) -> str:
        return new_run_dir(self.spark, job)

    def release(self) -> None:
        """Unpersist the lookup, settings and layout frames this workload cached.

        Call it once the job's result no longer reads them (the result was written and read
        back), so a long-lived session does not keep every finished job's lookups cached.
        Frames never materialised are skipped; a later use reloads them."""
        for name in ("layouts", "settings"):
            frame = self.__dict__.pop(name, None)
            if frame is not None:
                frame.unpersist()
        self.release_lookups()

    def release_lookups(self) -> None:
        """Unpersist only the lookup tables (the largest cached frames; the video-by-creative
        vocabulary grows with the data), keeping the small settings and layouts cached."""
        lookups = self.__dict__.pop("lookups", None)
        if lookups is not None:
            lookups.unpersist()
