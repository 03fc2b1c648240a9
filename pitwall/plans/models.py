"""All models of one build, wired together lazily.

``RaceModels`` reads the raw tables once and exposes every staged, rolled-up,
star and mart table as a lazy DataFrame. Each model is defined once per
instance, so a job that needs the fact and a mart plans the fact once (and
Spark reuses identical exchanges within one query).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import marts, rollups, staging, star
from pitwall.sources import read_sources
from pitwall.sources.scratch import work_folder
from pitwall.sources.tables import COMPRESSION

# Reference time for load times that are missing and for age-based checks:
# fixed, so that repeated runs give identical results.
DEFAULT_AS_OF = datetime(2027, 1, 1)


class RaceModels:
    """Lazy models over one set of raw tables.

    ``raw`` maps raw table names to DataFrames; give it directly (for example
    a batch of new rows) or let it be read from ``raw_dir``.
    """

    def __init__(self, spark: SparkSession, raw_dir: str | None = None, raw: dict[str, DataFrame] | None = None,
                 as_of: datetime = DEFAULT_AS_OF, case_sensitive_laps: bool = False, pad_fraction: bool = True,
                 require_all_sessions: bool = False):
        if raw is None and raw_dir is None:
            raise ValueError("give raw_dir or raw")
        self.spark = spark
        self.raw = raw if raw is not None else read_sources(spark, raw_dir)
        self.as_of = as_of
        self.case_sensitive_laps = case_sensitive_laps
        self.pad_fraction = pad_fraction
        self.require_all_sessions = require_all_sessions
        self._stored: set[str] = set()

    def materialize(self, *names: str) -> None:
        """Store the named models once, as Parquet in a work folder.

        For jobs that read one model from several branches: Spark cannot share
        the work between branches that prune different columns, so without this
        the model would be computed once per branch. Later models built from
        these read the stored rows, and of them only the columns they need.
        """
        for name in names:
            if name not in self._stored:
                path = work_folder(self.spark, name)
                getattr(self, name).write.parquet(path, compression=COMPRESSION)
                setattr(self, name, self.spark.read.parquet(path))
                self._stored.add(name)

    # staging
    @cached_property
    def stg_status(self) -> DataFrame:
        return staging.stg_status(self.raw["race_status"])

    @cached_property
    def stg_circuits(self) -> DataFrame:
        return staging.stg_circuits(self.raw["circuits"])

    @cached_property
    def stg_constructors(self) -> DataFrame:
        return staging.stg_constructors(self.raw["constructors"])

    @cached_property
    def stg_drivers(self) -> DataFrame:
        return staging.stg_drivers(self.raw["drivers"])

    @cached_property
    def stg_seasons(self) -> DataFrame:
        return staging.stg_seasons(self.raw["seasons"])

    @cached_property
    def stg_races(self) -> DataFrame:
        return staging.stg_races(self.raw["races"])

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.stg_results(self.raw["results"], self.pad_fraction)

    @cached_property
    def stg_sprint_results(self) -> DataFrame:
        return staging.stg_sprint_results(self.raw["sprint_results"], self.pad_fraction)

    @cached_property
    def stg_lap_times(self) -> DataFrame:
        return staging.stg_lap_times(self.raw["lap_times"])

    @cached_property
    def stg_pit_stops(self) -> DataFrame:
        return staging.stg_pit_stops(self.raw["pit_stops"])

    @cached_property
    def stg_qualifying(self) -> DataFrame:
        return staging.stg_qualifying(self.raw["qualifying"], self.pad_fraction)

    @cached_property
    def stg_driver_standings(self) -> DataFrame:
        return staging.stg_driver_standings(self.raw["drivers_standings"])

    # rollups
    @cached_property
    def lap_rollup(self) -> DataFrame:
        return rollups.lap_rollup(self.stg_lap_times, self.as_of)

    @cached_property
    def lap_reconciliation(self) -> DataFrame:
        results = self.stg_results if "stg_results" in vars(self) else staging.results_laps(self.raw["results"])
        return rollups.lap_reconciliation(self.lap_rollup, results, self.as_of)

    @cached_property
    def pit_stop_rollup(self) -> DataFrame:
        return rollups.pit_stop_rollup(self.stg_pit_stops)

    @cached_property
    def qualifying_best(self) -> DataFrame:
        return rollups.qualifying_best(self.stg_qualifying, self.require_all_sessions)

    # star
    @cached_property
    def dim_circuits(self) -> DataFrame:
        return star.dim_circuits(self.stg_circuits)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return star.dim_constructors(self.stg_constructors)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return star.dim_drivers(self.stg_drivers)

    @cached_property
    def dim_races(self) -> DataFrame:
        return star.dim_races(self.stg_races)

    @cached_property
    def dim_seasons(self) -> DataFrame:
        return star.dim_seasons(self.stg_seasons)

    @cached_property
    def dim_status(self) -> DataFrame:
        return star.dim_status(self.stg_status)

    @cached_property
    def classify_outcomes(self) -> DataFrame:
        return star.classify_outcomes(self.stg_results, self.dim_status, self.case_sensitive_laps)

    @cached_property
    def fct_race_results(self) -> DataFrame:
        return star.fct_race_results(
            self.stg_results, self.dim_races, self.dim_circuits, self.dim_seasons, self.dim_status,
            self.lap_rollup, self.pit_stop_rollup, self.qualifying_best, self.case_sensitive_laps)

    @cached_property
    def results_only_fact(self) -> DataFrame:
        """The fact without lap, pit or qualifying measures (they are NULL).

        Enough for the driver mart, which reads only keys, grid, finish, points
        and outcome, so it needs just results, races, drivers, seasons and statuses.
        """
        return star.fct_race_results(self.stg_results, self.dim_races, None, self.dim_seasons,
                                     self.dim_status, case_sensitive_laps=self.case_sensitive_laps)

    # marts
    @cached_property
    def mart_circuit_performance(self) -> DataFrame:
        return marts.mart_circuit_performance(self.fct_race_results, self.dim_circuits, self.dim_seasons)

    @cached_property
    def mart_driver_racecraft(self) -> DataFrame:
        fact = self.fct_race_results if "fct_race_results" in vars(self) else self.results_only_fact
        return marts.mart_driver_racecraft(fact, self.dim_drivers, self.dim_seasons)
