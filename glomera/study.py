"""Lineage of the screening tables: how each is derived from the raw extracts and from other tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.models.boosting import EgfrModel
from glomera.models.deployed import DeployedModel
from glomera.operators import (
    body,
    conditions,
    diagnoses,
    features,
    kidney,
    labeling,
    labs,
    profiling,
)
from glomera.operators.timeline import Crowded
from glomera.settings import DEFAULTS, Settings
from glomera.sources.extracts import check_extracts, compute_fingerprint, scan_table
from glomera.sources.store import StoredTable, digest
from glomera.sources.workspace import materialize


class Study:
    """The extracts of one source and all tables derived from them. Each DataFrame is built lazily on first access."""

    def __init__(self, spark: SparkSession, source: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.source = source
        self.settings = settings

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract with its declared schema."""
        return scan_table(self.spark, self.source, name)

    def require(self, *names: str) -> "Study":
        """Validate that the named extracts exist with all their columns. Jobs call this before writing anything."""
        check_extracts(self.spark, self.source, names)
        return self

    @cached_property
    def labs(self) -> DataFrame:
        """Raw lab rows."""
        return self.extract("labs_all")

    @cached_property
    def reports(self) -> DataFrame:
        """Raw report lines."""
        return self.extract("dg_from_report")

    @cached_property
    def crowded(self) -> Crowded:
        """Skewed patient keys, whose lab history must be split. Detecting them scans one column of the lab rows."""
        return Crowded.find(self.labs, self.settings.crowded_rows)

    @cached_property
    def results(self) -> DataFrame:
        """Cleaned lab results in long format."""
        return labs.clean_labs(self.labs, self.settings)

    @cached_property
    def panels(self) -> DataFrame:
        """Lab panels, with one row per sample."""
        return labs.lab_panels(self.results, self.crowded)

    @cached_property
    def body(self) -> DataFrame:
        """All body measurements."""
        return self._body_from(self.labs)

    @cached_property
    def stored_body(self) -> DataFrame:
        """:attr:`body`, materialized for the tables that need both BMI and body surface area."""
        return materialize(self._body_from(self._egfr_and_body_rows))

    @cached_property
    def bsa(self) -> DataFrame:
        """Body surface area per patient."""
        return body.compute_patient_bsa(self.body)

    @cached_property
    def sexes(self) -> DataFrame:
        """One resolved sex value for each patient who has one recorded."""
        return labeling.resolve_patient_sex(self.extract("patient_sex"))

    @cached_property
    def dictionary(self) -> DataFrame:
        """Lookup table of diagnosis descriptions and their codes.

        Spark estimates an aggregate to be as large as its input, so it would shuffle all report lines for the join.
        Materializing it lets the actual size pick the strategy: a broadcast join if small, a shuffle join otherwise.
        """
        return materialize(
            diagnoses.build_code_dictionary(self.reports, self.extract("mkn_10"))
        )

    @cached_property
    def coded_lines(self) -> DataFrame:
        """Diagnosis codes for each report line."""
        return diagnoses.coded_lines(self.reports, self.dictionary, self.settings)

    @cached_property
    def diagnoses(self) -> DataFrame:
        """Distinct diagnosis codes per patient and year."""
        return diagnoses.get_distinct_yearly_codes(self.coded_lines)

    @cached_property
    def labels(self) -> DataFrame:
        """Labels indicating whether CKD was diagnosed in the label year."""
        return diagnoses.year_labels(self.diagnoses, self.settings)

    @cached_property
    def risk_profiles(self) -> DataFrame:
        """Whether each patient is diagnosed with CKD, and with which of its known causes."""
        return conditions.risk_profiles(
            self.diagnoses, self.extract("relevant_diseases"), self.settings
        )

    @cached_property
    def egfr(self) -> DataFrame:
        """The eGFR results of patients with a known body surface area."""
        return kidney.join_bsa(
            self._readings, body.compute_patient_bsa(self._body_for_egfr)
        )

    @cached_property
    def worst_bands(self) -> DataFrame:
        """The worst risk band of each patient in :attr:`egfr`."""
        return kidney.worst_bands(
            self._readings, body.compute_patient_bsa(self._body_for_egfr)
        )

    @cached_property
    def history(self) -> DataFrame:
        """The lab results used to compute features. Repeated tests within a sample may have been deduplicated."""
        return self.results

    @cached_property
    def targets(self) -> DataFrame:
        """The eGFR results used as training targets, joined with the patient's sex."""
        egfr = kidney.join_bsa(
            self._readings, body.compute_patient_bsa(self.stored_body)
        )
        return features.join_targets_with_sex(
            features.extract_target_events(egfr), self.sexes
        )

    def features_at(self, targets: DataFrame) -> DataFrame:
        """Join some or all :attr:`targets` with their point-in-time features and each test's observation time."""
        targets = materialize(targets)
        results = labs.clean_labs(
            features.filter_to_target_patients(self.labs, targets), self.settings
        )
        return features.get_features_as_of_targets(
            targets, results, self.stored_body, self.settings, self.crowded
        )

    @cached_property
    def training_rows(self) -> DataFrame:
        """Each eGFR result with its point-in-time features."""
        return features.drop_observed_at(self.features_at(self.targets))

    @cached_property
    def current_features(self) -> DataFrame:
        """The latest feature values for each patient."""
        return features.current_features(
            self.history, self.body, self.sexes, self.settings
        )

    @cached_property
    def feature_names(self) -> list[str]:
        """All model feature names in lexicographic order."""
        return features.feature_names(self._test_codes, self.settings)

    @cached_property
    def deployed_model(self) -> DeployedModel:
        """The model loaded from the ``egfr_trees`` extract."""
        return DeployedModel.load(self.require("egfr_trees").extract("egfr_trees"))

    def model(self, model_dir: str | None = None) -> DeployedModel | EgfrModel:
        """Load the model a training job saved in ``model_dir``, or the deployed model if no directory is given."""
        return (
            EgfrModel.load(self.spark, model_dir) if model_dir else self.deployed_model
        )

    @cached_property
    def stored_panels(self) -> DataFrame:
        """:attr:`panels`, materialized for jobs that output them in both nested and wide format."""
        return self._computed_once(self.panels)

    @cached_property
    def stored_training_rows(self) -> DataFrame:
        """:attr:`training_rows`, materialized because model fitting scans them many times."""
        return self._computed_once(self.training_rows)

    @cached_property
    def wide_panels(self) -> DataFrame:
        """The panels pivoted to one column per test."""
        return labs.pivot_labs(
            self.stored_panels, labs.collect_panel_test_codes(self.stored_panels)
        )

    @cached_property
    def wide_labeled(self) -> DataFrame:
        """The panels joined with label, sex and body measurement, pivoted to one column per test."""
        labeled_panels = labeling.build_labeled_panels(
            self.panels, self.labels, self.sexes, self.body, self.crowded
        )
        return labs.pivot_labs(labeled_panels, self._test_codes)

    @cached_property
    def _egfr_and_body_rows(self) -> DataFrame:
        """The eGFR and body measurement lab rows (a few percent), materialized so that two steps share one scan."""
        is_egfr_or_body_test = F.col("nclp").isin(
            self.settings.egfr_test, *self.settings.body_tests
        )
        return materialize(self.labs.filter(is_egfr_or_body_test).drop("load_date"))

    @cached_property
    def _readings(self) -> DataFrame:
        return kidney.extract_egfr_readings(self._egfr_and_body_rows, self.settings)

    @cached_property
    def _body_for_egfr(self) -> DataFrame:
        return self._body_from(self._egfr_and_body_rows)

    def _body_from(self, lab_rows: DataFrame) -> DataFrame:
        readings = body.extract_body_readings(lab_rows, self.settings)
        return body.merge_body_measures(
            self.extract("bmi_dataset"), readings, self.settings
        )

    @cached_property
    def _test_codes(self) -> list[int]:
        return labs.collect_result_test_codes(self.history)

    def _computed_once(self, df: DataFrame) -> DataFrame:
        return materialize(df)


class PatientStudy(Study):
    """A study that reads only one patient's lab rows. Reports are not filtered, as the dictionary needs them all."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        patient: int | None,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, source, settings)
        self.patient = patient

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract, filtered to the patient when other patients' rows cannot affect the result."""
        df = super().extract(name)
        should_filter = "patient" in df.columns and name != "dg_from_report"
        return profiling.filter_patient_rows(df, self.patient) if should_filter else df


class PanelStudy(Study):
    """A study for jobs that scan the lab history repeatedly. The history is parsed once and materialized as panels."""

    @cached_property
    def panels(self) -> DataFrame:
        """Materialized lab panels, with one row per sample."""
        return materialize(Study.panels.func(self))

    @cached_property
    def stored_panels(self) -> DataFrame:
        """:attr:`panels`, which are already materialized."""
        return self.panels

    @cached_property
    def history(self) -> DataFrame:
        """The materialized panels exploded to long format, which avoids parsing the raw lab rows again."""
        return self.panels.select("patient", "entry", F.inline("tests"))

    @cached_property
    def body(self) -> DataFrame:
        """All body measurements, materialized once for all downstream tables."""
        return self.stored_body

    def features_at(self, targets: DataFrame) -> DataFrame:
        """Join some or all :attr:`targets` with their point-in-time features and each test's observation time."""
        return features.get_panel_features_as_of_targets(
            targets, self.panels, self.body, self.settings, self.crowded
        )

    @cached_property
    def current_features(self) -> DataFrame:
        """The latest feature values for each patient."""
        return features.get_current_panel_features(
            self.panels, self.body, self.sexes, self.settings, self.crowded
        )


class PreparedStudy(PanelStudy):
    """A study that persists its five main tables under ``output`` and derives everything else from them.

    Each persisted table is tagged with a digest of the input files and settings, and is reused while the digest
    matches. An interrupted run therefore resumes where it stopped, and new input is never mixed with stale tables.
    """

    EXTRACTS = ("labs_all", "bmi_dataset", "patient_sex", "dg_from_report", "mkn_10")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, source, settings)
        self.require(*self.EXTRACTS)
        self.output = output
        digest_settings = replace(
            settings,
            training=DEFAULTS.training,
            crowded_rows=DEFAULTS.crowded_rows,
            prepared=None,
        )
        self.label = digest(
            compute_fingerprint(*map(self.extract, self.EXTRACTS)), digest_settings
        )

    def stored_table(self, name: str) -> StoredTable:
        """Return a handle to the named table under ``output``."""
        return StoredTable(self.spark, f"{self.output}/{name}")

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables (all five by default), first building and writing any that are missing or stale."""
        builders = {
            "diagnoses": lambda: self.diagnoses,
            "pivot_lab_data": lambda: self.wide_panels,
            "labeled_dataset": lambda: self.wide_labeled,
            "nclp_patients": lambda: self.egfr,
            "training_features": lambda: self.training_rows,
        }
        return {name: builders[name]() for name in names or builders}

    @cached_property
    def diagnoses(self) -> DataFrame:
        """The persisted ``diagnoses`` table."""
        return self._stored("diagnoses", Study.diagnoses.func)

    @cached_property
    def wide_panels(self) -> DataFrame:
        """The persisted ``pivot_lab_data`` table."""
        return self._stored("pivot_lab_data", Study.wide_panels.func)

    @cached_property
    def wide_labeled(self) -> DataFrame:
        """The persisted ``labeled_dataset`` table."""
        return self._stored("labeled_dataset", Study.wide_labeled.func)

    @cached_property
    def egfr(self) -> DataFrame:
        """The persisted ``nclp_patients`` table."""
        return self._stored("nclp_patients", Study.egfr.func)

    @cached_property
    def training_rows(self) -> DataFrame:
        """The persisted ``training_features`` table."""
        return self._stored("training_features", Study.training_rows.func)

    @cached_property
    def worst_bands(self) -> DataFrame:
        """The worst risk band of each patient, computed from the persisted eGFR results."""
        return self.egfr.groupBy("patient").agg(F.max("risk_band").alias("risk_band"))

    @cached_property
    def targets(self) -> DataFrame:
        """The training targets, derived from the persisted eGFR results."""
        return features.join_targets_with_sex(
            features.extract_target_events(self.egfr), self.sexes
        )

    @cached_property
    def panels(self) -> DataFrame:
        """The persisted panels with tests nested in an array, which are far cheaper to read than the wide table."""
        return self._stored("state/panels", Study.panels.func)

    @cached_property
    def _body_for_egfr(self) -> DataFrame:
        return self.stored_body

    def _computed_once(self, df: DataFrame) -> DataFrame:
        return df

    def _stored(self, name: str, build: Callable[[Study], DataFrame]) -> DataFrame:
        return self.stored_table(name).ensure(self.label, lambda: build(self))


def open_study(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    parse_once: bool = False,
) -> Study:
    """Create the study for a source, backed by prepared tables if ``settings.prepared`` specifies their directory.

    Set ``parse_once`` for jobs that need both the training rows and the current features.
    """
    if settings.prepared:
        return PreparedStudy(spark, source, settings.prepared.rstrip("/"), settings)
    return (PanelStudy if parse_once else Study)(spark, source, settings)
