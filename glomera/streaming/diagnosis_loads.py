"""Incrementally update the diagnoses table from loads of report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.operators.diagnoses import (
    extract_catalog_descriptions,
    match_codes_by_description,
    extract_codes_from_text,
    parse_main_diagnoses,
)
from glomera.operators.relational import drop_null_rows
from glomera.settings import DEFAULTS, Settings
from glomera.sources.combining import MergeRule
from glomera.sources.store import MergedTable
from glomera.streaming.feeds import Destination

_DIAGNOSIS_SCHEMA = "patient bigint, dg_year int, code string, known_since date"
_TEXT_SCHEMA = "patient bigint, dg_year int, other_dg_code string, known_since date"
_DESCRIPTION_SCHEMA = "code string, description string, known_since date"


class IncrementalDiagnoses:
    """Maintain the diagnoses table (``patient, dg_year, code, known_since``) and its state tables.

    A description first seen in the current load's main diagnoses can also match secondary texts from earlier
    loads, so the distinct secondary texts and descriptions are stored too, each with its first-seen date. All
    three tables aggregate only with min, so the result is independent of how loads are split, ordered or replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: DataFrame,
        destination: Destination,
        settings: Settings = DEFAULTS,
    ):
        self._catalog = extract_catalog_descriptions(catalog)
        self._settings = settings
        rule = MergeRule("least", ["patient", "dg_year", "code"], ["known_since"])
        self._diagnoses = destination.published(
            MergedTable(spark, destination.folder, rule, schema=_DIAGNOSIS_SCHEMA)
        )
        self._texts = MergedTable(
            spark,
            f"{destination.state}/secondary_texts",
            _keep_earliest,
            schema=_TEXT_SCHEMA,
        )
        self._wordings = MergedTable(
            spark,
            f"{destination.state}/wordings",
            _keep_earliest,
            schema=_DESCRIPTION_SCHEMA,
        )

    def done(self) -> list[str]:
        """Return the IDs of the fully merged loads."""
        return self._wordings.loads()

    def read(self) -> DataFrame:
        """Return the current diagnoses table."""
        return self._diagnoses.read()

    def merge(self, load_id: str, reports: DataFrame) -> None:
        """Merge one load of report lines, skipping it if it has already been fully merged.

        The load's descriptions are committed last. Until then they count as new, so a merge interrupted at any
        point is reprocessed in full on retry.
        """
        if load_id in self.done():
            return
        report_lines = reports.select(
            "patient",
            F.year("report_date").alias("dg_year"),
            "main_dg_code",
            "other_dg_code",
            F.col("load_date").alias("known_since"),
        )
        existing_texts = self._texts.parts()
        existing_descriptions = self._wordings.parts()
        known_descriptions = existing_descriptions.unionByName(
            self._catalog, allowMissingColumns=True
        )
        new_descriptions = _find_new_descriptions(
            _keep_earliest(
                parse_main_diagnoses(report_lines.select("main_dg_code", "known_since"))
            ),
            known_descriptions,
        )
        incoming_texts = self._texts.merge(
            load_id,
            _keep_earliest(
                drop_null_rows(report_lines.drop("main_dg_code"), ["other_dg_code"])
            ),
        )
        diagnoses = (
            extract_codes_from_text(report_lines, self._settings)
            .unionByName(
                self._look_up(
                    incoming_texts, known_descriptions.unionByName(new_descriptions)
                )
            )
            .unionByName(self._look_up(existing_texts, new_descriptions))
        )
        self._diagnoses.merge(load_id, _keep_earliest(diagnoses))
        self._wordings.merge(load_id, new_descriptions)

    def _look_up(self, texts: DataFrame, descriptions: DataFrame) -> DataFrame:
        """Match texts to codes by description, setting ``known_since`` to the later of the two first-seen dates.

        Catalog descriptions have no date and count as always known.
        """
        lookup_df = descriptions.withColumnRenamed(
            "known_since", "worded_since"
        ).distinct()
        matched_df = match_codes_by_description(texts, lookup_df, self._settings)
        return matched_df.withColumn(
            "known_since", F.greatest("known_since", "worded_since")
        ).drop("worded_since")


def _keep_earliest(rows: DataFrame) -> DataFrame:
    keys = [column for column in rows.columns if column != "known_since"]
    return rows.groupBy(*keys).agg(F.min("known_since").alias("known_since"))


def _find_new_descriptions(
    descriptions: DataFrame, known_descriptions: DataFrame
) -> DataFrame:
    """Return the descriptions that are new or have an earlier ``known_since`` than previously recorded."""
    existing_df = known_descriptions.select("code", "description", "known_since").toDF(
        "old_code", "old_description", "old_since"
    )
    keys_match = (F.col("code") == F.col("old_code")) & (
        F.col("description") == F.col("old_description")
    )
    is_already_known = F.col("old_since").isNull() | (
        F.col("old_since") <= F.col("known_since")
    )
    return descriptions.join(existing_df, keys_match & is_already_known, "left_anti")
