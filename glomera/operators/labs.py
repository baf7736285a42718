"""Lab results: cleaning, aggregation into panels and auditing of rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions.values import entry_timestamp, lab_number
from glomera.operators.relational import evaluate_once, drop_null_rows
from glomera.operators.timeline import ALL_SKEWED, Crowded
from glomera.settings import DEFAULTS, Settings

RESULT_COLUMNS = ("patient", "entry", "nclp", "lab_value")
_SAMPLE_ROWS = 5_000


def parse_lab_values(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``entry`` and ``lab_value`` to raw lab rows; each is null where parsing fails."""
    entry = entry_timestamp(
        F.col("entry_date"), F.col("entry_time"), twelve_hour=settings.legacy
    )
    return evaluate_once(labs, entry=entry, lab_value=lab_number(F.col("value_number")))


def filter_valid_results(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep raw rows with a patient, test code, timestamp and numeric value, excluding weights and heights."""
    candidates = labs.filter(
        F.col("patient").isNotNull() & ~F.col("nclp").isin(*settings.body_tests)
    )
    return drop_null_rows(
        parse_lab_values(candidates, settings), ["nclp", "entry", "lab_value"]
    )


def clean_labs(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid results in long format: ``patient, entry, nclp, lab_value``. Duplicates are retained."""
    return filter_valid_results(labs, settings).select(*RESULT_COLUMNS)


def select_test(labs: DataFrame, code: int, units: Sequence[str]) -> DataFrame:
    """Filter raw rows to one test in the accepted units, including unparseable rows."""
    return labs.filter((F.col("nclp") == code) & F.col("unit").isin(*units))


def lowest_results(results: DataFrame) -> DataFrame:
    """Deduplicate to one row per sample and test, keeping the lowest value."""
    return results.groupBy("patient", "entry", "nclp").agg(
        F.min("lab_value").alias("lab_value")
    )


def lab_panels(results: DataFrame, crowded: Crowded = ALL_SKEWED) -> DataFrame:
    """Aggregate results to one row per sample: ``patient, entry, n_tests, tests``, with tests sorted by code."""
    grouped = (
        crowded.reduce(results, lowest_results)
        .groupBy("patient", "entry")
        .agg(F.collect_list(F.struct("nclp", "lab_value")).alias("tests"))
    )
    return normalize_panels(grouped).select("patient", "entry", "n_tests", "tests")


def normalize_panels(panels: DataFrame) -> DataFrame:
    """Sort each row's ``tests``, keep the lowest value per test and count them in ``n_tests``."""
    tests = F.col("tests")
    deduplicated = F.filter(
        tests, lambda test, index: ~test.nclp.eqNullSafe(F.get(tests, index - 1).nclp)
    )
    return (
        panels.withColumn("tests", F.sort_array(tests))
        .withColumn("tests", deduplicated)
        .withColumn("n_tests", F.size(tests))
    )


def collect_result_test_codes(results: DataFrame) -> list[int]:
    """Collect the sorted distinct test codes, which are used as column and feature names.

    Common codes are taken from the first rows, so the full scan only has to parse rows with other codes.
    """
    codes = results.select("nclp")
    common_codes = {row.nclp for row in codes.take(_SAMPLE_ROWS)}
    remaining_codes = codes.filter(~F.col("nclp").isin(*common_codes)).distinct()
    return sorted(common_codes.union(row.nclp for row in remaining_codes.collect()))


def collect_panel_test_codes(rows: DataFrame) -> list[int]:
    """Collect the sorted distinct test codes from the ``tests`` arrays."""
    return sorted(
        code for (code,) in rows.select(F.explode("tests.nclp")).distinct().collect()
    )


def pivot_results(results: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Pivot a few tests to one row per sample in a single conditional aggregation, keeping the lowest values."""
    min_exprs = (
        F.min(F.when(F.col("nclp") == code, F.col("lab_value"))).alias(str(code))
        for code in codes
    )
    return results.groupBy("patient", "entry").agg(*min_exprs)


def pivot_labs(panels: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Replace ``tests`` with one column per code, null where a panel lacks that test. Requires no shuffle.

    Each column is a lookup in a small per-panel map. Integer keys compare faster than string keys.
    """
    with_test_map = evaluate_once(panels, by_code=F.map_from_entries("tests"))
    return with_test_map.selectExpr(
        "*", *(f"by_code[{code}] AS `{code}`" for code in codes)
    ).drop("tests", "by_code")


def find_invalid_rows(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw rows that cleaning rejects, unchanged, with the first applicable reason in ``outcome``."""
    reason_to_column = {
        "no_test": "nclp",
        "no_patient": "patient",
        "no_date": "entry_date",
        "bad_time": "entry",
        "no_value": "value_number",
        "bad_value": "lab_value",
    }
    outcome = F.coalesce(
        *(
            F.when(F.col(column).isNull(), reason)
            for reason, column in reason_to_column.items()
        )
    )
    parsed = parse_lab_values(labs.filter(~_is_body_test(settings)), settings)
    return drop_null_rows(
        parsed.select(*labs.columns, outcome.alias("outcome")), ["outcome"]
    )


def count_audit_outcomes(
    labs: DataFrame, invalid_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all raw rows by test, unit and outcome, given the ``invalid_rows`` among them.

    All rows are first counted as valid. The invalid counts are then subtracted and added under their rejection
    reason, which avoids parsing values and timestamps a second time.
    """
    default_outcome = (
        F.when(_is_body_test(settings), "body_measure")
        .otherwise("kept")
        .alias("outcome")
    )
    n_rows = F.count("*").alias("n_rows")
    base_counts = (
        labs.groupBy("nclp", "unit")
        .agg(n_rows)
        .select("nclp", "unit", default_outcome, "n_rows")
    )
    deltas = F.array(
        F.struct("outcome", "n_rows"),
        F.struct(default_outcome, (-F.col("n_rows")).alias("n_rows")),
    )
    adjustments = (
        invalid_rows.groupBy("nclp", "unit", "outcome")
        .agg(n_rows)
        .select("nclp", "unit", F.inline(deltas))
    )
    totals = (
        base_counts.unionByName(adjustments)
        .groupBy("nclp", "unit", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return totals.filter(F.col("n_rows") > 0)


def _is_body_test(settings: Settings) -> Column:
    return F.col("nclp").isNotNull() & F.col("nclp").isin(*settings.body_tests)
