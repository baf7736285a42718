"""Encode sparse model input (``sex``, ``bmi``, ``tests``) as fixed-length Spark ML feature vectors.

Spark's tree models reject NaN, and their quantile binning would group a sentinel value with low values. Each feature
is therefore binned here using only its measured values, with bin 0 reserved for missing values.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from glomera.functions.model_input import (
    BMI,
    SEX,
    build_code_value_arrays,
    get_feature_codes,
)
from glomera.functions.values import nested_literal
from glomera.models.dense import (
    bin_features,
    to_row_lists,
    to_sparse_vectors,
    to_dense_matrix,
)
from glomera.operators.features import feature_names
from glomera.operators.relational import drop_null_rows
from glomera.settings import DEFAULTS, Settings

# Merging one partition's histograms takes about as long as aggregating this many rows into them.
_ROWS_PER_MERGE = 4_000
# 64 MB of cached vectors.
_MAX_PARTITION_VALUES = 2**23
# When computing bin borders, values are grouped into buckets with a relative width of about 1 / resolution.
_LOG_GRID_RESOLUTION = 4096


def zip_contributions(features: Sequence[str], values: Column, phi: Column) -> Column:
    """Build the ``contributions`` array of ``(feature, feature_value, phi)`` structs used by all model explanations."""
    zipped = F.arrays_zip(nested_literal(list(features), "array<string>"), values, phi)
    return zipped.cast("array<struct<feature:string,feature_value:double,phi:double>>")


def num_training_partitions(n_rows: int, n_features: int) -> int:
    """Return the number of partitions for a training set, based only on its dimensions.

    A single task merges a node's histograms from all partitions, and the square root balances that cost against
    per-partition aggregation. Once partitions reach their maximum size, the count grows linearly with the rows.
    """
    return math.ceil(
        max(
            math.sqrt(n_rows / _ROWS_PER_MERGE),
            n_rows * n_features / _MAX_PARTITION_VALUES,
        )
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A model's features in vector order, its sex categories, and the bin borders (lower bounds of bins 2, 3, ...).

    An unknown sex maps to category 0.
    """

    features: tuple[str, ...]
    sexes: tuple[str, ...]
    borders: Mapping[str, Sequence[float]]

    @classmethod
    def of(cls, df: DataFrame, settings: Settings = DEFAULTS) -> "FeatureSpace":
        """Build a feature space from all features and sexes in ``df``, with approximately equal-frequency bins."""
        sexes = sorted(
            row.sex
            for row in drop_null_rows(df.select("sex"), ["sex"]).distinct().collect()
        )
        borders_by_code = _compute_bin_borders(df, settings.training.bins - 1)
        names = feature_names(
            [code for code in borders_by_code if code is not None], settings
        )
        borders_by_name = {
            BMI if code is None else str(code): borders
            for code, borders in borders_by_code.items()
        }
        return cls(tuple(names), tuple(sexes), borders_by_name)

    @property
    def max_bins(self) -> int:
        """The largest bin or category count of any feature. Used as ``maxBins`` so Spark ML does not merge bins."""
        return max(
            len(self.sexes) + 1,
            2,
            *(len(borders) + 2 for borders in self.borders.values()),
        )

    def keeping(self, features: Sequence[str]) -> "FeatureSpace":
        """Return a copy restricted to the given features."""
        return replace(self, features=tuple(sorted(features)))

    def sex_category(self) -> Column:
        """Return the 1-based category index of ``sex``, or null if it is unknown."""
        return F.nullifzero(
            F.array_position(nested_literal(self.sexes, "array<string>"), F.col("sex"))
        ).cast("double")

    def borders_of(self, features: Sequence[str]) -> list[Sequence[float]]:
        """Return each feature's bin borders. For sex, the borders make the bin index equal :meth:`sex_category`."""
        borders = {**self.borders, SEX: list(range(2, len(self.sexes) + 1))}
        return [borders.get(name, []) for name in features]

    def bins(self) -> Column:
        """Encode each model input row as an array of bin indices, using binary search over the borders."""
        feature_codes = get_feature_codes(self.features)
        borders = self.borders_of(self.features)

        def to_bins(codes: pa.Array, values: pa.Array) -> pa.Array:
            return to_row_lists(
                bin_features(*to_dense_matrix(codes, values, feature_codes), borders)
            )

        return F.arrow_udf(to_bins, "array<int>")(
            *build_code_value_arrays(self.sex_category())
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, with Spark ML metadata that marks sex as categorical."""
        return df.select(
            "*", self._as_features(array_to_vector(self.bins().cast("array<double>")))
        )

    @contextmanager
    def training_set(
        self, df: DataFrame, keys: Sequence[str], label_col: str
    ) -> Iterator[DataFrame]:
        """Yield ``features, label``, cached for one fit and deterministically partitioned and sorted by the unique ``keys``.

        Spark ML samples candidate split thresholds per partition, so a fixed layout makes the model independent
        of the input partitioning. Hashing on all keys avoids skew from patients with many rows.
        The vectors are sparse because Spark ML validates every stored value each time it reads them.
        """
        n_rows = df.count()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        codes, values = build_code_value_arrays(self.sex_category())
        columns = {
            "codes": codes,
            "values": values,
            "label": F.col(label_col).cast("double"),
        }
        n_partitions = num_training_partitions(n_rows, len(self.features))
        partitioned_df = (
            df.withColumns(columns)
            .repartition(n_partitions, *keys)
            .sortWithinPartitions(*keys)
        )
        examples_df = self._examples(partitioned_df.select(*columns))
        try:
            yield examples_df.persist()
        finally:
            examples_df.unpersist()

    def _examples(self, sparse_df: DataFrame) -> DataFrame:
        """Convert ``codes, values, label`` rows to ``features, label``, preserving row order."""
        feature_codes = get_feature_codes(self.features)
        borders = self.borders_of(self.features)
        vector_type = to_arrow_type(VectorUDT())

        def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = bin_features(
                    *to_dense_matrix(batch["codes"], batch["values"], feature_codes),
                    borders,
                )
                yield pa.record_batch(
                    {
                        "features": to_sparse_vectors(bins, vector_type),
                        "label": batch["label"],
                    }
                )

        examples_df = sparse_df.mapInArrow(
            to_examples,
            StructType().add("features", VectorUDT()).add("label", "double"),
        )
        return examples_df.select(self._as_features(F.col("features")), "label")

    def _as_features(self, vector: Column) -> Column:
        attrs = [
            {"idx": index, "name": name} for index, name in enumerate(self.features)
        ]
        attrs_by_type = {
            "numeric": [attr for attr in attrs if attr["name"] != SEX],
            "nominal": [
                {**attr, "num_vals": len(self.sexes) + 1}
                for attr in attrs
                if attr["name"] == SEX
            ],
        }
        non_empty_groups = {
            attr_type: group for attr_type, group in attrs_by_type.items() if group
        }
        return vector.alias(
            "features",
            metadata={"ml_attr": {"num_attrs": len(attrs), "attrs": non_empty_groups}},
        )


def _compute_bin_borders(df: DataFrame, n_bins: int) -> dict[int | None, list[float]]:
    """Compute borders that split the measured values into at most ``n_bins`` bins, keyed by test code (None for BMI).

    Borders are derived from exact counts on a logarithmic grid, which bounds the work per feature and, unlike a
    quantile sketch, does not depend on row order.
    """
    bmi = F.struct(
        F.lit(None).cast("int").alias("nclp"), F.col("bmi").alias("lab_value")
    )
    tests_with_bmi = F.array_append(F.arrays_zip("tests.nclp", "tests.lab_value"), bmi)
    measurements_df = drop_null_rows(df.select(F.inline(tests_with_bmi)), ["lab_value"])
    value = F.col("lab_value")
    histogram = measurements_df.groupBy(
        "nclp", F.signum(value), F.floor(F.ln(F.abs(value)) * _LOG_GRID_RESOLUTION)
    )
    histogram = histogram.agg(F.min(value).alias("start"), F.count("*").alias("n"))
    running_window = Window.partitionBy("nclp").orderBy("start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile = F.floor(
        (F.sum("n").over(running_window) - F.col("n") / 2)
        / F.sum("n").over(full_window)
        * n_bins
    )
    bin_index = F.when(F.count("*").over(full_window) > n_bins, quantile).otherwise(
        F.row_number().over(running_window)
    )
    binned_df = histogram.withColumn("bin", bin_index)
    bin_starts_df = binned_df.groupBy("nclp", "bin").agg(F.min("start").alias("start"))
    return {
        code: starts[1:]
        for code, starts in bin_starts_df.groupBy("nclp")
        .agg(F.sort_array(F.collect_list("start")))
        .collect()
    }
