"""In-memory feature definitions, and encoding of rows as model input."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.functions.arrow import to_list_array, lists_to_matrix
from riskloom.functions.expressions import array_literal
from riskloom.models.features import (
    CATEGORICAL,
    INTERCEPT,
    NUMERIC,
    Feature,
    categorical_value,
    require_inputs,
    scaled_array,
)

_STABLE_DIGITS = 10


class Encoder:
    """The features of one model, in vector order. Encoding requires only a projection."""

    def __init__(self, features: Iterable[Feature]):
        self.features = [feature for feature in features if feature.kind != INTERCEPT]
        self.numeric = [feature for feature in self.features if feature.kind == NUMERIC]
        self.categorical: dict[str, list[Feature]] = {}
        for feature in self.features:
            if feature.kind == CATEGORICAL:
                self.categorical.setdefault(feature.input_column, []).append(feature)

    def slots(self, column: str) -> dict[str, int]:
        """Map each known level of a categorical column to its 1-based index."""
        levels = dict.fromkeys(feature.category for feature in self.categorical[column])
        return {level: slot for slot, level in enumerate(levels, start=1)}

    def slot(self, df: DataFrame, column: str) -> Column:
        """Return the index of each row's level: 0 if it is unknown, and null if it is missing."""
        return F.array_position(
            array_literal(self.slots(column), "string"), categorical_value(df, column)
        ).cast("int")

    def feature_name(self, position: Column) -> Column:
        return F.get(
            array_literal((feature.feature for feature in self.features), "string"),
            position,
        )

    def compact(self, df: DataFrame) -> Column:
        """Encode one double per input column rather than per feature: scaled numeric values, then level indices."""
        require_inputs(df, self.features)
        slots = F.array(*(self.slot(df, column) for column in self.categorical))
        return F.concat(scaled_array(self.numeric), slots.cast("array<double>"))

    def vectorize(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Encode rows as an MLlib vector column ``features``, sparse if there are one-hot features.

        Vectors are assembled per batch; MLlib's transformers would allocate several objects per row and column.
        """
        num_numeric = len(self.numeric)
        num_features = len(self.features)
        modes = [
            1 + np.argmax([feature.if_missing for feature in indicators])
            for indicators in self.categorical.values()
        ]
        slot_offsets = np.cumsum(
            [num_numeric - 1, *map(len, self.categorical.values())]
        )[:-1]

        def assemble_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                numeric_values, slots = np.hsplit(
                    lists_to_matrix(batch["features"]), [num_numeric]
                )
                num_rows, fields = len(batch), list(to_arrow_type(VectorUDT()))
                if modes:
                    slots = np.where(np.isnan(slots), modes, slots)
                    indices = np.hstack(
                        [
                            np.broadcast_to(
                                np.arange(num_numeric), numeric_values.shape
                            ),
                            slot_offsets + slots,
                        ]
                    )
                    values = np.hstack([numeric_values, slots > 0])
                    nonzero = values != 0
                    entries = [
                        to_list_array(matrix[nonzero], nonzero.sum(axis=1))
                        for matrix in (indices.astype(np.int32), values)
                    ]
                    arrays = [
                        np.zeros(num_rows, np.int8),
                        np.full(num_rows, num_features, np.int32),
                        *entries,
                    ]
                else:
                    null_arrays = [
                        pa.nulls(num_rows, field.type) for field in fields[1:3]
                    ]
                    arrays = [
                        np.ones(num_rows, np.int8),
                        *null_arrays,
                        to_list_array(
                            numeric_values.ravel(), np.full(num_rows, num_numeric)
                        ),
                    ]
                vectors = pa.StructArray.from_arrays(
                    arrays, [field.name for field in fields]
                ).cast(pa.struct(fields))
                yield pa.record_batch(
                    [*batch.columns[:-1], vectors], batch.schema.names
                )

        compact_df = df.select(*passthrough_cols, self.compact(df).alias("features"))
        # Mark indicators as binary: MLlib finds numeric split thresholds from a sample, which would miss rare levels.
        attrs = {}
        for index in range(len(self.features)):
            attrs.setdefault(
                "numeric" if index < len(self.numeric) else "binary", []
            ).append({"idx": index})
        vectors = compact_df.mapInArrow(
            assemble_vectors,
            StructType(compact_df.schema.fields[:-1]).add("features", VectorUDT()),
        )
        return vectors.withMetadata(
            "features", {"ml_attr": {"num_attrs": len(self.features), "attrs": attrs}}
        )

    def rounded(self) -> "Encoder":
        """Return a copy with rounded statistics, since their last digits vary with summation order."""

        def round_stats(feature: Feature) -> Feature:
            spread = float(f"{feature.spread:.{_STABLE_DIGITS}g}")
            center = round(feature.center / spread, _STABLE_DIGITS) * spread
            return replace(
                feature,
                center=center,
                spread=spread,
                if_missing=round(feature.if_missing, _STABLE_DIGITS),
            )

        return Encoder(map(round_stats, self.features))

    def unscaled(self) -> "Encoder":
        """Return a copy without scaling, for rows whose numeric inputs are already standardized."""
        return Encoder(
            replace(feature, center=0.0, spread=1.0) for feature in self.features
        )
