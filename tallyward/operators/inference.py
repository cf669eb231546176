"""Batch inference over a DataFrame with a caller-supplied model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BatchModel:
    """A model whose `load()` returns a pandas predict function producing one `output_schema` row per input row."""

    load: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]]
    output_schema: str
    batch_size: int = 256


def apply_model(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    input_columns: Sequence[str],
    model: BatchModel,
) -> DataFrame:
    """Return the `passthrough_columns`, the model's outputs and `model_error` for each row.

    The model is loaded once per task. A failed batch is bisected to isolate the failing rows, which get
    null outputs and the error message. All other rows get their predictions.
    """
    output_schema = StructType.fromDDL(model.output_schema)
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_columns, input_columns = list(passthrough_columns), list(input_columns)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            predict = predict or model.load()
            pdf = batch.select(input_columns).to_pandas()
            predictions = pa.concat_tables(
                _predict_batch(
                    predict, pdf.iloc[start : start + model.batch_size], arrow_schema
                )
                for start in range(0, len(pdf), model.batch_size)
            )
            columns = (
                batch.select(passthrough_columns).columns
                + predictions.combine_chunks().columns
            )
            yield from pa.table(
                columns, names=passthrough_columns + predictions.column_names
            ).to_batches()

    result_schema = StructType(
        [*df.select(*passthrough_columns).schema, *output_schema]
    ).add("model_error", "string")
    return df.select(*dict.fromkeys(passthrough_columns + input_columns)).mapInArrow(
        predict_partition, result_schema
    )


def _predict_batch(predict: Callable, pdf: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    try:
        predictions = pa.Table.from_pandas(
            predict(pdf.reset_index(drop=True)), schema, preserve_index=False
        )
        if len(predictions) != len(pdf):
            raise ValueError(
                f"the model returned {len(predictions)} rows for {len(pdf)}"
            )
        error = None
    except Exception as exc:
        if len(pdf) > 1:
            halves = pdf.iloc[: len(pdf) // 2], pdf.iloc[len(pdf) // 2 :]
            return pa.concat_tables(
                _predict_batch(predict, half, schema) for half in halves
            )
        predictions, error = (
            pa.Table.from_pylist([{}], schema),
            f"{type(exc).__name__}: {exc}",
        )
    return predictions.append_column(
        "model_error", pa.array([error] * len(pdf), pa.string())
    )
