"""Building blocks shared by the model jobs: the median-fill stage, feature
assembly, probability extraction and model folders.

Fill values travel inside the fitted pipeline as a ``SQLTransformer`` stage,
so a saved model carries its medians and scores new rows exactly as it did
when it was fitted.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint

ROWS_PER_TASK = 100_000  # from which a further task is worth its own histograms
MOST_ROWS_PER_TASK = 2_000_000


def _double_literal(value: float | None) -> str:
    # repr() of a float round-trips exactly through a string cast.
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{value!r}' AS DOUBLE)"


def fill_stage(fills: dict[str, float | None], prefix: str = "f_") -> SQLTransformer:
    """A pipeline stage adding ``<prefix><col>``: the column as DOUBLE with NULLs
    replaced by its fill value. A column with no fill value (no data to learn
    one from) is filled with 0 so that the trees always get complete rows."""
    exprs = ", ".join(
        f"COALESCE(CAST({c} AS DOUBLE), {_double_literal(0.0 if v is None else v)}) AS {prefix}{c}"
        for c, v in fills.items()
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def assembler(cols: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep")


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def raw_margin(col: str = "rawPrediction") -> Column:
    """The boosted trees' raw margin for class 1."""
    return vector_to_array(F.col(col)).getItem(1)


def save_pipeline(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document (model metadata) as a one-row text table."""
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def model_path(root: str, name: str) -> str:
    return os.path.join(root, "models", name)


def tasks_for(rows: int, cores: int) -> int:
    """Into how many partitions a training frame of ``rows`` rows is dealt.

    For every tree level each partition builds and shuffles histograms of its
    own, so more partitions than cores only add work, unless they would not fit.
    """
    return max(1, min(math.ceil(rows / ROWS_PER_TASK), cores), math.ceil(rows / MOST_ROWS_PER_TASK))


def persisted(df: DataFrame) -> DataFrame:
    """Materialise a frame that several fits and scorings read, in few partitions.

    Boosting runs hundreds of short jobs over the frame, each with a task per
    partition. A frame has as many partitions as the shuffle of the purchase
    lines behind it, most of them nearly empty; here its own rows decide.
    """
    rows = reliable_checkpoint(df)
    return rows.coalesce(tasks_for(rows.count(), df.sparkSession.sparkContext.defaultParallelism)).persist()
