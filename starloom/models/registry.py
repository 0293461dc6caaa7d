"""Save and load trained pipelines in a warehouse, along with the tables needed for scoring.

Each save writes to a new directory. A single-row pointer table identifies the current version and
is replaced last, so an interrupted save leaves the previous model active.
"""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import Warehouse


def save_model(
    warehouse: Warehouse, name: str, pipeline: PipelineModel, **tables: DataFrame
) -> None:
    """Save `pipeline` and its `tables` as the current version of the model `name`."""
    version_dir = f"{name}/saved/{uuid.uuid4().hex}"
    pipeline.save(f"{warehouse.path}/{version_dir}/stages")
    for table_name, df in tables.items():
        df.write.parquet(f"{warehouse.path}/{version_dir}/{table_name}")
    pointer_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        F.lit(version_dir).alias("folder"),
        F.lit(list(tables)).cast("array<string>").alias("tables"),
    )
    warehouse.table(name).replace(pointer_df)


def load_model(
    warehouse: Warehouse, name: str
) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """Load the latest pipeline and tables saved under `name`."""
    version_dir, table_names = warehouse.table(name).read().first()
    path = f"{warehouse.path}/{version_dir}"
    return PipelineModel.load(f"{path}/stages"), {
        table_name: warehouse.spark.read.parquet(f"{path}/{table_name}")
        for table_name in table_names
    }
