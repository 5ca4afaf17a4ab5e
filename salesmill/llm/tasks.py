"""Run the package's Arrow functions on executors that do not have it installed."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import salesmill
from salesmill.sources.workspace import unique_name, create_temp_folder, write_file

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    root = Path(salesmill.__file__).parent
    buffer = io.BytesIO()
    if root.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in sorted(root.rglob("*.py")):
                archive.writestr(
                    file.relative_to(root.parent).as_posix(), file.read_bytes()
                )
        zip_path = (
            f"{create_temp_folder(spark, 'library')}/{unique_name(root.name)}.zip"
        )
        write_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches, *args), schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to one column as an Arrow UDF. The other columns stay in the JVM."""
    ship_library(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(apply, return_type)(column)
