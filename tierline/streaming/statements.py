"""Statement files cleaned as they land.

Each landed Parquet file holds the cells of whole statement files.  Per
micro-batch the cells are cleaned with the rules of the layouts that it holds, checked for
blank fields and harmonised to fact-line columns; the result of epoch N is
written to ``out/epoch=N`` with overwrite, so replaying an epoch after a
restart rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tierline.plans import statements
from tierline.session import Scratch
from tierline.sources.tables import Tables


def clean_micro_batch(spark: SparkSession, base: str, cells: DataFrame, out: str,
                      epoch: int) -> None:
    """Clean, check and harmonise the files of one micro-batch into ``out/epoch=<epoch>``."""
    t = Tables(spark, base, statement_cells=cells)
    scratch = Scratch(spark, "statements")
    landed = t.statement_files.join(cells.select("file_id").distinct(), "file_id", "left_semi")
    found = {row.layout for row in landed.select("layout").distinct().collect()}
    only = [layout for layout in statements.HARMONISE if layout in found] or list(statements.HARMONISE)
    lines = statements.checked_lines(t, scratch, apply_review_edits=False, only=only)
    lines.write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={epoch}")
    scratch.close()


def stream_statement_files(spark: SparkSession, base: str, landing: str, out: str,
                           checkpoint: str, cells_schema: StructType,
                           files_per_trigger: int = 1) -> DataFrame:
    """Clean every landed statement file; returns all cleaned lines so far.

    ``base`` holds the dimension tables and the upload records
    (``statement_files``) the cleaning needs.
    """
    src = (spark.readStream.schema(cells_schema).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    q = (src.writeStream
         .foreachBatch(lambda df, epoch: clean_micro_batch(spark, base, df, out, epoch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    try:
        return spark.read.parquet(out).drop("epoch")
    except AnalysisException:
        return spark.createDataFrame([], "file_id string, row_no bigint")
