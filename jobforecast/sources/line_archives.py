"""Restore CSV directories that were archived as tables of ``file_name``, ``line_no`` and ``line``.

Line contents are preserved, but file boundaries are not: each task writes its own partition,
which avoids a shuffle and spreads a very large file across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def restore_headerless(lines_df: DataFrame, path: str) -> str:
    """Write the lines to a new directory of text files and return its path."""
    lines_df.select("line").write.text(path)
    return path


def restore_with_header(lines_df: DataFrame, path: str) -> str:
    """Like :func:`restore_headerless`, but for files that all start with the same header row."""
    headers = lines_df.filter(F.col("line_no") == 1).select("line").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            "the archived files must all start with one and the same header"
        )
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    header = F.when(is_first_in_partition, F.lit(headers[0].line))
    record = F.when(F.col("line_no") != 1, F.col("line"))
    text_df = lines_df.select(F.concat_ws("\n", header, record))
    text_df.write.option("maxRecordsPerFile", 0).text(path)
    return path
