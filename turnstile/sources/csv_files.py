"""CSV exchange: read landed listing CSVs by header and write tables as CSV.

CSV is for exchange with other tools; Parquet stays the format between jobs, since a
multi-line CSV file cannot be split across tasks.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.tables import path_exists

#: Cell texts read as missing values.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Rows of a written file at most, so that a large table is read back by many tasks.
ROWS_PER_FILE = 250_000

# What the reader gives for a quoted empty cell, which would else read as a null.
_QUOTED_EMPTY = "\0"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType,
    optional: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files with a header, binding columns by the names in each file's own header,
    so files may order their columns differently and have others of their own.

    Every cell is read as text; cells that equal one of the ``missing`` texts become null,
    as cells without quotes or text always are, and the columns are then cast to
    ``schema``. Files of ``write_csv`` come back unchanged with no ``missing`` texts. Columns
    absent from the file are null. With ``optional`` an absent path reads as an empty table.
    """
    wanted = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if optional and not path_exists(spark, path):
        return spark.createDataFrame([], wanted)
    alike: dict[tuple[str, ...], list[str]] = {}
    for row in spark.read.format("binaryFile").load(path).select("_metadata.file_path").collect():  # reads no contents
        alike.setdefault(_header(spark, row.file_path), []).append(row.file_path)
    alike.pop((), None)  # files without any row
    tables = []
    for header, files in alike.items():
        rows = _read_alike(spark, path, header, wanted.fieldNames(), files if len(alike) > 1 else None)
        tables.append(rows.select(*[_typed(_cell(f.name, missing), f.dataType).alias(f.name) for f in wanted.fields]))
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], wanted)


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The first row of a CSV file, of which no more is read; empty if it has none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = iter(jvm.java.io.BufferedReader(text).readLine, None)
        row = next((r for r in csv.reader(f"{line}\n" for line in lines) if r), [])
    finally:
        stream.close()
    return tuple(name.removeprefix("\ufeff") for name in row)


def _read_alike(spark: SparkSession, path: str, header: tuple[str, ...], names: list[str], files: list[str] | None) -> DataFrame:
    """The columns ``names`` as text from the ``files`` under ``path`` (all unless given)
    that share a header. Of equal names in a header the first counts."""
    places = {name: i for i, name in reversed(list(enumerate(header)))}
    cells = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    rows = (
        spark.read.schema(cells)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
    )
    if files is not None:
        rows = rows.where(F.col("_metadata.file_path").isin(files))
    return rows.select(*[(F.col(f"_c{places[n]}") if n in places else F.lit(None).cast("string")).alias(n) for n in names])


def _cell(name: str, missing: Sequence[str]):
    text = F.replace(F.col(f"`{name}`"), F.lit(_QUOTED_EMPTY), F.lit(""))
    return F.when(~text.isin(*missing), text) if missing else text


def _typed(text, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.from_json(text, dtype)
    return text.try_cast(dtype)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, replacing the previous output; nested columns
    are written as JSON text. Blanks around a text, empty texts (quoted, unlike nulls) and
    microseconds are kept."""
    out = df.select(*(columns or df.columns))
    flat = [
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        else F.col(f.name)
        for f in out.schema.fields
    ]
    exact = {
        "header": True,
        "escape": '"',
        "maxRecordsPerFile": ROWS_PER_FILE,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    out.select(*flat).write.mode("overwrite").options(**exact).csv(path)
