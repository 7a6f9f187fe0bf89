"""The CSV interchange format: header row, no index column, fields bound by header name.

Text must survive a round trip byte for byte, so the writer keeps leading
and trailing spaces and doubles embedded quotes, a NULL is written as an
empty field and empty text as ``""``. The reader reads every field as text
first: only an unquoted empty field is NULL, and texts such as ``NA``,
``null`` or ``None`` stay text. Declared types are applied afterwards by
name, so the column order of the file does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.schemas import DEFAULTS, SCHEMAS

# A NULL marker no real field holds, so that quoted empty text stays "".
_NO_NULL_TEXT = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NO_NULL_TEXT,
    "emptyValue": "",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the interchange format: a header, one line per row, no index column."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def _alike_files(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files of a folder in order of path, by their first line and by whether a field goes over several lines.

    Where one does, a line has an odd number of quotation marks.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    odd = F.char_length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1
    found = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"), F.max(odd).alias("broken")).orderBy("file").collect()
    groups: dict[tuple[str, bool], list[str]] = {}
    for row in found:
        groups.setdefault((row["header"], row["broken"]), []).append(row["file"])
    return groups


def csv_texts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Every field as text, one frame for each kind of file found in the folder; only an empty unquoted field is NULL.

    A string schema built from the header keeps the reader from inferring
    anything. A file with line breaks inside fields can only be read by one
    task; one scan tells which those are, and all others are read by many.
    """
    frames = []
    for (_, broken), files in (_alike_files(spark, path) or {("", False): [path]}).items():
        options = READ_OPTIONS | {"multiLine": str(broken).lower()}
        names = spark.read.options(**options).csv(files[0]).columns
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        frames.append(spark.read.options(**options).schema(schema).csv(files))
    return frames


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The frames of :func:`csv_texts` as one, bound by name; a column that a file lacks is NULL."""
    frames = csv_texts(spark, path)
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame, allowMissingColumns=True)
    return whole


def typed(text: DataFrame, table: str) -> DataFrame:
    """Applies a table's declared types and column order by column name.

    An absent column with a declared default (``currency``) takes the
    default; a present NULL stays NULL. Values that do not parse become
    NULL here; ``unreadable_values`` counts them.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in text.columns:
            cols.append(parse(F.col(f.name), f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return text.select(cols)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one input table from CSV into its declared schema, binding columns by header name."""
    frames = [typed(text, table) for text in csv_texts(spark, path)]
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


_DOUBLE = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z|^(?i:nan)\z"
_INT = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def valid_text(c: Column, data_type: T.DataType) -> Column:
    """True when non-NULL text is a valid value of the type; surrounding spaces are invalid."""
    if isinstance(data_type, T.DoubleType):
        return c.rlike(_DOUBLE)
    if isinstance(data_type, T.IntegerType):
        return c.rlike(_INT) & c.try_cast("int").isNotNull()
    if isinstance(data_type, T.DateType):
        return c.rlike(_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def parse(c: Column, data_type: T.DataType) -> Column:
    """Text to the declared type; invalid text becomes NULL."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DoubleType):
        return F.when(valid_text(c, data_type), c.try_cast("double"))
    if isinstance(data_type, T.DateType):
        return F.when(valid_text(c, data_type), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(valid_text(c, data_type), c.try_cast(data_type.simpleString()))


def unreadable_values(text: DataFrame, table: str) -> DataFrame:
    """(column_name, bad_values) for every typed column: non-empty fields that are not valid values."""
    typed_fields = [f for f in SCHEMAS[table].fields if not isinstance(f.dataType, T.StringType)]
    if not typed_fields:
        return text.sparkSession.createDataFrame([], "column_name string, bad_values bigint")
    counts = text.agg(
        *[
            F.count_if(
                F.col(f.name).isNotNull() & (F.col(f.name) != "") & ~valid_text(F.col(f.name), f.dataType)
            ).alias(f.name)
            if f.name in text.columns
            else F.lit(0).cast("bigint").alias(f.name)
            for f in typed_fields
        ]
    )
    return counts.unpivot([], [f.name for f in typed_fields], "column_name", "bad_values").select(
        "column_name", F.col("bad_values").cast("bigint").alias("bad_values")
    )


def type_violations(spark: SparkSession, csv_paths: dict[str, str]) -> DataFrame:
    """(table_name, column_name, bad_values) for the typed columns of the statement and quote CSVs."""
    frames = [
        unreadable_values(read_csv_text(spark, path), table).select(
            F.lit(table).alias("table_name"), "column_name", "bad_values"
        )
        for table, path in csv_paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
