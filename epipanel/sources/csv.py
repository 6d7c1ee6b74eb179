"""CSV source and sink.

The sink writes headed, comma-separated UTF-8 files: fields with commas or
quotes are quoted with quotes doubled, null is an empty field, dates are
YYYY-MM-DD, and surrounding spaces are kept.  The source reads such files by
header name, so reordered or extra columns do not shift values.

What counts as missing depends on the column.  A number is missing if its field is
empty, ``NA`` or ``NaN``.  A date is missing only if its field is empty, and a text
likewise: ``NA`` may be a name.  Anything else that is not a number or a date
where one belongs fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields read as a missing number.
MISSING_NUMBERS = ["", "NA", "NaN"]

_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """A path with its file system, decoded, as Hadoop resolves it."""
    jvm = spark._jvm
    named = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    full = named.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(named).toUri()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{full.getPath()}".rstrip("/")


def refuse_input_overlap(df: DataFrame, output: str) -> None:
    """Fail before writing when ``output`` is, or contains, a file the plan reads.

    Overwriting a folder that is being read would empty it mid-job.
    """
    spark = df.sparkSession
    out = _qualified(spark, output)
    for f in df.inputFiles():
        src = _qualified(spark, f, encoded=True)
        if src == out or src.startswith(out + "/"):
            raise ValueError(f"output {output} is also an input of this job")


def csv_sink(df: DataFrame, output: str) -> None:
    """Replace ``output`` with headed CSV part files of ``df``."""
    refuse_input_overlap(df, output)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(output)


def _number(column: Column, kind: T.DataType, name: str) -> Column:
    """Text as a number; whole kinds are read through double, so '12.0' is 12."""
    # A cast alone would also take '12d', 'nan' and 'infinity' for numbers.
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable number in {name}: "), column)).cast(kind)
    value = column.cast("double")
    if isinstance(kind, T.IntegralType):
        value = F.round(value, 0)
    return (F.when(column.isin(MISSING_NUMBERS), F.lit(None))
            .when(column.rlike(r"(?i)([0-9.][df]|nan|inf|infinity)\s*$"), unreadable).otherwise(value.cast(kind)))


def _date(column: Column, name: str, required: bool) -> Column:
    nothing = (F.raise_error(F.lit(f"missing date in {name}")).cast("date") if required
               else F.lit(None).cast("date"))
    return F.when(F.coalesce(column, F.lit("")) == "", nothing).otherwise(F.to_date(column))


def infer_schema(raw: DataFrame, date_columns: tuple[str, ...] = ()) -> T.StructType:
    """Types for text columns, from one pass over all their fields.

    A column is bigint if each field that is not missing is a whole number,
    double if each is a number or none is left, date if it is named in
    ``date_columns``, and else text.
    """
    names = [c for c in raw.columns if c not in date_columns]
    fields = {c: F.when(~F.col(f"`{c}`").isin(MISSING_NUMBERS), F.col(f"`{c}`")) for c in names}
    whole = r"^\s*[+-]?[0-9]{1,18}\s*$"
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    row = raw.agg(F.lit(0), *[F.struct(
        F.count(c).alias("known"), F.count_if(c.rlike(whole)).alias("whole"),
        F.count_if(c.rlike(number)).alias("number")) for c in fields.values()]).first()

    def kind(found) -> T.DataType:
        if found["known"] and found["whole"] == found["known"]:
            return T.LongType()
        return T.DoubleType() if found["number"] == found["known"] else T.StringType()

    kinds = {name: kind(found) for name, found in zip(names, row[1:])}
    return T.StructType([T.StructField(c, kinds.get(c, T.DateType())) for c in raw.columns])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_columns: tuple[str, ...] = (), optional: tuple[str, ...] = (),
             line_breaks: bool = False) -> DataFrame:
    """Read headed CSV by column name.

    The columns of ``schema`` are found by name.  A missing one is an error,
    unless it is ``optional`` and left out; so is an empty date in a column that
    may not be null.  Without a schema all columns are kept, and their types are
    inferred from the whole file; ``date_columns`` names those that hold dates.

    Large files are read in pieces by many tasks.  Fields that hold line breaks
    prevent that: set ``line_breaks`` to read them, one task per file.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", str(line_breaks).lower()).option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "\u0000").csv(path))
    if schema is None:
        schema = infer_schema(raw, date_columns)
    schema = T.StructType([f for f in schema.fields
                           if f.name in raw.columns or f.name not in optional])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = _date(c, f.name, not f.nullable)
        elif isinstance(f.dataType, T.NumericType):
            c = _number(c, f.dataType, f.name)
        elif isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(""))
        else:
            c = F.nullif(c, F.lit("")).cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
