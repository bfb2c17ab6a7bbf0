"""Text formats of the link-ranking stages, and a tab-separated sink.

Every reader classifies each line as ``kept``, ``skipped`` (wrong field count) or
``invalid`` (right shape, unparsable), so a job can keep the good rows, quarantine the
bad ones with their context and count all three, in one pass over the text.

| format   | separator | fields | parsed as                          |
| -------- | --------- | ------ | ---------------------------------- |
| edges    | space     | 2      | src BIGINT, dst BIGINT             |
| vertices | space     | 2      | id BIGINT, url STRING              |
| matrix   | tab       | 3      | dst BIGINT, src BIGINT, weight DOUBLE |
| vector   | tab       | 2      | id BIGINT, value DOUBLE            |
| ranked   | tab       | 2      | rank DOUBLE (``unknown``: NULL), url STRING |

Splitting drops trailing empty fields, so ``"1 2 "`` is a good edge, ``"0.5\\t"`` has one
field and is skipped, and ``"1  2"`` has three fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.text import (
    java_double_string,
    parse_double,
    parse_long,
    split_dropping_trailing,
)

KEPT, SKIPPED, INVALID = "kept", "skipped", "invalid"
UNKNOWN_RANK = "unknown"


def _classify(df: DataFrame, line_col: str, sep: str, n_fields: int,
              parsed: dict[str, Column], valid: Column) -> DataFrame:
    """Add ``status`` and the parsed columns (set on kept rows only).

    ``parsed`` maps output names to expressions over the field array ``_f``; ``valid``
    says whether a line with the right field count parses.

    The fields are exploded from an array of one, as Spark would otherwise split a line again
    for every use of a field when it filters by ``status``.
    """
    out = df.withColumn("_f", F.explode(F.array(split_dropping_trailing(line_col, sep))))
    status = (F.when(F.size("_f") != n_fields, F.lit(SKIPPED))
              .when(valid, F.lit(KEPT))
              .otherwise(F.lit(INVALID)))
    out = out.withColumn("status", status)
    for name, expr in parsed.items():
        out = out.withColumn(name, F.when(F.col("status") == KEPT, expr))
    return out.drop("_f")


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_edges(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify ``src dst`` lines; adds src, dst (on kept rows) and status."""
    src, dst = parse_long(_field(0)), parse_long(_field(1))
    return _classify(df, line_col, " ", 2, {"src": src, "dst": dst},
                     src.isNotNull() & dst.isNotNull())


def parse_vertices(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify ``id name`` lines; names with a space have 3+ fields and are skipped."""
    ident = parse_long(_field(0))
    return _classify(df, line_col, " ", 2, {"id": ident, "url": _field(1)},
                     ident.isNotNull())


def parse_matrix(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify ``dst<TAB>src<TAB>weight`` lines."""
    dst, src, w = parse_long(_field(0)), parse_long(_field(1)), parse_double(_field(2))
    return _classify(df, line_col, "\t", 3, {"dst": dst, "src": src, "weight": w},
                     dst.isNotNull() & src.isNotNull() & w.isNotNull())


def parse_vector(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify ``id<TAB>value`` lines (start vectors, products, ranks by id)."""
    ident, value = parse_long(_field(0)), parse_double(_field(1))
    return _classify(df, line_col, "\t", 2, {"id": ident, "value": value},
                     ident.isNotNull() & value.isNotNull())


def parse_ranked(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify ``rank<TAB>url`` lines; the rank ``unknown`` becomes NULL."""
    unknown = _field(0) == UNKNOWN_RANK
    rank = parse_double(_field(0))
    return _classify(df, line_col, "\t", 2,
                     {"rank": F.when(~unknown, rank), "url": _field(1)},
                     unknown | rank.isNotNull())


def kept(parsed: DataFrame, *cols: str) -> DataFrame:
    return parsed.where(F.col("status") == KEPT).select(*cols)


def invalid(parsed: DataFrame, *cols: str) -> DataFrame:
    return parsed.where(F.col("status") == INVALID).select(*cols)


def keep_and_quarantine(parsed: DataFrame, kept_cols: Sequence[str], quarantine_path: str,
                        context_cols: Sequence[str] = ("line",)) -> DataFrame:
    """Write the invalid lines (with their context columns) to ``quarantine_path`` and
    return the kept rows; the job goes on however many lines are bad."""
    invalid(parsed, *context_cols).write.mode("errorifexists").parquet(quarantine_path)
    return kept(parsed, *kept_cols)


def status_counts(parsed: DataFrame) -> DataFrame:
    """One row: kept, skipped and invalid line counts."""
    return parsed.agg(*[F.count_if(F.col("status") == s).alias(s)
                        for s in (KEPT, SKIPPED, INVALID)])


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files (plain or compressed) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_edges(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Classified edge lines of text files: line, src, dst, status."""
    return parse_edges(read_text_lines(spark, path))


def read_vertices(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_vertices(read_text_lines(spark, path))


def read_matrix(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_matrix(read_text_lines(spark, path))


def read_vector(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_vector(read_text_lines(spark, path))


def read_ranked(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_ranked(read_text_lines(spark, path))


def tsv_line(df: DataFrame, null_text: dict[str, str] | None = None) -> Column:
    """One tab-joined text field per row; doubles printed as Java does, NULL as given."""
    null_text = null_text or {}
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = java_double_string(c)
        else:
            c = c.cast("string")
        fields.append(F.coalesce(c, F.lit(null_text.get(f.name, ""))))
    return F.concat_ws("\t", *fields).alias("value")


def write_tsv(df: DataFrame, path: str, success_marker: bool = True,
              null_text: dict[str, str] | None = None) -> None:
    """Write rows as unquoted, headerless, tab-separated text part files.

    Fails without touching anything when ``path`` already exists.  A ``_SUCCESS``
    marker is written unless ``success_marker`` is false.
    """
    (df.select(tsv_line(df, null_text)).write
     .mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs",
             "true" if success_marker else "false")
     .text(path))


def write_ranked_tsv(ranked: DataFrame, path: str, success_marker: bool = True) -> None:
    """Labelled ranks as ``rank<TAB>url``: ``unknown`` for no rank, empty for no label."""
    write_tsv(ranked.select("rank", "url"), path, success_marker,
              {"rank": UNKNOWN_RANK, "url": ""})
